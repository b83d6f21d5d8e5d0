import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from flockwise.llm import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_classes,
    prefix_groups,
    similar_pairs,
)
from flockwise.llm.components import connected_components
from flockwise.llm.prefix_groups import PrefixGroup, join_groups
from flockwise.llm.shingles import ordered_sets
from flockwise.runtime import create_local_df
from tests.llm.support import (
    WORD_PATTERN,
    collect_sorted_by_id,
    corpus,
    generate_random_words,
)
from tests.support import assert_same_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def connected_component_labels(n_nodes, edges):
    labels = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_jaccard_clusters(texts, width=5, percent=80):
    sets = [shingles(text, width) for text in texts]
    edges = [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if sets[left]
        and 100 * len(sets[left] & sets[right])
        >= percent * len(sets[left] | sets[right])
    ]
    return list(
        zip(
            range(len(sets)),
            map(len, sets),
            connected_component_labels(len(sets), edges),
        )
    )


def generate_near_duplicates(seed, count):
    """Generate lightly edited copies of earlier texts, so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    vocabulary = generate_random_words(seed, 40)
    texts = [rng.choices(vocabulary, k=rng.randint(20, 90)) for _ in range(6)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("width", "percent", "block_sets"), [(5, 80, 3), (3, 85, 256)])
def test_clusters_match_brute_force(spark, monkeypatch, width, percent, block_sets):
    monkeypatch.setattr(prefix_groups, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_SALT", 8)
    texts = generate_near_duplicates(width, 400)
    expected = brute_force_jaccard_clusters(texts, width, percent)
    assert 20 < len({label for _, _, label in expected}) < 380
    assert_same_rows(
        near_duplicate_classes(
            corpus(spark, texts), width=width, threshold=percent / 100
        ),
        expected,
    )


def test_edges_missed_by_leader_pass_extend_existing_clusters(spark, monkeypatch):
    monkeypatch.setattr(prefix_groups, "BLOCK_SETS", 3)
    original_fn = jaccard_join._pairs_with_leaders
    monkeypatch.setattr(
        jaccard_join,
        "_pairs_with_leaders",
        lambda postings: original_fn(postings).filter("hash(left, right) % 5 = 0"),
    )
    texts = generate_near_duplicates(14, 200)
    assert_same_rows(
        near_duplicate_classes(corpus(spark, texts)),
        brute_force_jaccard_clusters(texts),
    )


def test_similar_pairs_lists_all_distinct_set_matches_and_links_duplicates_to_first_occurrence(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_groups, "BLOCK_SETS", 7)
    texts = [*generate_near_duplicates(12, 300), None, ""]
    sets = [shingles(text, 5) for text in texts[:300]]
    first_ids = [sets.index(shingle_set) for shingle_set in sets]
    similarities = {
        (left, right): len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in combinations(sorted(set(first_ids)), 2)
    }
    expected = [
        (first_id, doc_id, 1.0)
        for doc_id, first_id in enumerate(first_ids)
        if first_id != doc_id
    ]
    expected += [
        (*pair, similarity)
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    ]
    assert_same_rows(
        similar_pairs(corpus(spark, texts).union(corpus(spark, texts[:20]))), expected
    )


def test_edge_case_texts_and_similarity_equal_to_threshold(spark):
    words = generate_random_words(1, 14)
    long_doc = generate_random_words(2, 150_000)
    texts = [
        *[
            None,
            None,
            "",
            " \t\n",
            "one",
            "ONE\n",
            "one two",
            "Ä b",
            "ä b",
            "a\u00a0b",
            "a b",
            "x " * 9,
            "x " * 5,
        ],
        *[" ".join(words), " ".join(words[:12]), " ".join(words[3:])],
        *[
            " ".join(long_doc),
            " ".join(long_doc[:100_000]),
            " ".join(long_doc[20_000:]),
        ],
    ]
    expected = brute_force_jaccard_clusters(texts)
    assert [label for _, _, label in expected] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        11,
        13,
        13,
        15,
        16,
        17,
        16,
    ]
    assert_same_rows(near_duplicate_classes(corpus(spark, texts)), expected)


def test_large_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    monkeypatch.setattr(prefix_groups, "BLOCK_SETS", 10)
    pair_counts = []
    verify = jaccard_join._verified_links

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified_links", verify_spy)
    original = " ".join(generate_random_words(3, 100))
    texts = [original if i % 2 else f"{original} copy {i}" for i in range(2000)]
    assert_same_rows(
        near_duplicate_classes(corpus(spark, texts)).select("component_id").distinct(),
        [(0,)],
    )
    assert sum(pair_counts) < 2 * len(texts) / 10


def test_shared_passage_alone_produces_no_candidates(spark):
    passage = " ".join(generate_random_words(4, 60))
    texts = [
        f"{passage} {' '.join(generate_random_words(seed, 40))}"
        for seed in (5, 5, 6, 7, 8)
    ]
    rows = collect_sorted_by_id(
        ordered_sets(corpus(spark, texts).toDF("node", "text"), 5, Fraction(4, 5)),
        "node",
    )
    assert [row.prefix is not None for row in rows] == [True, True, False, False, False]
    assert (rows[0].size, len(rows[0].prefix), rows[0].prefix) == (
        96,
        20,
        rows[1].prefix,
    )


def test_verifies_similarity_within_prefix_group():
    suffixes = [np.arange(10, 17), np.arange(10, 17), np.arange(20, 27)]
    groups = [PrefixGroup(10, np.arange(3), [1, 2, 3], suffixes)]
    components = join_groups(groups, groups, Fraction(4, 5))
    assert [components.root(label) for label in (1, 2, 3)] == [1, 1, 3]


def test_keeps_one_row_per_cluster_regardless_of_column_names(spark):
    text, other_text = (" ".join(generate_random_words(seed, 30)) for seed in (9, 10))
    expected = [
        (-4, text, "a", 1),
        (7, other_text, None, 2),
        (None, text, "c", 3),
        (8, None, "d", 4),
        (9, "", "e", None),
    ]
    rows = [
        *expected,
        (5, text + " more", "f", 6),
        (7, other_text, None, 2),
        (5, text + " more", "f", 6),
    ]
    df = create_local_df(spark, rows, "`doc.id` long, body string, row string, id int")
    result = drop_near_duplicates(df, "doc.id", "body")
    assert result.columns == df.columns
    assert_same_rows(result, expected)


def test_empty_input_has_no_clusters_and_invalid_threshold_raises(spark):
    assert near_duplicate_classes(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_classes(corpus(spark, []), threshold=0)


def test_connected_components_with_long_path_hub_and_duplicate_edges(spark):
    path = random.Random(11).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(150, leaf) for leaf in range(60, 150)],
        (151, 152),
        (152, 151),
        (153, 153),
    ]
    expected = [
        (node, label)
        for node, label in enumerate(connected_component_labels(154, edges))
        if node != label
    ]
    assert_same_rows(
        connected_components(create_local_df(spark, edges, "left long, right long")),
        expected,
    )


def test_duplicate_rows_do_not_fan_out_or_drop_edges(spark, monkeypatch):
    monkeypatch.setattr(prefix_groups, "BLOCK_SETS", 3)
    texts = generate_near_duplicates(13, 200)
    df = corpus(spark, texts)
    assert_same_rows(
        near_duplicate_classes(df.union(df)), brute_force_jaccard_clusters(texts) * 2
    )


def test_id_with_multiple_texts_gets_edges_from_all_texts(spark, monkeypatch):
    monkeypatch.setattr(prefix_groups, "BLOCK_SETS", 2)
    first, second, third, unmatched = (
        " ".join(generate_random_words(seed, 10 + seed)) for seed in (20, 21, 22, 23)
    )
    expected_rows = [(1, first), (1, unmatched), (1, None), (4, third)]
    rows = [
        *expected_rows,
        (5, first),
        (5, second),
        (2, second),
        (3, f"{second} more"),
        (6, third),
        (6, third),
        (1, unmatched),
    ]
    df = create_local_df(spark, rows, "doc_id long, text string")
    expected_clusters = [
        (node, len(shingles(text, 5)), 4 if text == third else 1) for node, text in rows
    ]
    assert_same_rows(near_duplicate_classes(df), expected_clusters)
    assert_same_rows(drop_near_duplicates(df), expected_rows)
    assert_same_rows(
        similar_pairs(df), [(1, 5, 1.0), (2, 5, 1.0), (2, 3, 27 / 28), (4, 6, 1.0)]
    )


def test_heavily_duplicated_row_is_shingled_once(spark, monkeypatch):
    row_counts = []

    def ordered_sets_spy(texts, *args):
        row_counts.append(texts.count())
        return ordered_sets(texts, *args)

    monkeypatch.setattr(jaccard_join, "ordered_sets", ordered_sets_spy)
    df = spark.range(30_000).selectExpr(
        "least(id, 9) AS doc_id", "concat('text ', least(id, 9)) AS text"
    )
    assert_same_rows(drop_near_duplicates(df), df.distinct())
    assert row_counts == [10]
