import random
from collections import Counter

import numpy as np
import pytest

from flockwise.llm import (
    Rule,
    drop_low_quality,
    fit_vote_model,
    judge_quality,
    measure_texts,
)
from flockwise.runtime import create_local_df
from tests.llm.support import (
    WORD_PATTERN,
    assert_no_python_udfs,
    collect_sorted_by_id,
    corpus,
    generate_random_words,
    prose,
)
from tests.support import assert_same_rows, get_physical_plan

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_base_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def junk(seed):
    """Generate synthetic low-quality text by corrupting prose."""
    words = prose(seed).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        "*** ".join(words),
        " | ".join(words),
    ][seed % 3]


def test_base_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "A ",
        "\n",
        "\r\n",
        "\t",
        "\v\f",
        "\u00a0",
        "\U0001f600",
        "<#>",
        "é",
    ]
    long_text = " ".join(generate_random_words(2, 60_000))
    texts = [
        None,
        "",
        " \n \n",
        "a b c d e",
        "a a a a a a",
        "x\n\nx\n x\nx",
        f"{long_text} {long_text[:9000]}",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 300))) for _ in range(150)
    ]
    metrics_df = measure_texts(corpus(spark, texts))
    expected = [
        (doc_id, *reference_base_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(metrics_df.select("doc_id", *BASE_COUNT_COLUMNS), expected)
    assert "Exchange" not in get_physical_plan(metrics_df)
    assert_no_python_udfs(metrics_df)


def test_vote_model_recovers_accuracies_without_labels_and_beats_majority_vote(spark):
    rng = np.random.default_rng(3)
    accuracies = [0.97, 0.9, 0.7, 0.6, 0.6]
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    is_correct, has_vote = (
        rng.random((2, len(true_labels), 5))
        < np.array([accuracies, [0.8] * 5])[:, None]
    )
    votes = np.where(is_correct, 1, -1) * true_labels[:, None] * has_vote
    df = create_local_df(
        spark, zip(true_labels.tolist(), votes.tolist()), "truth int, votes array<int>"
    )
    model = fit_vote_model(
        df, [Rule(str(i), f"votes[{i}] < 0", f"votes[{i}] > 0") for i in range(5)]
    )
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    n_correct = df.filter((model.probability() >= 0.5) == (df["truth"] > 0)).count()
    assert n_correct > ((votes.sum(axis=1) >= 0) == (true_labels > 0)).sum() + 500


def test_rejects_low_quality_text_but_keeps_prose_failing_one_rule(spark):
    text_without_periods = prose(1000).replace(".", "")
    texts = [text_without_periods, None, "", "too short.", prose(1001) * 2]
    texts += [*map(junk, range(15)), *map(prose, range(150))]
    rows = collect_sorted_by_id(judge_quality(corpus(spark, texts)))
    assert (rows[0].objections, rows[0].kept) == (["sentence_lines"], True)
    expected = [(True, False)] * 4 + [(False, False)] * 15 + [(False, True)] * 150
    assert [(row.base_failed, row.kept) for row in rows[1:]] == expected


def test_keeps_short_text_when_all_rules_abstain(spark):
    short_text = f"{' '.join(generate_random_words(4, 11))} 20250107"
    first_row = collect_sorted_by_id(
        judge_quality(
            corpus(spark, [short_text, *map(junk, range(60)), *map(prose, range(600))])
        )
    )[0]
    assert (first_row.objections, first_row.kept) == ([], True)


def test_filter_preserves_rows_with_null_or_duplicate_ids_and_column_collisions(spark):
    clean_rows = [(doc_id, prose(doc_id), "x", None) for doc_id in range(30)] + [
        (None, prose(31), None, 1)
    ] * 2
    low_quality_rows = [
        (1, junk(0), "y", 2),
        (None, junk(1), "y", 3),
        (40, None, "y", 4),
    ]
    df = create_local_df(
        spark,
        clean_rows + low_quality_rows,
        "doc_id long, text string, kept string, n_words int",
    )
    assert_same_rows(drop_low_quality(df), clean_rows)
    scored_df = judge_quality(df)
    assert (
        dict(scored_df.dtypes)["kept"] == "boolean"
        and scored_df.columns.count("n_words") == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert judge_quality(corpus(spark, [])).collect() == []
