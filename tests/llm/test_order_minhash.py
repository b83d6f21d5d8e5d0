import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from flockwise.llm import fingerprint_texts, likeness
from flockwise.llm.order_minhash import CHARACTER_PATTERN, order_minhash
from flockwise.runtime import create_local_df
from tests.llm.support import (
    assert_no_python_udfs,
    collect_sorted_by_id,
    corpus,
    generate_random_words,
)


def reference_order_minhash(spark, text, slots, tuple_size):
    """Compute Order MinHash by re-ranking all occurrence-indexed bigrams per slot. Uses Spark only for hashing."""
    words = text.split()
    occurrences = Counter()
    indexed_bigrams = []
    for bigram in zip(words, words[1:]):
        indexed_bigrams.append((len(indexed_bigrams), *bigram, occurrences[bigram]))
        occurrences[bigram] += 1
    df = create_local_df(spark, indexed_bigrams, "place int, a string, b string, n int")
    kmers = df.selectExpr(
        "place", "hash(a, b) AS kmer", "if(n = 0, kmer, hash(bigint(kmer), n)) AS rank"
    ).collect()
    tuples = []
    for slot in range(slots):
        offset = slot * 2**32 // slots - 2**31
        min_kmers = sorted(
            kmers, key=lambda row: ((row.rank - offset) % 2**32, row.place)
        )[:tuple_size]
        tuples.append(([row.kmer for row in sorted(min_kmers)],))
    digests = (
        create_local_df(spark, tuples, "kmers array<int>")
        .select(xxhash64("kmers"))
        .collect()
    )
    return "".join(f"{digest % 2**64 >> 32:08x}" for (digest,) in digests)


def estimate_similarities(spark, pairs, **options):
    df = create_local_df(spark, pairs, "one string, other string")
    similarity = likeness(
        order_minhash(col("one"), **options), order_minhash(col("other"), **options)
    )
    return [value for (value,) in df.select(similarity).collect()]


@pytest.mark.parametrize("tuple_size", [1, 3])
def test_fingerprints_match_reference_implementation(spark, tuple_size):
    texts = [
        " ".join(random.Random(1).choices("abc", k=200)),
        " ".join(generate_random_words(2, 65)),
        "a a a a a a a",
    ]
    rows = collect_sorted_by_id(
        fingerprint_texts(corpus(spark, texts), slots=12, tuple_size=tuple_size)
    )
    assert [row.fingerprint for row in rows] == [
        reference_order_minhash(spark, text, 12, tuple_size) for text in texts
    ]


def test_similarity_decreases_with_edit_count(spark):
    words = generate_random_words(3, 3000)
    edited = [
        [word if i % step else "edited" for i, word in enumerate(words)]
        for step in (50, 10, 4, 1)
    ]
    similarities = estimate_similarities(
        spark,
        [(" ".join(words), " ".join(variant)) for variant in [words, *edited]],
        slots=256,
    )
    assert similarities == pytest.approx([1, 48 / 52, 8 / 12, 2 / 6, 0], abs=0.07)


def test_order_and_repetition_affect_similarity_of_identical_word_sets(spark):
    words = generate_random_words(4, 2000)
    variants = [words[::-1], words[1000:] + words[:1000], words * 3]
    similarities = estimate_similarities(
        spark,
        [(" ".join(words), " ".join(variant)) for variant in variants],
        k=1,
        slots=256,
    )
    assert similarities == pytest.approx([0, 0.5**0.5, 1 / 3], abs=0.07)


def test_texts_without_spaces_are_tokenised_by_character(spark):
    cjk_text = "".join(chr(0x4E00 + i) for i in range(400))
    assert estimate_similarities(spark, [(cjk_text, cjk_text[:-8])])[0] > 0.9
    latin_text = "".join(generate_random_words(5, 100))
    assert (
        estimate_similarities(
            spark, [(latin_text, latin_text[:-8])], k=4, unit=CHARACTER_PATTERN
        )[0]
        > 0.9
    )


def test_fingerprints_all_edge_case_rows(spark):
    long_text = " ".join(generate_random_words(6, 100_000))
    texts = [None, "", "one", "one", "two", long_text, long_text + " end" * 100_000]
    result = fingerprint_texts(corpus(spark, texts).withColumn("Fingerprint", lit(1)))
    fingerprints = [row.fingerprint for row in collect_sorted_by_id(result)]
    assert result.columns == ["doc_id", "text", "fingerprint"]
    assert all(
        re.fullmatch("[0-9a-f]{512}", fingerprint) for fingerprint in fingerprints
    )
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        2,
        2,
        4,
        5,
        6,
    ]
    assert_no_python_udfs(result)
    assert fingerprint_texts(corpus(spark, [])).collect() == []
    assert (
        spark.range(1)
        .select(likeness(lit(fingerprints[0]), lit(None).cast("string")))
        .first()[0]
        is None
    )
