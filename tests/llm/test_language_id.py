import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from flockwise.llm import batches, fit_language_filters, identify_languages, language_id
from flockwise.runtime import create_local_df
from tests.llm.support import collect_sorted_by_id, corpus, generate_random_words

# Synthetic languages, too many for a single-byte bitmask. Adjacent languages share most of their letters.
ALPHABETS_BY_LANGUAGE = {
    f"l{i:02d}": "abcdefghijklmnopqrstuvwxyzäöüß"[2 * i : 2 * i + 7] for i in range(10)
}
ALPHABETS_BY_LANGUAGE["cyrillic"] = "абвгдеж"


def sample(language, seed, n_words):
    return " ".join(
        generate_random_words(seed, n_words, ALPHABETS_BY_LANGUAGE[language])
    )


def fit(spark, rows, **options):
    return fit_language_filters(
        create_local_df(spark, rows, "lang string, text string"), **options
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (language, sample(language, seed, 100))
        for language in ALPHABETS_BY_LANGUAGE
        for seed in range(20)
    ]
    mislabelled_rows = [("l00", sample("cyrillic", 0, 100))]
    return fit(
        spark,
        [
            *rows,
            *mislabelled_rows,
            (None, "unlabelled"),
            ("l01", None),
            ("digits", "123 456"),
        ],
    )


def test_identifies_held_out_texts(spark, filters):
    expected = [language for language in ALPHABETS_BY_LANGUAGE for _ in range(10)]
    texts = [
        sample(language, 100 + seed, 12).upper().replace("SS", "ß")
        for seed, language in enumerate(expected)
    ]
    rows = collect_sorted_by_id(identify_languages(corpus(spark, texts), filters))
    assert filters.languages == tuple(sorted(ALPHABETS_BY_LANGUAGE))
    assert [row.lang_pred for row in rows] == expected
    assert all(0.5 < row.score <= 1 for row in rows)


def test_filters_are_robust_to_label_noise(filters):
    scores = dict(
        zip(
            filters.languages,
            filters.shares(pa.array([sample("cyrillic", 500, 300)]))[0],
        )
    )
    assert scores["cyrillic"] > 0.9 and scores["l00"] < 0.1


def test_scores_are_corrected_for_false_positives(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SLOTS_PER_NGRAM", 2)
    rows = [
        ("large", " ".join(generate_random_words(1, 20_000))),
        ("small", sample("cyrillic", 2, 3)),
    ]
    saturated_filters = fit(spark, rows, min_share=1e-7)
    assert saturated_filters.false_positive_rates[0] > 0.4
    large_score, small_score = saturated_filters.shares(
        pa.array([" ".join(generate_random_words(3, 3000, "абвгдежзиклмнопрстуф"))])
    )[0]
    assert (
        large_score < 0.06
        and large_score < small_score < saturated_filters.false_positive_rates[0]
    )


def test_handles_edge_case_rows_and_long_texts(spark, filters, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 16)
    mixed_language_text = f"{sample('l00', 1, 20_000)} {sample('l09', 2, 60_000)}"
    texts = [
        None,
        "",
        "12 ?! \U0001f600",
        "\u0301",
        "где,где",
        "где,где",
        mixed_language_text,
    ]
    result = identify_languages(
        corpus(spark, texts).coalesce(1).withColumn("score", lit("old")), filters
    )
    rows = collect_sorted_by_id(result)
    assert result.columns == ["doc_id", "text", "lang_pred", "score"]
    assert [row.lang_pred for row in rows] == ["und"] * 4 + ["cyrillic"] * 2 + ["l09"]
    assert [row.score for row in rows[:4]] == [0.0] * 4


def test_breaks_ties_alphabetically_even_for_unknown_script(spark):
    identical_filters = fit(spark, [("b", "same words"), ("a", "same words")])
    assert [
        row[2:]
        for row in collect_sorted_by_id(
            identify_languages(corpus(spark, ["same", "ჯ"]), identical_filters)
        )
    ] == [("a", 1), ("a", 0)]


def test_handles_empty_inputs(spark, filters):
    assert identify_languages(corpus(spark, []), filters).collect() == []
    assert identify_languages(corpus(spark, ["words"]), fit(spark, [])).first()[2:] == (
        "und",
        0.0,
    )
