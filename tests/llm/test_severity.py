import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flockwise.llm import fit_severity, ordinal, score_severity, severity
from flockwise.llm.ordinal import SparseMatrix, fit_cumulative_link
from flockwise.runtime import create_local_df
from tests.llm.support import collect_sorted_by_id, corpus, generate_random_words, prose

# Synthetic stems that represent abusive words of increasing severity. Each gets random suffixes.
STEMS_BY_GRADE = {1: "zxgrumb", 2: "qwsnarl", 3: "jkvileh"}


def generate_text_for_grade(grade, seed):
    words = prose(seed, 4).split()
    for suffix in generate_random_words(seed, 2 * bool(grade)):
        words.insert(
            random.Random(suffix).randrange(len(words)), STEMS_BY_GRADE[grade] + suffix
        )
    return " ".join(words)


def create_graded_df(spark, rows):
    return create_local_df(spark, rows, "text string, grade int")


@pytest.fixture(scope="module")
def model(spark):
    grades = [0] * 300 + [1, 2, 3] * 30
    rows = [
        (generate_text_for_grade(grade, seed), grade)
        for seed, grade in enumerate(grades)
    ]
    return fit_severity(
        create_graded_df(spark, [*rows, (None, 3), ("no grade", None), ("", 0)])
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([0, 0.5, 1.5, 3])
    thresholds = np.array([1, 2, 4])
    matrix = rng.poisson(0.5, (20_000, 4))
    levels = (
        (matrix @ weights + rng.logistic(size=len(matrix)))[:, None] > thresholds
    ).sum(axis=1)
    unique_rows, counts = np.unique(
        np.column_stack([matrix, levels]), axis=0, return_counts=True
    )
    nonzero_indices = np.nonzero(unique_rows[:, :4])
    sparse_matrix = SparseMatrix(
        *nonzero_indices, unique_rows[nonzero_indices], (len(unique_rows), 4)
    )
    fitted_weights, fitted_thresholds = fit_cumulative_link(
        sparse_matrix, unique_rows[:, 4], counts, penalty=0.5
    )
    np.testing.assert_allclose(fitted_weights, weights, atol=0.1)
    np.testing.assert_allclose(fitted_thresholds, thresholds, atol=0.1)


def test_frozen_weights_and_thresholds_are_unchanged():
    sparse_matrix = SparseMatrix(
        np.array([1, 2, 3]), np.array([0, 0, 1]), np.array([1.0, 2.0, 1.0]), (4, 2)
    )
    weights, thresholds = fit_cumulative_link(
        sparse_matrix, np.arange(4), np.full(4, 10), 0.1, held=([3.0], [2.0, 5.0, 9.0])
    )
    assert weights[0] == 3 and weights[1] > 9
    assert thresholds.tolist() == [2, 5, 9]


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the Arrow tables collected to the driver during a test."""
    arrow_tables, df_class = [], type(spark.range(0))
    original_to_arrow = df_class.toArrow

    def spy_to_arrow(df):
        arrow_tables.append(original_to_arrow(df))
        return arrow_tables[-1]

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    return arrow_tables


@pytest.mark.parametrize("held", [None, ([0.5], [1.0, 3.0])])
def test_distributed_fit_matches_driver_fit_without_collecting_rows(
    spark, monkeypatch, collected, held
):
    rng = np.random.default_rng(2)
    matrix = rng.poisson(0.5, (300, 5)).astype(float)
    levels = (
        (matrix @ [0.5, 0, 1.5, 3, -1] + rng.logistic(size=300))[:, None] > [1, 3]
    ).sum(axis=1)
    rows = [
        (2 * int(level), row.nonzero()[0].tolist(), row[row > 0].tolist())
        for level, row in zip(levels, matrix)
    ]
    df = create_local_df(
        spark, rows, "grade int, columns array<int>, values array<double>"
    )
    monkeypatch.setattr(ordinal, "STEPS", ordinal.RESTING_STEPS + 5)
    _, *expected = ordinal.fit_ordinal_regression(df, 5, 0.1, held)
    collected.clear()
    monkeypatch.setattr(ordinal, "MAX_DRIVER_ENTRIES", 100)
    monkeypatch.setattr(ordinal, "BLOCK_ENTRIES", 20)
    grades, *actual = ordinal.fit_ordinal_regression(df, 5, 0.1, held)
    assert grades == [0, 2, 4] and not collected
    # Block-wise sums round differently, and the first step amplifies the error to about the sixth digit.
    np.testing.assert_allclose(
        np.concatenate(actual), np.concatenate(expected), rtol=1e-5
    )


def test_candidate_features_are_evaluated_in_batches_without_dropping_any(
    spark, monkeypatch, collected
):
    # Twenty synthetic insults, too short to produce stems, each appearing in only two toxic texts.
    rare_words = [f"zq{letter}" for letter in "abcdefghijklmnopqrst"]
    rows = (
        [("all is well", 0)] * 20
        + [("all is zxg", 1)] * 200
        + [(f"all is {word}", 1) for word in rare_words * 2]
    )
    df = create_graded_df(spark, rows + [("all is", 0)] * 400)
    expected = fit_severity(df)
    collected.clear()
    monkeypatch.setattr(severity, "SUSPECTS_PER_PASS", 8)
    actual = fit_severity(df)
    assert set(rare_words) <= set(actual.features)
    assert dict(zip(actual.features, actual.weights)) == pytest.approx(
        dict(zip(expected.features, expected.weights))
    )
    assert (
        max(len(batch) for batch in collected if "feature" in batch.column_names)
        <= 2 * 8
    )


def test_predicts_held_out_grades_from_stems_alone(spark, model):
    grades = [0, 1, 2, 3] * 25
    texts = [
        generate_text_for_grade(grade, 1000 + seed) for seed, grade in enumerate(grades)
    ]
    rows = collect_sorted_by_id(score_severity(corpus(spark, texts), model))
    assert (
        list(model.thresholds) == sorted(model.thresholds)
        and len(model.thresholds) == 3
    )
    assert [(row.grade, row.toxic) for row in rows] == [
        (grade, grade > 0) for grade in grades
    ]
    assert [row.severity for row in rows] == pytest.approx(grades, abs=0.3)


def test_learns_rare_term_from_two_toxic_examples(spark):
    # One common and one rare synthetic insult, appended to the same few non-toxic texts.
    labelled_suffixes = [("", 0)] * 200 + [("zxgrumb", 1)] * 40 + [("vvrarix", 1)] * 2
    rows = [
        (f"{prose(i % 5, 2)} {suffix}", grade)
        for i, (suffix, grade) in enumerate(labelled_suffixes)
    ]
    held_out_df = corpus(
        spark, [f"{prose(99, 2)} {suffix}" for suffix in ("", "zxgrumb", "vvrarix")]
    )
    scored_df = score_severity(held_out_df, fit_severity(create_graded_df(spark, rows)))
    assert [row.toxic for row in collect_sorted_by_id(scored_df)] == [False, True, True]


def test_scores_edge_case_rows_and_abuse_at_end_of_long_text(spark, model):
    long_text = prose(1, 10_000)
    texts = [
        None,
        "",
        "?!",
        long_text,
        f"{long_text} {generate_text_for_grade(3, 7).upper()}",
        *[generate_text_for_grade(2, 8)] * 2,
    ]
    scored_df = score_severity(
        corpus(spark, texts).withColumn("toxic", lit("old")), model
    )
    assert scored_df.columns == [
        "doc_id",
        "text",
        "severity",
        "grade",
        "toxic_probability",
        "toxic",
    ]
    assert [row.grade for row in collect_sorted_by_id(scored_df)] == [
        0,
        0,
        0,
        0,
        3,
        2,
        2,
    ]
    assert score_severity(corpus(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], (0.0, 0, 0.0, False)), ([("all bad", 2)], (2.0, 2, 1.0, True))],
)
def test_fits_constant_model_with_fewer_than_two_grades(spark, rows, expected):
    assert (
        score_severity(
            corpus(spark, ["any text"]), fit_severity(create_graded_df(spark, rows))
        ).first()[2:]
        == expected
    )


def test_training_sample_respects_row_limit(spark):
    assert (
        severity._sample_by_text_hash(
            create_graded_df(
                spark, [(word, 0) for word in set(generate_random_words(2, 100))]
            ),
            30,
        ).count()
        == 30
    )
