"""Operators that must stay correct and keep partitions balanced when the data is heavily skewed."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rand

from flockwise import lookup_points
from flockwise.operators.joins import salted_join
from flockwise.operators.monitoring import reach, transitions
from flockwise.operators.ordering import (
    RANGE_BUCKET,
    top_n_per_group,
    with_range_buckets,
    latest_per_key,
    with_row_numbers,
    get_previous_keys,
)
from flockwise.operators.quantiles import (
    LOWER_MEDIAN_POSITION,
    UPPER_MEDIAN_POSITION,
    compute_order_statistics,
    quantile_position_sql,
)
from tests.support import (
    INF,
    assert_same_rows,
    largest_partition_share,
    get_physical_plan,
    session_settings,
)


@pytest.fixture(autouse=True)
def as_if_the_tables_were_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_balances_hot_and_null_keys_and_matches_plain_join(spark, how):
    fact_df = spark.range(0, 6000, 1, 24).selectExpr(
        "CASE id % 6 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 12 END AS key", "1 AS one"
    )
    dim_df = spark.range(0, 6000, 12).selectExpr("id AS key", "id * 2 AS detail")
    salted_df = salted_join(fact_df, dim_df, "key", how, rows_per_salt=150)
    plain_df = fact_df.join(dim_df, "key", how)
    assert salted_df.columns == plain_df.columns
    assert_same_rows(salted_df, plain_df)
    assert (
        largest_partition_share(salted_df)
        < 0.3
        < 0.6
        < largest_partition_share(plain_df)
    )


def test_salted_join_balances_hot_key_from_single_partition(spark):
    hot_df = spark.range(0, 9000, 1, 1).selectExpr(
        "7L AS key", "id", "map('cannot', 'be hashed') AS extra"
    )
    fact_df = hot_df.union(hot_df.filter("id < 1000").withColumn("key", hot_df["id"]))
    dim_df = spark.range(1000).toDF("key")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        salted_df = salted_join(fact_df, dim_df, "key", "inner", rows_per_salt=150)
        assert salted_df.count() == 10_000 and largest_partition_share(salted_df) < 0.3


def test_salted_anti_join_keeps_and_balances_null_keys(spark):
    fact_df = spark.range(0, 6000, 1, 2).selectExpr(
        "CASE id % 6 WHEN 0 THEN id WHEN 1 THEN 12 END AS key", "id"
    )
    dim_df = spark.range(0, 6000, 12).toDF("key")
    salted_df = salted_join(fact_df, dim_df, "key", "left_anti", rows_per_salt=150)
    plain_df = fact_df.join(dim_df, "key", "left_anti")
    assert_same_rows(salted_df, plain_df)
    assert (
        largest_partition_share(salted_df)
        < 0.3
        < 0.6
        < largest_partition_share(plain_df)
    )


def test_previous_keys_span_range_buckets_of_skewed_group(spark):
    df = spark.range(0, 900, 1, 3).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS owner"
    )
    assert_same_rows(
        get_previous_keys(df, "owner", "id"),
        [(key, key - 3) for key in range(3, 900, 3)],
    )


def test_lookup_keeps_duplicate_rows_and_ignores_duplicate_lookup_keys(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), ("c", None)], "note string, key int"
    )
    keys_df = spark.createDataFrame([(1,), (1,), (None,), (7,)], "key int")
    for lookup_keys in (keys_df, [1, 1, 7]):
        assert_same_rows(lookup_points(df, "key", lookup_keys), [("a", 1), ("a", 1)])


def test_latest_per_key_keeps_highest_version_including_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, 5.0), (1, 3, None), (1, 3, None), (1, 2, 6.0), (2, 1, 7.0)],
        "key int, version int, x double",
    )
    assert_same_rows(
        latest_per_key(df, ["key"], "version"), [(1, 3, None), (2, 1, 7.0)]
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(spark, count):
    df = spark.range(0, 5000, 1, 3).selectExpr("id", "int(id < 2) AS g")
    expected = [(1, 1, 1), (0, 1, 2)] + [
        (5000 - rank, 0, rank) for rank in range(1, count + 1)
    ]
    assert_same_rows(top_n_per_group(df, ["g"], [desc("id")], count, "rank"), expected)


def test_row_numbers_span_range_buckets_of_skewed_group(spark):
    rows = [("hot", value % 50 if value % 3 else 7) for value in range(3000)]
    rows += [("a", 2), ("a", 1), ("z", 5), (None, 1)]
    df = spark.createDataFrame(rows, "name string, x int")
    expected = [
        (name, x, row_number)
        for name in {name for name, _ in rows}
        for row_number, x in enumerate(
            sorted(x for row_name, x in rows if row_name == name), 1
        )
    ]
    assert_same_rows(with_row_numbers(df, "name", ["x"], "number"), expected)
    assert (
        largest_partition_share(
            with_range_buckets(df.withColumn("tie", rand(1)), ["name", "x", "tie"])
        )
        < 0.2
    )


def test_transitions_span_range_bucket_boundaries(spark):
    rng = np.random.default_rng(33)
    subjects = np.where(
        rng.random(3000) < 0.6, 50, rng.integers(600, size=3000)
    ).tolist()
    rows = [
        (subject, int(rng.integers(3)), key, int(rng.integers(4)))
        for key, subject in enumerate(subjects)
    ]
    pair_counts = Counter()
    subjects_by_pair = defaultdict(set)
    for prev_row, row in pairwise(sorted(rows)):
        if prev_row[0] == row[0]:
            pair_counts[prev_row[3], row[3]] += 1
            subjects_by_pair[prev_row[3], row[3]].add(prev_row[0])
    outgoing_counts = Counter(source for source, _ in pair_counts.elements())
    expected = [
        (*pair, count, len(subjects_by_pair[pair]), count / outgoing_counts[pair[0]])
        for pair, count in pair_counts.items()
    ]
    invalid_rows = [(50, 1, 9000, None), (None, 1, 9001, 0), (None, 2, 9002, 0)]
    df = spark.createDataFrame(
        rows + invalid_rows, "subject int, time int, key int, cluster int"
    )
    assert_same_rows(transitions(df, "subject", ["time", "key"]), expected)


def test_transitions_with_single_row_range_buckets(spark):
    df = spark.createDataFrame(
        [(1, time, time % 2) for time in range(5)], "subject int, time int, cluster int"
    )
    assert_same_rows(
        transitions(df, "subject", ["time"]), [(0, 1, 2, 1, 1.0), (1, 0, 2, 1, 1.0)]
    )


def test_transitions_split_skewed_subject_without_range_shuffle(spark):
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "if(id % 2 = 0, -1, id DIV 8) AS subject", "id", "0 AS cluster"
    )
    transitions_df = transitions(df, "subject", ["id"])
    assert "rangepartitioning" not in get_physical_plan(transitions_df)
    assert_same_rows(transitions_df, [(0, 0, 9999 + 3 * 2500, 2501, 1.0)])
    bucket_counts_df = (
        with_range_buckets(df, ["subject", "id"], as_partitions=False)
        .groupBy("subject", RANGE_BUCKET)
        .count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 1000


def test_transitions_sort_null_times_first_and_count_duplicate_rows(spark):
    rows = [
        ("a", None, 2),
        ("a", 1, 0),
        ("a", 1, 0),
        ("a", 2, None),
        ("a", 3, 1),
        ("b", 1, 1),
        *[(None, 1, 1)] * 2,
    ]
    df = spark.createDataFrame(rows, "subject string, time int, cluster int")
    expected = [(2, 0, 1, 1, 1.0), (0, 0, 1, 1, 0.5), (0, 1, 1, 1, 0.5)]
    assert_same_rows(transitions(df, "subject", ["time"]), expected)
    assert transitions(df.filter("time > 3"), "subject", ["time"]).collect() == []


def test_overall_reach_deduplicates_subjects_across_periods(spark):
    df = spark.range(90_000).selectExpr(
        "0 AS cluster", "if(id % 3 = 0, -1, id DIV 3) AS subject", "id % 2 AS month"
    )
    rows_by_period = {
        row.period: row for row in reach(df, "subject", col("month")).collect()
    }
    assert {period: row.n_rows for period, row in rows_by_period.items()} == {
        "0": 45_000,
        "1": 45_000,
        "all": 90_000,
    }
    assert [row.n_subjects for row in rows_by_period.values()] == pytest.approx(
        [30_001] * 3, rel=0.03
    )


@pytest.mark.parametrize(
    "guess",
    [None, (5.0, 5.0), (-1e9, -1e8)],
    ids=["no guess", "narrow guess", "wrong guess"],
)
def test_order_statistics_are_exact_on_float_edge_cases(spark, guess):
    rng = np.random.default_rng(34)
    groups = [
        rng.normal(size=3001).tolist(),
        [1.0] * 900 + [np.nextafter(1.0, 2.0).item()] * 900 + [1e12],
        [-1.7e308, -0.0, 0.0, 5e-324, 1e-323, 1.5e-323, 1.7e308, INF],
        [4.0],
    ]
    df = spark.createDataFrame(
        [(g, value) for g, values in enumerate(groups) for value in values],
        "group int, value double",
    )
    positions = [
        "1",
        LOWER_MEDIAN_POSITION,
        UPPER_MEDIAN_POSITION,
        quantile_position_sql(Fraction(99, 100)),
    ]
    stats_by_group = compute_order_statistics(
        df, positions, guess and dict.fromkeys(range(5), guess), buckets=16
    )
    for group, values in enumerate(groups):
        n = len(values)
        assert stats_by_group.pop(group) == [
            sorted(values)[rank - 1]
            for rank in (1, -(-n // 2), n // 2 + 1, -(-99 * n // 100))
        ]
    assert not stats_by_group
