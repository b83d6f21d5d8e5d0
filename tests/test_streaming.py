from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from itertools import count

import numpy as np
import pytest
from pyspark.sql.functions import col

from flockwise import Centres, ClusterModel
from flockwise.runtime import create_local_df
from flockwise.sources.delimited import Layout
from flockwise.sources.key_ranges import in_key_ranges, near_keys_of
from flockwise.sources.stored import AppendTable, KeyedTable
from flockwise.streaming.daily import update_daily_statistics
from flockwise.streaming.labels import label_export_stream, label_stream
from flockwise.streaming.online import online_kmeans
from flockwise.streaming.revisions import (
    RevisedRows,
    incremental_statistics,
    upsert_labels,
)
from flockwise.streaming.subjects import update_subject_states
from tests.support import NAN, assert_same_rows, write_files

MODEL = ClusterModel(Centres.of(["x", "y"], [(0, 0), (10, 10)]))
SCHEMA = "id long, version int, subject string, measured timestamp, received timestamp, x double, y double"
KEY_COLUMNS = ["id", "version"]
JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in range(1, 5))


def at(month, day=1, hour=0):
    return datetime(2025, month, day, hour, tzinfo=timezone.utc)


def make_reading(key, value, version=1, subject="a", measured=at(1), received=at(1)):
    """Build a reading whose two features are ``value`` and ``value + 1``."""
    return key, version, subject, measured, received, float(value), value + 1.0


def pooled_mean_and_std(*values):
    pooled_values = [*values, *[value + 1 for value in values]]
    return float(np.mean(pooled_values)), float(np.std(pooled_values, ddof=1))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the source directory and returns a stream reading from it."""

    def append_rows(*rows):
        spark.createDataFrame(list(rows), SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "in"))
        return spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in"))

    return append_rows


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@contextmanager
def crash_after(table_type, method, calls=1):
    """Simulate an application crash by raising once the given write method has completed ``calls`` times."""
    original_write = getattr(table_type, method)
    call_counter = count(1)

    def write_and_crash(*args):
        original_write(*args)
        if next(call_counter) == calls:
            raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(table_type, method, write_and_crash)
        yield


def test_labels_each_version_exactly_once_despite_redelivery_and_crash(
    spark, deliver, output
):
    label_stream(
        deliver(make_reading(1, 0), make_reading(1, 0), make_reading(2, NAN)),
        MODEL,
        KEY_COLUMNS,
        output,
    )
    stream_df = deliver(
        make_reading(1, 0),
        make_reading(2, NAN),
        make_reading(1, 10, version=2),
        make_reading(3, NAN),
    )
    with crash_after(AppendTable, "append"):
        label_stream(stream_df, MODEL, KEY_COLUMNS, output)
    labels_df = label_stream(
        deliver(make_reading(1, 10, version=2), make_reading(0, -1)),
        MODEL,
        KEY_COLUMNS,
        output,
    )
    assert_same_rows(labels_df, [(0, 1, 0, 1.0), (1, 1, 0, 1.0), (1, 2, 1, 1.0)])
    assert_same_rows(
        AppendTable(spark, f"{output}/quarantine").read().select("id", "subject"),
        [(2, "a"), (3, "a")],
    )


def test_key_lookup_and_deduplication_run_once_per_batch(deliver, output, monkeypatch):
    label_stream(
        deliver(make_reading(1, 0), make_reading(2, NAN)), MODEL, KEY_COLUMNS, output
    )
    steps = []

    def spy_near_keys_of(df, key):
        steps.append("key search")
        return near_keys_of(df, key)

    def spy_in_key_ranges(df, key):
        steps.append(df.select("*")._jdf.queryExecution().optimizedPlan().nodeName())
        return in_key_ranges(df, key)

    monkeypatch.setattr("flockwise.streaming.labels.near_keys_of", spy_near_keys_of)
    monkeypatch.setattr("flockwise.streaming.labels.in_key_ranges", spy_in_key_ranges)
    labels_df = label_stream(
        deliver(make_reading(1, 0), make_reading(2, NAN), make_reading(3, 10)),
        MODEL,
        KEY_COLUMNS,
        output,
    )
    assert steps == ["key search", "InMemoryRelation", "InMemoryRelation"]
    assert_same_rows(labels_df, [(1, 1, 0, 1.0), (3, 1, 1, 1.0)])


def test_null_keys_are_deduplicated_per_batch_and_empty_batch_adds_no_rows(
    spark, deliver, output
):
    for rows in (
        [make_reading(None, 0)] * 2,
        [],
        [make_reading(None, 0), make_reading(4, NAN)],
        [make_reading(4, NAN)],
    ):
        labels_df = label_stream(deliver(*rows), MODEL, KEY_COLUMNS, output)
    assert_same_rows(labels_df, [(None, 1, 0, 1.0)] * 2)
    assert_same_rows(
        AppendTable(spark, f"{output}/quarantine").read().select("id"), [(4,)]
    )


def test_scores_each_file_exactly_once_despite_crash(spark, tmp_path, output):
    def score():
        return label_export_stream(
            spark, str(tmp_path / "in"), Layout("ключ,x,y"), "id", MODEL, output
        )

    # Synthetic test data; the malformed line is intentional.
    write_files(tmp_path / "in", {"a.csv": ["ключ,x,y", "1,0,0", "1,0,0", "2,,9"]})
    score()
    write_files(
        tmp_path / "in",
        {"b.csv": ["ключ,x,y", "1,9,9", "3,n/a,1"], "c.csv": ["ключ,y,x", "4,0,9"]},
    )
    with crash_after(AppendTable, "append"):
        score()
    expected = [("a.csv", 1, 0), ("a.csv", 1, 0), ("a.csv", 2, None), ("b.csv", 1, 1)]
    assert_same_rows(score().select("file_name", "id", "cluster"), expected)
    bad_header_rows = [("c.csv", "bad_header", line) for line in ("ключ,y,x", "4,0,9")]
    assert_same_rows(
        AppendTable(spark, f"{output}/quarantine").read(),
        [("b.csv", "bad_value", "3,n/a,1"), *bad_header_rows],
    )


def test_daily_statistics_count_late_rows_separately_without_double_counting(
    deliver, output
):
    def update(stream_df):
        return update_daily_statistics(
            stream_df,
            MODEL,
            KEY_COLUMNS,
            "measured",
            "received",
            timedelta(hours=48),
            output,
        )

    event_time = at(1, 1, 23)
    on_time_row = make_reading(1, 1, measured=event_time, received=at(1, 3, 23))
    late_row = make_reading(
        2, 2, measured=event_time, received=at(1, 3, 23) + timedelta(microseconds=1)
    )
    update(
        deliver(
            on_time_row,
            make_reading(3, 9, measured=at(1, 2), received=at(3)),
            make_reading(4, 0, measured=None),
        )
    )
    with crash_after(AppendTable, "append"):
        update(deliver(late_row, on_time_row, make_reading(5, 3), make_reading(6, NAN)))
    with crash_after(KeyedTable, "upsert"):
        update(deliver())
    expected = [
        (JANUARY, 0, 2, 1, *pooled_mean_and_std(1, 3)),
        (date(2025, 1, 2), 1, 0, 1, None, None),
    ]
    assert_same_rows(update(deliver(late_row)), expected)


def test_subject_state_orders_late_rows_by_event_time(deliver, output):
    def update(stream_df):
        return update_subject_states(
            stream_df, MODEL, "subject", ["measured", *KEY_COLUMNS], output
        )

    update(
        deliver(
            make_reading(5, 0, measured=at(2)),
            make_reading(6, 0, subject="b"),
            make_reading(7, 9, subject=None),
        )
    )
    with crash_after(KeyedTable, "upsert"):
        update(
            deliver(
                make_reading(8, 9, measured=at(1)),
                make_reading(9, NAN, measured=at(4)),
                make_reading(10, 9, measured=None),
            )
        )
    states_df = update(
        deliver(make_reading(4, 9, measured=at(2)), make_reading(5, 0, measured=at(2)))
    )
    summary_df = states_df.select("subject", "first.cluster", "last.id", "n_clusters")
    assert_same_rows(summary_df, [("a", 1, 5, 2), ("b", 0, 6, 1)])


def test_online_centres_are_independent_of_batching_within_month(deliver, output):
    def update(stream_df):
        return online_kmeans(stream_df, MODEL.centres, "received", output)

    update(deliver(make_reading(1, 4), make_reading(2, 4)))
    # The value 5 is closer to the updated centre 0, but goes to centre 1 because assignment uses the pre-January centres.
    with crash_after(KeyedTable, "upsert"):
        update(
            deliver(
                make_reading(3, 5, received=at(1, 31, 23)),
                make_reading(4, NAN, received=at(2)),
            )
        )
    history_df = update(deliver(make_reading(5, 1, received=at(4)))).select(
        "batch_month", "cluster", "n_rows", "weight", "x"
    )
    expected = [
        (JANUARY, 0, 2, 2.0, 4.0),
        (JANUARY, 1, 1, 1.0, 5.0),
        (FEBRUARY, 0, 0, 1.0, 4.0),
        (FEBRUARY, 1, 0, 0.5, 5.0),
        (APRIL, 0, 1, 1.5, 2.0),
        (APRIL, 1, 0, 0.25, 5.0),
    ]
    assert_same_rows(history_df, expected)


def test_row_from_closed_month_updates_open_month_and_counts_as_late(deliver, output):
    online_kmeans(
        deliver(make_reading(1, 1, received=at(2))), MODEL.centres, "received", output
    )
    stream_df = deliver(
        make_reading(2, 2, received=at(1)), make_reading(3, 3, received=at(2))
    )
    history_df = online_kmeans(stream_df, MODEL.centres, "received", output)
    expected = [(FEBRUARY, 2, 1, 2.0), (FEBRUARY, 0, 0, 10.0)]
    assert_same_rows(
        history_df.select("batch_month", "n_rows", "n_late", "x"), expected
    )


@pytest.fixture
def revised(spark):
    rows = [
        *[
            make_reading(1, 1),
            make_reading(1, 1),
            make_reading(1, 9, version=2, received=at(2)),
        ],
        *[make_reading(2, 2, version=2), make_reading(2, 8, received=at(2))],
        *[make_reading(3, -1e13), make_reading(3, 3, version=2, received=at(2))],
        *[make_reading(1, NAN, version=3, received=at(3))],
    ]
    return RevisedRows(spark.createDataFrame(rows, SCHEMA), "id", "version", "received")


def test_upsert_labels_keeps_highest_version_after_crash_and_rerun(revised, output):
    with crash_after(KeyedTable, "upsert"):
        upsert_labels(revised, MODEL, output)
    for _ in range(2):
        labels_df = upsert_labels(revised, MODEL, output)
        assert_same_rows(
            labels_df.select(*KEY_COLUMNS, "cluster"),
            [(1, 3, None), (2, 2, 0), (3, 2, 0)],
        )


FEBRUARY_ROWS = [make_reading(key, key, received=at(2)) for key in range(1, 7)]
JANUARY_ROWS = [
    make_reading(1, 9, version=2),
    make_reading(2, 8, version=0),
    make_reading(7, 3),
]
MICRO_BATCH_SCENARIOS = {
    "two batches of one size": [FEBRUARY_ROWS[:3], FEBRUARY_ROWS[3:]],
    "a smaller second batch": [FEBRUARY_ROWS[:4], FEBRUARY_ROWS[4:]],
    "months in reverse": [FEBRUARY_ROWS, JANUARY_ROWS],
    "a late row in an old month": [
        JANUARY_ROWS[1:] + FEBRUARY_ROWS[1:],
        JANUARY_ROWS + FEBRUARY_ROWS,
    ],
}


@pytest.mark.parametrize("case", MICRO_BATCH_SCENARIOS)
@pytest.mark.parametrize("update", [upsert_labels, incremental_statistics])
def test_incremental_updates_match_single_run_and_are_idempotent(
    spark, tmp_path, update, case
):
    def apply_batch(rows, dir_name):
        revised_rows = RevisedRows(
            create_local_df(spark, rows, SCHEMA), "id", "version", "received"
        )
        return update(revised_rows, MODEL, str(tmp_path / dir_name)).collect()

    first_batch, second_batch = MICRO_BATCH_SCENARIOS[case]
    expected = apply_batch(first_batch + second_batch, "at once")
    apply_batch(first_batch, "in two")
    assert_same_rows(apply_batch(second_batch, "in two"), expected)
    paths_before_replay = sorted(tmp_path.glob("in two/*/*"))
    assert_same_rows(apply_batch(first_batch[::-1], "in two"), expected)
    assert sorted(tmp_path.glob("in two/*/*")) == paths_before_replay


def test_interrupted_month_is_fully_counted_after_more_rows_arrive(revised, output):
    partial_input = replace(
        revised,
        table=revised.table.filter((col("received") < at(2)) & (col("id") == 2)),
    )
    with crash_after(AppendTable, "append"):
        incremental_statistics(partial_input, MODEL, output)
    expected_df = incremental_statistics(revised, MODEL, f"{output}-at-once")
    assert_same_rows(incremental_statistics(revised, MODEL, output), expected_df)


def test_superseded_outliers_are_retracted_without_precision_loss(revised, output):
    for calls in (1, 2, 3):
        with crash_after(AppendTable, "append", calls):
            incremental_statistics(revised, MODEL, output)
    expected = [
        (JANUARY, 0, 3, *pooled_mean_and_std(1, 2, -1e13)),
        (FEBRUARY, 0, 2, *pooled_mean_and_std(2, 3)),
        (FEBRUARY, 1, 1, *pooled_mean_and_std(9)),
        (MARCH, 0, 2, *pooled_mean_and_std(2, 3)),
    ]
    for _ in range(2):
        assert_same_rows(incremental_statistics(revised, MODEL, output), expected)
