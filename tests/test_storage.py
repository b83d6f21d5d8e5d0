from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException

from flockwise import Centres, ClusterModel
from flockwise.sources.folders import get_shared_root
from flockwise.sources.key_ranges import near_keys_of
from flockwise.sources.stored import AppendTable, KeyedTable, SnapshotTable
from flockwise.streaming.labels import append_deduplicated
from flockwise.workflows.requests import run_requests
from flockwise.workflows.results import score_with_saved_model
from flockwise.workflows.resumable import advance_fit, finish_fit
from tests import brute_force
from tests.support import (
    NAN,
    assert_same_rows,
    make_blobs,
    create_points_df,
    session_settings,
    write_files,
)

XY_FEATURES = ["x", "y"]


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "with space"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(5).selectExpr("if(id = 4, raise_error('lost'), id) AS id")
        )
    assert_same_rows(SnapshotTable(spark, table.path).read(), [(0,), (1,)])
    assert_same_rows(table.replace(table.read().filter("id = 1")), [(1,)])


def test_batch_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    assert table.read().isEmpty()
    for batch_id in (0, 2, 2, 0):
        table.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert_same_rows(table.read(), [(0,), (2,)])
    assert_same_rows(table.read_batches([0, 1]), [(0,)])
    with pytest.raises(ValueError, match="comes after"):
        table.append(1, spark.range(1))


def test_tagged_append_is_idempotent_and_allows_out_of_order_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    for row_id, tag in enumerate(["2025-02_b", "2025-01_a", "2025-02_b"]):
        table.append(tag, spark.range(row_id, row_id + 1))
    assert [(commit.version, commit.tag) for commit in table.commits()] == [
        (0, "2025-02_b"),
        (1, "2025-01_a"),
    ]
    assert_same_rows(table.read_batches(["2025-01_a"]), [(1,)])


def test_key_range_filter_prunes_scan_despite_one_old_key(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for batch_id in range(3):
            append_deduplicated(
                table,
                batch_id,
                spark.range(8000 * batch_id, 8000 * (batch_id + 1)).repartition(4),
                ["id"],
            )
        incoming_df = spark.range(24_000, 30_000).union(spark.range(5, 6))
        pruned_df = table.read().filter(near_keys_of(incoming_df, "id"))
        assert pruned_df.collect() == [(5,)]
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 1500


def test_upsert_keeps_highest_version_and_compacts_periodically(spark, tmp_path):
    rng, expected = np.random.default_rng(35), {}
    table = KeyedTable(spark, str(tmp_path), ["key"], "version")
    for batch_id in range(7):
        rows = [
            (int(key), int(rng.integers(9)))
            for key in rng.choice(30, size=12, replace=False)
        ]
        table.upsert(
            batch_id, spark.createDataFrame(rows, "key int, version int").coalesce(1)
        )
        expected.update(
            {key: max(version, expected.get(key, 0)) for key, version in rows}
        )
        assert_same_rows(table.read(), expected.items())
    assert {commit.kind for commit in table.commits()[1:]} == {"full", "delta"}


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )


def test_resumed_fit_skips_completed_iterations_and_ignores_partial_checkpoint(
    spark, tmp_path
):
    matrix = make_blobs(36, 200, 2, 2)
    points_df = create_points_df(spark, [*matrix, (NAN, 1)])
    initial_centres = Centres.of(XY_FEATURES, matrix[:3])
    expected_centres, expected_n_iter = brute_force.lloyd(matrix, matrix[:3])
    assert (
        expected_n_iter > 3
        and advance_fit(points_df, initial_centres, str(tmp_path), max_iter=2).n_iter
        == 2
    )
    # Simulate the partial write left by a crash while checkpointing the third iteration.
    write_files(
        tmp_path / "state" / "000002-full-000000000000",
        {"part-00000.parquet": ["PAR1"]},
    )

    result = finish_fit(points_df, initial_centres, str(tmp_path))
    np.testing.assert_allclose(result.model.centres.coords, expected_centres)
    assert (result.model.n_iter, result.model.converged) == (expected_n_iter, True)
    assert (
        len(SnapshotTable(spark, str(tmp_path / "state")).commits()) == expected_n_iter
    )
    assert result.labels.count() == 200
    assert_same_rows(
        SnapshotTable(spark, str(tmp_path / "quarantine")).read(), [(201, NAN, 1.0)]
    )
    with pytest.raises(ValueError, match="other features or clusters"):
        advance_fit(points_df, Centres.of(XY_FEATURES, matrix[:2]), str(tmp_path))


def test_resume_requires_same_points_and_initial_centres(spark, tmp_path):
    points_df = create_points_df(spark, [(0, 0), (1, 1), (9, 9)])
    initial_centres = Centres.of(XY_FEATURES, [(0, 0), (8, 8)])
    assert advance_fit(points_df, initial_centres, str(tmp_path)).converged
    assert advance_fit(
        points_df.repartition(2), initial_centres, str(tmp_path)
    ).centres.coords.tolist() == [[0.5, 0.5], [9, 9]]
    for mismatched_args in (
        (create_points_df(spark, [(0, 0), (1, 2), (9, 9)]), initial_centres),
        (points_df, initial_centres.moved_to([(0, 0), (7, 7)])),
    ):
        with pytest.raises(ValueError, match="other starting centres or other points"):
            advance_fit(*mismatched_args, str(tmp_path))


def test_rescoring_overwrites_stored_labels(spark, tmp_path):
    points_df = create_points_df(spark, [(0, 3), (None, 0)])
    ClusterModel(Centres.of(XY_FEATURES, [(0, 0)])).save(spark, str(tmp_path / "model"))
    for _ in range(2):
        labels_df = score_with_saved_model(
            points_df, str(tmp_path / "model"), str(tmp_path)
        )
    assert_same_rows(labels_df, [(1, 0.0, 3.0, 0, 3.0), (2, None, 0.0, None, None)])


def test_invalid_requests_report_first_error_without_blocking_valid_requests(
    spark, tmp_path
):
    points_df = create_points_df(spark, [(0, 0), (0, 2), (8, 0), (8, 2), (None, 1)])
    cases = [
        (("own", "k-mean++", 2, XY_FEATURES), ("ok", 4, 4.0, None)),
        (("lib", "ignored", 4, XY_FEATURES), ("ok", 4, None, 0.0)),
        ((" own", "random", 0, None), ("bad_method", None, None, None)),
        (("own", "random", 0, ["x", "id"]), ("bad_features", None, None, None)),
        (
            ("own", "oversampled", 0, XY_FEATURES),
            ("bad_centroid_method", None, None, None),
        ),
        (("own", None, 5, XY_FEATURES), ("bad_k", None, None, None)),
        (("lib", None, 1, XY_FEATURES), ("bad_k", None, None, None)),
    ]
    requests_df = spark.createDataFrame(
        [(request_id, *request) for request_id, (request, _) in enumerate(cases)],
        "request_id long, method_name string, centroid_method string, k int, features array<string>",
    )
    report_df = run_requests(requests_df, points_df, "id", XY_FEATURES, str(tmp_path))
    assert_same_rows(
        report_df,
        [(request_id, *expected) for request_id, (_, expected) in enumerate(cases)],
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "request_0",
        "request_1",
    ]
    for table_name in ("labels", "centres"):
        own_df, lib_df = (
            SnapshotTable(
                spark, str(tmp_path / f"request_{request_id}" / table_name)
            ).read()
            for request_id in (0, 1)
        )
        assert own_df.dtypes == lib_df.dtypes
