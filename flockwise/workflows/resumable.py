"""Checkpointed k-means fitting that can be interrupted at any time and resumed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flockwise.centres import Centres
from flockwise.functions.columns import all_finite
from flockwise.functions.draws import content_digest
from flockwise.model import ClusterModel
from flockwise.operators.features import select_fit_points, usable_rows
from flockwise.operators.lloyd import DEFAULT_MAX_ITER, DEFAULT_TOL
from flockwise.operators.passes import run_lloyd_iterations
from flockwise.runtime import create_local_df, working_set
from flockwise.sources.stored import SnapshotTable
from flockwise.workflows.results import StoredClustering, store_clustering

FIT_METADATA_SCHEMA = "features array<string>, clusters array<int>, coords array<array<double>>, points_digest string"


def advance_fit(
    df: DataFrame,
    initial_centres: Centres,
    output_path: str,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
) -> ClusterModel:
    """Start or resume the fit under ``output_path`` until it converges or reaches ``max_iter`` total iterations.

    The centres and iteration count are checkpointed after every iteration. A later call resumes from the
    last committed checkpoint, and raises ``ValueError`` if ``initial_centres`` or the input points differ.
    """
    spark = df.sparkSession
    state_path = f"{output_path}/state"
    with working_set(select_fit_points(df, initial_centres.features)) as (points, _):
        _record_or_validate_origin(
            SnapshotTable(spark, f"{output_path}/origin"), points, initial_centres
        )
        model = (
            ClusterModel.load(spark, state_path)
            if SnapshotTable(spark, state_path).commits()
            else ClusterModel(initial_centres)
        )
        previous_iters = model.n_iter
        if not model.converged:
            for iteration in run_lloyd_iterations(
                points, model.centres, max(max_iter - previous_iters, 0), tol
            ):
                model = ClusterModel(
                    iteration.fit.centres,
                    previous_iters + iteration.fit.n_iter,
                    iteration.fit.converged,
                )
                model.save(spark, state_path)
    return model


def finish_fit(
    df: DataFrame,
    initial_centres: Centres,
    output_path: str,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
) -> StoredClustering:
    """Run the fit to completion, then write ``centres``, ``labels`` and a ``quarantine`` table of invalid rows."""
    model = advance_fit(df, initial_centres, output_path, max_iter, tol)
    SnapshotTable(df.sparkSession, f"{output_path}/quarantine").replace(
        df.filter(~all_finite(initial_centres.features))
    )
    return store_clustering(
        usable_rows(df, initial_centres.features), model, output_path
    )


def _record_or_validate_origin(
    metadata_table: SnapshotTable, points: DataFrame, initial_centres: Centres
) -> None:
    """Record a new fit's initial centres and input digest, or validate them against the stored metadata on resume."""
    digest = points.agg(content_digest(initial_centres.features)).first()[0]
    current = (
        list(initial_centres.features),
        list(initial_centres.clusters),
        initial_centres.coords.tolist(),
        digest,
    )
    if not metadata_table.commits():
        metadata_table.replace(
            create_local_df(metadata_table.spark, [current], FIT_METADATA_SCHEMA)
        )
        return
    stored = metadata_table.read().first()
    if stored[:2] != current[:2]:
        raise ValueError(
            f"{metadata_table.path} belongs to a fit with other features or clusters"
        )
    if stored[2:] != current[2:]:
        raise ValueError(
            f"{metadata_table.path} belongs to a fit with other starting centres or other points"
        )
