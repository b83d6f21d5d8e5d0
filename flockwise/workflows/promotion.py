"""Refit a versioned model monthly and promote the candidate only if it outperforms the live model."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from flockwise.centres import Centres
from flockwise.operators.features import select_fit_points
from flockwise.operators.fitting import refine
from flockwise.operators.lloyd import compute_sums_per_fit
from flockwise.runtime import create_local_df
from flockwise.sources.stored import AppendTable, SnapshotTable
from flockwise.streaming.months import split_into_monthly_batches

DECISIONS_SCHEMA = "month_start date, n_rows bigint, live_cost double, candidate_cost double, promoted boolean, model_version int"


def refit_monthly(
    df: DataFrame,
    time_col: str,
    initial_centres: Centres,
    output: str,
    max_ratio: float = 0.99,
) -> DataFrame:
    """Record a promotion decision for each unprocessed UTC month and return the ``decisions`` table under ``output``.

    A candidate is warm-started from the live centres and fitted on the previous month. It is promoted if its cost
    on the held-out current month is below ``max_ratio`` times the live model's. The ``versions`` table keeps the
    centres of every published version, with ``initial_centres`` as version 0, and ``live`` holds the one in use.
    Decisions are final, so pass only complete months.
    """
    spark = df.sparkSession
    versions_table = AppendTable(spark, f"{output}/versions")
    live_table = SnapshotTable(spark, f"{output}/live")
    decisions_table = AppendTable(spark, f"{output}/decisions", DECISIONS_SCHEMA)

    def publish_model(centres: Centres, model_version: int) -> None:
        centres_df = centres.to_table(spark, model_version=model_version).coalesce(1)
        versions_table.append(model_version, centres_df)
        live_table.replace(centres_df)

    if decisions_table.commits():
        version = decisions_table.read().groupBy().max("model_version").first()[0]
        live_centres = Centres.from_table(
            versions_table.read_batches([version]), initial_centres.features
        )
    else:
        live_centres, version = initial_centres, 0
        publish_model(live_centres, version)
    for train_batch, test_batch in pairwise(
        split_into_monthly_batches(
            select_fit_points(df, initial_centres.features, keep=[time_col]), time_col
        )
    ):
        if decisions_table.has(str(test_batch.month)):
            continue
        candidate_centres = refine(train_batch.rows, live_centres).centres
        sums = compute_sums_per_fit(
            test_batch.rows, {0: live_centres, 1: candidate_centres}
        )
        live_cost, candidate_cost = (
            float(sums[fit_id].costs.sum()) for fit_id in (0, 1)
        )
        if promoted := candidate_cost < max_ratio * live_cost:
            live_centres = candidate_centres
            version = version + 1
            publish_model(live_centres, version)
        decision = (
            test_batch.month,
            sums[0].sizes.sum(),
            live_cost,
            candidate_cost,
            promoted,
            version,
        )
        decisions_table.append(
            str(test_batch.month), create_local_df(spark, [decision], DECISIONS_SCHEMA)
        )
    return decisions_table.read()
