"""Track each subject's first and latest cluster over an out-of-order stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, size, struct

from flockwise.functions.columns import CLUSTER, column, columns, quoted
from flockwise.model import ClusterModel
from flockwise.operators.statistics import filter_assigned_rows
from flockwise.sources.stored import KeyedTable
from flockwise.streaming.runner import default_settings, run_available_now

ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def update_subject_states(
    stream_df: DataFrame,
    model: ClusterModel,
    subject_col: str,
    order_cols: Sequence[str],
    output: str,
) -> DataFrame:
    """Update the ``subjects`` table under ``output`` and return it as ``(subject_col, first, last, n_clusters)``.

    ``first`` and ``last`` are structs of ``order_cols`` and the cluster. The state per subject is a
    minimum, a maximum and a set of at most k clusters. It is unaffected by duplicates and arrival order,
    and partial aggregation reduces skewed subjects before the shuffle. State is kept on disk because
    subjects never expire, and each batch upserts only the subjects it contains.
    """
    spark = stream_df.sparkSession
    observation = struct(*columns(order_cols), CLUSTER)
    states_df = (
        filter_assigned_rows(
            model.transform(
                stream_df.dropna(
                    subset=[quoted(name) for name in [subject_col, *order_cols]]
                )
            )
        )
        .groupBy(column(subject_col))
        .agg(
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
            size(collect_set(CLUSTER)).alias("n_clusters"),
        )
    )

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch", lit(batch_id).cast("long"))

    subjects_table = KeyedTable(
        spark,
        f"{output}/subjects",
        [subject_col],
        "batch",
        with_batch_id(states_df, 0).schema,
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if subjects_table.has(batch_id):
            # The state store commits only when the batch is computed, so a retried batch still has to run.
            updates_df.write.format("noop").mode("append").save()
        else:
            subjects_table.upsert(batch_id, with_batch_id(updates_df, batch_id))

    settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    with default_settings(spark, settings):
        run_available_now(states_df, output, process_batch, output_mode="update")
    return subjects_table.read().drop("batch")
