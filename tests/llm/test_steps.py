from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flockwise.llm.steps import SHUFFLE_CLEANUP_SETTING, settled, with_group_aggregates
from flockwise.sources.folders import get_shared_root
from tests.support import assert_same_rows, largest_partition_share, session_settings


def test_group_aggregates_avoid_partition_skew_on_hot_key(spark):
    df = spark.range(0, 6000, 1, 2).selectExpr(
        "if(id < 5000, -1, id div 2) AS key", "id"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        result_df = with_group_aggregates(
            df, "key", "id", {"least": F.min("id")}, col("least") < 5500
        )
        assert_same_rows(
            result_df,
            [(-1, i, 0) if i < 5000 else (i // 2, i, i // 2 * 2) for i in range(5500)],
        )
        assert largest_partition_share(result_df) < 0.3


def test_materialises_to_shared_root_and_preserves_session_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    materialised_df = settled(
        spark.range(10).groupBy(col("id") % 2).count().toDF("parity", "count"), "test"
    )
    assert_same_rows(materialised_df, [(0, 5), (1, 5)])
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in materialised_df.inputFiles()
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
