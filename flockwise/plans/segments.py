"""Jobs that segment customers, order lines and persons from raw fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when, zeroifnull

from flockwise.functions.columns import is_finite
from flockwise.model import ClusterModel
from flockwise.operators.features import usable_rows
from flockwise.operators.fitting import lloyd_kmeans, refine
from flockwise.operators.statistics import cluster_statistics
from flockwise.plans.tables import (
    FEATURES,
    load_centre_set,
    read_latest_readings,
    read_table,
)
from flockwise.runtime import run_concurrently, materialise

CUSTOMER_FEATURES = ["n_orders", "spend"]
LINE_FEATURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
# Scales spend to roughly the magnitude of the order count, so neither feature dominates the distance.
SPEND_UNIT = 100_000


def _build_customer_points(
    spark: SparkSession, data_dir: str, spend: Column
) -> DataFrame:
    """Build one point per customer. ``spend`` aggregates ``price``, where null and non-finite prices count as 0."""
    points = (
        read_table(spark, data_dir, "orders")
        .filter(col("o_custkey").isNotNull())
        .withColumn(
            "price", when(is_finite("o_totalprice"), col("o_totalprice")).otherwise(0.0)
        )
        .groupBy("o_custkey")
        .agg(count("*").cast("double").alias("n_orders"), spend.alias("spend"))
    )
    return materialise(points, "customers")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three customer segments on order count and spend, and return their centres and pooled statistics."""
    # Sum whole cents so the total is exact and independent of summation order.
    total_cents = F.sum(F.round(col("price") * 100))
    points = _build_customer_points(spark, data_dir, total_cents / 100 / SPEND_UNIT)
    model = lloyd_kmeans(
        points, "o_custkey", CUSTOMER_FEATURES, k=3, skip_unusable=True
    )
    statistics = cluster_statistics(model.transform(points), CUSTOMER_FEATURES)
    return (
        model.centroid_table(spark)
        .join(statistics, "cluster", "left")
        .select(
            "cluster",
            zeroifnull("size").alias("size"),
            *CUSTOMER_FEATURES,
            "mean",
            "se",
        )
    )


def raw_versus_scaled_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the labels of the raw and scaled fits to show how scaling changes the customer segments."""
    points = _build_customer_points(spark, data_dir, F.sum("price"))

    def fit_model(scale: bool) -> ClusterModel:
        return lloyd_kmeans(
            points, "o_custkey", CUSTOMER_FEATURES, k=3, scale=scale, skip_unusable=True
        )

    raw_model, scaled_model = run_concurrently(spark, fit_model, [False, True])
    labelled = scaled_model.transform(
        raw_model.transform(points, "raw_cluster"), "scaled_cluster"
    )
    return labelled.groupBy("raw_cluster", "scaled_cluster").agg(
        count("*").alias("n_customers")
    )


def lineitem_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four deterministic clusters on scaled order line features, and return the centres in input units."""
    line_items = read_table(spark, data_dir, "lineitem")
    model = lloyd_kmeans(
        line_items,
        "l_orderkey",
        LINE_FEATURES,
        k=4,
        max_iter=20,
        scale=True,
        skip_unusable=True,
        count_sizes=True,
    )
    return (
        model.centres_in("input")
        .to_table(spark, size=model.sizes)
        .select("cluster", "size", *LINE_FEATURES)
    )


def person_segments_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the latest revisions of each person's readings into one point, and cluster persons with equal weight."""
    points = materialise(
        usable_rows(read_latest_readings(spark, data_dir), FEATURES)
        .filter(col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            count("*").alias("n_readings"),
            *[avg(name).alias(name) for name in FEATURES],
        ),
        "persons",
    )
    return refine(points, load_centre_set(spark, data_dir, "start")).transform(points)
