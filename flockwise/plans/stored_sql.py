"""Stateless DuckDB reference queries for the batch jobs that persist models and labels."""

from flockwise.plans.tables import FEATURES
from flockwise.plans.tables_sql import (
    FEATURE_COLUMNS,
    LATEST_READINGS,
    CENTRES_WITH_METRICS,
    all_finite_sql,
    kmeans_from_seeds_sql,
    labelled,
    nearest_centre_sql,
    points_sql,
    pooled_stats_sql,
    kmeans_from_centres_sql,
    utc_month_sql,
    union_unusable_sql,
)

RESUMABLE_KMEANS = f"""
    {kmeans_from_centres_sql("pco2_readings")}
    SELECT cluster, size, {FEATURE_COLUMNS}, pass_no AS passes, max_shift <= 1e-9 AS converged FROM {CENTRES_WITH_METRICS}"""

SAVE_MODEL_AND_SCORE = f"""
    {kmeans_from_seeds_sql("person_profiles", "person_id", FEATURES, 5)}
    SELECT cluster, {FEATURE_COLUMNS}, coalesce(n, 0) AS n_readings, mean_distance,
           (SELECT count(*) FROM pco2_readings WHERE NOT {all_finite_sql()}) AS n_unlabelled
    FROM centres LEFT JOIN (
        SELECT cluster, count(*) AS n, avg(sqrt(cost)) AS mean_distance
        FROM {nearest_centre_sql(points_sql("pco2_readings"), "centres")} GROUP BY cluster) USING (cluster)"""

UPSERT_READING_LABELS = f"""
    SELECT reading_id, revision, person_id, cluster, sqrt(cost) AS distance
    FROM {union_unusable_sql(labelled(LATEST_READINGS), LATEST_READINGS)}"""

INCREMENTAL_CLUSTER_STATISTICS = f"""
    WITH states AS (
        FROM pco2_readings JOIN (SELECT DISTINCT {utc_month_sql("received_at")} AS batch_month FROM pco2_readings)
            ON {utc_month_sql("received_at")} <= batch_month
        QUALIFY row_number() OVER (PARTITION BY batch_month, reading_id ORDER BY revision DESC) = 1)
    FROM {pooled_stats_sql(labelled("states"), by="batch_month, cluster")}"""
