"""DuckDB SQL equivalents of the segmentation jobs."""

from flockwise.plans.segments import CUSTOMER_FEATURES, LINE_FEATURES
from flockwise.plans.tables_sql import (
    FEATURE_COLUMNS,
    LATEST_READINGS,
    CENTRES_WITH_METRICS,
    render_per_feature,
    farthest_first,
    all_finite_sql,
    kmeans_from_seeds_sql,
    lloyd_ctes,
    points_sql,
    pooled_stats_sql,
    kmeans_from_centres_sql,
)

_SCALED = "coalesce({f} / nullif(stddev_samp({f}) OVER (), 0), 0) AS {f}"


def _customer_points_sql(spend_expr: str) -> str:
    return f"""(
        SELECT o_custkey, count(*)::DOUBLE AS n_orders, {spend_expr} AS spend
        FROM (SELECT o_custkey, if(isfinite(o_totalprice), o_totalprice, 0) AS price FROM orders)
        WHERE o_custkey IS NOT NULL GROUP BY o_custkey)"""


CUSTOMER_SEGMENTS = f"""
    {kmeans_from_seeds_sql(_customer_points_sql("sum(price::DECIMAL(28, 2))::DOUBLE / 100000"), "o_custkey", CUSTOMER_FEATURES, 3)}
    SELECT cluster, c.size, n_orders, spend, mean, se
    FROM {CENTRES_WITH_METRICS} c LEFT JOIN {pooled_stats_sql("labels", CUSTOMER_FEATURES)} USING (cluster)"""

RAW_VERSUS_SCALED_CLUSTERS = f"""
    WITH RECURSIVE unscaled AS MATERIALIZED {points_sql(_customer_points_sql("sum(price)"), CUSTOMER_FEATURES)},
    points AS MATERIALIZED (
        FROM unscaled UNION ALL SELECT * REPLACE (1 AS fit, {render_per_feature(_SCALED, CUSTOMER_FEATURES)}) FROM unscaled),
    {farthest_first(CUSTOMER_FEATURES, "o_custkey", 3)}, {lloyd_ctes(CUSTOMER_FEATURES, "seeds", 100)}
    SELECT a.cluster AS raw_cluster, b.cluster AS scaled_cluster, count(*) AS n_customers
    FROM labels a JOIN labels b USING (o_custkey) WHERE a.fit = 0 AND b.fit = 1 GROUP BY ALL"""

_LINES = f"(FROM lineitem WHERE {all_finite_sql(LINE_FEATURES)})"
_UNSCALED_FEATURE = (
    "(SELECT coalesce(nullif(stddev_samp(l.{f}), 0) * c.{f}, min(l.{f})) FROM "
    + _LINES
    + " l) AS {f}"
)

LINEITEM_KMEANS = f"""
    {kmeans_from_seeds_sql(f"(SELECT l_orderkey, {render_per_feature(_SCALED, LINE_FEATURES)} FROM {_LINES})", "l_orderkey", LINE_FEATURES, 4, 20)}
    SELECT cluster, size, {render_per_feature(_UNSCALED_FEATURE, LINE_FEATURES)} FROM {CENTRES_WITH_METRICS} c"""

_PERSONS = f"""(
    SELECT person_id, count(*) AS n_readings, {render_per_feature("avg({f}) AS {f}")}
    FROM {LATEST_READINGS} WHERE person_id IS NOT NULL AND {all_finite_sql()} GROUP BY person_id)"""

PERSON_SEGMENTS_FROM_READINGS = f"{kmeans_from_centres_sql(_PERSONS)} SELECT person_id, n_readings, {FEATURE_COLUMNS}, cluster FROM labels"
