"""DuckDB SQL equivalents of the raw-feature fitting jobs. Scaled fits have none, as their initialisation can vary."""

from flockwise.plans.tables import CHART_FEATURES, FEATURES, TRACE_WIDTH
from flockwise.plans.tables_sql import (
    FEATURE_COLUMNS,
    render_per_feature,
    kmeans_from_seeds_sql,
    lloyd_ctes,
    nearest_centre_sql,
    points_sql,
    pooled_stats_sql,
    union_unusable_sql,
)

LLOYD_KMEANS = f"""
    {kmeans_from_seeds_sql("person_profiles", "person_id", FEATURES, 5)}
    SELECT * EXCLUDE (fit, row_no, cost) FROM {union_unusable_sql("labels", "person_profiles")}"""

KMEANS_FROM_CHOSEN_KEYS = f"""
    WITH RECURSIVE points AS MATERIALIZED {points_sql("person_profiles")},
    seeds AS MATERIALIZED (
        SELECT fit, (row_number() OVER (ORDER BY person_id) - 1)::INT AS cluster, person_id AS seed_id, {FEATURE_COLUMNS}
        FROM points WHERE person_id IN (
            SELECT person_id FROM lookup_keys JOIN points USING (person_id)
            GROUP BY person_id ORDER BY count(*) DESC, person_id LIMIT 5)),
    {lloyd_ctes(FEATURES, "seeds", 100)}
    SELECT person_id, cluster, seed_id, sqrt(cost) AS distance FROM labels JOIN seeds USING (cluster)"""

LLOYD_CLUSTER_STATISTICS = f"""
    {kmeans_from_seeds_sql("person_profiles", "person_id", CHART_FEATURES, 3)}
    SELECT cluster, mean, se FROM {pooled_stats_sql("labels", CHART_FEATURES)} ORDER BY cluster"""

LLOYD_PASS_HISTORY = f"""
    {kmeans_from_seeds_sql("person_profiles", "person_id", FEATURES, 3)},
    moves AS (SELECT DISTINCT fit, pass_no, max_shift FROM passes WHERE pass_no > 0),
    points_per_pass AS (SELECT points.* REPLACE (pass_no AS fit) FROM points JOIN moves USING (fit)),
    centres_per_pass AS (SELECT * REPLACE (pass_no + 1 AS fit) FROM passes),
    steps AS (
        SELECT fit AS pass_no, cost,
               cluster IS DISTINCT FROM lag(cluster) OVER (PARTITION BY row_no ORDER BY fit) AS changed
        FROM {nearest_centre_sql("points_per_pass", "centres_per_pass")})
    SELECT pass_no, sum(cost) AS cost, count(*) FILTER (changed) AS n_changed,
           max(if(max_shift > 1e-9, max_shift, 0)) AS max_shift
    FROM steps JOIN moves USING (pass_no) GROUP BY pass_no"""

_AXES = [f"x{axis}" for axis in range(TRACE_WIDTH)]
_TRACES = f"""(
    SELECT trace_id, {render_per_feature("whole[{i} + 1] AS {f}", _AXES)}
    FROM (SELECT trace_id, if(len(coords) = {TRACE_WIDTH}, coords, NULL) AS whole FROM pco2_traces))"""

TRACE_KMEANS = f"""
    {kmeans_from_seeds_sql(_TRACES, "trace_id", _AXES, 5)}
    SELECT trace_id, cluster, sqrt(cost) AS distance FROM pco2_traces LEFT JOIN labels USING (trace_id)"""
