"""DuckDB reference queries for the deterministic k-means variants."""

from flockwise.plans.tables_sql import (
    FEATURE_COLUMNS,
    CENTRES_WITH_METRICS,
    centre_set_sql,
    render_per_feature,
    farthest_first,
    lloyd_ctes,
    nearest_centre_sql,
    points_sql,
    kmeans_from_centres_sql,
)

_PLANE_FEATURES = ["col1", "col2"]

KMEANS_PER_POINT_SET = f"""
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT *, [col1, col2] AS site FROM {points_sql("plane_points", _PLANE_FEATURES, "set_id")}),
    {farthest_first(_PLANE_FEATURES, "site", 3)}, {lloyd_ctes(_PLANE_FEATURES, "seeds", 100)}
    SELECT fit AS set_id, cluster, size, col1, col2 FROM {CENTRES_WITH_METRICS}"""

K_MEDIANS = f"""
    {kmeans_from_centres_sql("pco2_readings", 20, term="abs({a} - {b})", centre="list_sort(list({f}))[(count(*) + 1) // 2]")}
    SELECT cluster, size, {FEATURE_COLUMNS}, cost FROM {CENTRES_WITH_METRICS}"""

TRIMMED_KMEANS = f"""
    WITH RECURSIVE points AS MATERIALIZED {points_sql("pco2_readings")},
    passes AS (
        SELECT *, 0 AS pass_no, 0::BIGINT AS n_kept, 0::BIGINT AS n_trimmed, NULL::DOUBLE AS cutoff
        FROM {centre_set_sql("start")}
        UNION ALL
        SELECT old.fit, cluster, {render_per_feature("coalesce(avg(r.{f}) FILTER (gap <= edge), min(old.{f}))")}, pass_no + 1,
               count(*) FILTER (gap <= edge), count(*) FILTER (gap > edge), max(max(edge)) OVER ()
        FROM passes old LEFT JOIN (
            SELECT *, max(gap) FILTER (is_edge) OVER () AS edge
            FROM (SELECT *, sqrt(cost) AS gap,
                         row_number() OVER (ORDER BY cost) = (99 * count(*) OVER () + 99) // 100 AS is_edge
                  FROM {nearest_centre_sql("points", "passes")})) r USING (cluster)
        WHERE pass_no < 10 GROUP BY old.fit, cluster, pass_no)
    SELECT cluster, n_kept, n_trimmed, {FEATURE_COLUMNS}, cutoff FROM passes WHERE pass_no = 10"""

NEAREST_CENTROID_CLASSIFIER = f"""
    WITH points AS MATERIALIZED (
        SELECT * REPLACE ({render_per_feature("coalesce({f} / nullif(stddev_samp({f}) OVER (), 0), 0) AS {f}")})
        FROM {points_sql("person_profiles")}),
    classes AS (
        SELECT 0 AS fit, row_number() OVER (ORDER BY response_class) AS cluster, response_class AS predicted_class,
               {render_per_feature("avg({f}) AS {f}")}
        FROM points WHERE response_class IS NOT NULL GROUP BY response_class)
    SELECT person_id, points.response_class, predicted_class, sqrt(cost) AS distance
    FROM points LEFT JOIN {nearest_centre_sql("points", "classes")} USING (person_id) LEFT JOIN classes USING (cluster)"""
