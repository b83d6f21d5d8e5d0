"""DuckDB SQL reference queries for the chart jobs that have exact results."""

from flockwise.plans.tables_sql import centre_set_sql, kmeans_from_seeds_sql, labelled

LLOYD_PARALLEL_COORDINATES = f"""
    {kmeans_from_seeds_sql("person_profiles", "person_id", ["t36", "t34", "t32"], 5)}
    SELECT person_id, cluster, unnest([0, 1, 2]) AS axis, unnest(['t36', 't34', 't32']) AS param,
           unnest([t36, t34, t32]) AS value
    FROM labels"""

SCATTER_SAMPLE = f"""
    SELECT 'point' AS kind, person_id, t32 AS x, t33 AS y, cluster FROM {labelled("person_profiles")}
    QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY md5(person_id::VARCHAR), person_id) <= 200
    UNION ALL SELECT 'centroid', NULL, t32, t33, cluster FROM {centre_set_sql()}"""

SCATTER_DENSITY = f"""
    SELECT *, sum(n_rows) OVER (PARTITION BY x_cell, y_cell)::BIGINT AS cell_rows,
           row_number() OVER (PARTITION BY x_cell, y_cell ORDER BY n_rows DESC, cluster) = 1 AS is_dominant
    FROM (SELECT least(200, greatest(-1, floor(2 * t32)))::INT AS x_cell,
                 least(200, greatest(-1, floor(2 * t33)))::INT AS y_cell, cluster, count(*) AS n_rows
          FROM {labelled("pco2_readings")} GROUP BY ALL)"""
