"""DuckDB SQL equivalents of the labelling jobs."""

from flockwise.plans.tables_sql import (
    FEATURE_COLUMNS,
    READING_VERSIONS,
    centre_set_sql,
    distance,
    render_per_feature,
    labelled,
    nearest_centre_sql,
    points_sql,
    union_unusable_sql,
)

ASSIGN_CLUSTERS = f"""
    SELECT * EXCLUDE (fit, row_no, cost) FROM {union_unusable_sql(labelled("pco2_readings"), "pco2_readings")}"""

ASSIGN_MANY_CENTRES = f"""
    SELECT reading_id, revision, found[1].cluster AS cluster, sqrt(found[1].square) AS distance,
           found[2].cluster AS second_cluster, sqrt(found[2].square) AS second_distance
    FROM (SELECT reading_id, revision, min({{'square': {distance("p", "c")}, 'cluster': c.cluster}}, 2) AS found
          FROM {points_sql(READING_VERSIONS)} p JOIN {centre_set_sql("fine")} c USING (fit) GROUP BY ALL)"""

LABEL_INCOMPLETE_READINGS = f"""
    WITH points AS MATERIALIZED (
        SELECT *, 0 AS fit, row_number() OVER () AS row_no,
               len([v FOR v IN [{FEATURE_COLUMNS}] IF isfinite(v)])::INT AS n_present
        FROM {READING_VERSIONS} WHERE n_present BETWEEN 2 AND 4)
    SELECT reading_id, revision, n_present, cluster, {render_per_feature("if(isfinite(r.{f}), r.{f}, centre.{f}) AS {f}")}
    FROM {nearest_centre_sql("points", centre_set_sql(), term="if(isfinite({a}), ({a} - {b}) * ({a} - {b}), 0)")} r
    JOIN {centre_set_sql()} centre USING (cluster)"""

UPDATE_CENTROIDS = f"""
    SELECT cluster, count(r.row_no) AS size, {render_per_feature("coalesce(avg(r.{f}), min(centre.{f})) AS {f}")}
    FROM {centre_set_sql()} centre LEFT JOIN {labelled("pco2_readings")} r USING (cluster) GROUP BY cluster"""

CENTROID_SHIFT = f"""
    SELECT cluster, sqrt({distance("a", "b")}) AS shift, coalesce(shift <= 1e-9, false) AS converged,
           bool_and(converged) OVER () AS all_converged
    FROM {centre_set_sql("current")} a FULL JOIN {centre_set_sql("proposed")} b USING (cluster)"""
