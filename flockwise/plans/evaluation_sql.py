"""DuckDB SQL equivalents of the exact evaluation jobs."""

from flockwise.plans.tables_sql import (
    FEATURE_COLUMNS,
    READING_VERSIONS,
    distance,
    render_per_feature,
    labelled,
    nearest_centre_sql,
    points_sql,
    silhouettes,
)

SILHOUETTE_SCORE = f"""
    WITH labels AS MATERIALIZED {labelled("pco2_readings")}
    SELECT count(*) AS n_points, count(DISTINCT cluster)::INT AS n_clusters, avg(silhouette) AS silhouette
    FROM {silhouettes()}"""

POINT_SILHOUETTES = f"""
    WITH labels AS MATERIALIZED {labelled("person_profiles")}
    SELECT person_id, cluster, neighbour_cluster, silhouette FROM {silhouettes()}"""

CLUSTER_QUALITY_INDICES = f"""
    WITH supplied AS (SELECT set_name AS fit, cluster_no AS cluster, {FEATURE_COLUMNS} FROM centre_sets),
    points AS MATERIALIZED {points_sql("person_profiles", fit="unnest((SELECT list(DISTINCT fit) FROM supplied))")},
    labels AS MATERIALIZED {nearest_centre_sql("points", "supplied")},
    means AS (SELECT fit, cluster, {render_per_feature("avg({f}) AS {f}")} FROM labels GROUP BY ALL),
    overall AS (SELECT fit, {render_per_feature("avg({f}) AS {f}")} FROM labels GROUP BY ALL),
    clusters AS MATERIALIZED (
        SELECT m.*, count(*) AS n, sum(cost) AS cost, sum({distance("p", "m")}) AS within_sum,
               avg(sqrt({distance("p", "m")})) AS spread, sum({distance("m", "o")}) AS between_sum
        FROM labels p JOIN means m USING (fit, cluster) JOIN overall o USING (fit) GROUP BY ALL),
    worst AS (
        SELECT a.fit, a.cluster, max((a.spread + b.spread) / sqrt({distance("a", "b")})) AS ratio
        FROM clusters a JOIN clusters b ON a.fit = b.fit AND a.cluster != b.cluster GROUP BY ALL)
    SELECT set_name, n_clusters, cost, within_sum, between_sum,
           between_sum / nullif(n_clusters - 1, 0) / (nullif(within_sum, 0) / nullif(n - n_clusters, 0))
               AS variance_ratio,
           overlap
    FROM (SELECT fit AS set_name, count(n)::INT AS n_clusters, sum(n) AS n, avg(ratio) AS overlap,
                 {render_per_feature("coalesce(sum({f}), 0) AS {f}", ["cost", "within_sum", "between_sum"])}
          FROM supplied LEFT JOIN clusters USING (fit, cluster) LEFT JOIN worst USING (fit, cluster) GROUP BY fit)"""

CLASS_AGREEMENT = f"""
    WITH counted AS (
        SELECT cluster, response_class, count(*) OVER () AS n, count(*) OVER (PARTITION BY cluster) AS a,
               count(*) OVER (PARTITION BY response_class) AS b,
               count(*) OVER (PARTITION BY cluster, response_class) AS ab
        FROM {labelled("person_profiles")} WHERE response_class IS NOT NULL),
    totals AS (
        SELECT count(*) AS n_points, count(DISTINCT cluster)::INT AS n_clusters,
               count(DISTINCT response_class)::INT AS n_classes,
               (SELECT sum(largest) FROM (SELECT max(ab) AS largest FROM counted GROUP BY cluster)) AS pure,
               sum(ab - 1) AS agreeing, sum(a + b - 2) / 2 AS most,
               sum(a - 1) * sum(b - 1) / nullif(sum(n - 1), 0) AS expected,
               avg(ln(ab * n / (a * b))) AS information, avg(ln(n / a) + ln(n / b)) / 2 AS entropy
        FROM counted)
    SELECT n_points, n_clusters, n_classes, pure / n_points AS purity,
           (agreeing - expected) / nullif(most - expected, 0) AS adjusted_rand,
           information / nullif(entropy, 0) AS normalised_information
    FROM totals"""

_READING_VALUES = f"""(
    UNPIVOT (SELECT cluster, {FEATURE_COLUMNS} FROM {labelled("pco2_readings")}) ON {FEATURE_COLUMNS} INTO NAME param VALUE value)"""

FEATURE_SEPARATION = f"""
    SELECT param, sum((own - overall) ^ 2) AS between_sum, sum((value - own) ^ 2) AS within_sum,
           if(min(value) < max(value), between_sum / sum((value - overall) ^ 2), NULL) AS explained_share
    FROM (SELECT *, avg(value) OVER (PARTITION BY param) AS overall,
                 avg(value) OVER (PARTITION BY param, cluster) AS own
          FROM {_READING_VALUES})
    GROUP BY param"""

CLUSTER_FEATURE_PROFILE = f"""
    SELECT cluster, param, count(*) AS size, avg(value) AS mean, stddev_samp(value) AS deviation,
           deviation / sqrt(size) AS standard_error,
           min(value) AS min_value, median(value) AS median, max(value) AS max_value
    FROM {_READING_VALUES} GROUP BY cluster, param"""

CLUSTER_EXEMPLARS = f"""
    SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY sqrt(cost), person_id)::INT AS nearness,
           person_id, sqrt(cost) AS distance
    FROM {labelled("person_profiles")} QUALIFY nearness <= 10"""

CLUSTER_OUTLIERS = f"""
    WITH labels AS MATERIALIZED (SELECT *, sqrt(cost) AS distance FROM {labelled(READING_VERSIONS)})
    SELECT reading_id, revision, cluster, distance, threshold
    FROM labels JOIN (
        SELECT cluster, list_sort(list(distance))[(99 * count(*) + 99) // 100] AS threshold FROM labels GROUP BY cluster
    ) USING (cluster)
    WHERE distance > threshold"""
