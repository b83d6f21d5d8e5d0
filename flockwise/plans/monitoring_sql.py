"""DuckDB SQL equivalents of the exact monitoring jobs."""

from flockwise.plans.tables_sql import (
    LATEST_READINGS,
    centre_set_sql,
    distance,
    render_per_feature,
    labelled,
    nearest_centre_sql,
    points_sql,
    utc_month_sql,
)

CLUSTER_MIGRATION = f"""
    WITH points AS MATERIALIZED {points_sql("pco2_readings")}
    SELECT a.cluster AS old_cluster, b.cluster AS new_cluster, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY a.cluster) AS share,
           sum(a.cost) AS old_cost, sum(b.cost) AS new_cost
    FROM {nearest_centre_sql("points", centre_set_sql("current"))} a JOIN {nearest_centre_sql("points", centre_set_sql("proposed"))} b USING (row_no)
    GROUP BY a.cluster, b.cluster"""

CLUSTER_TRANSITIONS = f"""
    SELECT from_cluster, to_cluster, count(*) AS n_steps, count(DISTINCT person_id) AS n_persons,
           count(*) / sum(count(*)) OVER (PARTITION BY from_cluster) AS share
    FROM (SELECT person_id, cluster AS to_cluster,
                 lag(cluster) OVER (PARTITION BY person_id ORDER BY measured_at, reading_id) AS from_cluster
          FROM {labelled(LATEST_READINGS)} WHERE person_id IS NOT NULL AND measured_at IS NOT NULL)
    WHERE from_cluster IS NOT NULL GROUP BY from_cluster, to_cluster"""

MONTHLY_CLUSTER_DRIFT = f"""
    SELECT site_id, month_start, cluster, size, size / sum(size) OVER (PARTITION BY site_id, month_start) AS share,
           sqrt({distance("m", "centre")}) AS drift
    FROM (SELECT site_id, {utc_month_sql("measured_at")} AS month_start, cluster, count(*) AS size,
                 {render_per_feature("avg({f}) AS {f}")}
          FROM {labelled(LATEST_READINGS)} WHERE site_id IS NOT NULL AND measured_at IS NOT NULL GROUP BY ALL) m
    JOIN {centre_set_sql()} centre USING (cluster)"""
