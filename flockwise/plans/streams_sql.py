"""DuckDB reference queries for the streaming jobs, computed as a single batch over all rows."""

from flockwise.plans.files_sql import PROFILE_RECORDS
from flockwise.plans.tables_sql import (
    FEATURE_COLUMNS,
    READING_VERSIONS,
    centre_set_sql,
    render_per_feature,
    labelled,
    nearest_centre_sql,
    points_sql,
    pooled_stats_sql,
    utc_month_sql,
    union_unusable_sql,
)

STREAM_ASSIGN_CLUSTERS = f"""
    SELECT reading_id, revision, person_id, cluster, sqrt(cost) AS distance FROM {labelled(READING_VERSIONS)}"""

STREAM_CSV_SCORING = f"""
    WITH records AS MATERIALIZED {PROFILE_RECORDS}
    SELECT file_name, person_id, cluster FROM {union_unusable_sql(labelled("records"), "records")}"""

STREAM_DAILY_CLUSTER_STATISTICS = f"""
    WITH dated AS MATERIALIZED (
        SELECT *, make_timestamp(epoch_us(measured_at))::DATE AS measured_day,
               received_at > measured_at + INTERVAL 48 HOURS AS is_late
        FROM {labelled(READING_VERSIONS)} WHERE measured_at IS NOT NULL)
    SELECT measured_day, cluster, n_on_time, n_late, mean, se
    FROM (SELECT measured_day, cluster, count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late
          FROM dated GROUP BY ALL)
    LEFT JOIN {pooled_stats_sql("(FROM dated WHERE NOT is_late)", by="measured_day, cluster")} USING (measured_day, cluster)"""

STREAM_PERSON_CLUSTER_STATE = f"""
    SELECT person_id, arg_min(cluster, moment) AS first_cluster, arg_max(cluster, moment) AS last_cluster,
           arg_max(reading_id, moment) AS last_reading_id, max(measured_at) AS last_measured_at,
           count(DISTINCT cluster)::INT AS n_clusters
    FROM (SELECT *, (measured_at, reading_id, revision) AS moment FROM {labelled("pco2_readings")})
    WHERE person_id IS NOT NULL AND measured_at IS NOT NULL GROUP BY person_id"""

_DECAYED_CENTRE_UPDATE = "coalesce((min(old.{f}) * weight / 2 + sum(r.{f})) / (weight / 2 + count(r.row_no)), min(old.{f}))"

STREAM_ONLINE_KMEANS = f"""
    WITH RECURSIVE dated AS MATERIALIZED (
        SELECT *, {utc_month_sql("received_at")} AS batch_month,
               dense_rank() OVER (ORDER BY batch_month) - 1 AS months_before
        FROM pco2_readings),
    points AS MATERIALIZED {points_sql("dated", fit="months_before")},
    states AS (
        SELECT *, 0::BIGINT AS n_rows, 0::DOUBLE AS weight FROM {centre_set_sql("start")}
        UNION ALL
        SELECT old.fit + 1, cluster, {render_per_feature(_DECAYED_CENTRE_UPDATE)}, count(r.row_no), weight / 2 + count(r.row_no)
        FROM states old LEFT JOIN {nearest_centre_sql("points", "states")} r USING (cluster)
        WHERE old.fit IN (SELECT months_before FROM dated) GROUP BY old.fit, cluster, weight)
    SELECT batch_month, cluster, n_rows, weight, {FEATURE_COLUMNS}
    FROM states JOIN (SELECT DISTINCT batch_month, months_before + 1 AS fit FROM dated) USING (fit)"""
