"""DuckDB SQL equivalents of the file jobs, which query the raw line tables directly."""

from flockwise.plans.tables import CHART_FEATURES
from flockwise.plans.tables_sql import (
    FEATURE_COLUMNS,
    CENTRES_WITH_METRICS,
    render_per_feature,
    kmeans_from_seeds_sql,
    labelled,
)

_INTEGER = "-?[0-9]{1,18}"
_NUMBER = _INTEGER + "([.][0-9]+)?"

READ_PROFILE_CSV = f"""
    SELECT file_name, status, accepted[1]::BIGINT AS person_id, {render_per_feature("nullif(accepted[{i} + 2], '')::DOUBLE AS {f}")},
           if(status = 'ok', NULL, line_text) AS rejected_text
    FROM (SELECT file_name, line_text, string_split(line_text, ',') AS fields,
                 CASE WHEN len(fields) != 6 THEN 'field_count'
                      WHEN NOT regexp_full_match(fields[1], '{_INTEGER}') THEN 'bad_key'
                      WHEN NOT list_bool_and([regexp_full_match(v, '({_NUMBER})?') FOR v IN fields[2:]])
                          THEN 'bad_value'
                      ELSE 'ok' END AS status,
                 if(status = 'ok', fields, NULL) AS accepted
          FROM profile_csv_lines ANTI JOIN (FROM profile_csv_lines WHERE line_no = 1) USING (file_name, line_text)
          WHERE line_text != '')"""

PROFILE_RECORDS = f"(FROM ({READ_PROFILE_CSV}) WHERE status = 'ok')"

CSV_TO_CLUSTER_SCATTER = f"""
    {kmeans_from_seeds_sql(PROFILE_RECORDS, "person_id", CHART_FEATURES, 3)}
    SELECT 'point' AS kind, person_id, t32, t33, cluster FROM labels
    UNION ALL SELECT 'centroid', NULL, t32, t33, cluster FROM centres"""

CLUSTER_INFERRED_CSV = f"""
    {kmeans_from_seeds_sql(PROFILE_RECORDS, "person_id", CHART_FEATURES, 3)},
    types AS (
        SELECT place, CASE WHEN count(value) = 0 THEN 'string' WHEN bool_or(contains(value, '.')) THEN 'double'
                           WHEN count(try_cast(value AS INT)) < count(value) THEN 'bigint' ELSE 'int' END AS name
        FROM (SELECT place, nullif(split_part(line_text, ',', place), '') AS value
              FROM (SELECT line_text, unnest(range(1, 7)) AS place FROM profile_csv_lines
                    WHERE regexp_full_match(line_text, '{_INTEGER}(,({_NUMBER})?){{5}}')))
        GROUP BY place)
    SELECT cluster, size, t32, t33, (SELECT list(name ORDER BY place) FROM types) AS column_types
    FROM {CENTRES_WITH_METRICS}"""

READ_POINT_FILES = f"""
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY col1, col2) AS point_no, col1, col2
    FROM (SELECT file_name, split_part(line_text, ' ', 1)::DOUBLE AS col1, split_part(line_text, ' ', 2)::DOUBLE AS col2
          FROM point_file_lines WHERE regexp_full_match(line_text, '{_NUMBER} {_NUMBER}'))"""

EXPORT_LABELLED_CSV = (
    f"SELECT person_id, {FEATURE_COLUMNS}, cluster FROM {labelled('person_profiles')}"
)

INFER_FILE_TYPES = f"""
    SELECT file_name, column_name,
           CASE WHEN n_values = 0 OR n_text > 0 THEN 'string' WHEN has_fraction THEN 'double'
                WHEN is_large THEN 'bigint' ELSE 'int' END AS inferred_type,
           n_values, n_text
    FROM (SELECT file_name, column_name, count(value) AS n_values,
                 count(*) FILTER (NOT regexp_full_match(value, '{_NUMBER}')) AS n_text,
                 bool_or(contains(value, '.')) AS has_fraction, count(try_cast(value AS INT)) < count(value) AS is_large
          FROM (SELECT file_name, 'col' || place AS column_name,
                       if(line_no > 1, nullif(split_part(line_text, ' ', place), ''), NULL) AS value
                FROM (SELECT *, unnest([1, 2]) AS place FROM point_file_lines))
          GROUP BY file_name, column_name)"""
