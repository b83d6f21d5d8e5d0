"""DuckDB SQL equivalents of the preparation jobs."""

from flockwise.plans.tables_sql import (
    FEATURE_COLUMNS,
    render_per_feature,
    all_finite_sql,
    labelled,
    union_unusable_sql,
)

_PARAM_AND_VALUE = f"unnest([{render_per_feature(repr('{f}'))}]) AS param, unnest([{FEATURE_COLUMNS}]) AS value"

_HEALTH_OF_ONE_FEATURE = f"""
    SELECT '{{f}}' AS param, count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (isnan(value)) AS n_nan,
           count(*) FILTER (isinf(value)) AS n_infinite, count(usable) AS n_finite,
           min(usable) AS min_value, max(usable) AS max_value, avg(usable) AS mean, stddev_samp(usable) AS deviation,
           count(*) FILTER (usable IS NULL AND n_usable = 4) AS n_only_fault
    FROM (SELECT {{f}} AS value, if(isfinite(value), value, NULL) AS usable,
                 len([v FOR v IN [{FEATURE_COLUMNS}] IF isfinite(v)]) AS n_usable
          FROM pco2_readings)"""

FEATURE_HEALTH_REPORT = render_per_feature(
    _HEALTH_OF_ONE_FEATURE, separator=" UNION ALL "
)

PACK_COORDINATES = f"""
    SELECT person_id, [t32, t36, t34] AS coords, if({all_finite_sql(["t32", "t36", "t34"])}, coords, NULL) AS vector_data
    FROM person_profiles"""

SCALE_FEATURES = f"""
    SELECT reading_id, revision, {render_per_feature("coalesce({f} / nullif(stddev_samp({f}) OVER (), 0), 0) AS {f}")}
    FROM pco2_readings WHERE {all_finite_sql()}"""

LOOKUP_POINTS = f"""
    SELECT reading_id, revision, person_id, {FEATURE_COLUMNS} FROM pco2_readings
    WHERE person_id IN (SELECT person_id FROM lookup_keys)"""

UNPIVOT_FEATURES = f"""
    SELECT person_id, cluster, {_PARAM_AND_VALUE}
    FROM {union_unusable_sql(labelled("person_profiles"), "person_profiles")}"""
