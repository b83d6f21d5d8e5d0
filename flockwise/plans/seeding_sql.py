"""DuckDB SQL equivalents of the seeding jobs."""

from flockwise.plans.tables import FEATURES
from flockwise.plans.tables_sql import (
    FEATURE_COLUMNS,
    distance,
    farthest_first,
    nearest_centre_sql,
    points_sql,
)

RANDOM_FIRST_SEED = f"""
    SELECT random_seed, person_id, {FEATURE_COLUMNS}
    FROM (SELECT *, unnest(range(1, 9))::INT AS random_seed FROM {points_sql("person_profiles")})
    QUALIFY row_number() OVER (PARTITION BY random_seed ORDER BY md5(random_seed || ':' || person_id), person_id) = 1"""

NEAREST_SEED_DISTANCE = f"""
    WITH points AS MATERIALIZED {points_sql("person_profiles")}, {farthest_first(FEATURES, "person_id", 4)}
    SELECT person_id, seed_key AS seed_id, sqrt(cost) AS distance
    FROM {nearest_centre_sql("points", "seeds")} JOIN seeds USING (cluster)
    WHERE person_id NOT IN (SELECT seed_key FROM seeds)"""

FARTHEST_FIRST_SEEDS = f"""
    WITH points AS MATERIALIZED {points_sql("pco2_readings")}, {farthest_first(FEATURES, "reading_id", 8)}
    SELECT cluster, pick_no, seed_key AS reading_id, {FEATURE_COLUMNS}, sqrt(gap) AS gap FROM seeds"""


def _weighted_draw_cte(pick_no: int) -> str:
    uniform_sql = f"(('0x' || md5('{pick_no}:' || person_id)[:12])::BIGINT + 0.5::DOUBLE) / pow(16, 12)"
    return f"""
        drawn_{pick_no} AS MATERIALIZED (FROM drawn_{pick_no - 1} UNION ALL (
            FROM (SELECT {pick_no}, person_id, {FEATURE_COLUMNS},
                         (SELECT coalesce(min({distance("p", "s")}), 1) FROM drawn_{pick_no - 1} s) AS weight
                  FROM points p)
            WHERE weight > 0 ORDER BY -ln({uniform_sql}) / weight, person_id LIMIT 1))"""


DISTANCE_WEIGHTED_SEEDS = f"""
    WITH points AS MATERIALIZED {points_sql("person_profiles")},
    drawn_0 AS (SELECT 0 AS pick_no, person_id, {FEATURE_COLUMNS}, 0::DOUBLE AS weight FROM points WHERE false),
    {", ".join(_weighted_draw_cte(pick_no) for pick_no in range(1, 6))}
    FROM drawn_5"""
