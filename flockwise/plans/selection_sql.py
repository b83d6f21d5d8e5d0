"""DuckDB reference queries for the deterministic model selection jobs."""

from itertools import combinations

from flockwise.plans.tables import CHART_FEATURES, FEATURES
from flockwise.plans.tables_sql import (
    farthest_first,
    lloyd_ctes,
    points_sql,
    silhouettes,
)

_IS_BEST = "silhouette IS NOT NULL AND row_number() OVER (ORDER BY silhouette DESC NULLS LAST, fit) = 1 AS is_best"

LLOYD_K_SWEEP = f"""
    WITH RECURSIVE points AS MATERIALIZED (
        FROM {points_sql("person_profiles", CHART_FEATURES, "unnest(range(2, 10))")}
        QUALIFY fit <= count(*) OVER (PARTITION BY fit)),
    {farthest_first(CHART_FEATURES, "person_id", 9)}, {lloyd_ctes(CHART_FEATURES, "(FROM seeds WHERE pick_no <= fit)", 20)}
    SELECT fit::INT AS k, cost, silhouette, {_IS_BEST}
    FROM (SELECT fit, sum(cost) AS cost, avg(silhouette) AS silhouette
          FROM {silhouettes(CHART_FEATURES)} GROUP BY fit)"""

BEST_OF_RESTARTS = f"""
    WITH RECURSIVE points AS MATERIALIZED {points_sql("person_profiles", fit="unnest(range(1, 9))")},
    {farthest_first(FEATURES, "person_id", 4, first="md5(fit || ':' || person_id)")}, {lloyd_ctes(FEATURES, "seeds", 20)},
    runs AS (SELECT fit, sum(cost) AS cost FROM labels GROUP BY fit)
    SELECT fit::INT AS run_no, seed_key AS first_seed_id, cost,
           fit = (SELECT min(fit) FROM runs WHERE cost <= (SELECT min(cost) FROM runs) * (1 + 1e-9)) AS is_best
    FROM runs JOIN seeds USING (fit) WHERE pick_no = 1"""

_FEATURE_PAIR_POINTS = " UNION ALL ".join(
    f"SELECT ['{x}', '{y}'] AS fit, row_no, person_id, {x} AS x, {y} AS y FROM persons"
    for x, y in combinations(sorted(FEATURES), 2)
)

FEATURE_PAIR_SEARCH = f"""
    WITH RECURSIVE persons AS MATERIALIZED {points_sql("person_profiles")}, points AS MATERIALIZED ({_FEATURE_PAIR_POINTS}),
    {farthest_first(["x", "y"], "person_id", 3)}, {lloyd_ctes(["x", "y"], "seeds", 20)}
    SELECT fit[1] AS param_1, fit[2] AS param_2, silhouette, {_IS_BEST}
    FROM (SELECT fit, avg(silhouette) AS silhouette FROM {silhouettes(["x", "y"])} GROUP BY fit)"""
