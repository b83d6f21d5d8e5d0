"""SQL builders for the jobs' DuckDB reference queries.

The queries deliberately favour simplicity over speed: they compare every point with every centre and rank
the pairs. They expect one view per input table. A point table has the extra columns ``fit`` and ``row_no``,
so that one query can run several fits and distinguish duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from flockwise.plans.tables import FEATURES

FEATURE_COLUMNS = ", ".join(FEATURES)
SQUARED_DIFF = "({a} - {b}) * ({a} - {b})"

LATEST_READINGS = "(FROM pco2_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1)"
READING_VERSIONS = "(SELECT DISTINCT ON (reading_id, revision) * FROM pco2_readings)"


def render_per_feature(
    template: str, features: Sequence[str] = FEATURES, separator: str = ", "
) -> str:
    """Render the template for each feature and join the results. ``{f}`` is the name, ``{i}`` the zero-based index."""
    return separator.join(
        template.format(f=name, i=index) for index, name in enumerate(features)
    )


def all_finite_sql(features: Sequence[str] = FEATURES) -> str:
    """Build a predicate that is true when all features are non-null and finite."""
    return f"coalesce({render_per_feature('isfinite({f})', features, ' AND ')}, false)"


def distance(
    left_alias: str,
    right_alias: str,
    features: Sequence[str] = FEATURES,
    term: str = SQUARED_DIFF,
) -> str:
    """Build the sum of ``term`` over the features of two table aliases (squared Euclidean distance by default)."""
    return f"({render_per_feature(term.format(a=left_alias + '.{f}', b=right_alias + '.{f}'), features, ' + ')})"


def utc_month_sql(timestamp_col: str) -> str:
    """Build an expression that truncates a timestamp to the first day of its UTC month."""
    return f"date_trunc('month', make_timestamp(epoch_us({timestamp_col})))::DATE"


def points_sql(table: str, features: Sequence[str] = FEATURES, fit: str = "0") -> str:
    """Build a subquery that selects a table's usable rows as a point table."""
    return f"(SELECT *, {fit} AS fit, row_number() OVER () AS row_no FROM {table} WHERE {all_finite_sql(features)})"


def centre_set_sql(set_name: str = "current") -> str:
    """Build a subquery that selects the named set from ``centre_sets``."""
    return f"(SELECT 0 AS fit, cluster_no AS cluster, {FEATURE_COLUMNS} FROM centre_sets WHERE set_name = '{set_name}')"


def nearest_centre_sql(
    points: str,
    centres: str,
    features: Sequence[str] = FEATURES,
    term: str = SQUARED_DIFF,
) -> str:
    """Build a subquery that assigns each point to its nearest centre, adding ``cluster`` and ``cost``."""
    cost_expr = distance("p", "c", features, term)
    return f"""(
        SELECT p.*, c.cluster::INT AS cluster, {cost_expr} AS cost
        FROM {points} p JOIN {centres} c USING (fit)
        QUALIFY row_number() OVER (PARTITION BY fit, p.row_no ORDER BY {cost_expr}, c.cluster) = 1)"""


def labelled(table: str) -> str:
    """Build a subquery that adds ``cluster`` and ``cost`` to a table's usable rows, using the current centres."""
    return nearest_centre_sql(points_sql(table), centre_set_sql())


def union_unusable_sql(
    labelled_points: str, table: str, features: Sequence[str] = FEATURES
) -> str:
    """Build the union of the labelled points and the source table's unusable rows, which get a null cluster."""
    return f"(FROM {labelled_points} UNION ALL BY NAME FROM {table} WHERE NOT {all_finite_sql(features)})"


def farthest_first(
    features: Sequence[str],
    key_col: str,
    k: int,
    first: str = "true",
    term: str = SQUARED_DIFF,
) -> str:
    """Build farthest-first CTEs that define ``seeds (fit, cluster, pick_no, seed_key, *features, gap)`` from ``points``."""
    point_cols = render_per_feature("p.{f}", features)
    ctes = [
        f"""seeds_1 AS MATERIALIZED (
            SELECT fit, 1 AS pick_no, p.{key_col} AS seed_key, {point_cols}, NULL::DOUBLE AS gap FROM points p
            QUALIFY row_number() OVER (PARTITION BY fit ORDER BY {first}, p.{key_col}, {point_cols}) = 1)"""
    ]
    for pick_no in range(2, k + 1):
        previous_cte = f"seeds_{pick_no - 1}"
        ctes.append(
            f"""seeds_{pick_no} AS MATERIALIZED (FROM {previous_cte} UNION ALL (
                SELECT fit, {pick_no}, p.{key_col}, {point_cols}, min({distance("p", "s", features, term)}) AS least_gap
                FROM points p JOIN {previous_cte} s USING (fit)
                GROUP BY fit, p.{key_col}, {point_cols} HAVING bool_and(p.{key_col} != s.seed_key)
                QUALIFY row_number() OVER (PARTITION BY fit ORDER BY least_gap DESC, p.{key_col}, {point_cols}) = 1))"""
        )
    seeds_query = f"SELECT *, (row_number() OVER (PARTITION BY fit ORDER BY seed_key) - 1)::INT AS cluster FROM seeds_{k}"
    return ", ".join([*ctes, f"seeds AS MATERIALIZED ({seeds_query})"])


def lloyd_ctes(
    features: Sequence[str],
    start: str,
    passes: int,
    term: str = SQUARED_DIFF,
    centre: str = "sum({f}) / count(*)",
) -> str:
    """Build Lloyd's algorithm over ``points`` as the CTEs ``passes`` (centres per iteration), ``centres`` and ``labels``."""
    feature_cols = render_per_feature("{f}", features)
    return f"""
        passes AS (
            SELECT fit, 0 AS pass_no, cluster, {feature_cols}, 'inf'::DOUBLE AS max_shift FROM {start}
            UNION ALL
            SELECT fit, pass_no + 1, cluster, {render_per_feature("coalesce(m.{f}, old.{f})", features)},
                   max(coalesce(sqrt({distance("m", "old", features)}), 0)) OVER (PARTITION BY fit)
            FROM passes old LEFT JOIN (
                SELECT fit, cluster, {render_per_feature(centre + " AS {f}", features)}
                FROM {nearest_centre_sql("points", "passes", features, term)} GROUP BY fit, cluster) m USING (fit, cluster)
            WHERE pass_no < {passes} AND max_shift > 1e-9),
        centres AS MATERIALIZED (FROM passes QUALIFY pass_no = max(pass_no) OVER (PARTITION BY fit)),
        labels AS MATERIALIZED {nearest_centre_sql("points", "centres", features, term)}"""


def kmeans_from_seeds_sql(
    table: str, key_col: str, features: Sequence[str], k: int, passes: int = 100
) -> str:
    """Build a complete WITH clause that runs k-means on a table's usable rows from farthest-first seeds."""
    return f"""
        WITH RECURSIVE points AS MATERIALIZED {points_sql(table, features)},
        {farthest_first(features, key_col, k)}, {lloyd_ctes(features, "seeds", passes)}"""


def kmeans_from_centres_sql(table: str, passes: int = 100, **lloyd_kwargs: str) -> str:
    """Build a complete WITH clause that runs k-means on a table's usable rows from the ``start`` centre set."""
    return f"""
        WITH RECURSIVE points AS MATERIALIZED {points_sql(table)},
        {lloyd_ctes(FEATURES, centre_set_sql("start"), passes, **lloyd_kwargs)}"""


CENTRES_WITH_METRICS = """(
    SELECT centres.*, coalesce(n, 0) AS size, coalesce(total, 0) AS cost
    FROM centres LEFT JOIN (
        SELECT fit, cluster, count(*) AS n, sum(cost) AS total FROM labels GROUP BY ALL) USING (fit, cluster))"""


def pooled_stats_sql(
    labels: str, features: Sequence[str] = FEATURES, by: str = "cluster"
) -> str:
    """Build a subquery that computes ``size``, ``mean`` and ``se`` per group from the pooled feature values."""
    return f"""(
        SELECT {by}, count(*) // {len(features)} AS size, avg(value) AS mean, stddev_samp(value) AS se
        FROM (SELECT {by}, unnest([{render_per_feature("{f}", features)}]) AS value FROM {labels}) GROUP BY ALL)"""


def silhouettes(features: Sequence[str] = FEATURES) -> str:
    """Build a subquery that adds ``neighbour_cluster`` and ``silhouette`` to ``labels``, using cluster means and variances."""
    return f"""(
        SELECT labels.*, neighbour_cluster,
               CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                    ELSE (b - a) / greatest(a, b) END AS silhouette
        FROM labels JOIN (
            SELECT fit, row_no, min(mean_square * n / (n - 1)) FILTER (is_own AND n > 1) AS a,
                   min(mean_square) FILTER (NOT is_own) AS b,
                   first(other ORDER BY mean_square, other) FILTER (NOT is_own) AS neighbour_cluster
            FROM (SELECT fit, row_no, n, m.cluster AS other, m.cluster = p.cluster AS is_own,
                         {distance("p", "m", features)} + spread AS mean_square
                  FROM labels p JOIN (
                      SELECT fit, cluster, count(*) AS n, {render_per_feature("var_pop({f})", features, " + ")} AS spread,
                             {render_per_feature("avg({f}) AS {f}", features)}
                      FROM labels GROUP BY fit, cluster) m USING (fit))
            GROUP BY fit, row_no) USING (fit, row_no))"""
