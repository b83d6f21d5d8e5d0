"""Select initial centres (seeds) from the input points.

Each seed takes one scan that returns one row, so k seeds need k scans and no distance matrix. The
selection depends only on keys and coordinates, never on the row order or partitioning of the input.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    log,
    sqrt,
    struct,
)
from pyspark.sql.types import StructType

from flockwise.centres import Centres, check_k, max_centres
from flockwise.functions.columns import (
    CLUSTER,
    DISTANCE,
    FIT_ID,
    KEY,
    POSITION,
    column,
    coords_sql,
    quoted,
)
from flockwise.functions.draws import key_digest, uniform_draw
from flockwise.functions.metrics import SQUARED_EUCLIDEAN, Metric
from flockwise.operators.features import select_fit_points, select_features
from flockwise.operators.scans import assign_nearest_per_fit
from flockwise.runtime import (
    collect_at_most,
    create_local_df,
    append_double_fields,
    working_set,
)

# Maximum number of fits handled by a single global aggregation with one filtered min() per fit.
MAX_FILTERED_MINIMA = 32


@dataclass(frozen=True)
class Seed:
    """A point selected as a seed. ``distance`` is the metric value to the nearest earlier seed (None for the first)."""

    key: Any
    coords: tuple[float, ...]
    distance: float | None


def sort_seeds(seeds: Sequence[Seed]) -> list[Seed]:
    """Sort seeds by ascending key (nulls first), then by coordinates."""
    return sorted(seeds, key=lambda seed: (seed.key is not None, seed.key, seed.coords))


def seeds_to_centres(seeds: Sequence[Seed], features: Sequence[str]) -> Centres:
    """Convert seeds to centres numbered from 0 in key order, regardless of selection order."""
    return Centres.of(features, [seed.coords for seed in sort_seeds(seeds)])


def farthest_first_per_fit(
    points: DataFrame,
    features: Sequence[str],
    fit_ids: Collection[int],
    k: int,
    seed: int | Column | None = None,
    metric: Metric = SQUARED_EUCLIDEAN,
) -> dict[int, list[Seed]]:
    """Run farthest-first traversal (Gonzalez, 1985) on the cached points of each fit, sharing scans across fits.

    The first seed has the smallest key, or the smallest key digest if ``seed`` is given. Each subsequent
    seed is the point farthest from its nearest seed, with ties broken by smallest key, then coordinates.
    Each key is selected at most once. Without a ``KEY`` column, points are identified by their coordinates.
    A fit gets fewer than ``k`` seeds if it runs out of candidates.
    """
    if seed is not None:
        new_seeds = _get_first_point_per_fit(
            points,
            features,
            fit_ids,
            uniform_draw(col(KEY), seed),
            key_digest(col(KEY), seed),
        )
    else:
        new_seeds = _get_first_point_per_fit(
            points,
            features,
            fit_ids,
            lit(0) if KEY in points.columns else column(features[0]),
        )
    seeds = {fit_id: [selected] for fit_id, selected in new_seeds.items()}
    for _ in range(k - 1):
        if not new_seeds:
            break
        active_fits = {fit_id: seeds[fit_id] for fit_id in new_seeds}
        new_seeds = _get_first_point_per_fit(
            _get_remaining_candidates(points, features, active_fits, metric),
            features,
            active_fits,
            -col(DISTANCE),
        )
        for fit_id, selected in new_seeds.items():
            seeds[fit_id].append(selected)
    return seeds


def farthest_first(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int | None = None,
    metric: Metric = SQUARED_EUCLIDEAN,
) -> list[Seed]:
    """Return up to ``k`` farthest-first seeds from the cached ``points``, in selection order."""
    return farthest_first_per_fit(points, features, [0], k, seed, metric).get(0, [])


def distance_weighted(
    points: DataFrame, features: Sequence[str], k: int, seed: int | None = None
) -> list[Seed]:
    """Sample up to ``k`` seeds in proportion to squared distance (k-means++; Arthur and Vassilvitskii, 2007).

    Each draw selects the point with the smallest exponential sampling key ``-ln(u) / weight``, which avoids
    a cumulative sum over the points. Sampling stops early once every point coincides with a seed.
    """
    # Give each random seed its own non-overlapping range of k draw indices.
    first_draw = 1 + (seed or 0) * k
    seeds: list[Seed] = []
    for draw in range(first_draw, first_draw + k):
        sampling_key = -log(uniform_draw(col(KEY), draw))
        if seeds:
            candidates = _get_remaining_candidates(
                points, features, {0: seeds}, SQUARED_EUCLIDEAN
            ).filter(col(DISTANCE) > 0)
            new_seeds = _get_first_point_per_fit(
                candidates, features, [0], sampling_key / col(DISTANCE)
            )
        else:
            new_seeds = _get_first_point_per_fit(points, features, [0], sampling_key)
        if not new_seeds:
            break
        seeds.append(new_seeds[0])
    return seeds


def random_point(table: DataFrame, key: str, seeds: Sequence[int]) -> DataFrame:
    """Sample one row per random seed, uniformly by key, in a single scan. Return ``(random_seed, *columns)``."""
    row = struct(column(key), *[column(name) for name in table.columns if name != key])
    min_digest_aggs = [
        F.min(
            struct(
                key_digest(column(key), seed).alias("digest"),
                row.alias("row"),
                lit(seed).alias("seed"),
            )
        )
        for seed in seeds
    ]
    return (
        table.agg(array_compact(array(*min_digest_aggs)).alias("winners"))
        .select(inline("winners"))
        .select(col("seed").alias("random_seed"), "row.*")
    )


def farthest_first_seeds(
    table: DataFrame, key: str, features: Sequence[str], k: int, seed: int | None = None
) -> DataFrame:
    """Return farthest-first seeds as ``(cluster, pick_no, key, *features, gap)``.

    ``gap`` is the Euclidean distance to the nearest earlier seed.
    """
    candidates = select_fit_points(table, features, key)
    check_k(k, 1, max_centres(features))
    with working_set(candidates) as (points, _):
        seeds = farthest_first(points, features, k, seed)
    distances = [
        None if selected.distance is None else math.sqrt(selected.distance)
        for selected in seeds
    ]
    return _build_seed_table(table, key, features, seeds, "gap", distances)


def distance_weighted_seeds(
    table: DataFrame, key: str, features: Sequence[str], k: int, seed: int | None = None
) -> DataFrame:
    """Return k-means++ seeds, sampled by squared distance, as ``(cluster, pick_no, key, *features, weight)``."""
    candidates = select_fit_points(table, features, key)
    check_k(k, 1, max_centres(features))
    with working_set(candidates, work_per_row=10) as (points, _):
        seeds = distance_weighted(points, features, k, seed)
    weights = [
        1.0 if selected.distance is None else selected.distance for selected in seeds
    ]
    return _build_seed_table(table, key, features, seeds, "weight", weights)


def number_centroids(seeds: DataFrame, key: str, features: Sequence[str]) -> Centres:
    """Convert a DataFrame of seeds to initial centres, numbered from 0 in key order."""
    return seeds_to_centres(_collect_seeds(seeds, key, features), features)


def nearest_seed_distance(
    table: DataFrame, key: str, features: Sequence[str], chosen: DataFrame
) -> DataFrame:
    """Return ``(key, seed_id, distance)`` for every valid row whose key is not among the ``chosen`` seeds.

    Ties are broken by the smallest seed key.
    """
    points = select_fit_points(table, features, key)
    seeds = _collect_seeds(chosen, key, features)
    if not seeds:
        return points.selectExpr(
            f"{KEY} AS {quoted(key)}",
            f"nullif({KEY}, {KEY}) AS seed_id",
            "double(NULL) AS distance",
        )
    seed_keys = array(*[lit(seed.key) for seed in sort_seeds(seeds)])
    return _get_remaining_candidates(
        points, features, {0: seeds}, SQUARED_EUCLIDEAN
    ).select(
        col(KEY).alias(key),
        seed_keys[col(POSITION)].cast(table.schema[key].dataType).alias("seed_id"),
        sqrt(DISTANCE).alias("distance"),
    )


def _collect_seeds(chosen: DataFrame, key: str, features: Sequence[str]) -> list[Seed]:
    rows = collect_at_most(
        select_features(chosen, key, features), max_centres(features), "seeds"
    )
    return [Seed(row[0], row[1:], None) for row in rows]


def _get_remaining_candidates(
    points: DataFrame,
    features: Sequence[str],
    seeds: Mapping[int, Sequence[Seed]],
    metric: Metric,
) -> DataFrame:
    """Return the points still eligible to become seeds, each assigned to its nearest existing seed."""
    fits = {
        fit_id: seeds_to_centres(fit_seeds, features)
        for fit_id, fit_seeds in seeds.items()
    }
    candidates = assign_nearest_per_fit(points, fits, metric)
    if KEY not in points.columns:
        candidates = candidates.filter(col(DISTANCE) > 0)
    elif FIT_ID not in points.columns:
        seed_keys = [seed.key for seed in seeds[0]]
        candidates = candidates.filter(
            ~coalesce(
                col(KEY).isin(seed_keys), col(KEY).isNull() & lit(None in seed_keys)
            )
        )
    else:
        schema = (
            StructType()
            .add("__taken_fit", "integer")
            .add("__taken_key", points.schema[KEY].dataType)
        )
        seed_keys_df = create_local_df(
            points.sparkSession,
            [(fit_id, seed.key) for fit_id in seeds for seed in seeds[fit_id]],
            schema,
        )
        join_condition = expr(f"{FIT_ID} = __taken_fit AND {KEY} <=> __taken_key")
        candidates = candidates.join(
            broadcast(seed_keys_df), join_condition, "left_anti"
        )
    return candidates if FIT_ID in points.columns else candidates.drop(FIT_ID)


def _get_first_point_per_fit(
    points: DataFrame,
    features: Sequence[str],
    fit_ids: Collection[int],
    sort_col: Column,
    *tie_breakers: Column,
) -> dict[int, Seed]:
    """Return each fit's first point, ordered by the numeric ``sort_col``, then ``tie_breakers``, key and coordinates.

    A grouped min over structs would sort all points. To avoid that, a small number of fits share one global
    aggregation. With more fits, a hash aggregation first finds each minimum ``sort_col``, so only ties are sorted.
    """
    input_cols = points.columns
    candidate = struct(
        sort_col.alias("order"),
        *tie_breakers,
        col(KEY) if KEY in input_cols else lit(None),
        expr(coords_sql(points, features)),
        col(DISTANCE) if DISTANCE in input_cols else lit(None),
    )
    candidates = points.select(
        col(FIT_ID) if FIT_ID in input_cols else lit(0).alias(FIT_ID),
        candidate.alias("entry"),
    )
    if len(fit_ids) <= MAX_FILTERED_MINIMA:
        minima_df = candidates.selectExpr(
            *[f"min(entry) FILTER (WHERE {FIT_ID} = {fit_id})" for fit_id in fit_ids]
        )
        first_points = zip(fit_ids, minima_df.collect()[0])
    else:
        min_order_df = candidates.groupBy(FIT_ID).agg(
            F.min("entry.order").alias("least")
        )
        joined_df = candidates.join(
            broadcast(
                create_local_df(
                    points.sparkSession, min_order_df.collect(), min_order_df.schema
                )
            ),
            FIT_ID,
        )
        first_points = (
            joined_df.filter("entry.order = least")
            .groupBy(FIT_ID)
            .agg(F.min("entry"))
            .collect()
        )
    return {
        fit_id: Seed(entry[-3], tuple(entry[-2]), entry[-1])
        for fit_id, entry in first_points
        if entry is not None
    }


def _build_seed_table(
    table: DataFrame,
    key: str,
    features: Sequence[str],
    seeds: Sequence[Seed],
    value_col: str,
    values: Sequence,
) -> DataFrame:
    schema = (
        StructType()
        .add(CLUSTER, "integer")
        .add("pick_no", "integer")
        .add(key, table.schema[key].dataType)
    )
    sorted_seeds = sort_seeds(seeds)
    rows = [
        (sorted_seeds.index(seed), pick_no, seed.key, *seed.coords, value)
        for pick_no, (seed, value) in enumerate(zip(seeds, values), start=1)
    ]
    return create_local_df(
        table.sparkSession, rows, append_double_fields(schema, [*features, value_col])
    )
