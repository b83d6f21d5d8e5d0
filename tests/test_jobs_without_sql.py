"""Jobs without a reference SQL query, checked against brute-force implementations or expected invariants."""

import hashlib
from itertools import pairwise

import numpy as np
import pytest

from flockwise.plans.stored import refit_and_promote_model
from flockwise.plans.tables import CHART_FEATURES, FEATURES
from flockwise.plans.tables_sql import (
    FEATURE_COLUMNS,
    LATEST_READINGS,
    centre_set_sql,
    all_finite_sql,
    labelled,
    utc_month_sql,
)
from flockwise.sources.stored import AppendTable, SnapshotTable
from tests import brute_force
from tests.support import assert_same_rows, collect_matrix, collect_rows, run_sql


def matrix_from_sql(data_dir, query):
    return np.column_stack(
        [column.to_numpy() for column in run_sql(data_dir, query).columns]
    )


def load_profile_points(data_dir, features=FEATURES):
    """Return the keys and points of profiles whose features are all finite, ordered by key."""
    query = f"SELECT person_id, {', '.join(features)} FROM person_profiles WHERE {all_finite_sql(features)} ORDER BY 1"
    matrix = matrix_from_sql(data_dir, query)
    return matrix[:, 0].astype(int).tolist(), matrix[:, 1:]


def load_reading_points(data_dir):
    return matrix_from_sql(
        data_dir,
        f"SELECT {', '.join(FEATURES)} FROM pco2_readings WHERE {all_finite_sql()}",
    )


def load_supplied_centres(data_dir, name):
    return matrix_from_sql(
        data_dir,
        f"SELECT {', '.join(FEATURES)} FROM {centre_set_sql(name)} ORDER BY cluster",
    )


def assign_to_current_centres(data_dir, points):
    return brute_force.squares(
        points, load_supplied_centres(data_dir, "current")
    ).argmin(axis=1)


def load_valid_vectors(data_dir, query, n_dims):
    """Return the keys and vectors of rows whose array has exactly ``n_dims`` values, all finite."""
    rows = [
        (key, values)
        for key, values in collect_rows(run_sql(data_dir, query))
        if len(values or []) == n_dims
    ]
    keys = np.array([key for key, _ in rows])
    matrix = np.array([values for _, values in rows], dtype=float)
    is_valid = np.isfinite(matrix).all(axis=1)
    return keys[is_valid], matrix[is_valid]


def scaled(points):
    return points / points.std(axis=0, ddof=1)


def compute_cluster_sizes(points, centres):
    return np.bincount(
        brute_force.squares(points, centres).argmin(axis=1), minlength=len(centres)
    )


def assert_good_fit(points, centres, k):
    """Assert that the fit has k non-empty clusters, a cost near the best known, and has almost converged."""
    cost = brute_force.cost(points, centres)
    assert len(centres) == k and compute_cluster_sizes(points, centres).all()
    assert cost < 2.5 * brute_force.best_known_cost(points, k)
    assert (
        brute_force.cost(points, brute_force.lloyd_step(points, centres)) > 0.98 * cost
    )


def test_scaled_kmeans(job, data_dir):
    keys, points = load_profile_points(data_dir)
    result_df = job.result()
    values = collect_matrix(result_df, result_df.columns, order_by="person_id")
    labels = values[:, 6].astype(int)
    assigned_centres = values[:, 7:]
    centres = np.unique(values[:, 6:], axis=0)[:, 1:]
    assert values[:, 0].tolist() == keys
    np.testing.assert_allclose(values[:, 1:6], scaled(points))
    np.testing.assert_array_equal(centres[labels], assigned_centres)
    np.testing.assert_array_equal(
        labels, brute_force.squares(values[:, 1:6], centres).argmin(axis=1)
    )
    assert_good_fit(scaled(points), centres, 5)


def test_scaled_cluster_statistics(job, data_dir):
    _, points = load_profile_points(data_dir, CHART_FEATURES)
    rows = job.result().collect()
    centres = np.array([(row.centre_t32, row.centre_t33) for row in rows])
    assert_good_fit(scaled(points), centres, 3)
    labels = brute_force.squares(scaled(points), centres).argmin(axis=1)
    points_by_cluster = [points[labels == cluster] for cluster in range(3)]
    expected = [
        (cluster, len(members), *centres[cluster], members.mean(), members.std(ddof=1))
        for cluster, members in enumerate(points_by_cluster)
    ]
    np.testing.assert_allclose(rows, expected)


def test_scaled_cluster_scatter(job, data_dir):
    _, points = load_profile_points(data_dir, CHART_FEATURES)
    chart_df = job.result()
    centres = collect_matrix(
        chart_df.filter("kind = 'centroid'"), ["x", "y"], "cluster"
    ) / points.std(axis=0, ddof=1)
    assert_good_fit(scaled(points), centres, 3)
    expected = np.column_stack(
        [points, brute_force.squares(scaled(points), centres).argmin(axis=1)]
    )
    np.testing.assert_array_equal(
        collect_matrix(
            chart_df.filter("kind = 'point'"), ["x", "y", "cluster"], "person_id"
        ),
        expected,
    )


def test_renumber_proposed_centres(job, data_dir):
    points = load_reading_points(data_dir)
    result_df = job.result()
    rows = collect_matrix(
        result_df, ["cluster", "fitted_as", "n_unchanged", *FEATURES], "fitted_as"
    )
    current_labels = assign_to_current_centres(data_dir, points)
    nearest = brute_force.squares(points, rows[:, 3:]).argmin(axis=1)
    np.testing.assert_array_equal(
        rows[:, 3:], load_supplied_centres(data_dir, "proposed")
    )
    assert (
        rows[:, 2].sum()
        == (rows[nearest, 0] == current_labels).sum()
        > (rows[nearest, 1] == current_labels).sum()
    )


def test_scaled_centroid_table(job, data_dir):
    points = load_reading_points(data_dir)
    result_df = job.result()
    in_model_units, in_input_units = (
        collect_matrix(
            result_df.filter(f"units = '{units}'"), ["size", *FEATURES], "cluster"
        )
        for units in ("model", "input")
    )
    assert_good_fit(scaled(points), in_model_units[:, 1:], 5)
    np.testing.assert_array_equal(
        in_model_units[:, 0],
        compute_cluster_sizes(scaled(points), in_model_units[:, 1:]),
    )
    np.testing.assert_allclose(
        in_input_units, in_model_units * [1, *points.std(axis=0, ddof=1)]
    )


def test_scaled_k_sweep(job, data_dir):
    points = scaled(load_profile_points(data_dir)[1])
    result_df = job.result()
    scores = {}
    for k in range(2, 10):
        fit = collect_matrix(
            result_df.filter(f"k = {k}"), ["size", "silhouette", *FEATURES], "cluster"
        )
        assert_good_fit(points, fit[:, 2:], k)
        scores[k] = brute_force.silhouettes(
            points, brute_force.squares(points, fit[:, 2:]).argmin(axis=1)
        ).mean()
        np.testing.assert_array_equal(
            fit[:, 0], compute_cluster_sizes(points, fit[:, 2:])
        )
        np.testing.assert_allclose(fit[:, 1], scores[k])
    assert_same_rows(
        result_df.select("k", "is_best").distinct(),
        [(k, k == max(scores, key=scores.get)) for k in scores],
    )


def test_coreset_k_sweep(job, data_dir):
    points = load_reading_points(data_dir)
    rows_by_k = {row.k: row for row in job.result().collect()}
    assert (
        sorted(rows_by_k) == list(range(2, 10))
        and sum(row.is_best for row in rows_by_k.values()) == 1
    )
    assert [row.estimated_cost for row in rows_by_k.values()] == pytest.approx(
        [row.cost for row in rows_by_k.values()], rel=0.05
    )
    for k, row in rows_by_k.items():
        assert len(row.centres) == k and row.cost == pytest.approx(
            brute_force.cost(points, np.array(row.centres))
        )
    for k in (3, 6):
        assert rows_by_k[k].cost < 1.05 * brute_force.best_known_cost(points, k)


def test_run_fit_requests(job, data_dir):
    report = {row.request_id: row for row in job.result().collect()}
    requests = collect_rows(
        run_sql(
            data_dir, "SELECT request_id, method_name, k, features FROM fit_requests"
        )
    )
    assert len(report) == len(requests)
    assert {row.status for row in report.values()} == {
        "ok",
        "bad_method",
        "bad_features",
        "bad_centroid_method",
        "bad_k",
    }
    for request_id, method, k, features in requests:
        _, status, n_points, raw_cost, scaled_cost = report[request_id]
        if status != "ok":
            assert (n_points, raw_cost, scaled_cost) == (None, None, None)
            continue
        _, points = load_profile_points(data_dir, features)
        assert n_points == len(points)
        if method == "own":
            assert (raw_cost, scaled_cost) == (
                pytest.approx(
                    brute_force.cost(points, brute_force.kmeans(points, k)[0])
                ),
                None,
            )
        else:
            assert raw_cost is None and scaled_cost < 2.5 * brute_force.best_known_cost(
                scaled(points), k
            )


def test_bisecting_kmeans(job, data_dir):
    keys, points = load_profile_points(data_dir)
    paths = brute_force.bisecting_paths(points, 6)
    leaves = sorted(set(paths))
    assert_same_rows(
        job.result(),
        [(key, leaves.index(path), path) for key, path in zip(keys, paths)],
    )


def test_spherical_kmeans(job, data_dir):
    def normalise(vectors):
        return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)

    keys, matrix = load_valid_vectors(
        data_dir, "SELECT vec_id, embedding FROM embeddings ORDER BY 1", 64
    )
    centres, _ = brute_force.kmeans(
        normalise(matrix),
        10,
        20,
        lambda a, b: -a @ b.T,
        lambda members: normalise(members.sum(axis=0)),
    )
    expected = [
        (int(key), int(row.argmax()), row.max())
        for key, row in zip(keys, normalise(matrix) @ centres.T)
    ]
    assert_same_rows(job.result(), expected)


def test_sampled_kmeans(job, data_dir):
    points = load_reading_points(data_dir)
    result = collect_matrix(job.result(), ["size", "cost", *FEATURES], "cluster")
    full_fit_centres, _ = brute_force.lloyd(
        points, load_supplied_centres(data_dir, "start")
    )
    np.testing.assert_array_equal(
        result[:, 0], compute_cluster_sizes(points, result[:, 2:])
    )
    assert result[:, 1].sum() == pytest.approx(brute_force.cost(points, result[:, 2:]))
    assert result[:, 1].sum() <= 1.05 * brute_force.cost(points, full_fit_centres)


def test_kmeans_coreset(job, data_dir):
    points = load_reading_points(data_dir)
    result_df = job.result()
    coreset = collect_matrix(result_df, ["weight", *FEATURES])
    assert (
        result_df.select("reading_id", "revision").distinct().count()
        == len(coreset)
        <= 10_000
    )
    assert coreset[:, 0].min() > 0 and coreset[:, 0].sum() == pytest.approx(
        len(points), rel=0.01
    )
    for centres in (
        points[:1],
        points[:4],
        load_supplied_centres(data_dir, "current"),
        load_supplied_centres(data_dir, "proposed"),
    ):
        assert brute_force.cost(
            coreset[:, 1:], centres, coreset[:, 0]
        ) == pytest.approx(brute_force.cost(points, centres), rel=0.05)


def test_oversampled_seeds(job, data_dir):
    points = load_reading_points(data_dir)
    result = collect_matrix(job.result(), ["size", "cost", *FEATURES], "cluster")
    uniform_sample = np.random.default_rng(0).choice(points, 200, replace=False)
    assert len(result) == 200
    np.testing.assert_array_equal(
        result[:, 0], compute_cluster_sizes(points, result[:, 2:])
    )
    assert result[:, 1].sum() == pytest.approx(brute_force.cost(points, result[:, 2:]))
    assert result[:, 1].sum() < 0.7 * brute_force.cost(points, uniform_sample)


def test_soft_clusters(job, data_dir):
    _, points = load_profile_points(data_dir, CHART_FEATURES)
    rows = job.result().orderBy("cluster").collect()
    mixture = (
        [row.weight for row in rows],
        np.array([(row.mean_t32, row.mean_t33) for row in rows]),
        np.array(
            [
                [(row.var_t32, row.covariance), (row.covariance, row.var_t33)]
                for row in rows
            ]
        ),
    )
    densities = brute_force.weighted_densities(points, *mixture)
    log_likelihood = brute_force.log_likelihood(points, *mixture)
    single_gaussian = brute_force.gmm_m_step(points, np.ones((len(points), 1)))
    next_mixture = brute_force.gmm_m_step(
        points, densities / densities.sum(axis=1, keepdims=True)
    )
    assert sum(mixture[0]) == pytest.approx(1)
    assert [row.size for row in rows] == np.bincount(
        densities.argmax(axis=1), minlength=3
    ).tolist()
    assert [row.log_likelihood for row in rows] == pytest.approx([log_likelihood] * 3)
    assert brute_force.log_likelihood(points, *single_gaussian) < log_likelihood
    assert brute_force.log_likelihood(points, *next_mixture) < log_likelihood + 0.001


def test_cluster_stability(job, data_dir):
    keys, _ = load_profile_points(data_dir)
    report_df = job.result()
    assert_same_rows(
        report_df.groupBy("k").sum("size"), [(k, len(keys)) for k in range(2, 8)]
    )
    assert all(
        0 < row.min_jaccard <= row.mean_jaccard <= 1 for row in report_df.collect()
    )


def test_euclidean_silhouette_estimate(job, data_dir):
    _, points = load_profile_points(data_dir)
    labels = assign_to_current_centres(data_dir, points)
    scores = brute_force.silhouettes(points, labels, power=1)
    expected = [
        (int(c), int((labels == c).sum()), scores[labels == c].mean())
        for c in np.unique(labels)
    ]
    assert_same_rows(job.result(), expected, tolerance=0.01)


def test_cluster_reach_estimate(job, data_dir):
    query = f"""
        SELECT cluster, period, count(*), count(DISTINCT person_id)
        FROM (SELECT *, unnest([strftime(measured_at, '%Y-%m'), 'all']) AS period FROM {labelled("pco2_readings")})
        WHERE person_id IS NOT NULL AND measured_at IS NOT NULL GROUP BY ALL"""
    estimates = sorted(collect_rows(job.result()))
    for estimate, exact in zip(
        estimates, sorted(collect_rows(run_sql(data_dir, query))), strict=True
    ):
        assert estimate[:3] == exact[:3] and estimate[3] == pytest.approx(
            exact[3], rel=0.03
        )


def test_parallel_coordinate_bands(job, data_dir):
    points = load_reading_points(data_dir)
    labels = assign_to_current_centres(data_dir, points)
    rows = job.result().collect()
    assert len(rows) == 5 * len(np.unique(labels))
    for cluster, axis, param, size, *quantiles in rows:
        values = points[labels == cluster, axis]
        assert (param, size, quantiles) == (
            FEATURES[axis],
            len(values),
            sorted(quantiles),
        )
        for prob, quantile in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            assert (
                quantile in values
                and (values < quantile).mean() <= prob + 0.01
                and (values <= quantile).mean() >= prob - 0.01
            )


def test_principal_axes_scatter(job, data_dir):
    keys, points = load_profile_points(data_dir)
    centred = points - points.mean(axis=0)
    axes = [
        axis * np.sign(max(axis, key=abs))
        for axis in np.linalg.svd(centred, full_matrices=False)[2][:2]
    ]
    expected = zip(
        keys,
        centred @ axes[0],
        centred @ axes[1],
        assign_to_current_centres(data_dir, points).tolist(),
    )
    assert_same_rows(job.result(), expected)


def test_approximate_trace_neighbours(job, data_dir):
    keys, matrix = load_valid_vectors(
        data_dir, "SELECT trace_id, coords FROM pco2_traces ORDER BY 1", 48
    )
    result_df = job.result()
    actual = collect_matrix(
        result_df, result_df.columns, order_by=["trace_id", "nearness"]
    ).reshape(len(keys), 5, 4)
    query_idx = np.searchsorted(keys, actual[..., 0])
    neighbour_idx = np.searchsorted(keys, actual[..., 2])
    true_distances = np.sqrt(brute_force.squares(matrix, matrix))
    assert (
        (query_idx != neighbour_idx).all()
        and (actual[..., 1] == np.arange(1, 6)).all()
        and (np.diff(actual[..., 3]) >= 0).all()
    )
    np.testing.assert_allclose(actual[..., 3], true_distances[query_idx, neighbour_idx])
    assert (actual[..., 3] <= np.sort(true_distances, axis=1)[:, 5:6]).mean() > 0.95


def test_gap_statistic(job, data_dir):
    def hash_to_uniform(*parts):
        return (
            int(hashlib.md5(":".join(map(str, parts)).encode()).hexdigest()[:12], 16)
            / 16**12
        )

    keys, points = load_profile_points(data_dir, CHART_FEATURES)
    uniform_draws = [
        [
            [hash_to_uniform(reference_id, name, key) for name in CHART_FEATURES]
            for key in keys
        ]
        for reference_id in range(1, 11)
    ]
    datasets = [
        points,
        *(points.min(axis=0) + np.ptp(points, axis=0) * np.array(uniform_draws)),
    ]
    costs = np.array(
        [
            [
                brute_force.cost(dataset, brute_force.kmeans(dataset, k, 20)[0])
                for k in range(1, 10)
            ]
            for dataset in datasets
        ]
    )
    gaps = np.log(costs[1:]).mean(axis=0) - np.log(costs[0])
    std_errors = np.log(costs[1:]).std(axis=0) * 1.1**0.5
    best_k = next((k for k in range(1, 9) if gaps[k - 1] >= gaps[k] - std_errors[k]), 9)
    assert_same_rows(
        job.result(),
        [
            (k, *row, k == best_k)
            for k, row in enumerate(zip(costs[0], gaps, std_errors), 1)
        ],
    )


def test_merge_fine_clusters(job, data_dir):
    points = load_reading_points(data_dir)
    merges = brute_force.ward_merges(
        points,
        brute_force.squares(points, load_supplied_centres(data_dir, "fine")).argmin(1),
    )
    assert_same_rows(
        job.result(),
        [(step, *merge) for step, merge in enumerate(merges, 1)],
        tolerance=1e-7,
    )


def test_cluster_rules(job, data_dir):
    points = load_reading_points(data_dir)
    rules = job.result().collect()
    labels = assign_to_current_centres(data_dir, points)
    rule_masks = []
    for rule_no in range(1, len(rules) // 5 + 1):
        rule = {row.param: row for row in rules if row.rule_no == rule_no}
        lower, upper = np.array([rule[name][2:4] for name in FEATURES], float).T
        rule_masks.append(~((points <= lower) | (points > upper)).any(axis=1))
        counts = np.bincount(labels[rule_masks[-1]])
        assert {row[4:] for row in rule.values()} == {
            (counts.argmax(), counts.sum(), counts.max())
        }
        assert np.isfinite([lower, upper]).sum() <= 4
    assert len(rule_masks) <= 16 and (np.sum(rule_masks, axis=0) == 1).all()
    n_agree = sum(row.n_agree for row in rules) / 5
    assert n_agree >= brute_force.greedy_tree_agreement(points, labels, 4) - 0.01 * len(
        points
    )


def test_capacity_limited_clusters(job, data_dir):
    keys, points = load_profile_points(data_dir)
    costs = brute_force.squares(points, load_supplied_centres(data_dir, "proposed"))
    capacity = -(-len(keys) // 6)
    cluster_ids = matrix_from_sql(
        data_dir, f"SELECT cluster FROM {centre_set_sql('proposed')} ORDER BY 1"
    ).ravel()
    ids, clusters, distances, nearest = collect_matrix(
        job.result(), job.result().columns, "person_id"
    ).T
    assigned_idx = np.searchsorted(cluster_ids, clusters)
    assert ids.tolist() == keys and np.bincount(assigned_idx).max() <= capacity
    np.testing.assert_array_equal(nearest, cluster_ids[costs.argmin(axis=1)])
    np.testing.assert_allclose(distances**2, costs[range(len(keys)), assigned_idx])
    assert np.square(distances).sum() <= 1.005 * brute_force.capacity_cost_lower_bound(
        costs, capacity
    )


def test_model_promotion_matches_brute_force_and_is_idempotent(
    spark, data_dir, tmp_path
):
    query = f"""
        SELECT {utc_month_sql("measured_at")}, list([{FEATURE_COLUMNS}]) FROM {LATEST_READINGS} WHERE {all_finite_sql()} GROUP BY 1"""
    monthly_points = sorted(
        (month, np.array(rows))
        for month, rows in collect_rows(run_sql(data_dir, query))
        if month
    )
    published = [load_supplied_centres(data_dir, "current")]
    expected = []
    for (_, train_points), (month, holdout_points) in pairwise(monthly_points):
        candidate, _ = brute_force.lloyd(train_points, published[-1])
        costs = [
            float(brute_force.cost(holdout_points, centres))
            for centres in (published[-1], candidate)
        ]
        if promoted := costs[1] < 0.99 * costs[0]:
            published.append(candidate)
        expected.append(
            (month, len(holdout_points), *costs, promoted, len(published) - 1)
        )
    for _ in range(2):
        assert_same_rows(
            refit_and_promote_model(spark, data_dir, str(tmp_path)), expected
        )
    versions_df = AppendTable(spark, f"{tmp_path}/versions").read()
    live_df = SnapshotTable(spark, f"{tmp_path}/live").read()
    np.testing.assert_allclose(
        collect_matrix(versions_df, FEATURES, ["model_version", "cluster"]),
        np.vstack(published),
    )
    np.testing.assert_allclose(
        collect_matrix(live_df, FEATURES, "cluster"), published[-1]
    )
