"""Brute-force NumPy reference implementations for small inputs. Rows must be sorted by key."""

import numpy as np


def squares(points, others):
    """Return pairwise squared Euclidean distances, summing the terms in feature order."""
    return sum(
        (points[:, None, axis] - others[None, :, axis]) ** 2
        for axis in range(points.shape[1])
    )


def cost(points, centres, weights=1.0):
    return (squares(points, centres).min(axis=1) * weights).sum()


def farthest_first(points, k, distance_fn=squares):
    """Return the row indices chosen by farthest-first traversal, in selection order."""
    selected = [0]
    while len(selected) < k:
        min_distances = distance_fn(points, points[selected]).min(axis=1)
        min_distances[selected] = -np.inf
        selected.append(int(min_distances.argmax()))
    return selected


def mean(members):
    return members.sum(axis=0) / len(members)


def lloyd_step(points, centres, distance_fn=squares, centre_fn=mean):
    labels = distance_fn(points, centres).argmin(axis=1)
    return np.array(
        [
            centre_fn(points[labels == c]) if c in labels else centres[c]
            for c in range(len(centres))
        ]
    )


def lloyd(points, centres, max_iter=100, distance_fn=squares, centre_fn=mean):
    """Run Lloyd's algorithm and return the final centres and the iteration count."""
    for n_iter in range(1, max_iter + 1):
        centres, previous_centres = (
            lloyd_step(points, centres, distance_fn, centre_fn),
            centres,
        )
        if np.array_equal(centres, previous_centres):
            return centres, n_iter
    return centres, max_iter


def kmeans(points, k, max_iter=100, distance_fn=squares, centre_fn=mean):
    return lloyd(
        points,
        points[sorted(farthest_first(points, k, distance_fn))],
        max_iter,
        distance_fn,
        centre_fn,
    )


def best_known_cost(points, k, restarts=8):
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(restarts):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            min_distances = squares(points, centres).min(axis=1)
            centres = np.vstack(
                [centres, rng.choice(points, p=min_distances / min_distances.sum())]
            )
        costs.append(cost(points, lloyd(points, centres, 30)[0]))
    return min(costs)


def silhouettes(points, labels, power=2):
    """Return each point's exact silhouette score, using squared (``power=2``) or plain (1) Euclidean distance."""
    distances = squares(points, points) ** (power / 2)
    scores = np.zeros(len(points))
    for row, label in enumerate(labels):
        if (labels == label).sum() > 1:
            a = distances[row, labels == label].sum() / ((labels == label).sum() - 1)
            b = min(
                distances[row, labels == other].mean()
                for other in np.unique(labels)
                if other != label
            )
            scores[row] = 0 if a == b else (b - a) / max(a, b)
    return scores


def neighbours(points, n_neighbours, decimals=None):
    """Return each point's nearest neighbours as ``(row index, rank, neighbour index, distance)`` tuples."""
    results = []
    for row, sq_distances in enumerate(squares(points, points)):
        order = np.argsort(
            sq_distances if decimals is None else sq_distances.round(decimals),
            kind="stable",
        )
        nearest = order[order != row][:n_neighbours]
        results += [
            (row, rank, int(idx), float(np.sqrt(sq_distances[idx])))
            for rank, idx in enumerate(nearest, 1)
        ]
    return results


def bisecting_paths(points, k):
    """Return each point's path in the bisecting k-means tree."""
    paths = np.full(len(points), "r", dtype=object)
    for _ in range(k - 1):
        clusters = {path: points[paths == path] for path in sorted(set(paths))}
        divisible = [
            path
            for path, members in clusters.items()
            if len(np.unique(members, axis=0)) > 1
        ]
        if not divisible:
            break
        path = max(
            divisible, key=lambda leaf: cost(clusters[leaf], mean(clusters[leaf])[None])
        )
        centres, _ = lloyd(
            clusters[path], clusters[path][farthest_first(clusters[path], 2)], 20
        )
        paths[paths == path] = [
            f"{path}{child}"
            for child in squares(clusters[path], centres).argmin(axis=1)
        ]
    return paths.tolist()


def weighted_densities(points, weights, means, covariances):
    """Return the weighted density at each point, with one column per Gaussian component."""
    columns = []
    for weight, centre, covariance in zip(weights, means, covariances):
        sq_mahalanobis = np.einsum(
            "ni,ij,nj->n", points - centre, np.linalg.inv(covariance), points - centre
        )
        columns.append(
            weight
            * np.exp(-sq_mahalanobis / 2)
            / np.sqrt(np.linalg.det(2 * np.pi * covariance))
        )
    return np.column_stack(columns)


def gmm_m_step(points, responsibilities):
    """Run the EM M-step: estimate weights, means and covariances from the responsibilities."""
    means = [np.average(points, axis=0, weights=resp) for resp in responsibilities.T]
    return (
        responsibilities.mean(axis=0),
        means,
        [np.cov(points.T, aweights=resp, bias=True) for resp in responsibilities.T],
    )


def log_likelihood(points, *mixture):
    return np.log(weighted_densities(points, *mixture).sum(axis=1)).mean()


def ward_merges(points, labels):
    """Return Ward linkage merges as ``(left, right, size, *mean, cost increase, clusters remaining, total cost)``."""
    clusters = {int(label): points[labels == label] for label in np.unique(labels)}
    merges = []
    means = {cluster_id: mean(members) for cluster_id, members in clusters.items()}
    costs = {
        cluster_id: np.square(members - means[cluster_id]).sum()
        for cluster_id, members in clusters.items()
    }
    while len(clusters) > 1:
        cluster_ids, centres = list(clusters), np.array(list(means.values()))
        inv_sizes = 1 / np.array([len(members) for members in clusters.values()])
        merge_costs = squares(centres, centres) / (
            inv_sizes + inv_sizes[:, None]
        ) + np.diag(np.full(len(cluster_ids), np.inf))
        left, right = (
            cluster_ids[idx]
            for idx in np.argwhere(merge_costs <= merge_costs.min() * (1 + 1e-9))[0]
        )
        clusters[left] = merged = np.vstack([clusters[left], clusters.pop(right)])
        means[left], costs[left] = mean(merged), np.square(merged - mean(merged)).sum()
        del means[right], costs[right]
        merges.append(
            (
                left,
                right,
                len(merged),
                *means[left],
                merge_costs.min(),
                len(clusters),
                sum(costs.values()),
            )
        )
    return merges


def greedy_tree_agreement(points, labels, depth):
    """Count the rows classified correctly by a decision tree that greedily minimises Gini impurity."""
    best_split, counts = None, np.bincount(labels)
    for values in points.T if depth else []:
        order = values.argsort()
        left_counts = np.eye(len(counts))[labels[order]].cumsum(axis=0)[:-1]
        sizes = np.arange(1, len(labels))
        purity = (
            np.square(left_counts).sum(axis=1) / sizes
            + np.square(counts - left_counts).sum(axis=1) / sizes[::-1]
        )
        purity[np.diff(values[order]) == 0] = 0
        if purity.any() and (best_split is None or purity.max() > best_split[0]):
            best_split = purity.max(), values <= values[order[purity.argmax()]]
    if best_split is None:
        return counts.max()
    return sum(
        greedy_tree_agreement(points[mask], labels[mask], depth - 1)
        for mask in (best_split[1], ~best_split[1])
    )


def capacity_cost_lower_bound(costs, capacity, steps=3000):
    """Return a Lagrangian lower bound on the capacity-constrained assignment cost, using subgradient ascent."""
    multipliers, bound = np.zeros(costs.shape[1]), 0.0
    for step_size in np.geomspace(np.median(costs), np.median(costs) / 1e5, steps):
        bound = max(
            bound,
            (costs + multipliers).min(axis=1).sum() - capacity * multipliers.sum(),
        )
        subgradient = (
            np.bincount(
                (costs + multipliers).argmin(axis=1), minlength=len(multipliers)
            )
            - capacity
        )
        multipliers = np.maximum(multipliers + step_size * subgradient / capacity, 0)
    return bound
