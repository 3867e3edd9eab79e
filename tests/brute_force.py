"""Brute-force reference implementations of statistics and models for verifying the Spark jobs."""

import numpy as np


def roc_auc(labels, scores, repeats=1):
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels, scores = (np.asarray(values).repeat(repeats) for values in (labels, scores))
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not (positives.size and negatives.size):
        return 0.0
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def standardize(matrix):
    """Scale each column to zero mean and unit population variance; constant columns become 0."""
    has_variance = np.ptp(matrix, axis=0) > 0
    return (matrix - matrix.mean(axis=0)) / np.where(
        has_variance, matrix.std(axis=0), np.inf
    )


def squared_distances(points, centers):
    """Return squared Euclidean distances with shape (n_points, n_centers)."""
    return ((points[:, None, :] - np.asarray(centers)) ** 2).sum(axis=2)


def best_kmeans_inertia(points, k, restarts=10):
    """Return the lowest inertia across several k-means++ restarts, each run to convergence."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(restarts):
        centers = [points[rng.integers(len(points))]]
        while len(centers) < k:
            min_sq_dists = squared_distances(points, centers).min(axis=1)
            centers.append(
                points[rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())]
            )
        prev_labels, labels = None, squared_distances(points, centers).argmin(axis=1)
        while not np.array_equal(prev_labels, labels):
            centers = [
                points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)
            ]
            prev_labels, labels = labels, squared_distances(points, centers).argmin(
                axis=1
            )
        inertias.append(squared_distances(points, centers).min(axis=1).sum())
    return min(inertias)


def balanced_weights(labels):
    """Return sample weights that give both classes the same total weight."""
    return len(labels) / (2 * np.bincount(labels)[labels])


def logistic_objective(design_matrix, labels, c, coefs):
    """Return half the squared L2 norm of the coefficients plus ``c`` times the balanced log loss.

    ``coefs[0]`` is the intercept and is not penalized.
    """
    log_odds = design_matrix @ coefs
    losses = np.logaddexp(0, log_odds) - labels * log_odds
    return coefs[1:] @ coefs[1:] / 2 + c * balanced_weights(labels) @ losses


def fit_logistic_regression(design_matrix, labels, c):
    """Return the coefficients that minimize ``logistic_objective``, using damped Newton steps."""
    weights = c * balanced_weights(labels)
    coefs = np.zeros(design_matrix.shape[1])
    penalty_mask = np.arange(len(coefs)) > 0
    for _ in range(50):
        probability = (1 + np.tanh(design_matrix @ coefs / 2)) / 2
        gradient = (
            design_matrix.T @ (weights * (probability - labels)) + penalty_mask * coefs
        )
        hessian = (
            design_matrix.T * weights * probability * (1 - probability)
        ) @ design_matrix
        coefs -= 0.5 * np.linalg.solve(hessian + np.diag(penalty_mask), gradient)
    return coefs
