"""Linear support vector machine (SVM) for dense features, with probability calibration."""

import numpy as np


def nystroem_map(gram: np.ndarray) -> np.ndarray:
    """Return the projection ``gram ** -1/2`` that maps landmark kernel values to features."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    above_cutoff = eigenvalues > 1e-5 * eigenvalues.max()
    return (eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])).astype(
        np.float32
    )


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray, max_iter: int = 50
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimize ``|w|² + Σ cost * hinge²`` using Newton's method.

    ``labels`` are booleans. Each iteration solves least squares on the rows that violate the
    margin, then runs a backtracking line search, halving the step until the loss decreases.
    """
    targets = np.sqrt(costs, dtype=features.dtype)
    design_matrix = np.column_stack([features, np.ones(len(features), features.dtype)])
    design_matrix *= np.where(labels, targets, -targets)[:, None]
    penalty = np.append(np.ones(features.shape[1]), 1e-6)

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            targets - design_matrix @ weights.astype(design_matrix.dtype), 0
        )

    def loss(weights: np.ndarray) -> float:
        return penalty @ weights**2 + np.square(slack(weights), dtype=np.float64).sum()

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(max_iter):
        violates_margin = slack(weights) > 0
        support_vectors = design_matrix[violates_margin]
        hessian = np.diag(penalty) + support_vectors.T @ support_vectors
        step = (
            np.linalg.solve(hessian, targets[violates_margin] @ support_vectors)
            - weights
        )
        loss_threshold = loss(weights) * (1 - 1e-5)
        candidates = (weights + step / 2**n_halvings for n_halvings in range(12))
        next_weights = next(
            (candidate for candidate in candidates if loss(candidate) < loss_threshold),
            None,
        )
        if next_weights is None:
            break
        weights = next_weights
    return weights[:-1].astype(features.dtype), float(weights[-1])


def noisy_or_probability(
    margins: np.ndarray, slope: float, midpoint: float
) -> np.ndarray:
    """Return each row's probability of any positive instance, applying a sigmoid to each margin."""
    return 1 - np.exp(-np.logaddexp(0, slope * (margins - midpoint)).sum(axis=1))


def calibrate(
    margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Grid-search the ``noisy_or_probability`` slope and midpoint to minimize weighted log loss.

    The midpoint is regularized toward 0, the SVM's decision boundary.
    """

    def log_loss(params: tuple[float, float]) -> float:
        probs = noisy_or_probability(margins, *params)
        # The probability floor prevents a few mislabelled rows from flattening the sigmoid.
        return (
            -sample_weights @ np.log(np.where(labels, probs, 1 - probs) + 1e-3)
            + 2 * params[1] ** 2
        )

    # Keep the midpoint well inside the margin so that confident SVM positives always stay positive.
    slopes = np.geomspace(2, 8, 7).tolist()
    midpoints = np.linspace(-0.6, 0.6, 25).tolist()
    return min(
        ((slope, midpoint) for slope in slopes for midpoint in midpoints), key=log_loss
    )
