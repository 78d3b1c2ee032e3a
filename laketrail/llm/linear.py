"""Logistic regression over sparse word features, for a sample that fits in memory."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Convergence threshold on the relative decrease in loss per step.
TOLERANCE = 1e-7
LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse COO matrix of ``n_rows`` texts; ``columns`` index the sorted hashes in ``words``."""

    n_rows: int
    words: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


@dataclass(frozen=True)
class LinearModel:
    """Weights for the sorted hashes in ``words`` and a classifier chain's ``earlier`` categories."""

    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, features: SparseFeatures, earlier: np.ndarray) -> np.ndarray:
        """Predict each text's probability, given one probability column per earlier category."""
        _, feature_idx, model_idx = np.intersect1d(
            features.words, self.words, True, return_indices=True
        )
        weights = np.zeros(len(features.words))
        weights[feature_idx] = self.weights[model_idx]
        return _sigmoid(features.times(weights) + earlier @ self.earlier + self.bias)


def fit_logistic(
    features: SparseFeatures,
    earlier: np.ndarray,
    labels: np.ndarray,
    max_words: int,
    penalty: float,
) -> LinearModel:
    """Fit a logistic regression on the rows labeled 0 or 1, ignoring NaN labels.

    Only the ``max_words`` most informative words are used. Each is first scaled by its naive Bayes
    log-count ratio, so the L2 ``penalty`` shrinks discriminative words less (Wang and Manning,
    2012). If there are no positive rows, the model predicts probability 0 for every text.
    """
    positive, negative = labels == 1, labels == 0
    if not positive.any():
        return LinearModel(
            features.words[:0], np.zeros(0), np.zeros(earlier.shape[1]), -np.inf
        )
    selected, scales = _select_top_features(features, positive, negative, max_words)
    column_map = np.full(len(features.words), -1, np.int32)
    column_map[selected] = np.arange(len(selected))
    columns = column_map[features.columns]
    entry_idx = np.flatnonzero((columns >= 0) & (positive | negative)[features.rows])
    rows, columns = features.rows[entry_idx].astype(np.intp), columns[entry_idx].astype(
        np.intp
    )
    values = features.values[entry_idx] * scales[columns]
    sparse = SparseFeatures(
        features.n_rows, features.words[selected], rows, columns, values
    )
    dense = np.column_stack([earlier, np.ones(features.n_rows)])
    signs = positive.astype(float) - negative
    penalties = np.concatenate(
        [np.full(len(selected), penalty), np.ones(earlier.shape[1]), [1e-3]]
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = signs * (sparse.times(weights) + dense @ weights[len(selected) :])
        logit_grad = -signs * _sigmoid(-margins)
        word_grad = np.bincount(columns, values * logit_grad[rows], len(selected))
        loss = np.abs(signs) @ np.logaddexp(0, -margins) + penalties @ weights**2 / 2
        return (
            loss,
            np.concatenate([word_grad, logit_grad @ dense]) + penalties * weights,
        )

    weights = _minimize_lbfgs(loss_and_gradient, np.zeros(len(penalties)))
    word_weights, dense_weights = np.split(weights, [len(selected)])
    return LinearModel(
        sparse.words,
        word_weights * scales,
        dense_weights[:-1],
        float(dense_weights[-1]),
    )


def _select_top_features(
    features: SparseFeatures,
    positive: np.ndarray,
    negative: np.ndarray,
    max_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns most predictive of the positive class, and their log-count ratios."""
    positive_counts, negative_counts = (
        np.bincount(
            features.columns[class_mask[features.rows]], minlength=len(features.words)
        )
        for class_mask in (positive, negative)
    )
    candidates = np.flatnonzero(positive_counts)
    # Additive smoothing: one pseudocount per word, split between the classes by total word count.
    prior = (positive_counts.sum() + 1) / (
        positive_counts.sum() + negative_counts.sum() + 2
    )
    n_pos = positive_counts[candidates]
    n_neg = negative_counts[candidates]
    log_ratios = np.log((n_pos + prior) / prior) - np.log(
        (n_neg + 1 - prior) / (1 - prior)
    )
    scores = (
        n_pos * (log_ratios - 1 + np.exp(-log_ratios)) * (log_ratios > 0) * (n_pos > 1)
    )
    top_idx = np.argsort(-scores, kind="stable")[:max_features]
    top_idx = np.sort(top_idx[scores[top_idx] > 0])
    return candidates[top_idx], log_ratios[top_idx]


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a smooth, strictly convex function using L-BFGS with backtracking line search."""
    loss, gradient = objective(point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(point + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= TOLERANCE * loss:
            return point + step
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
