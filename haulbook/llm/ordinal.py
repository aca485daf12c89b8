"""Cumulative-link (proportional odds) regression on sparse binary features, after McCullagh (1980).

All grades share one weight per feature, and a text's latent score is the sum of its weights. Ordered
thresholds map scores to grades: the probability of a grade above g is sigmoid(score - threshold[g]).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Minimum likelihood-ratio statistic, at any grade cutpoint, for a feature to be selected. Together
# with the L1 penalty, this keeps long texts from accumulating thousands of uninformative weights.
MIN_FEATURE_SCORE = 7.0
# Scaled by the square root of each feature's example count, as in a lasso on standardised columns.
L1_PENALTY = 0.08
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
# Most weights stay at zero, so gradients use only an active set that is refreshed at this interval.
_STEPS_PER_RECHECK = 20
_ENTRIES_PER_BLOCK = 1 << 17


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _find_feature_occurrences(
    feature_sets: pa.ListArray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature index of each occurrence of `features` in the sets."""
    feature_indices = pc.index_in(feature_sets.flatten(), pa.array(features))
    rows = np.repeat(
        np.arange(len(feature_sets), dtype=np.int32), feature_sets.value_lengths()
    )
    return rows[feature_indices.is_valid()], feature_indices.drop_null().to_numpy()


@dataclass(frozen=True)
class OrdinalModel:
    """The `grades` seen in training, the `thresholds` between them, and the features' `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, feature_sets: pa.ListArray) -> np.ndarray:
        """Return the probability of each of the `grades`, with one row per feature set."""
        rows, cols = _find_feature_occurrences(feature_sets, self.features)
        scores = np.bincount(rows, self.weights[cols], len(feature_sets))
        cumulative_probs = _sigmoid(self.thresholds - scores[:, None])
        return np.diff(cumulative_probs, prepend=0.0, append=1.0)


def _select_features(feature_sets: pa.ListArray, levels: np.ndarray) -> np.ndarray:
    """Select the features that pass a likelihood-ratio test (G-test) at any grade cutpoint."""
    values = feature_sets.flatten().to_numpy()
    features, totals = np.unique(values, return_counts=True)
    is_selected = np.zeros(len(features), bool)
    for cutpoint in range(levels.max()):
        values_above = values[
            np.repeat(levels > cutpoint, feature_sets.value_lengths())
        ]
        values_above.sort()
        n_above = np.diff(values_above.searchsorted(features, "right"), prepend=0)
        cells = (
            (n_above, np.mean(levels > cutpoint)),
            (totals - n_above, np.mean(levels <= cutpoint)),
        )
        log_ratio = sum(
            count * np.log(np.maximum(count, 1) / (totals * prior))
            for count, prior in cells
        )
        is_selected |= 2 * log_ratio >= MIN_FEATURE_SCORE
    return features[is_selected]


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (first threshold, then log gaps) to ordered thresholds."""
    return np.cumsum([raw_thresholds[0], *np.exp(raw_thresholds[1:])])


def _sparse_matvec(
    rows: np.ndarray, cols: np.ndarray, vector: np.ndarray, n_rows: int
) -> np.ndarray:
    """Multiply the sparse matrix with ones at (row, col) by `vector`, in blocks to save memory."""
    result = np.zeros(n_rows)
    for start in range(0, len(rows), _ENTRIES_PER_BLOCK):
        block = slice(start, start + _ENTRIES_PER_BLOCK)
        result += np.bincount(rows[block], vector.take(cols[block]), n_rows)
    return result


def loss_gradient(
    raw_thresholds: np.ndarray,
    weights: np.ndarray,
    rows: np.ndarray,
    cols: np.ndarray,
    levels: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood gradient for the raw thresholds, then the weights."""
    thresholds = np.array([-np.inf, *_to_ordered_thresholds(raw_thresholds), np.inf])
    scores = _sparse_matvec(rows, cols, weights, len(levels))
    upper = thresholds[levels + 1]
    lower = thresholds[levels]
    gap_term = 1 / np.expm1(np.minimum(upper - lower, 700))
    prob_above = _sigmoid(scores - upper)
    prob_below = _sigmoid(lower - scores)
    threshold_grad = np.bincount(levels, prob_below + gap_term)[1:]
    threshold_grad -= np.bincount(levels, prob_above + gap_term)[:-1]
    raw_threshold_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.array(
        [1, *np.exp(raw_thresholds[1:])]
    )
    weight_grad = _sparse_matvec(cols, rows, prob_above - prob_below, len(weights))
    return np.concatenate([raw_threshold_grad, weight_grad])


def fit_ordinal(feature_sets: pa.ListArray, ratings: np.ndarray) -> OrdinalModel:
    """Maximise the L1-penalised likelihood with proximal Adam. Requires at least one example."""
    grades, levels = np.unique(ratings, return_inverse=True)
    n_thresholds = len(grades) - 1
    if not n_thresholds:
        return OrdinalModel(grades, np.zeros(0), np.zeros(0, np.int32), np.zeros(0))

    features = _select_features(feature_sets, levels)
    rows, cols = _find_feature_occurrences(feature_sets, features)

    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    prior_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    params = np.concatenate(
        [prior_logits[:1], np.log(np.diff(prior_logits)), np.zeros(len(features))]
    )
    raw_thresholds = params[:n_thresholds]
    weights = params[n_thresholds:]
    penalty = L1_PENALTY * np.sqrt(np.bincount(cols))
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        if step % _STEPS_PER_RECHECK == 1:
            weight_grad = loss_gradient(raw_thresholds, weights, rows, cols, levels)[
                n_thresholds:
            ]
            is_active = ((weights != 0) | (np.abs(weight_grad) > penalty))[cols]
            active_entries = rows[is_active], cols[is_active]
        gradient = loss_gradient(raw_thresholds, weights, *active_entries, levels)
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.05 * (gradient**2 - moment2)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            / (np.sqrt(moment2 / (1 - 0.95**step)) + 0.25)
        )
        params -= step_size * moment1
        weights -= np.clip(
            weights,
            -penalty * step_size[n_thresholds:],
            penalty * step_size[n_thresholds:],
        )

    return OrdinalModel(
        grades,
        _to_ordered_thresholds(raw_thresholds),
        features[weights != 0],
        weights[weights != 0],
    )
