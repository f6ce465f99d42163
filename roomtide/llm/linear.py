"""Logistic regression over hashed text features, for a sample that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roomtide.llm import arrays
from roomtide.llm.words import ALPHANUMERIC_TABLE, Words

FEATURE_BITS = 22
_STEM_BYTES = 5
_N_STYLE_FEATURES = 4


@dataclass(frozen=True)
class Features:
    """Sparse and dense features for a batch of texts.

    Row ``i`` has the hashed feature ids ``present[bounds[i]:bounds[i + 1]]`` and the dense
    features ``dense[i]``.
    """

    present: np.ndarray
    bounds: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Features:
        """Extract hashed words and stems, length, diversity, and uppercase and symbol ratios."""
        words = Words(texts, ALPHANUMERIC_TABLE)
        row_keys = arrays.segment_ids(words.counts) << FEATURE_BITS
        long_words = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
        hashes = np.concatenate([words.hashes(), words.hashes(_STEM_BYTES)[long_words]])
        keys = np.sort(
            np.append(row_keys, row_keys[long_words])
            | (hashes >> 64 - FEATURE_BITS).view(np.int64)
        )
        keys = keys[arrays.run_start_mask(keys)]
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)

        def byte_range_ratio(low: str, high: str) -> np.ndarray:
            positions = np.flatnonzero(
                (words.raw >= ord(low)) & (words.raw <= ord(high))
            )
            return np.diff(np.searchsorted(positions, words.text_starts)) / np.diff(
                words.text_starts
            )

        log_length = np.log1p(words.counts) / 10
        diversity = np.diff(offsets) / (2 * words.counts + 1)
        uppercase_ratio = byte_range_ratio("A", "Z")
        symbol_ratio = byte_range_ratio("!", "*")
        dense = np.column_stack([log_length, diversity, uppercase_ratio, symbol_ratio])
        return cls((keys % (1 << FEATURE_BITS)).astype(np.int32), offsets, dense)

    def to_columns(self) -> dict[str, pa.Array]:
        """Convert the features to the Arrow columns ``present`` and ``dense``."""
        dense = arrays.to_list_array(
            np.arange(len(self.bounds)) * _N_STYLE_FEATURES, self.dense.ravel()
        )
        return {
            "present": arrays.to_list_array(self.bounds, self.present),
            "dense": dense,
        }

    @classmethod
    def from_columns(cls, table: pa.Table) -> Features:
        """Rebuild features from the columns produced by ``to_columns``."""
        present, dense = (table[name].combine_chunks() for name in ("present", "dense"))
        offsets = arrays.lengths_to_offsets(present.value_lengths().to_numpy())
        style_features = dense.flatten().to_numpy().reshape(-1, _N_STYLE_FEATURES)
        return cls(present.flatten().to_numpy(), offsets, style_features)

    def subset(self, mask: np.ndarray) -> Features:
        """Return the rows where ``mask`` is true."""
        row_lengths = np.diff(self.bounds)
        present = self.present[np.repeat(mask, row_lengths)]
        return Features(
            present, arrays.lengths_to_offsets(row_lengths[mask]), self.dense[mask]
        )

    def with_dense(self, column: np.ndarray) -> Features:
        """Return the features with ``column`` appended as a dense feature."""
        return Features(
            self.present, self.bounds, np.column_stack([self.dense, column])
        )


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model.

    ``weights`` holds the coefficients of the sorted hashed features in ``selected``, followed by
    those of the dense features and the intercept.
    """

    selected: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        l2_penalty: float,
        max_features: int,
    ) -> LinearModel:
        """Minimize the log loss plus ``l2_penalty * ||weights||^2 / 2`` with Newton-CG."""
        selected = _select_features(features, labels, max_features)
        design = _DesignMatrix(features, selected)
        weights = np.zeros(design.width)

        def loss(coef: np.ndarray) -> float:
            logits = design.times(coef)
            return (
                np.sum(np.logaddexp(0, logits) - labels * logits)
                + l2_penalty * (coef @ coef) / 2
            )

        for _ in range(50):
            probs = _sigmoid(design.times(weights))
            gradient = design.transposed_times(probs - labels) + l2_penalty * weights
            step = design.solve(probs * (1 - probs), l2_penalty, gradient)
            if gradient @ step < 1e-2:
                break
            current_loss = loss(weights)
            while loss(weights - step) > current_loss:
                step /= 2
            weights -= step
        return cls(selected, weights)

    def probabilities(self, features: Features) -> np.ndarray:
        """Predict the positive-class probability of each row."""
        return _sigmoid(_DesignMatrix(features, self.selected).times(self.weights))


class _DesignMatrix:
    """A sparse design matrix of the selected hashed features, dense features and intercept."""

    def __init__(self, features: Features, selected: np.ndarray) -> None:
        positions = _find_feature_positions(selected, features.present)
        self._rows = np.searchsorted(features.bounds, positions, "right") - 1
        self._columns = np.searchsorted(selected, features.present[positions])
        self._dense = np.column_stack([features.dense, np.ones(len(features.dense))])
        self._n_sparse = len(selected)
        self.width = self._n_sparse + self._dense.shape[1]

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse = np.bincount(self._rows, weights[self._columns], len(self._dense))
        return sparse + self._dense @ weights[self._n_sparse :]

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        sparse = np.bincount(self._columns, values[self._rows], self._n_sparse)
        return np.append(sparse, values @ self._dense)

    def solve(
        self, curvature: np.ndarray, l2_penalty: float, gradient: np.ndarray
    ) -> np.ndarray:
        """Approximate the Newton step with the conjugate gradient method."""
        step = np.zeros(self.width)
        residual = gradient
        direction = gradient
        for _ in range(self.width):
            residual_sq = residual @ residual
            if residual_sq <= 1e-3 * (gradient @ gradient):
                break
            hessian_product = (
                self.transposed_times(curvature * self.times(direction))
                + l2_penalty * direction
            )
            alpha = residual_sq / (direction @ hessian_product)
            step = step + alpha * direction
            residual = residual - alpha * hessian_product
            direction = residual + (residual @ residual) / residual_sq * direction
        return step


def _select_features(
    features: Features, labels: np.ndarray, max_features: int
) -> np.ndarray:
    """Select the features significantly associated with the positive class, using a G-test."""
    positive_mask = np.repeat(labels == 1, np.diff(features.bounds))
    candidates, pos_counts = np.unique(
        features.present[positive_mask], return_counts=True
    )
    total_counts = np.zeros(1 << FEATURE_BITS, np.int32)
    np.add.at(total_counts, features.present, np.int32(1))
    neg_counts = total_counts[candidates] - pos_counts
    n_positive = labels.sum()
    observed = np.array(
        [
            [pos_counts, neg_counts],
            [n_positive - pos_counts, len(labels) - n_positive - neg_counts],
        ]
    )
    expected = (
        observed.sum(0, keepdims=True)
        * observed.sum(1, keepdims=True)
        / max(len(labels), 1)
    )
    g_stat = 2 * np.sum(
        observed * np.log(observed.clip(1e-9) / expected.clip(1e-9)), axis=(0, 1)
    )
    # Correct for multiple testing: the maximum G among n uninformative features is about 2 ln n.
    significant = np.flatnonzero(
        (pos_counts > expected[0, 0]) & (g_stat > 2 * np.log1p(len(candidates)))
    )
    return np.sort(
        candidates[
            significant[np.argsort(-g_stat[significant], kind="stable")[:max_features]]
        ]
    )


def _find_feature_positions(
    selected: np.ndarray, feature_ids: np.ndarray
) -> np.ndarray:
    is_selected = np.zeros(1 << FEATURE_BITS, bool)
    is_selected[selected] = True
    return np.flatnonzero(is_selected[feature_ids])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
