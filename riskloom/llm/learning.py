"""Shared utilities for text classifiers: bounded training samples, hashed features and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import sizes_to_offsets, mark_run_starts, to_struct_array
from riskloom.llm.rows import text_or_empty
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import materialize

FEATURES_SCHEMA = "array<struct<feature: int, value: float>>"

_ROWS_PER_SLICE = 256


def draw_training_sample(
    docs: DataFrame, labels: DataFrame, sample_size: int, balanced: bool = False
) -> DataFrame:
    """Return the ``text`` and ``label`` of up to ``sample_size`` labelled documents, sampled by ID hash.

    Sample selection shuffles IDs rather than texts. Rows with a null ID or label are ignored. Rows are
    deduplicated by ID, keeping the maximum label and the maximum text.

    Args:
        labels: DataFrame with ``doc_id`` and ``label`` columns.
        balanced: Sample roughly the same number of documents per label instead of preserving class proportions.
    """
    labelled = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled = labelled.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    labelled = materialize(
        labelled.withColumn("stratum", F.col("label") if balanced else F.lit(0))
    )
    with_counts = lookup(
        labelled, materialize(labelled.groupBy("stratum").count()), ["stratum"], "inner"
    )
    # A uniform hash scaled by the stratum size approximates the row's rank within its stratum.
    ranked = with_counts.withColumn(
        "place", (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("count")
    )
    sampled = (
        ranked.where(F.col("place") <= 2 * sample_size)
        .orderBy("place", "doc_id")
        .limit(sample_size)
        .select("doc_id", "label")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return materialize(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )


class SparseRows:
    """Sparse feature matrix in row-major order, with one row per text."""

    def __init__(
        self, sizes: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> None:
        self.sizes = sizes
        self.features = features
        self.values = values

    @classmethod
    def counting(
        cls, packed_keys: np.ndarray, num_rows: int, hash_bits: int
    ) -> "SparseRows":
        """Build vectors from one ``row << hash_bits | feature`` key per occurrence. Sorts ``packed_keys`` in place.

        Each value is the square root of the feature's relative frequency in its row, so nonempty vectors
        have unit L2 norm regardless of text length.
        """
        packed_keys.sort()
        run_starts = np.flatnonzero(mark_run_starts(packed_keys))
        row_offsets = np.searchsorted(
            packed_keys,
            (np.arange(num_rows + 1) << hash_bits).astype(packed_keys.dtype),
        )
        sizes = np.diff(np.searchsorted(run_starts, row_offsets))
        frequencies = np.diff(run_starts, append=len(packed_keys)) / np.repeat(
            np.diff(row_offsets), sizes
        )
        return cls(
            sizes,
            (packed_keys[run_starts] & ((1 << hash_bits) - 1)).astype(np.int32),
            np.sqrt(frequencies, dtype=np.float32),
        )

    def where(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows selected by a boolean mask."""
        entry_mask = np.repeat(row_mask, self.sizes)
        return SparseRows(
            self.sizes[row_mask], self.features[entry_mask], self.values[entry_mask]
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the vectors to an Arrow array matching ``FEATURES_SCHEMA``."""
        entries = to_struct_array({"feature": self.features, "value": self.values})
        return pa.ListArray.from_arrays(
            sizes_to_offsets(self.sizes).astype(np.int32), entries
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        products = np.zeros(len(self.sizes))
        is_nonempty = self.sizes > 0
        weighted_values = self.values * weights.take(self.features)
        products[is_nonempty] = np.add.reduceat(
            weighted_values,
            sizes_to_offsets(self.sizes)[:-1][is_nonempty],
            dtype=np.float64,
        )
        return products


class TrainingExamples:
    """Feature vectors of a training sample, split into slices to keep temporary arrays small."""

    def __init__(self, column: pa.ChunkedArray, hash_bits: int) -> None:
        self.dimension = 1 << hash_bits
        self._slices = []
        for chunk in column.chunks:
            for start in range(0, len(chunk), _ROWS_PER_SLICE):
                vectors = chunk[start : start + _ROWS_PER_SLICE]
                field_arrays = (
                    field.to_numpy() for field in vectors.flatten().flatten()
                )
                self._slices.append(
                    SparseRows(vectors.value_lengths().to_numpy(), *field_arrays)
                )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each example with ``weights``."""
        return np.concatenate([rows.times(weights) for rows in self._slices])

    def weighted_sum(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the sum of the feature vectors, each scaled by its coefficient."""
        total = np.zeros(self.dimension)
        for rows in self._slices:
            slice_coefficients, coefficients = np.split(coefficients, [len(rows.sizes)])
            total += np.bincount(
                rows.features,
                rows.values * np.repeat(slice_coefficients, rows.sizes),
                self.dimension,
            )
        return total


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over recent steps and gradient differences."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for delta_x, delta_grad in history:
        direction += (
            alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
        ) * delta_x
    return direction


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS until its value converges. It must return ``(value, gradient)``."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=8)
    while np.any(gradient):
        step = _lbfgs_direction(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        x, improvement, (value, gradient) = x + step, value - trial[0], trial
        if not improvement > tolerance * max(abs(value), 1):
            break
    return x
