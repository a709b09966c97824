"""A one-class support vector machine (Schoelkopf et al., 2001) with a Gaussian kernel.

The kernel is approximated with a fixed number of landmark rows (the Nystroem method), which makes
the model linear, and the hinge loss is smoothed so that Newton's method applies. Each step is one
Spark pass in which every task sums the loss and its derivatives over its partition of the vectors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import store
from riskloom.models.anomaly import ANOMALOUS, ORDINARY
from riskloom.models.features import Population, Scaling, feature_values
from riskloom.models.newton import Derivatives, minimize, sigmoid, sum_over_batches

# Smoothing widths for the hinge loss. The coreset is fitted at each width in turn to get a warm
# start, so that the fit on the full dataset, at the last width, needs only a few passes.
_SMOOTHING = (3e-2, 1e-2, 3e-3, 1e-3, 5e-4)

# Coreset sizing: approximate input vectors per group, representatives kept per group, and groups in the final round.
_GROUP_VECTORS = 16_384
_CONDENSED_VECTORS = 512
_LAST_GROUPS = 8

# Kernel sums lie between 0 and 1. Rounding them bounds the number of distinct scores.
_DECIMALS = 7


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ landmarks.T
        + (landmarks**2).sum(axis=1)
    )
    return np.exp(-gamma * squared_distances.clip(min=0))


def _select_representatives(
    points: np.ndarray, weights: np.ndarray, max_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of up to ``max_count`` representatives and the total weight of the points nearest each.

    Selection from the distinct points is greedy: each step picks the point with the largest weighted
    squared distance to its nearest representative so far.
    """
    selected = []
    assignments = np.zeros(len(points), int)
    min_distances = np.full(len(points), np.inf)
    while len(selected) < max_count and min_distances.any():
        selected.append(
            int((min_distances * weights if selected else weights).argmax())
        )
        distances = ((points - points[selected[-1]]) ** 2).sum(axis=1)
        assignments[distances < min_distances] = len(selected) - 1
        min_distances = np.minimum(min_distances, distances)
    return np.array(selected), np.bincount(assignments, weights)


def _build_coreset(population: Population, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a bounded set of standardized, weighted points that approximates the full dataset.

    Groups of vectors are reduced in parallel, then regrouped and reduced again as needed. Groups are
    assigned by hash and sorted, so the coreset does not depend on partitioning.
    """
    scaling = population.scaling
    features = list(population.features)

    def reduce_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(features)
        points = scaling.standardize(group[features].to_numpy(float))
        selected, weights = _select_representatives(
            points, group["weight"].to_numpy(), _CONDENSED_VECTORS
        )
        return group[features].iloc[selected].assign(weight=weights.astype(np.int64))

    vectors = population.vectors.select(*features, "weight")
    vector_count = population.vector_count
    group_count = None
    while group_count != _LAST_GROUPS:
        group_count = max(_LAST_GROUPS, vector_count // _GROUP_VECTORS)
        bucketed_df = vectors.withColumn(
            "group", F.pmod(F.xxhash64(F.lit(seed), *features), F.lit(group_count))
        )
        vectors = bucketed_df.groupBy("group").applyInPandas(
            reduce_group, vectors.schema
        )
        vector_count = group_count * _CONDENSED_VECTORS
    coreset = vectors.toArrow().to_pandas().sort_values(features)
    return (
        scaling.standardize(coreset[features].to_numpy(float)),
        coreset["weight"].to_numpy(),
    )


def _hinge_sums(
    embeddings: np.ndarray, weights: np.ndarray, parameters: np.ndarray, width: float
) -> np.ndarray:
    """Return the weighted sums of the smoothed hinge loss, its gradient and its Hessian as one flat array."""
    design_matrix = np.column_stack([-embeddings, np.ones(len(embeddings))])
    margin_violations = design_matrix @ parameters / width
    slopes = sigmoid(margin_violations)
    hessian = design_matrix.T @ (
        design_matrix * (weights * slopes * (1 - slopes) / width)[:, None]
    )
    loss = width * weights @ np.logaddexp(0, margin_violations)
    return np.concatenate([[loss], (weights * slopes) @ design_matrix, hessian.ravel()])


def _objective(
    mean_hinge: np.ndarray, parameters: np.ndarray, nu: float
) -> Derivatives:
    """Evaluate ``|w|^2 / 2 - rho + mean hinge / nu`` and its derivatives for parameters ``[*w, rho]``."""
    parameter_count = len(parameters)
    w, rho = parameters[:-1], parameters[-1]
    loss, gradient, hessian = np.split(mean_hinge / nu, [1, parameter_count + 1])
    return (
        w @ w / 2 - rho + loss[0],
        np.append(w, -1) + gradient,
        np.diag([1.0] * (parameter_count - 1) + [0.0])
        + hessian.reshape(parameter_count, parameter_count),
    )


def _fit_on_coreset(
    embeddings: np.ndarray, weights: np.ndarray, nu: float
) -> np.ndarray:
    """Return warm-start parameters fitted on the coreset with decreasing smoothing widths."""

    def objective(parameters: np.ndarray, width: float) -> Derivatives:
        return _objective(
            _hinge_sums(embeddings, weights / weights.sum(), parameters, width),
            parameters,
            nu,
        )

    parameters = np.zeros(embeddings.shape[1] + 1)
    for width in _SMOOTHING:
        parameters = minimize(
            partial(objective, width=width), parameters, tolerance=1e-7
        )
    return parameters


def _fit_on_all_rows(
    population: Population,
    embed: Callable[[np.ndarray], np.ndarray],
    initial_parameters: np.ndarray,
    nu: float,
) -> np.ndarray:
    """Optimize the parameters on the full dataset, using one Spark pass per step."""
    scaling = population.scaling
    features = list(population.features)

    def objective(parameters: np.ndarray) -> Derivatives:
        def compute_batch_sums(batch: pd.DataFrame) -> np.ndarray:
            embeddings = embed(scaling.standardize(batch[features].to_numpy(float)))
            return _hinge_sums(
                embeddings, batch["weight"].to_numpy(float), parameters, _SMOOTHING[-1]
            )

        return _objective(
            sum_over_batches(population.vectors, compute_batch_sums) / population.size,
            parameters,
            nu,
        )

    return minimize(objective, initial_parameters, tolerance=1e-9)


@dataclass(frozen=True, eq=False)
class OneClassModel:
    """A one-class SVM whose decision function is a weighted sum of landmark kernels minus ``offset``."""

    scaling: Scaling
    gamma: float
    landmarks: np.ndarray
    coefficients: np.ndarray
    offset: float = 0.0

    @classmethod
    def fit(
        cls,
        population: Population,
        seed: int,
        nu: float = 0.2,
        gamma: float = 0.2,
        landmark_count: int = 200,
    ) -> "OneClassModel":
        """Fit a decision boundary that classifies roughly a fraction ``nu`` of the rows as outliers."""
        scaling = population.scaling
        features = list(population.features)
        if not population.size:
            return cls(scaling, gamma, np.zeros((0, len(features))), np.zeros(0))
        coreset, weights = _build_coreset(population, seed)
        landmarks = coreset[
            _select_representatives(coreset, weights, landmark_count)[0]
        ]
        eigenvalues, eigenvectors = np.linalg.eigh(
            _rbf_kernel(landmarks, landmarks, gamma)
        )
        projection = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
            eigenvalues[eigenvalues > 1e-8]
        )

        def embed(points: np.ndarray) -> np.ndarray:
            return _rbf_kernel(points, landmarks, gamma) @ projection

        parameters = _fit_on_all_rows(
            population, embed, _fit_on_coreset(embed(coreset), weights, nu), nu
        )
        model = cls(scaling, gamma, landmarks, projection @ parameters[:-1])
        # With the unsmoothed hinge loss, this percentile is the optimal offset for fixed coefficients.
        kernel_sums = population.vectors.select(
            model._kernel_sum().alias("sum"), "weight"
        )
        return replace(
            model,
            offset=kernel_sums.agg(F.percentile("sum", nu, F.col("weight"))).first()[0],
        )

    def _kernel_sum(self) -> Column:
        scaling = self.scaling
        landmarks = self.landmarks
        gamma = self.gamma
        coefficients = self.coefficients

        def compute_kernel_sum(batch: pd.DataFrame) -> pd.Series:
            kernels = _rbf_kernel(
                scaling.standardize(batch.to_numpy(float)), landmarks, gamma
            )
            return pd.Series((kernels * coefficients).sum(axis=1).round(_DECIMALS))

        return F.pandas_udf(compute_kernel_sum, "double")(
            F.struct(*feature_values(scaling.features))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``svm_score``, which is negative outside the decision boundary, and ``svm_flag``."""
        scored_df = df.withColumn("svm_score", self._kernel_sum() - self.offset)
        return scored_df.withColumn(
            "svm_flag", F.when(F.col("svm_score") < 0, ANOMALOUS).otherwise(ORDINARY)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its scaling to a directory."""
        arrays = {
            "landmarks": self.landmarks.tolist(),
            "coefficients": self.coefficients.tolist(),
        }
        store.save_parameters(
            spark, path, self.scaling, gamma=self.gamma, offset=self.offset, **arrays
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, expected_features: Sequence[str]
    ) -> "OneClassModel":
        """Load a saved model, raising an error if it is missing or was trained on different features."""
        scaling, parameters = store.load_parameters(spark, path, expected_features)
        landmarks = np.reshape(parameters["landmarks"], (-1, len(scaling.features)))
        return cls(
            scaling,
            parameters["gamma"],
            landmarks,
            np.array(parameters["coefficients"]),
            parameters["offset"],
        )
