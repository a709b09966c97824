"""Explain isolation forest scores with exact Shapley values and local linear surrogate models.

Both are computed in parallel, once per distinct feature vector, and then joined back to the rows.
"""

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.models.anomaly import ANOMALOUS, AnomalyModel
from riskloom.models.features import Population
from riskloom.operators.ranks import percentiles
from riskloom.session import get_expensive_stage_partitions

_VECTORS_PER_BATCH = 512


def _explain_vectors(
    population: Population,
    vectors: DataFrame,
    explain: Callable[[np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Apply ``explain`` to ``vectors`` in batches and return the features with its output columns."""
    points = vectors.select(*population.features)

    def explain_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                chunk = batch[start : start + _VECTORS_PER_BATCH]
                yield chunk.assign(**explain(chunk.to_numpy(float)))

    repartitioned = points.repartition(
        get_expensive_stage_partitions(population.spark), *population.features
    )
    return repartitioned.mapInPandas(
        explain_batches, StructType([*points.schema, *StructType.fromDDL(schema)])
    )


def median_vector(population: Population) -> np.ndarray:
    """Return each feature's median over all rows, using the lower median for an even row count."""
    double_vectors = population.vectors.withColumns(
        {name: F.col(name).cast("double") for name in population.features}
    )
    values = double_vectors.unpivot(
        "weight", list(population.features), "feature", "value"
    )
    medians = percentiles(
        values, ["feature"], "value", {"median": 0.5}, "weight", interpolate=False
    )
    median_by_feature = {row.feature: row.median for row in medians.collect()}
    return np.array([median_by_feature.get(name, 0.0) for name in population.features])


def shapley_weights(num_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all feature coalitions as boolean masks, and each coalition's signed weight in each Shapley value."""
    masks = np.array(list(itertools.product((False, True), repeat=num_features)))
    num_others = masks.sum(axis=1, keepdims=True) - masks
    weight_by_size = np.array(
        [
            1 / (num_features * math.comb(num_features - 1, size))
            for size in range(num_features)
        ]
    )
    return masks, np.where(masks, 1, -1) * weight_by_size[num_others]


def shapley_values(
    df: DataFrame, key: str, population: Population, model: AnomalyModel
) -> DataFrame:
    """Return one row per input row and feature, with its score contribution relative to the median baseline."""
    baseline = median_vector(population)
    score_fn = model.anomaly_scores
    masks, weights = shapley_weights(len(baseline))

    def explain(points: np.ndarray) -> dict:
        masked_points = np.where(masks, points[:, None, :], baseline)
        scores = score_fn(masked_points.reshape(-1, len(baseline))).reshape(
            len(points), -1
        )
        contributions = np.where(points == baseline, 0.0, scores @ weights)
        return {
            "shares": list(contributions),
            "ml_anomaly_score": scores[:, -1],
            "baseline_score": scores[:, 0],
        }

    schema = "shares array<double>, ml_anomaly_score double, baseline_score double"
    explanations = _explain_vectors(population, population.vectors, explain, schema)
    feature_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("feature_value"),
            F.lit(float(baseline[index])).alias("baseline_value"),
            F.col("shares")[index].alias("contribution"),
        )
        for index, name in enumerate(population.features)
    )
    return population.spread(explanations, df, key).select(
        key, F.inline(F.array(*feature_structs)), "ml_anomaly_score", "baseline_score"
    )


def _fit_weighted_regressions(
    offsets: np.ndarray, scores: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit one weighted least-squares regression per row, of its neighbours' ``scores`` on their ``offsets`` from it.

    Returns the slopes, the prediction at the row itself, and the R-squared.
    """
    mean_offset = weights @ offsets
    mean_score = scores @ weights
    inputs = (offsets - mean_offset[:, None, :]) * np.sqrt(weights)[:, None]
    targets = (scores - mean_score[:, None]) * np.sqrt(weights)
    norms = np.linalg.norm(inputs, axis=1)
    norms[norms == 0] = np.inf
    slopes = (
        np.einsum("rfn,rn->rf", np.linalg.pinv(inputs / norms[:, None, :]), targets)
        / norms
    )
    residuals = targets - np.einsum("rnf,rf->rn", inputs, slopes)
    r_squared = 1 - (residuals**2).sum(axis=1) / np.maximum(
        (targets**2).sum(axis=1), 1e-18
    )
    return slopes, mean_score - (mean_offset * slopes).sum(axis=1), r_squared


def fit_local_surrogates(
    df: DataFrame,
    key: str,
    population: Population,
    model: AnomalyModel,
    seed: int,
    num_neighbours: int = 256,
    kernel_width: float = 0.75,
) -> DataFrame:
    """Fit a local linear surrogate of the forest for each flagged row, returning one row per flagged row and feature.

    As in LIME (Ribeiro, Singh and Guestrin, 2016), the forest scores synthetic neighbours of the row, and
    a proximity-weighted regression is fitted to those scores. Each neighbour interpolates every feature
    by a random fraction towards a sampled row. This keeps neighbours within the range of the data and
    makes them informative even for extreme outliers, where the forest's score is locally constant.

    The surrogate is ``intercept`` plus the sum of ``coefficient`` times the feature value. ``effect`` is a
    feature's contribution relative to its mean, ``local_score`` is the prediction for the row itself,
    and ``local_fit`` is the weighted R-squared over the neighbours.
    """
    num_features = len(population.features)
    score_fn = model.anomaly_scores
    sampled_rows = (
        population.samples(1, num_neighbours, seed).drop("sample_id").collect()
    )
    reference_points = np.resize(
        np.array(sorted(sampled_rows), dtype=float), (num_neighbours, num_features)
    )
    step_fractions = np.random.default_rng(seed).beta(
        0.5, 0.5, (num_neighbours, num_features)
    )
    step_fractions[0] = 0
    kernel_weights = np.exp(-(step_fractions**2).mean(axis=1) / kernel_width**2)
    kernel_weights /= kernel_weights.sum()

    def explain(points: np.ndarray) -> dict:
        offsets = step_fractions * (reference_points - points[:, None, :])
        scores = score_fn(
            (points[:, None, :] + offsets).reshape(-1, num_features)
        ).reshape(len(points), -1)
        slopes, local_scores, r_squared = _fit_weighted_regressions(
            offsets, scores, kernel_weights
        )
        return {
            "slopes": list(slopes),
            "intercept": local_scores - (points * slopes).sum(axis=1),
            "local_score": local_scores,
            "local_fit": r_squared,
            "ml_anomaly_score": scores[:, 0],
        }

    flagged = model.score(population.vectors).where(
        F.col("ml_anomaly_flag") == ANOMALOUS
    )
    schema = "slopes array<double>, intercept double, local_score double, local_fit double, ml_anomaly_score double"
    explanations = _explain_vectors(population, flagged, explain, schema)
    feature_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("feature_value"),
            F.col("slopes")[index].alias("coefficient"),
            (F.col("slopes")[index] * (F.col(name) - model.scaling.means[index])).alias(
                "effect"
            ),
        )
        for index, name in enumerate(population.features)
    )
    return (
        population.spread(explanations, df, key)
        .where(F.col("slopes").isNotNull())
        .select(
            key,
            F.inline(F.array(*feature_structs)),
            "intercept",
            "local_score",
            "local_fit",
            "ml_anomaly_score",
        )
    )
