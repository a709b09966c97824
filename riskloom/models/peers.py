"""Cluster clients into peer groups by transaction behaviour, using a Gaussian mixture model.

The mixture is fitted to all clients by expectation-maximization. Each pass aggregates every group's moments
on the executors, so only a few small matrices reach the driver. Several initializations share each pass,
and the one with the highest likelihood is kept.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.flags import to_flag
from riskloom.models import store
from riskloom.models.features import Scaling
from riskloom.models.newton import sum_over_batches
from riskloom.operators.activity import filter_settled
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import materialize

FEATURES = ("log_count", "mean_log_amount", "cross_border_share", "cash_share")
OUTLIER_DISTANCE_THRESHOLD = 3.5

# Added to each variance to keep the covariance invertible for a group of identical clients.
_RIDGE = 0.01
_NUM_INITS = 6

# Parameters are rounded to this many decimals so that they do not depend on summation order.
_DECIMALS = 9


def build_peer_features(rated_transactions: DataFrame) -> DataFrame:
    """Aggregate settled transactions per client: log count, mean log amount, cross-border share and cash share."""
    # Decimal sums are exact, so clients with the same amounts get the same mean.
    log_amount = F.log("transaction_amount").cast("decimal(20, 15)")
    features = (
        F.log(F.count("*")),
        F.avg(log_amount).cast("double"),
        F.avg("is_cross_border"),
        F.avg(to_flag(F.col("transaction_type").isin("Deposit", "Withdrawal"))),
    )
    settled_df = filter_settled(
        rated_transactions, "is_cross_border", "transaction_type"
    )
    return settled_df.groupBy("client_id").agg(*features).toDF("client_id", *FEATURES)


class Gaussians(NamedTuple):
    """Sizes, means and covariances of Gaussian components. Any leading axes index separate mixtures."""

    sizes: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> "Gaussians":
        """Estimate the components from the sums computed by :func:`_weighted_moments`."""
        sizes = moments[..., 0, 0]
        mean_moments = moments / np.maximum(sizes, 1e-9)[..., None, None]
        means = mean_moments[..., 0, 1:]
        covariances = (
            mean_moments[..., 1:, 1:]
            - means[..., :, None] * means[..., None, :]
            + _RIDGE * np.eye(means.shape[-1])
        )
        return cls(sizes, means, covariances)

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared Mahalanobis distance from each component to each point."""
        offsets = points - self.means[..., None, :]
        return np.sum(offsets @ np.linalg.inv(self.covariances) * offsets, axis=-1)

    def log_densities(self, points: np.ndarray) -> np.ndarray:
        """Return the log of each component's size-weighted density at each point, up to a constant."""
        with np.errstate(divide="ignore"):
            log_coefficients = (
                np.log(self.sizes) - np.linalg.slogdet(self.covariances)[1] / 2
            )
        return log_coefficients[..., None] - self.squared_distances(points) / 2


def _weighted_moments(responsibilities: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return each component's weighted sum of the outer products of ``[1, *point]``, as one flat array."""
    augmented = np.column_stack([np.ones(len(points)), points])
    return (
        responsibilities
        @ (augmented[:, :, None] * augmented[:, None, :]).reshape(len(points), -1)
    ).ravel()


def _compute_sufficient_stats(
    scaling: Scaling, mixtures: Gaussians, batch: pd.DataFrame
) -> np.ndarray:
    points = scaling.standardize(batch.to_numpy())
    log_densities = mixtures.log_densities(points)
    log_likelihoods = np.logaddexp.reduce(log_densities, axis=1, keepdims=True)
    return np.append(
        log_likelihoods.sum(axis=2),
        _weighted_moments(np.exp(log_densities - log_likelihoods), points),
    )


def _hard_assignment_moments(
    scaling: Scaling, mixture: Gaussians, batch: pd.DataFrame
) -> np.ndarray:
    points = scaling.standardize(batch.to_numpy())
    return _weighted_moments(
        np.eye(len(mixture.sizes))[:, mixture.log_densities(points).argmax(axis=0)],
        points,
    )


def _fit_scaling(points: DataFrame) -> tuple[Scaling, int]:
    stddevs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
        for name in FEATURES
    )
    means = (F.coalesce(F.avg(name), F.lit(0.0)) for name in FEATURES)
    means, stddevs, count = points.agg(
        F.array(*means), F.array(*stddevs), F.count("*")
    ).first()
    return Scaling(FEATURES, tuple(means), tuple(stddevs)), count


@dataclass(frozen=True)
class PeerModel:
    """Fitted peer groups.

    Attributes:
        mixture: Assigns each client to the group with the highest density at its standardized features.
        groups: Gaussians refitted to each group's assigned clients, used to measure distances.
    """

    scaling: Scaling
    mixture: Gaussians
    groups: Gaussians

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        groups: int = 8,
        tolerance: float = 2e-3,
        seed: int = 0,
    ) -> "PeerModel":
        """Fit at most ``groups`` peer groups to the materialized output of :func:`build_peer_features`.

        Stops when no initialization improves its mean log-likelihood by at least ``tolerance``.
        """
        points = features.select(*FEATURES)
        dim = len(FEATURES)
        scaling, count = _fit_scaling(points)
        if not count:
            return cls(
                scaling,
                *[Gaussians(np.ones(1), np.zeros((1, dim)), np.eye(dim)[None])] * 2
            )
        sampled_points = (
            points.distinct()
            .orderBy(F.xxhash64(F.lit(seed), *FEATURES))
            .take(_NUM_INITS * groups)
        )
        means = np.resize(
            scaling.standardize(np.array(sampled_points)), (_NUM_INITS, groups, dim)
        )
        mixtures = Gaussians(
            np.full(means.shape[:2], count / groups),
            means,
            np.eye(dim) + 0 * means[..., None],
        )
        best_log_likelihoods = np.full(_NUM_INITS, -np.inf)
        while True:
            mixtures = Gaussians(*(array.round(_DECIMALS) for array in mixtures))
            log_likelihoods, moments = np.split(
                sum_over_batches(
                    points, partial(_compute_sufficient_stats, scaling, mixtures)
                ),
                [_NUM_INITS],
            )
            log_likelihoods = np.round(log_likelihoods / count, _DECIMALS)
            if np.all(log_likelihoods < best_log_likelihoods + tolerance):
                break
            best_log_likelihoods = np.maximum(best_log_likelihoods, log_likelihoods)
            mixtures = Gaussians.from_moments(
                moments.reshape(_NUM_INITS, groups, dim + 1, dim + 1)
            )
        mixture = Gaussians(*(array[log_likelihoods.argmax()] for array in mixtures))
        moments = sum_over_batches(
            points, partial(_hard_assignment_moments, scaling, mixture)
        )
        clusters = Gaussians.from_moments(moments.reshape(groups, dim + 1, dim + 1))
        return cls(
            scaling,
            *(
                Gaussians(*(array[clusters.sizes > 0] for array in gaussians))
                for gaussians in (mixture, clusters)
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaling and both sets of Gaussians."""
        parameters = {
            name: [array.tolist() for array in getattr(self, name)]
            for name in ("mixture", "groups")
        }
        store.save_parameters(spark, path, self.scaling, **parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PeerModel":
        """Load a model written by :meth:`save`."""
        scaling, parameters = store.load_parameters(spark, path, FEATURES)
        return cls(
            scaling,
            **{
                name: Gaussians(*map(np.array, values))
                for name, values in parameters.items()
            }
        )

    def place(self, features: DataFrame) -> DataFrame:
        """Add each client's ``peer_group``, ``group_size``, ``peer_distance`` and ``unusual`` flag.

        Each group is identified by its smallest client id in ``features``.
        """
        scaling = self.scaling
        mixture = self.mixture
        groups = self.groups

        def assign_group(*columns: pa.Array) -> pa.Array:
            points = scaling.standardize(np.column_stack(columns))
            group_indices = mixture.log_densities(points).argmax(axis=0)
            distances = np.sqrt(
                groups.squared_distances(points)[group_indices, np.arange(len(points))]
            )
            return pa.StructArray.from_arrays(
                [group_indices, distances], ["number", "peer_distance"]
            )

        assignment = F.arrow_udf(assign_group, "number bigint, peer_distance double")(
            *FEATURES
        )
        assigned_df = materialize(
            features.withColumn("found", assignment).select(
                *features.columns, "found.*"
            )
        )
        group_stats = assigned_df.groupBy("number").agg(
            F.min("client_id").alias("peer_group"), F.count("*").alias("group_size")
        )
        is_outlier = (F.col("peer_distance") > OUTLIER_DISTANCE_THRESHOLD).alias(
            "unusual"
        )
        enriched_df = lookup(assigned_df, materialize(group_stats), ["number"])
        return enriched_df.select(
            *features.columns, "peer_group", "group_size", "peer_distance", is_outlier
        )
