"""Feature engineering for the anomaly models, and the table of distinct feature vectors they train on."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.flags import to_flag
from riskloom.operators.activity import RISK_COUNT_COLUMNS, is_large
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import materialize, create_parameter_table

CLIENT_FEATURES = (
    "kyc_status_encoded",
    *RISK_COUNT_COLUMNS,
    "client_country_aml_score",
)
TRANSACTION_FEATURES = (
    "large_tx_flag",
    "dest_high_risk",
    "cross_border_to_high_risk",
    "very_large_withdrawal_flag",
)

# Ordinal encoding of KYC statuses by increasing risk. Any other status, including null, is treated as pending.
STATUS_CODES = {"Verified": 0, "Pending": 1, "Under Review": 2}

_SHARDS = 1024


def with_client_features(profiles: DataFrame) -> DataFrame:
    """Add the encoded KYC status, the only client feature not already in the profiles."""
    codes = (
        F.when(F.col("kyc_status") == status, code)
        for status, code in STATUS_CODES.items()
    )
    return profiles.withColumn(
        "kyc_status_encoded", F.coalesce(*codes, F.lit(STATUS_CODES["Pending"]))
    )


def with_transaction_features(transactions: DataFrame) -> DataFrame:
    """Add the remaining binary features to transactions that already have destination risk ratings."""
    return transactions.withColumns(
        {
            "large_tx_flag": to_flag(is_large()),
            "dest_high_risk": to_flag(F.col("destination_risk_level") == "High"),
            "very_large_withdrawal_flag": to_flag(
                is_large() & (F.col("transaction_type") == "Withdrawal")
            ),
        }
    )


def feature_values(features: Sequence[str]) -> list[Column]:
    """Return the feature columns as model inputs, with nulls replaced by 0."""
    return [F.coalesce(name, F.lit(0)).alias(name) for name in features]


def feature_bitmask(features: Sequence[str]) -> Column:
    """Pack binary features into an integer, with the first feature as the most significant bit."""
    return sum(
        value * 2**power
        for power, value in enumerate(reversed(feature_values(features)))
    )


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation, which is 0 for a constant feature."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def z_columns(self, names: Sequence[str]) -> list[Column]:
        """Return the features as z-score columns aliased to ``names``. Constant features map to 0."""
        column_specs = zip(
            names,
            feature_values(self.features),
            self.means,
            self.deviations,
            strict=True,
        )
        return [
            ((value - mean) / stddev if stddev else F.lit(0.0)).alias(name)
            for name, value, mean, stddev in column_specs
        ]

    def standardize(self, points: np.ndarray) -> np.ndarray:
        """Return z-scores for an array with one column per feature. Constant features map to 0."""
        stddevs = np.array(self.deviations)
        return (points - np.array(self.means)) / np.where(stddevs > 0, stddevs, np.inf)


class Population:
    """The distinct feature vectors of a DataFrame, weighted by row count.

    Features are flags and small counts, so even a very large table has few distinct vectors. Models
    operate on these vectors in Spark, and the input rows are only counted.

    Attributes:
        vectors: A materialized DataFrame of the features, their ``weight`` and a ``vector_id``.
    """

    def __init__(
        self, df: DataFrame, features: Sequence[str], weight: str | None = None
    ) -> None:
        """Count the rows of ``df`` per feature vector, or sum the ``weight`` column if one is given."""
        self.spark = df.sparkSession
        self.features = tuple(features)
        vector_counts = df.groupBy(*feature_values(features)).agg(
            F.sum(weight or F.lit(1)).alias("weight")
        )
        self.vectors = materialize(
            vector_counts.withColumn("vector_id", F.monotonically_increasing_id())
        )
        self._shard = F.pmod(F.xxhash64(*features), F.lit(_SHARDS)).alias("shard")

    @cached_property
    def _shards(self) -> list:
        """Row count, vector count, feature sums and sums of squares for each of a fixed number of shards."""
        values = [F.col(name).cast("double") for name in self.features]
        shard_stats = self.vectors.groupBy(self._shard).agg(
            F.sum("weight").alias("rows"),
            F.count("*").alias("vectors"),
            F.array(*(F.sum(F.col("weight") * value) for value in values)).alias(
                "sums"
            ),
            F.array(
                *(F.sum(F.col("weight") * value * value) for value in values)
            ).alias("squares"),
        )
        return sorted(shard_stats.collect())

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(shard.rows for shard in self._shards)

    @property
    def vector_count(self) -> int:
        """The number of distinct vectors."""
        return sum(shard.vectors for shard in self._shards)

    @cached_property
    def scaling(self) -> Scaling:
        """The feature means and standard deviations over all rows.

        Features are integers, so their sums are exact, and ``Fraction`` keeps the variance exact too.
        """
        row_count = max(self.size, 1)
        means = []
        stddevs = []
        for index in range(len(self.features)):
            mean = (
                sum(Fraction(shard.sums[index]) for shard in self._shards) / row_count
            )
            mean_square = (
                sum(Fraction(shard.squares[index]) for shard in self._shards)
                / row_count
            )
            means.append(float(mean))
            stddevs.append(math.sqrt(max(0, mean_square - mean**2)))
        return Scaling(self.features, tuple(means), tuple(stddevs))

    def samples(self, num_samples: int, sample_size: int, seed: int) -> DataFrame:
        """Draw ``num_samples`` independent uniform samples of feature rows without replacement, keyed by ``sample_id``.

        Row indices are sampled and then mapped to vectors by cumulative weight. The samples therefore
        depend on the seed and the data, but not on row order or partitioning.
        """
        sample_size = min(sample_size, self.size)
        rng = np.random.default_rng(seed)
        row_indices = np.concatenate(
            [
                rng.choice(self.size, sample_size, replace=False)
                for _ in range(num_samples)
            ]
        )
        shard_offsets = np.cumsum([0] + [shard.rows for shard in self._shards])
        shard_indices = np.searchsorted(shard_offsets, row_indices, side="right") - 1
        draws = {
            "sample_id": np.repeat(np.arange(num_samples), sample_size),
            "shard": np.array([shard.shard for shard in self._shards], dtype=np.int64)[
                shard_indices
            ],
            "number": row_indices - shard_offsets[shard_indices],
        }
        fixed_size_draws = create_parameter_table(
            self.spark, draws, "sample_id int, shard bigint, number bigint"
        )
        shard_window = Window.partitionBy("shard").orderBy(*self.features)
        row_ranges = self.vectors.select("*", self._shard).withColumn(
            "end", F.sum("weight").over(shard_window)
        )
        in_range = F.col("number").between(
            F.col("end") - F.col("weight"), F.col("end") - 1
        )
        return (
            row_ranges.join(F.broadcast(fixed_size_draws), "shard")
            .where(in_range)
            .select("sample_id", *self.features)
        )

    def spread(self, results: DataFrame, df: DataFrame, *columns: str) -> DataFrame:
        """Join per-vector ``results`` back to the given columns of ``df``, using the features as the join key."""
        return lookup(
            df.select(*columns, *feature_values(self.features)), results, self.features
        )
