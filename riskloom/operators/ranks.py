"""Exact ranks and percentiles of groups that are too large for one task.

Spark's ``percentile`` and a plain window both shuffle a whole group to one task. This module first
splits each group into narrow value buckets. A histogram over the bounded number of buckets gives each
bucket's row offset, so sorting is only needed within a bucket.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup
from riskloom.sources.scratch import materialize

_BUCKETS_PER_DOUBLING = 256
_MIN_EXPONENT = -1075


def _log_bucket(value_col: str) -> Column:
    """Return a monotonically non-decreasing log-scale bucket ID, with a relative bucket width of about 0.3%."""
    shifted_log2 = F.log2(F.abs(value_col)) - _MIN_EXPONENT
    return F.when(F.col(value_col) == 0, 0).otherwise(
        F.signum(value_col) * F.floor(shifted_log2 * _BUCKETS_PER_DOUBLING)
    )


def _exclusive_cumsum(weight_col: str, window: WindowSpec) -> Column:
    return F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(weight_col)


def _bucket_values(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None
) -> DataFrame:
    """Aggregate to one row per key and value to avoid skew from frequent values, then assign buckets."""
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight_col or F.lit(1)).alias("weight"))
    )
    return counts.withColumn("band", _log_bucket(value_col).cast("int"))


def _histogram(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    return (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("band_size"))
        .withColumn(
            "band_start", _exclusive_cumsum("band_size", group_window.orderBy("band"))
        )
        .withColumn("group_size", F.sum("band_size").over(group_window))
    )


def _bucketed_ranks(
    bucketed: DataFrame, buckets: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each distinct value in the given buckets with its group's count of lower-valued rows."""
    values = lookup(bucketed, buckets.drop("band_size"), [*keys, "band"], "inner")
    local_offset = _exclusive_cumsum(
        "weight", Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    return values.select(
        *keys,
        value_col,
        "weight",
        "group_size",
        (F.col("band_start") + local_offset).alias("below")
    )


def _window_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None
) -> DataFrame:
    """Compute the rank columns of :func:`_bucketed_ranks` per row, sorting each group in a single task."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null = df.where(
        reduce(operator.and_, (F.col(name).isNotNull() for name in (*keys, value_col)))
    )
    weighted = non_null.withColumn(
        "weight", F.col(weight_col) if weight_col else F.lit(1)
    )
    group_size = F.sum("weight").over(unbounded_window)
    rank_offset = _exclusive_cumsum("weight", window)
    return weighted.withColumns({"group_size": group_size, "below": rank_offset})


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return ``weight``, ``group_size`` and the count of lower-valued rows (``below``) per non-null key and value.

    Args:
        weight_col: Frequency weight column giving the number of rows each input row represents.
    """
    bucketed = _bucket_values(df, keys, value_col, weight_col)
    return _bucketed_ranks(bucketed, _histogram(bucketed, keys), keys, value_col)


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight_col: str | None = None,
    interpolate: bool = True,
    small_groups: bool = False,
    further: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per non-null key with its ``group_size`` and an exact percentile per named probability.

    Args:
        weight_col: Frequency weight column giving the number of rows each input row represents.
        interpolate: Whether to interpolate linearly between adjacent values instead of taking the lower one.
        small_groups: Whether each group can be sorted in one task. Skips bucketing and needs only one shuffle.
        further: With ``small_groups``, additional aggregates to compute in the same pass over rows with a
            non-null value.
    """
    target_ranks = {
        name: (F.col("group_size") - 1) * probability
        for name, probability in probabilities.items()
    }
    if small_groups:
        ranked = _window_ranks(df, keys, value_col, weight_col)
    else:
        required_ranks = F.array(
            *(
                round_fn(rank)
                for rank in target_ranks.values()
                for round_fn in (F.floor, F.ceil)
            )
        )
        bucket_start = F.col("band_start")
        bucketed = _bucket_values(df, keys, value_col, weight_col)
        buckets = _histogram(bucketed, keys).where(
            F.exists(
                required_ranks,
                lambda rank: rank.between(
                    bucket_start, bucket_start + F.col("band_size") - 1
                ),
            )
        )
        ranked = _bucketed_ranks(bucketed, buckets, keys, value_col)

    def value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                rank.between(F.col("below"), F.col("below") + F.col("weight") - 1),
                F.col(value_col),
            )
        )

    def compute_percentile(rank: Column) -> Column:
        lower = value_at_rank(F.floor(rank))
        return (
            lower + (value_at_rank(F.ceil(rank)) - lower) * (rank - F.floor(rank))
            if interpolate
            else lower
        )

    percentile_exprs = (
        compute_percentile(rank).alias(name) for name, rank in target_ranks.items()
    )
    return ranked.groupBy(*keys, "group_size").agg(*percentile_exprs, *further)


def with_range_buckets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by an ordering that must have no ties, and add the ascending partition ID as ``stretch``.

    A window partitioned by key and ``stretch`` stays bounded however skewed the key's rows are in time,
    and one summary row per bucket propagates its result to the next. Range boundaries are sampled, so
    the result is materialized to give all consumers the same buckets.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("stretch", F.spark_partition_id())
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``position``.

    Spark applies the group limit in every task before the shuffle, so no task receives a whole large group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)
