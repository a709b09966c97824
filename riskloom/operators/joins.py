"""Skew-tolerant joins that use broadcasting and hot key salting."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType

from riskloom.session import get_shuffle_partitions, with_session_options
from riskloom.sources.scratch import TINY_BYTES, estimated_bytes, is_broadcastable

# Minimum row count of a hot key. Only the most frequent keys are salted; any key beyond the cap holds
# under 0.1% of the rows and is joined without salting.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000

# Hot keys are detected from a sample in which a key at the threshold is expected this many times.
_HOT_KEY_SAMPLE_HITS = 100
_SALTS_PER_PARTITION = 4

# Hashing string or nested columns into the salt would prevent Spark from pruning them when otherwise unused.
_NARROW_TYPES = (NumericType, DateType, TimestampNTZType)

# Materialized ids compress well, so this is about a million rows.
_CHECKPOINT_BYTES_PER_TASK = 4 * 1024 * 1024

_NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def hot_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return hashes of the keys too frequent for one task. They affect a join's plan but never its result."""
    if rows.isStreaming or is_broadcastable(rows):
        return []
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS)
    key_counts = (
        rows.select(*on)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*on).alias("key"))
        .count()
    )
    frequent_keys = key_counts.where(F.col("count") >= HOT_KEY_ROWS * fraction).orderBy(
        F.desc("count")
    )
    return [row.key for row in frequent_keys.limit(MAX_HOT_KEYS).collect()]


def is_hot(on: Sequence[str], hot: Sequence[int]) -> Column:
    """Return whether a row's key is among the :func:`hot_keys`."""
    return F.xxhash64(*on).isin(*hot) if hot else F.lit(False)


def _salt_count(rows: DataFrame, on: Sequence[str], hot: Sequence[int]) -> Column:
    salts_per_hot_key = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    return F.when(is_hot(on, hot), salts_per_hot_key).otherwise(1).cast("bigint")


def _add_salt(rows: DataFrame, on: Sequence[str], num_salts: Column) -> DataFrame:
    narrow_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, _NARROW_TYPES)
    ]
    return rows.withColumn(
        "salt",
        F.pmod(F.xxhash64(F.spark_partition_id(), *on, *narrow_columns), num_salts),
    )


def _replicate_for_salts(
    table: DataFrame, rows: DataFrame, on: Sequence[str], num_salts: Column
) -> DataFrame:
    # Equal keys produce the same hash only if they have the same type on both sides.
    aligned = table.withColumns(
        {name: F.col(name).try_cast(rows.schema[name].dataType) for name in on}
    )
    return aligned.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup ``table`` that has few rows per key.

    A table within the session's broadcast threshold is broadcast. Otherwise, hot keys are salted
    across many tasks, and only the table rows for those keys are replicated for each salt.
    The salt hashes the partition id, the join key and the numeric and temporal columns, so even duplicate
    rows are spread out, and a retried task assigns the same salts.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        hot: Precomputed :func:`hot_keys`, for callers that join the same rows many times.
    """
    on = list(on)
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), on, how)
    hot = hot_keys(rows, on) if hot is None else hot
    if not hot:
        return rows.join(table, on, how)
    num_salts = _salt_count(rows, on, hot)
    return (
        _add_salt(rows, on, num_salts)
        .join(_replicate_for_salts(table, rows, on, num_salts), [*on, "salt"], how)
        .drop("salt")
    )


def without_broadcasts(rows: DataFrame) -> DataFrame:
    """Disable automatic broadcast joins for ``rows``, so that only tiny derived tables are broadcast.

    Broadcasts go through the driver, and an iterative algorithm would send a new one on every iteration.
    """
    return with_session_options(rows, _NO_BROADCAST_CONF)


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: Sequence[str], hot: Sequence[int]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs an inner :func:`lookup` of materialized ``rows`` against a given table.

    The rows are shuffled once and cached on the executors, so each join shuffles only its table. If an
    executor is lost, its partitions are recomputed from the materialized rows.
    """
    if is_broadcastable(rows):
        yield lambda table: lookup(rows, table, on, "inner", hot)
        return
    size_bytes = estimated_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        size_bytes // _CHECKPOINT_BYTES_PER_TASK,
        min(size_bytes // TINY_BYTES, cores),
        2,
    )
    keys = [*on, "salt"]
    num_salts = _salt_count(rows, on, hot)
    cached = (
        _add_salt(rows, on, num_salts)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(keys)
        .persist()
    )
    try:
        # Spark uses the partitioning and sort order of cached rows only after the cache is populated.
        cached.count()
        yield lambda table: cached.join(
            _replicate_for_salts(table, rows, on, num_salts), keys
        ).drop("salt")
    finally:
        cached.unpersist()


def as_of_lookup(
    rows: DataFrame, timeline: DataFrame, key: str, day: str, since: str
) -> DataFrame:
    """Left join each row to its key's latest ``timeline`` row with ``since`` on or before ``day``.

    ``timeline`` must have at most one row per key and date. Only the distinct dates of ``rows`` are
    unioned with it, so even a hot key's window partition is bounded by the number of calendar days.
    """
    value_columns = [name for name in timeline.columns if name not in (key, since)]
    changes = timeline.select(
        key, F.col(since).alias(day), F.struct(*value_columns).alias("state")
    )
    merged = changes.unionByName(
        rows.select(key, day).distinct(), allowMissingColumns=True
    )
    is_query = F.col("state").isNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy(day, is_query)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = merged.withColumn(
        "in_force", F.last("state", ignorenulls=True).over(running_window)
    )
    as_of_values = forward_filled.where(
        is_query & F.col("in_force").isNotNull()
    ).select(key, day, "in_force.*")
    return lookup(rows, as_of_values, [key, day])
