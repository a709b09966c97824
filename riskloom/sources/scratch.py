"""Intermediate tables materialized to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.session import is_local, get_shuffle_partitions, with_session_options
from riskloom.sources.files import exists, get_file_system_and_path, replacing

# Tables up to this size count as broadcastable even when automatic broadcast joins are disabled,
# so that joining the country ratings never shuffles the feed.
TINY_BYTES = 128 * 1024

# Compressed data expands about tenfold when a task sorts or groups it.
TASK_BYTES = 16 * 1024 * 1024

# Upstream shuffle files are not needed once a table is materialized, so delete them immediately instead
# of at the next garbage collection. A pipeline's peak disk usage is then that of its largest step.
SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MATERIALIZE_OPTIONS = SHUFFLE_CLEANUP_OPTIONS | {
    "spark.sql.parquet.compression.codec": "zstd"
}

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_block", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/riskloom-{purpose}-{uuid.uuid4().hex}"


def materialize_with_metrics(
    rows: DataFrame, metrics: Sequence[Column], partition_by: Sequence[str] = ()
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    spark = rows.sparkSession
    folder = new_scratch_path(rows.sparkSession, "scratch")
    output_df = with_session_options(rows, _MATERIALIZE_OPTIONS)
    observation = Observation()
    if metrics:
        output_df = output_df.observe(
            observation, *(metric.alias(str(i)) for i, metric in enumerate(metrics))
        )
    replacing(output_df).partitionBy(*partition_by).parquet(folder)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    else:
        file_system, hadoop_path = get_file_system_and_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df, [observation.get[str(i)] for i in range(len(metrics))]


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write rows to a scratch table to compute them once and truncate lineage. It is deleted on application exit."""
    return materialize_with_metrics(rows, (), partition_by)[0]


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count all rows, or only those matching ``condition``."""
    materialized_df, (count,) = materialize_with_metrics(
        rows, [F.count("*") if condition is None else F.count_if(condition)]
    )
    return materialized_df, count


def read_partition(materialized_df: DataFrame, column: str, value: str) -> DataFrame:
    """Read one partition of a :func:`materialize` result, without the partition column.

    The partition folder is read directly because Spark would estimate a filtered table at its full size.
    """
    spark = materialized_df.sparkSession
    folder = f"{_materialized_folders[materialized_df]}/{column}={value}"
    rows = materialized_df.where(F.col(column) == value).drop(column)
    return (
        spark.read.schema(rows.schema).parquet(folder)
        if exists(spark, folder)
        else rows
    )


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = get_file_system_and_path(spark, folder)
    file_system.delete(hadoop_path, True)


def release(*tables: DataFrame) -> None:
    """Delete :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if folder := _materialized_folders.pop(table, None):
            _delete_folder(table.sparkSession, folder)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables created by :func:`materialize` inside a ``with`` block when the block exits.

    Yields a function for materializing results that must outlive the block.
    """
    created_folders = []
    outer_context = copy_context()
    token = _scoped_folders.set(created_folders)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            _delete_folder(spark, folder)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, in bytes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold or ``TINY_BYTES``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= max(threshold, TINY_BYTES)


def small_task_options(*tables: DataFrame) -> dict[str, str]:
    """Return SQL options that cap task size, so that the task count scales with the stored tables.

    Each task reads ``TASK_BYTES`` of input, or one row group, with one shuffle partition per ``TASK_BYTES``.
    Shuffled keys compress even better, so partitions are coalesced to only a quarter of that size.
    File splits are determined by the session that loaded a table, so reload the tables under these options.
    """
    spark = tables[0].sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES // 4,
    }
    size_options = {
        option: str(min(limit, parse_bytes(spark.conf.get(option))))
        for option, limit in limits.items()
    }
    num_splits = sum(map(estimated_bytes, tables)) // TASK_BYTES
    return size_options | {
        "spark.sql.shuffle.partitions": str(
            max(num_splits, get_shuffle_partitions(spark))
        )
    }


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is small enough that recomputing is cheaper."""
    return rows if is_broadcastable(rows) else materialize(rows)


def create_parameter_table(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from columns of model parameters or other fixed-size data."""
    return spark.createDataFrame(pa.table(dict(columns)), StructType.fromDDL(schema))
