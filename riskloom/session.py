"""Helpers for creating a Spark session, cloning it with config overrides and sharing it across threads."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when all of one side's partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketch aggregations hold hundreds of groups; above this threshold Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Jobs generate more classes than the default cache size of 100, and loops reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs, which can also run on any existing session."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**_SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    """Clone the session with SQL config overrides. Threads using the original session are unaffected."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(options)
    )


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind ``df`` to another session. Its expressions keep the evaluation modes they were resolved with."""
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_cls.ofRows(spark._jsparkSession, df._jdf.queryExecution().analyzed()),
        spark,
    )


def with_session_options(df: DataFrame, options: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a session from :func:`clone_session`, so ``options`` apply to all downstream operations."""
    return bind_to_session(df, clone_session(df.sparkSession, options))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so small stages do not leave the cluster idle.

    Returns their results in order. If one fails, the others still finish before the error is raised.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_expensive_stage_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages with high task startup overhead, such as Python or stateful streaming."""
    num_partitions = get_shuffle_partitions(spark)
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )
