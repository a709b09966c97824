"""Streaming alerts that depend on a client's other postings within a time window.

Relevant postings are kept in a history table rather than in per-client state, which would send all
rows for a high-volume client to one task. Each micro-batch recomputes the alerts that its postings
can affect, so a late posting also corrects subsequent alerts.
"""

import math
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import to_calendar_date, duration_to_micros, to_micros
from riskloom.operators import velocity
from riskloom.operators.joins import lookup
from riskloom.settings import DEFAULTS, Settings, StreamSettings
from riskloom.sources.deliveries import KeyedTable
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import TRANSACTIONS
from riskloom.sources.scratch import materialize
from riskloom.streaming.running import for_each_batch


def _time_bucket(time_col: str, lookback: timedelta) -> Column:
    """Return a timestamp's bucket index, using buckets of width ``lookback``."""
    return F.floor(to_micros(F.col(time_col)) / duration_to_micros(lookback))


def _build_affected_spans(batch_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Build the time spans affected by new postings, at most three per client and ``period``.

    Bucketing gives a posting that arrives months late its own span instead of widening the others.
    """
    spans_df = batch_df.groupBy(
        "client_id", _time_bucket("posted_at", lookback).alias("period")
    ).agg(
        F.min("posted_at").alias("first_new"),
        (F.min("posted_at") - lookback).alias("since"),
        (F.max("posted_at") + lookback).alias("until"),
    )
    return spans_df.withColumn(
        "period", F.explode(F.sequence(F.col("period") - 1, F.col("period") + 1))
    )


def _join_spans(
    df: DataFrame, time_col: str, spans_df: DataFrame, lookback: timedelta
) -> DataFrame:
    return lookup(
        df.withColumn("period", _time_bucket(time_col, lookback)),
        spans_df,
        ["client_id", "period"],
        "inner",
    )


def add_to_history(
    batch_df: DataFrame,
    folder: str,
    lookback: timedelta,
    time_col: str = "posted_at",
    also_near: date | None = None,
) -> DataFrame:
    """Append a batch to a history table partitioned by day.

    Returns only the partitions within ``lookback`` before or after a batch row or ``also_near``.
    """
    dated_df = batch_df.withColumn("day", to_calendar_date(time_col))
    dated_df.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(
        folder
    )
    margin_days = math.ceil(lookback / timedelta(days=1))
    batch_days = [day for (day,) in dated_df.select("day").distinct().collect()]
    anchor_days = [*batch_days, also_near] if batch_days and also_near else batch_days
    ordinals = {
        day.toordinal() + offset
        for day in anchor_days
        for offset in range(-margin_days, margin_days + 1)
    }
    days = [
        str(date.fromordinal(ordinal))
        for ordinal in sorted(ordinals)
        if 0 < ordinal <= date.max.toordinal()
    ]
    reader = batch_df.sparkSession.read.schema(batch_df.schema)
    return reader.parquet(f"{folder}/day={{{','.join(days)}}}") if days else batch_df


def _maintain_alerts(
    postings: DataFrame,
    detect_alerts: Callable[[DataFrame], DataFrame],
    lookback: timedelta,
    alert_id: str,
    alert_time: str,
    outputs: Outputs,
    name: str,
    pace: StreamSettings,
) -> DataFrame:
    """Incrementally maintain the result of ``detect_alerts`` over all postings received so far.

    ``detect_alerts`` may look back at most ``lookback`` from each alert, and new postings must never retract one.
    """
    alerts = KeyedTable(outputs.spark, outputs.path(name), [alert_id])
    history_path = outputs.path(f"{name}_history")

    def upsert_alerts(delivery: str, batch_df: DataFrame) -> None:
        # A replayed batch is appended again, then deduplicated along with any other duplicate rows.
        history_df = add_to_history(batch_df, history_path, lookback)
        spans_df = materialize(_build_affected_spans(batch_df, lookback))
        in_range_df = _join_spans(history_df, "posted_at", spans_df, lookback).where(
            "posted_at BETWEEN since AND until"
        )
        detected_df = detect_alerts(
            materialize(in_range_df.select(batch_df.columns).distinct())
        )
        # Skip alerts before the first new posting: they are unchanged and their lookback was only partly read.
        affected_df = _join_spans(detected_df, alert_time, spans_df, lookback).where(
            f"{alert_time} BETWEEN first_new AND until"
        )
        alerts.upsert(delivery, affected_df.select(detected_df.columns).distinct())

    for_each_batch(postings, outputs, name, pace, upsert_alerts)
    return alerts.read()


def stream_failed_velocity_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Raise an alert for each failed transaction at which the client's 30-day failure count exceeds three."""
    feed = Inputs(spark, input_dir).stream(
        TRANSACTIONS, settings.stream.files_per_batch
    )
    return _maintain_alerts(
        velocity.failures(feed),
        velocity.failure_alerts,
        velocity.FAILURE_WINDOW,
        alert_id="transaction_id",
        alert_time="posted_at",
        outputs=Outputs(spark, output_dir),
        name="failed_velocity_alerts",
        pace=settings.stream,
    )


def stream_pass_through_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Raise an alert when 90% to 100% of a large deposit leaves the account within two days."""
    feed = Inputs(spark, input_dir).stream(
        TRANSACTIONS, settings.stream.files_per_batch
    )
    return _maintain_alerts(
        velocity.pass_through_flows(feed),
        velocity.pass_through_alerts,
        velocity.PASS_THROUGH_WINDOW,
        alert_id="outflow_id",
        alert_time="outflow_posted_at",
        outputs=Outputs(spark, output_dir),
        name="pass_through_alerts",
        pace=settings.stream,
    )
