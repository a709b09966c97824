"""Velocity alerts: repeated failed transactions and rapid pass-through of deposits."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.catalog import LARGE_AMOUNT
from riskloom.functions.dates import from_micros, duration_to_micros, to_micros
from riskloom.operators.activity import is_large
from riskloom.operators.matching import match_next_by_amount
from riskloom.operators.ranks import with_range_buckets
from riskloom.operators.schemes import MIN_AMOUNT_RATIO

FAILURE_WINDOW = timedelta(hours=720)
PASS_THROUGH_WINDOW = timedelta(hours=48)

_CLIENT_BUCKET_KEYS = ["client_id", "stretch"]


def failures(transactions: DataFrame) -> DataFrame:
    """Select failed transactions with a client ID as input for :func:`failure_alerts`."""
    failed = transactions.where(
        F.col("client_id").isNotNull() & (F.col("status") == "Failed")
    )
    return failed.select("transaction_id", "client_id", "posted_at")


def failure_alerts(failed: DataFrame, limit: int = 3) -> DataFrame:
    """Return the distinct failures at which a client's count within :data:`FAILURE_WINDOW` exceeds ``limit``.

    Each failure emits two events: +1 when posted and -1 when it expires one window later. The count is
    the running sum of these events, and the earliest failure in the window is the next to expire. Both
    are computed per range bucket, so even a burst of failures at one timestamp is spread over many tasks.
    """
    posted_at = F.col("posted_at")
    is_expiry = F.col("expires")
    order_cols = ["time", "expires", "transaction_id"]
    events = failed.where(posted_at.isNotNull()).withColumn(
        "expires", F.explode(F.lit([False, True]))
    )
    events = events.withColumn(
        "time", F.when(is_expiry, posted_at + FAILURE_WINDOW).otherwise(posted_at)
    )
    events = with_range_buckets(events, ["client_id", *order_cols])
    net_count = F.sum(F.when(is_expiry, -1).otherwise(1))
    first_expiring = F.min(F.when(is_expiry, posted_at))

    client_window = Window.partitionBy("client_id")
    bucket_window = Window.partitionBy(_CLIENT_BUCKET_KEYS)
    later_buckets_window = client_window.orderBy(F.desc("stretch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_carryover = (
        events.groupBy(_CLIENT_BUCKET_KEYS)
        .agg(net_count.alias("balance"), first_expiring.alias("first_expiring"))
        .select(
            *_CLIENT_BUCKET_KEYS,
            (
                F.sum("balance").over(client_window.orderBy("stretch"))
                - F.col("balance")
            ).alias("opening_balance"),
            F.min("first_expiring").over(later_buckets_window).alias("expiring_later"),
        )
    )
    asc_window = bucket_window.orderBy(order_cols)
    desc_window = bucket_window.orderBy(*map(F.desc, order_cols))
    return (
        events.join(bucket_carryover, _CLIENT_BUCKET_KEYS)
        .withColumn(
            "failed_count", F.col("opening_balance") + net_count.over(asc_window)
        )
        .withColumn(
            "first_failed_at",
            F.coalesce(first_expiring.over(desc_window), "expiring_later"),
        )
        .where(~is_expiry & (F.col("failed_count") > limit))
        .select(*failed.columns, "failed_count", "first_failed_at")
    )


def pass_through_flows(transactions: DataFrame) -> DataFrame:
    """Select large deposits, and outflows large enough to match one, as input for :func:`pass_through_alerts`."""
    is_inflow = (F.col("transaction_type") == "Deposit") & is_large()
    meets_min_amount = F.col("transaction_amount") >= float(
        MIN_AMOUNT_RATIO * LARGE_AMOUNT
    )
    is_outflow = (
        F.col("transaction_type").isin("Withdrawal", "Transfer") & meets_min_amount
    )
    is_completed_flow = (
        (F.col("status") == "Completed")
        & F.col("client_id").isNotNull()
        & (is_inflow | is_outflow)
    )
    return transactions.where(is_completed_flow).select(
        "transaction_id",
        "client_id",
        "posted_at",
        "transaction_amount",
        is_inflow.alias("is_inflow"),
    )


def pass_through_alerts(flows: DataFrame) -> DataFrame:
    """Return the distinct outflows that move almost all of a recent inflow, each with its latest matching inflow."""
    # Reverse the order of times and IDs so that a forward match finds the latest preceding inflow.
    reversed_flows = flows.select(
        "client_id",
        "is_inflow",
        (-to_micros(F.col("posted_at"))).alias("time"),
        F.bitwise_not("transaction_id").alias("id"),
        F.col("transaction_amount").alias("amount"),
    )
    matched = match_next_by_amount(
        reversed_flows.where(~F.col("is_inflow")),
        reversed_flows.where("is_inflow"),
        ["client_id"],
        duration_to_micros(PASS_THROUGH_WINDOW),
        (Fraction(1), 1 / MIN_AMOUNT_RATIO),
        same_time=False,
    )
    return matched.select(
        F.bitwise_not("id").alias("outflow_id"),
        "client_id",
        F.col("amount").alias("outflow_amount"),
        from_micros(-F.col("time")).alias("outflow_posted_at"),
        F.bitwise_not("match_id").alias("inflow_id"),
        F.col("match_amount").alias("inflow_amount"),
    )
