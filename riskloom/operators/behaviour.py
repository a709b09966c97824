"""Per-client behavioural baselines and deviations from them.

Transactions of skewed clients are pre-aggregated by day or destination before any window function runs.
Window partitions are thus bounded by the number of days or destinations, even for a client with a third of all rows.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import daily_range_window, to_calendar_date
from riskloom.functions.money import money_sum, to_cents
from riskloom.operators.activity import (
    filter_dated,
    deduplicate_transactions,
    filter_settled,
)
from riskloom.operators.enrichment import with_rated_name, with_rating
from riskloom.operators.joins import hot_keys, is_hot, lookup
from riskloom.operators.ranks import percentiles
from riskloom.session import get_shuffle_partitions
from riskloom.sources.scratch import TASK_BYTES, estimated_bytes, materialize_if_needed

SPENDING_TYPES = ("Withdrawal", "Transfer", "Investment")

_CLIENT_DAY = ["client_id", "transaction_date"]
_CLIENT_DESTINATION = ["client_id", "destination_country"]
_AMOUNT_PERCENTILES = {"median_amount": 0.5, "p90_amount": 0.9}


def _with_gaps_and_visits(df: DataFrame, count: Column) -> DataFrame:
    """Add ``gap`` (days since the last active day, on each day's first row) and ``visits`` (count per destination)."""
    previous_day = F.lag("transaction_date").over(
        Window.partitionBy("client_id").orderBy("transaction_date")
    )
    destination_count = F.sum(
        F.when(F.col("destination_country").isNotNull(), count).otherwise(0)
    )
    with_gaps = df.withColumn("gap", F.datediff("transaction_date", previous_day))
    return with_gaps.withColumns(
        {
            "gap": F.nullif("gap", F.lit(0)),
            "visits": destination_count.over(Window.partitionBy(_CLIENT_DESTINATION)),
        }
    )


def _behaviour_aggregates() -> list[Column]:
    """Build aggregates over :func:`_with_gaps_and_visits` for activity frequency and the most frequent destination."""
    return [
        (F.count("gap") + 1).alias("active_days"),
        F.percentile("gap", 0.5).alias("median_gap_days"),
        F.min(
            F.struct((-F.col("visits")).alias("minus_count"), "destination_country")
        ).alias("usual"),
    ]


def _regular_client_baselines(transactions: DataFrame) -> DataFrame:
    """Compute baselines in a single shuffle for clients whose rows fit in one task."""
    base_partitions = max(
        get_shuffle_partitions(transactions.sparkSession),
        estimated_bytes(transactions) // TASK_BYTES,
    )
    # Each task sorts by day, by destination and by amount, so use partitions a third of the usual size.
    settled = filter_settled(
        transactions, "destination_country", client_tasks=3 * base_partitions
    )
    enriched = _with_gaps_and_visits(settled, F.lit(1))
    return percentiles(
        enriched,
        ["client_id"],
        "transaction_amount",
        _AMOUNT_PERCENTILES,
        small_groups=True,
        further=_behaviour_aggregates(),
    )


def _skewed_client_baselines(transactions: DataFrame) -> DataFrame:
    """Compute baselines for skewed clients from amount buckets and counts per day and per destination."""
    settled = materialize_if_needed(
        filter_settled(transactions, "destination_country").drop("transaction_id")
    )
    amount_stats = percentiles(
        settled, ["client_id"], "transaction_amount", _AMOUNT_PERCENTILES
    )
    counts = settled.groupingSets(
        [_CLIENT_DAY, _CLIENT_DESTINATION], *_CLIENT_DAY, "destination_country"
    ).count()
    behaviour_stats = (
        _with_gaps_and_visits(counts, F.col("count"))
        .groupBy("client_id")
        .agg(*_behaviour_aggregates())
    )
    # Rebalancing shuffles only one row per client and keeps both sides' upstream sorts out of the join stage.
    return amount_stats.hint("rebalance", "client_id").join(
        behaviour_stats.hint("rebalance", "client_id"), "client_id"
    )


def baselines(transactions: DataFrame) -> DataFrame:
    """Compute each client's exact median and p90 amount, activity frequency and most frequent destination.

    Only clients with too many rows for one task incur the extra shuffles that distribute them across tasks.
    """
    is_skewed = is_hot(["client_id"], hot_keys(transactions, ["client_id"]))
    metrics = _regular_client_baselines(transactions.where(~is_skewed)).unionByName(
        _skewed_client_baselines(transactions.where(is_skewed))
    )
    destination_count = -F.col("usual.minus_count")
    return metrics.select(
        "client_id",
        F.col("group_size").alias("transaction_count"),
        "median_amount",
        "p90_amount",
        "active_days",
        "median_gap_days",
        F.col("usual.destination_country").alias("usual_destination"),
        F.when(destination_count > 0, destination_count / F.col("group_size")).alias(
            "usual_destination_share"
        ),
    )


def amount_deviations(
    transactions: DataFrame,
    lookback_days: int = 90,
    min_history: int = 10,
    z_threshold: float = 3,
) -> DataFrame:
    """Return transactions whose amount z-score against the client's prior ``lookback_days`` exceeds ``z_threshold``."""
    settled = materialize_if_needed(filter_settled(transactions))
    amount = F.col("transaction_amount")
    daily = settled.groupBy(_CLIENT_DAY).agg(
        F.count("*").alias("count"),
        F.sum(amount).alias("total"),
        F.var_pop(amount).alias("variance"),
        F.min(amount).alias("least"),
        F.max(amount).alias("most"),
    )
    lookback_window = daily_range_window("client_id").rangeBetween(-lookback_days, -1)
    history = daily.select(
        *_CLIENT_DAY,
        "most",
        F.sum("count").over(lookback_window).alias("baseline_count"),
        (
            F.sum("total").over(lookback_window) / F.sum("count").over(lookback_window)
        ).alias("baseline_mean"),
        (
            F.min("least").over(lookback_window) < F.max("most").over(lookback_window)
        ).alias("varies"),
        F.collect_list(F.struct("count", "total", "variance"))
        .over(lookback_window)
        .alias("days"),
    )
    mean = F.col("baseline_mean")
    count = F.col("baseline_count")
    # Compute deviations directly from the mean; subtracting sums of squares would cause
    # catastrophic cancellation for large, nearly equal amounts.
    squared_deviations = F.aggregate(
        "days",
        F.lit(0.0),
        lambda acc, day: acc
        + day["count"] * (day["variance"] + (day["total"] / day["count"] - mean) ** 2),
    )
    outlier_days = (
        history.where((count >= min_history) & F.col("varies") & (F.col("most") > mean))
        .withColumn("baseline_std", F.sqrt(F.try_divide(squared_deviations, count - 1)))
        .where(F.try_divide(F.col("most") - mean, F.col("baseline_std")) > z_threshold)
        .select(*_CLIENT_DAY, count, mean, "baseline_std")
    )
    return (
        lookup(settled, outlier_days, _CLIENT_DAY, "inner")
        .withColumn("z_score", F.try_divide(amount - mean, F.col("baseline_std")))
        .where(F.col("z_score") > z_threshold)
        .select(
            "transaction_id",
            *_CLIENT_DAY,
            amount,
            count,
            mean,
            "baseline_std",
            "z_score",
        )
    )


def detect_bursts(
    transactions: DataFrame,
    lookback_days: int = 90,
    min_count: int = 4,
    z_threshold: float = 4,
) -> DataFrame:
    """Find days whose transaction count far exceeds the client's recent daily rate under a Poisson model."""
    client_window = daily_range_window("client_id")
    prior_count = F.coalesce(
        F.sum("day_count").over(client_window.rangeBetween(-lookback_days, -1)),
        F.lit(0),
    )
    count = F.col("day_count")
    rate = F.col("daily_rate")
    return (
        deduplicate_transactions(filter_dated(transactions), *_CLIENT_DAY)
        .groupBy(_CLIENT_DAY)
        .agg(F.count("*").alias("day_count"))
        .select(
            "*",
            prior_count.alias("prior_count"),
            (prior_count / lookback_days).alias("daily_rate"),
            F.datediff(
                "transaction_date", F.lag("transaction_date").over(client_window)
            ).alias("quiet_days"),
        )
        .where((count >= min_count) & (count > rate + z_threshold * F.sqrt(rate)))
    )


def new_destinations(
    transactions: DataFrame, ratings: DataFrame, min_history: int = 10
) -> DataFrame:
    """Find each client's first payment date to a rated country, given at least ``min_history`` prior transactions."""
    settled = with_rated_name(
        filter_settled(transactions, "destination_country"),
        ratings,
        "destination_country",
        "rated",
    )
    daily = settled.groupBy(
        *_CLIENT_DAY, F.col("rated").alias("destination_country")
    ).agg(
        F.count("*").alias("count"),
        money_sum(F.col("transaction_amount")).alias("amount"),
    )
    prior_count = F.sum("count").over(
        daily_range_window("client_id").rangeBetween(Window.unboundedPreceding, -1)
    )
    first_payments = (
        daily.withColumn("earlier", prior_count)
        .where(F.col("destination_country").isNotNull())
        .groupBy("client_id", "destination_country")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.min_by("earlier", "transaction_date").alias("prior_count"),
            F.min_by("amount", "transaction_date").alias("first_day_amount"),
        )
        .where(F.col("prior_count") >= min_history)
    )
    rated = with_rating(first_payments, ratings, "destination_country", "destination")
    return rated.select(*first_payments.columns, "destination_risk_level")


def seasonal_profiles(transactions: DataFrame) -> DataFrame:
    """Compare each client's share of spending per calendar month with the bank-wide share."""
    monthly = materialize_if_needed(
        filter_settled(
            transactions.where(F.col("transaction_type").isin(*SPENDING_TYPES))
        )
        .groupBy("client_id", F.month("transaction_date").alias("month_of_year"))
        .agg(money_sum(F.col("transaction_amount")).alias("month_amount"))
    )
    amount = F.col("month_amount")
    month_shares = (
        F.sum(F.when(F.col("month_of_year") == month, amount)) / F.sum(amount)
        for month in range(1, 13)
    )
    bank_shares = (
        monthly.agg(F.array(*month_shares).alias("shares"))
        .select(F.posexplode("shares").alias("position", "bank_share"))
        .select((F.col("position") + 1).alias("month_of_year"), "bank_share")
    )
    return (
        monthly.withColumn(
            "client_share", amount / F.sum(amount).over(Window.partitionBy("client_id"))
        )
        .join(F.broadcast(bank_shares), "month_of_year", "left")
        .select(*monthly.columns, "client_share", "bank_share")
        .withColumn("seasonal_index", F.col("client_share") / F.col("bank_share"))
    )


def shifts_after_review(
    transactions: DataFrame,
    cases: DataFrame,
    as_of: date,
    window_days: int = 30,
    min_count: int = 5,
    min_ratio: int = 3,
) -> DataFrame:
    """Compare client activity in the ``window_days`` before and after each case opened, and classify the shift."""
    opened_cases = cases.where(F.col("client_id").isNotNull()).select(
        "case_id", "client_id", to_calendar_date("opened_at").alias("opened_on")
    )
    settled = filter_settled(transactions).select(
        "client_id",
        F.col("transaction_date").alias("opened_on"),
        to_cents(F.col("transaction_amount")).alias("cents"),
    )
    # Union the opening dates in as placeholder rows to avoid joining cases to transactions.
    daily = (
        settled.unionByName(opened_cases, allowMissingColumns=True)
        .groupBy("client_id", "opened_on")
        .agg(
            F.count("cents").alias("count"),
            F.sum("cents").alias("cents"),
            F.count("case_id").alias("cases"),
        )
    )
    metrics = {}
    for period, (start, end) in {
        "before": (-window_days, -1),
        "after": (1, window_days),
    }.items():
        window = daily_range_window("client_id", "opened_on").rangeBetween(start, end)
        metrics[f"count_{period}"] = F.coalesce(F.sum("count").over(window), F.lit(0))
        metrics[f"amount_{period}"] = (
            F.coalesce(F.sum("cents").over(window), F.lit(0)) / 100
        )
    case_activity = (
        daily.withColumns(metrics)
        .where(F.col("cases") > 0)
        .select("client_id", "opened_on", *metrics)
    )
    count_before = F.col("count_before")
    count_after = F.col("count_after")
    shift = (
        F.when(F.col("opened_on") > as_of - timedelta(days=window_days), "too_early")
        .when(
            (count_before >= min_count) & (count_before >= min_ratio * count_after),
            "dropped",
        )
        .when(
            (count_after >= min_count) & (count_after >= min_ratio * count_before),
            "surged",
        )
        .otherwise("steady")
    )
    return lookup(opened_cases, case_activity, ["client_id", "opened_on"]).select(
        *opened_cases.columns, *metrics, shift.alias("shift")
    )
