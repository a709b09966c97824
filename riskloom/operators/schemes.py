"""Detection of rule evasion patterns: structuring, smurfing, round trips and circular transfers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.catalog import LARGE_AMOUNT
from riskloom.functions.dates import daily_range_window
from riskloom.functions.flags import sum_or_zero
from riskloom.functions.money import to_cents
from riskloom.functions.names import normalize_email
from riskloom.operators.activity import is_large, filter_settled, filter_transfers
from riskloom.operators.graphs import triangles
from riskloom.operators.joins import lookup
from riskloom.operators.matching import match_next_by_amount
from riskloom.operators.similarity import similar_sets
from riskloom.sources.scratch import materialize_if_needed

# Deposits between this amount and the large-amount threshold count as near-threshold.
NEAR_THRESHOLD_AMOUNT = 9_000

# Transfers below this amount are too small to be flagged individually.
SMALL_AMOUNT = 3_000

# Minimum fraction of the original amount for a subsequent transaction to count as the same funds.
MIN_AMOUNT_RATIO = Fraction(9, 10)


def _small_transfers(transactions: DataFrame) -> DataFrame:
    small_transfers = filter_transfers(transactions).where(
        F.col("transaction_amount") < SMALL_AMOUNT
    )
    return small_transfers.withColumnRenamed("counterparty_id", "receiver_id")


def is_near_threshold_deposit() -> Column:
    """Return a predicate for deposits just under the large-amount threshold."""
    return (F.col("transaction_type") == "Deposit") & F.col(
        "transaction_amount"
    ).between(NEAR_THRESHOLD_AMOUNT, LARGE_AMOUNT)


def structuring(
    transactions: DataFrame, days: int = 7, min_deposits: int = 3
) -> DataFrame:
    """Find rolling ``days``-day windows in which a client makes at least ``min_deposits`` near-threshold deposits."""
    amount = F.col("transaction_amount")
    window = daily_range_window("client_id", "window_end").rangeBetween(1 - days, 0)
    return (
        filter_settled(transactions.where(is_near_threshold_deposit()))
        .groupBy("client_id", F.col("transaction_date").alias("window_end"))
        .agg(F.count("*").alias("count"), F.sum(to_cents(amount)).alias("cents"))
        .select(
            "client_id",
            "window_end",
            F.min("window_end").over(window).alias("first_date"),
            F.sum("count").over(window).alias("deposit_count"),
            (F.sum("cents").over(window) / 100).alias("total_amount"),
        )
        .where(F.col("deposit_count") >= min_deposits)
    )


def fan_in(
    transactions: DataFrame, clients: DataFrame, days: int = 7, min_senders: int = 5
) -> DataFrame:
    """Find rolling ``days``-day windows in which one account receives small transfers from many senders.

    Senders are counted by grouping rather than collected into an array, so there is no limit per receiver.
    """
    daily_totals = materialize_if_needed(
        _small_transfers(transactions)
        .groupBy("receiver_id", "transaction_date", "client_id")
        .agg(
            F.count("*").alias("count"),
            F.sum(to_cents(F.col("transaction_amount"))).alias("cents"),
        )
    )
    join_keys = ["receiver_id", "window_end"]
    window = daily_range_window("receiver_id").rangeBetween(1 - days, 0)
    group_cols = [*join_keys, "transfer_count", "total_amount"]
    # The sum of daily sender counts is an upper bound on distinct senders, which prunes most windows cheaply.
    candidate_windows = (
        daily_totals.groupBy("receiver_id", "transaction_date")
        .agg(
            F.count("*").alias("senders"),
            F.sum("count").alias("count"),
            F.sum("cents").alias("cents"),
        )
        .select(
            "receiver_id",
            F.col("transaction_date").alias("window_end"),
            F.sum("senders").over(window).alias("most_senders"),
            F.sum("count").over(window).alias("transfer_count"),
            (F.sum("cents").over(window) / 100).alias("total_amount"),
        )
        .where(F.col("most_senders") >= min_senders)
        .select(group_cols)
    )
    window_end = F.date_add("transaction_date", F.col("later"))
    sender_windows = daily_totals.withColumn(
        "later", F.explode(F.lit(list(range(days))))
    ).select("receiver_id", window_end.alias("window_end"), "client_id")
    senders = materialize_if_needed(
        lookup(sender_windows, candidate_windows, join_keys, "inner").distinct()
    )
    emails = clients.select("client_id", normalize_email(F.col("email")).alias("email"))
    is_shared_email = F.col("email").isNotNull() & (F.col("count") > 1)
    return (
        lookup(senders, emails, ["client_id"])
        .groupBy(*group_cols, "email")
        .count()
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("sender_count"),
            sum_or_zero(F.when(is_shared_email, F.col("count"))).alias(
                "related_senders"
            ),
        )
        .where(F.col("sender_count") >= min_senders)
        .select(
            *join_keys,
            "sender_count",
            "transfer_count",
            "total_amount",
            "related_senders",
        )
    )


def coordinated_senders(
    transactions: DataFrame, min_shared: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Find pairs of clients that repeatedly send small transfers to the same receivers on the same days."""
    small_transfers = _small_transfers(transactions)
    events = small_transfers.select(
        F.col("client_id").alias("owner"), "receiver_id", "transaction_date"
    ).distinct()
    date_range_exprs = F.min("transaction_date").alias("first_date"), F.max(
        "transaction_date"
    ).alias("last_date")
    pairs = similar_sets(events, min_shared, min_similarity, *date_range_exprs)
    return pairs.withColumnsRenamed(
        {"a": "client_a", "b": "client_b", "shared": "shared_occasions"}
    )


def round_trips(transactions: DataFrame, days: int = 7) -> DataFrame:
    """Match each transfer to the first reverse transfer that returns all or nearly all of it within ``days`` days."""
    transfers = filter_transfers(transactions).select(
        "client_id",
        "counterparty_id",
        F.unix_date("transaction_date").cast("bigint").alias("time"),
        F.col("transaction_id").alias("id"),
        F.col("transaction_amount").alias("amount"),
    )
    reverse_transfers = transfers.toDF(
        "counterparty_id", "client_id", "time", "id", "amount"
    )
    matches = match_next_by_amount(
        transfers,
        reverse_transfers,
        ["client_id", "counterparty_id"],
        days,
        (MIN_AMOUNT_RATIO, Fraction(1)),
        same_time=True,
    )
    return matches.select(
        F.col("id").alias("transaction_id"),
        "client_id",
        "counterparty_id",
        F.date_from_unix_date("time").alias("transaction_date"),
        F.col("amount").alias("transaction_amount"),
        F.col("match_id").alias("return_id"),
        F.col("match_amount").alias("return_amount"),
        (F.col("match_time") - F.col("time")).cast("int").alias("days_to_return"),
    )


def circles(transactions: DataFrame, days: int = 14) -> DataFrame:
    """Find cycles of large transfers that return to the sender through two other clients within ``days`` days.

    Dates are bucketed into periods of ``days + 1`` days. A cycle ends in the period in which it starts or
    in the next, so each period's graph has one edge per client pair with a short array of dates.
    """

    def get_period(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / (days + 1))

    def earliest_on_or_after(dates_col: str, min_date: Column) -> Column:
        return F.array_min(
            F.filter(dates_col, lambda transfer_date: transfer_date >= min_date)
        )

    large_transfers = materialize_if_needed(
        filter_transfers(transactions).where(is_large())
    )
    period = get_period("transaction_date")
    edges = (
        large_transfers.withColumn("layer", F.explode(F.array(period, period - 1)))
        .groupBy(
            "layer",
            F.col("client_id").alias("src"),
            F.col("counterparty_id").alias("dst"),
        )
        .agg(F.collect_set("transaction_date").alias("load"))
    )
    cycles = (
        triangles(edges)
        .withColumn("opened_on", F.explode("load_ab"))
        .where(get_period("opened_on") == F.col("layer"))
        .withColumn(
            "closed_on",
            earliest_on_or_after(
                "load_ca", earliest_on_or_after("load_bc", F.col("opened_on"))
            ),
        )
        .where(F.datediff("closed_on", "opened_on") <= days)
        .select(
            *(F.col(vertex).alias(f"client_{vertex}") for vertex in "abc"),
            "opened_on",
            "closed_on",
        )
    )
    opening_transfers = large_transfers.select(
        F.col("transaction_id").alias("opening_id"),
        F.col("client_id").alias("client_a"),
        F.col("counterparty_id").alias("client_b"),
        F.col("transaction_date").alias("opened_on"),
        F.col("transaction_amount").alias("opening_amount"),
    )
    return lookup(
        opening_transfers, cycles, ["client_a", "client_b", "opened_on"], "inner"
    ).select(
        "opening_id",
        "client_a",
        "client_b",
        "client_c",
        "opened_on",
        "opening_amount",
        "closed_on",
    )
