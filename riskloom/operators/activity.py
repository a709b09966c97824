"""Per-client transaction metrics and the transaction filters used for monitoring.

Every metric supports partial aggregation before the shuffle, so even a client with a third
of all rows shuffles only one row per task.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.catalog import LARGE_AMOUNT
from riskloom.functions.dates import days_before
from riskloom.functions.money import sum_cents, from_cents, round_amount, to_cents
from riskloom.operators.projection import with_pushdown_barrier

RISK_COUNT_COLUMNS = (
    "cross_border_count",
    "high_risk_cross_border_count",
    "failed_transaction_count",
)
AGGREGATE_COLUMNS = (
    "total_transactions",
    "total_amount",
    "avg_amount",
    "max_amount",
    "min_amount",
    "amount_std",
    *RISK_COUNT_COLUMNS,
)
RECENT_COLUMNS = ("tx_last_7", "tx_last_30", "large_tx_last_7_days")


def is_large() -> Column:
    """Return whether a transaction's amount exceeds the large-amount threshold."""
    return F.col("transaction_amount") > LARGE_AMOUNT


def deduplicate_transactions(
    transactions: DataFrame, *columns: str | Column, client_tasks: int | None = None
) -> DataFrame:
    """Select ``transaction_id`` and the given columns, dropping duplicate rows.

    Args:
        client_tasks: Repartition by ``client_id`` into this many partitions and sort by ``columns``, so that
            downstream per-client steps need no shuffle. Use only when each client's rows fit in one task.
    """
    projected = transactions.select("transaction_id", *columns)
    if client_tasks is None:
        return projected.distinct()
    row_number = F.row_number().over(
        Window.partitionBy(*columns, "transaction_id").orderBy("transaction_id")
    )
    return (
        projected.repartition(client_tasks, "client_id")
        .withColumn("copy", row_number)
        .where("copy = 1")
        .drop("copy")
    )


def filter_dated(transactions: DataFrame) -> DataFrame:
    """Return transactions with a non-null client id and transaction date."""
    with_barrier = with_pushdown_barrier(transactions, "transaction_date")
    return with_barrier.where("client_id IS NOT NULL AND transaction_date IS NOT NULL")


def filter_settled(
    transactions: DataFrame, *columns: str, client_tasks: int | None = None
) -> DataFrame:
    """Return deduplicated, completed transactions that have a client, a date and a positive amount."""
    settled = with_pushdown_barrier(transactions, "transaction_amount").where(
        "status = 'Completed' AND transaction_amount > 0"
    )
    output_columns = "client_id", "transaction_date", "transaction_amount", *columns
    return deduplicate_transactions(
        filter_dated(settled), *output_columns, client_tasks=client_tasks
    )


def filter_transfers(transactions: DataFrame) -> DataFrame:
    """Return settled internal transfers from ``client_id`` to a different client, ``counterparty_id``."""
    is_internal_transfer = (F.col("transaction_type") == "Transfer") & (
        F.col("client_id") != F.col("counterparty_id")
    )
    return filter_settled(transactions.where(is_internal_transfer), "counterparty_id")


def risk_conditions() -> dict[str, Column]:
    """Return the predicate for each all-time risk count. Requires transactions with destination ratings."""
    return {
        "cross_border_count": F.col("is_cross_border") == 1,
        "high_risk_cross_border_count": F.col("cross_border_to_high_risk") == 1,
        "failed_transaction_count": F.col("status") == "Failed",
    }


def signal_conditions() -> dict[str, Column]:
    """Return the predicates counted by the supervised models: the risk conditions and large amounts."""
    return risk_conditions() | {"large_count": is_large()}


def recent_conditions(as_of: date) -> dict[str, Column]:
    """Return the predicate for each recent-activity count. Transactions dated after ``as_of`` count as recent."""
    age_days = days_before(as_of, "transaction_date")
    return {
        "tx_last_7": age_days <= 7,
        "tx_last_30": age_days <= 30,
        "large_tx_last_7_days": (age_days <= 7) & is_large(),
    }


def period_conditions(as_of: date) -> dict[str, Column]:
    """Return the predicate for each windowed risk count. Windows are inclusive and end on ``as_of``."""
    age_days = days_before(as_of, "transaction_date")
    return {
        "failed_30": age_days.between(0, 30) & (F.col("status") == "Failed"),
        "large_7": age_days.between(0, 7) & is_large(),
        "cross_border_90": age_days.between(0, 90) & (F.col("is_cross_border") == 1),
    }


def counts(conditions: dict[str, Column]) -> list[Column]:
    """Build one aggregate per named condition that counts the matching rows."""
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def aggregate_by_client(
    transactions: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate transactions by ``client_id`` and any ``by`` columns, excluding null client ids."""
    return (
        transactions.where(F.col("client_id").isNotNull())
        .groupBy("client_id", *by)
        .agg(*aggregates)
    )


def _amount_totals(amount: Column, cents: Column) -> dict[str, Column]:
    """Build the unrounded aggregates from which the amount metrics are derived."""
    return {
        "amount_count": F.count(amount),
        "cents": sum_cents(cents),
        "squared_deviations": F.coalesce(
            F.var_pop(cents) * F.count(amount), F.lit(0.0)
        ),
        "max_amount": F.max(amount),
        "min_amount": F.min(amount),
    }


def _amount_metrics(totals: Mapping[str, Column] | DataFrame) -> dict[str, Column]:
    """Derive the output metrics from :func:`_amount_totals`, using decimal half-even rounding to cents."""
    count = totals["amount_count"]
    return {
        "total_amount": from_cents(totals["cents"]),
        "avg_amount": from_cents(F.try_divide(totals["cents"], count)),
        "max_amount": round_amount(totals["max_amount"]),
        "min_amount": round_amount(totals["min_amount"]),
        "amount_std": F.when(
            count > 1, from_cents(F.sqrt(totals["squared_deviations"] / (count - 1)))
        ),
    }


def partial_aggregates(
    rated_transactions: DataFrame,
    extra_aggregates: Sequence[Column] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute unrounded per-client aggregates that can be merged losslessly with those of other batches."""
    amount = F.col("transaction_amount")
    return aggregate_by_client(
        rated_transactions.withColumn("cents", to_cents(amount)),
        F.count("*").alias("total_transactions"),
        *(
            total.alias(name)
            for name, total in _amount_totals(amount, F.col("cents")).items()
        ),
        *counts(risk_conditions()),
        *extra_aggregates,
        by=by,
    )


def finalize_aggregates(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the output metrics from the result of :func:`partial_aggregates`."""
    return totals.withColumns(_amount_metrics(totals)).select(
        "client_id", *AGGREGATE_COLUMNS, *extra_columns
    )


def conditional_aggregates(row_filter: Column, as_of: date) -> dict[str, Column]:
    """Build an aggregate for every transaction metric in a profile, restricted to rows matching ``row_filter``."""
    amount = F.when(row_filter, F.col("transaction_amount"))
    conditions = (
        {"total_transactions": row_filter}
        | risk_conditions()
        | recent_conditions(as_of)
    )
    count_aggregates = {
        name: F.count_if(row_filter & condition)
        for name, condition in (conditions | period_conditions(as_of)).items()
    }
    return count_aggregates | _amount_metrics(_amount_totals(amount, to_cents(amount)))


def client_aggregates(
    rated_transactions: DataFrame, extra_conditions: dict[str, Column] | None = None
) -> DataFrame:
    """Compute volume, amount statistics, risk counts and any extra counts per client in a single pass."""
    extra_conditions = extra_conditions or {}
    return finalize_aggregates(
        partial_aggregates(rated_transactions, counts(extra_conditions)),
        *extra_conditions,
    )


def client_activity(
    rated_transactions: DataFrame, as_of: date, with_periods: bool = False
) -> DataFrame:
    """Compute a client profile's transaction metrics: aggregates, recent activity and optional windowed counts."""
    return client_aggregates(
        rated_transactions,
        recent_conditions(as_of) | (period_conditions(as_of) if with_periods else {}),
    )
