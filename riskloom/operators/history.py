"""Point-in-time client profiles and historical rule breaches."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import daily_range_window, to_calendar_date
from riskloom.functions.flags import is_verified
from riskloom.functions.money import to_cents
from riskloom.operators import activity
from riskloom.operators.activity import (
    filter_dated,
    deduplicate_transactions,
    is_large,
    filter_settled,
)
from riskloom.operators.joins import as_of_lookup
from riskloom.sources.scratch import materialize_if_needed


def document_timeline(documents: DataFrame) -> DataFrame:
    """Return the effective document per client and upload date, and whether any upload that day was verified."""
    valid_documents = documents.where(
        F.col("client_id").isNotNull() & F.col("upload_date").isNotNull()
    )
    return valid_documents.groupBy("client_id", "upload_date").agg(
        F.max("document_id").alias("document_id"),
        F.max_by("verification_status", "document_id").alias("doc_verification_status"),
        F.bool_or(is_verified("verification_status")).alias("any_verified"),
    )


def unverified_transactions(transactions: DataFrame, documents: DataFrame) -> DataFrame:
    """Return settled transactions made with no verified document in effect, with the next verification date."""
    uploads = materialize_if_needed(document_timeline(documents))
    # A sentinel row before all dates lets transactions that precede every upload find their next verification.
    sentinels = (
        uploads.select("client_id")
        .distinct()
        .withColumn("upload_date", F.expr("DATE '0001-01-01' - 1"))
    )
    lookahead = (
        Window.partitionBy("client_id")
        .orderBy(F.desc("upload_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = (
        uploads.unionByName(sentinels, allowMissingColumns=True)
        .withColumn(
            "next_verified_on",
            F.min(F.when(F.col("any_verified"), F.col("upload_date"))).over(lookahead),
        )
        .drop("any_verified")
    )
    settled = materialize_if_needed(filter_settled(transactions))
    return (
        as_of_lookup(
            settled, timeline, "client_id", "transaction_date", since="upload_date"
        )
        .where(~is_verified("doc_verification_status"))
        .select(
            *settled.columns,
            "document_id",
            "doc_verification_status",
            "next_verified_on",
        )
    )


def large_transaction_episodes(
    transactions: DataFrame, lookback_days: int = 7, threshold: int = 5
) -> DataFrame:
    """Find runs of consecutive days on which a client's rolling large transaction count exceeds ``threshold``.

    The rolling window covers each day and the ``lookback_days`` days before it.
    """
    daily = (
        deduplicate_transactions(
            filter_dated(transactions.where(is_large())),
            "client_id",
            "transaction_date",
            "transaction_amount",
        )
        .groupBy("client_id", "transaction_date")
        .agg(
            F.count("*").alias("count"),
            F.sum(to_cents(F.col("transaction_amount"))).alias("cents"),
        )
        .withColumn(
            "nearby",
            F.sum("count").over(
                daily_range_window("client_id").rangeBetween(
                    -lookback_days, lookback_days
                )
            ),
        )
        .where(F.col("nearby") > threshold)
    )
    is_transaction_day = F.col("age") == 0
    breaches = (
        daily.withColumn("age", F.explode(F.lit(list(range(lookback_days + 1)))))
        .groupBy("client_id", F.date_add("transaction_date", F.col("age")).alias("day"))
        .agg(
            F.sum("count").alias("count"),
            F.sum("cents").alias("cents"),
            F.sum(F.when(is_transaction_day, F.col("count")).otherwise(0)).alias(
                "own_count"
            ),
            F.sum(F.when(is_transaction_day, F.col("cents")).otherwise(0)).alias(
                "own_cents"
            ),
        )
        .where(F.col("count") > threshold)
    )

    def sum_over_episode(name: str) -> Column:
        """Sum the first day's lookback total and each day's own contribution."""
        return F.min_by(F.col(name) - F.col(f"own_{name}"), "day") + F.sum(
            f"own_{name}"
        )

    return (
        breaches.withColumn(
            "run",
            F.unix_date("day")
            - F.row_number().over(daily_range_window("client_id", "day")),
        )
        .groupBy("client_id", "run")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.max("count").alias("peak_count"),
            sum_over_episode("count").alias("transaction_count"),
            (sum_over_episode("cents") / 100).alias("total_amount"),
        )
        .drop("run")
    )


def point_in_time_profiles(
    clients: DataFrame,
    documents: DataFrame,
    rated: DataFrame,
    as_of_dates: Sequence[date],
    metrics: Collection[str],
) -> DataFrame:
    """Return the requested ``metrics`` for each ``as_of`` date and each client registered by then.

    Only transactions posted and documents uploaded by that date are included. All dates are aggregated
    in a single pass, so the feed is read and shuffled once regardless of the number of dates.
    """
    aggregates = [F.count("*").alias("postings")]
    statuses = []
    snapshots = []
    for index, as_of in enumerate(as_of_dates):
        metric_exprs = activity.conditional_aggregates(
            to_calendar_date("posted_at") <= as_of, as_of
        )
        names = [name for name in metric_exprs if name in metrics]
        aggregates += [metric_exprs[name].alias(f"{name}_{index}") for name in names]
        document = F.when(
            F.col("upload_date") <= as_of,
            F.struct("upload_date", "document_id", "verification_status"),
        )
        statuses.append(
            F.max(document)["verification_status"].alias(
                f"doc_verification_status_{index}"
            )
        )
        fields = (
            F.col(f"{name}_{index}").alias(name)
            for name in (*names, "doc_verification_status")
        )
        snapshots.append(F.struct(F.lit(as_of).alias("as_of"), *fields))
    client_metrics = activity.aggregate_by_client(rated, *aggregates)
    return (
        clients.join(client_metrics, "client_id", "left")
        .fillna(0, client_metrics.columns[1:])
        .join(documents.groupBy("client_id").agg(*statuses), "client_id", "left")
        .select(*clients.columns, F.inline(F.array(*snapshots)))
        .where(
            F.col("registration_date").isNull()
            | (F.col("registration_date") <= F.col("as_of"))
        )
    )


def with_score_change(snapshots: DataFrame) -> DataFrame:
    """Add the score change since the client's previous snapshot, or null for the first snapshot."""
    previous_score = F.lag("total_risk_score").over(
        daily_range_window("client_id", "as_of")
    )
    return snapshots.withColumn(
        "score_change", F.round(F.col("total_risk_score") - previous_score, 2)
    )
