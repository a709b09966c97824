"""Survival analysis of right-censored client waiting times."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(
    durations: DataFrame, group_col: str, duration_col: str, ended: str
) -> DataFrame:
    """Compute ``at_risk``, ``events``, ``censored`` and Kaplan-Meier ``survival`` per group and duration.

    Dropping censored rows or treating them as events would both underestimate waiting times, so they
    stay at risk for as long as they were observed. Rows are aggregated per day first, so the number of
    distinct days bounds the window partition of even the largest group.

    Args:
        ended: Name of a boolean column that is true if the event occurred and false if the row is censored.
    """
    count_aggs = F.count_if(ended).alias("events"), F.count_if(~F.col(ended)).alias(
        "censored"
    )
    window = Window.partitionBy(group_col)
    at_risk = (
        F.sum(F.col("events") + F.col("censored"))
        .over(window.orderBy(F.desc(duration_col)))
        .alias("at_risk")
    )
    daily_counts = (
        durations.groupBy(group_col, duration_col)
        .agg(*count_aggs)
        .select(group_col, duration_col, at_risk, "events", "censored")
    )
    return daily_counts.withColumn(
        "survival",
        F.product(1 - F.col("events") / F.col("at_risk")).over(
            window.orderBy(duration_col)
        ),
    )


def verification_waits(
    clients: DataFrame, documents: DataFrame, as_of: date
) -> DataFrame:
    """Compute ``waiting_days`` from registration to the first verified document, or to ``as_of`` if not ``verified``."""
    verified_docs = documents.where(
        (F.col("verification_status") == "Verified") & (F.col("upload_date") <= as_of)
    )
    first_verifications = verified_docs.groupBy("client_id").agg(
        F.min("upload_date").alias("verified_on")
    )
    waiting_days = F.datediff(
        F.coalesce("verified_on", F.lit(as_of)), "registration_date"
    )
    registered_clients = clients.where(F.col("registration_date") <= as_of)
    return registered_clients.join(first_verifications, "client_id", "left").select(
        "client_id",
        F.coalesce("customer_type", F.lit("Unknown")).alias("customer_type"),
        F.greatest(waiting_days, F.lit(0)).alias("waiting_days"),
        F.col("verified_on").isNotNull().alias("verified"),
    )
