"""Predict which investigations will be confirmed, using only data available before each was closed."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import daily_range_window, to_calendar_date
from riskloom.functions.flags import to_flag, is_verified
from riskloom.models.supervised import fit_classifier
from riskloom.operators.activity import signal_conditions
from riskloom.operators.enrichment import rate_clients
from riskloom.operators.history import document_timeline
from riskloom.operators.joins import as_of_lookup, lookup
from riskloom.sources.scratch import materialize_if_needed

# Pseudo-count added to each client's transaction count to stabilize ratios for short histories.
_SMOOTHING = 10


def _activity_timeline(
    rated_transactions: DataFrame, client_ids: DataFrame
) -> DataFrame:
    """Return cumulative counts for the given clients, effective from the day after each posting."""
    signals = {
        name: to_flag(condition) for name, condition in signal_conditions().items()
    } | {"transactions": F.lit(1)}
    known_from = F.date_add(to_calendar_date("posted_at"), 1).alias("known_from")
    postings = rated_transactions.withColumns(signals).select(
        "transaction_id", "client_id", known_from, *signals
    )
    client_postings = lookup(
        postings, client_ids, ["client_id"], "left_semi"
    ).distinct()
    daily = client_postings.groupBy("client_id", "known_from").agg(
        *(F.sum(name).alias(name) for name in signals)
    )
    return daily.withColumns(
        {
            name: F.sum(name).over(daily_range_window("client_id", "known_from"))
            for name in signals
        }
    )


def _feature_columns() -> list[Column]:
    smoothed_count = F.col("transactions") + _SMOOTHING
    return [
        to_flag(~is_verified()),
        to_flag(F.col("kyc_status") == "Under Review"),
        to_flag(F.col("client_country_risk_level") == "High"),
        to_flag(F.col("doc_verification_status") == "Failed"),
        to_flag(~is_verified("doc_verification_status")),
        F.log1p("transactions"),
        _SMOOTHING / smoothed_count,
        *(F.col(name) / smoothed_count for name in signal_conditions()),
        *(F.log1p(name) for name in signal_conditions()),
    ]


def investigation_inputs(
    investigations: DataFrame,
    clients: DataFrame,
    documents: DataFrame,
    rated_transactions: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Add the ``inputs`` feature array from client master data and postings and uploads before the closing date."""
    document_history = document_timeline(documents).select(
        "client_id",
        F.date_add("upload_date", 1).alias("known_from"),
        "doc_verification_status",
    )
    client_master = rate_clients(clients, ratings).select(
        "client_id", "kyc_status", "client_country_risk_level"
    )
    enriched = lookup(investigations, client_master, ["client_id"])
    for timeline in (
        document_history,
        _activity_timeline(
            rated_transactions, investigations.select("client_id").distinct()
        ),
    ):
        enriched = as_of_lookup(
            materialize_if_needed(enriched),
            timeline,
            "client_id",
            "closed_on",
            since="known_from",
        )
    inputs = F.array(*_feature_columns()).cast("array<double>").alias("inputs")
    return enriched.fillna(0, ["transactions", *signal_conditions()]).select(
        *investigations.columns, inputs
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Fit a lightly regularized logistic regression on the ``inputs`` of decided investigations."""
    return fit_classifier(
        lambda labelled: [LogisticRegression(regParam=0.01).fit(labelled)], examples
    )
