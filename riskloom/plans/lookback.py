"""Lookback and backfill jobs that apply current checks to historical data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.dates import get_month_ends
from riskloom.operators import enrichment, history, rules
from riskloom.plans import views
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import (
    CLIENTS,
    CORE_TABLES,
    COUNTRY_RATINGS,
    DOCUMENTS,
    TRANSACTIONS,
)


def client_score_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    days: list[date] | None = None,
) -> DataFrame:
    """Backfill each client's point-in-time rule score for the last twelve month ends.

    If ``days`` is given, only those partitions are written or overwritten. The result covers all stored snapshots.
    Any profile metrics referenced by the rules are recomputed.
    """
    inputs = Inputs(spark, input_dir).require(*CORE_TABLES)
    profiles = history.point_in_time_profiles(
        enrichment.rate_clients(inputs.read(CLIENTS), inputs.read(COUNTRY_RATINGS)),
        inputs.read(DOCUMENTS),
        views.load_rated_transactions(inputs),
        days or get_month_ends(settings.as_of, 12),
        {
            column
            for rule in settings.client_rules
            for column in rules.referenced_columns(rule.condition)
        },
    )
    scores = rules.score_clients(profiles, settings.client_rules)
    snapshots = scores.select(
        "client_id", "as_of", "total_risk_score", "triggered_rules"
    )
    all_snapshots = Outputs(spark, output_dir).write_partitions(
        "client_score_snapshots", snapshots, "as_of"
    )
    return history.with_score_change(all_snapshots)


def large_transaction_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the periods in which a client had more than five large transactions within a week."""
    return history.large_transaction_episodes(
        Inputs(spark, input_dir).read(TRANSACTIONS)
    )


def unverified_at_transaction_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """List transactions made while the client had no verified document in effect."""
    inputs = Inputs(spark, input_dir)
    return history.unverified_transactions(
        inputs.read(TRANSACTIONS), inputs.read(DOCUMENTS)
    )
