"""Jobs that summarize risk for managers, country desks and investigators."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import dossiers, reports, survival
from riskloom.plans import views
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import (
    CLIENTS,
    COUNTRY_RATINGS,
    DOCUMENTS,
    REVIEW_CASES,
    TRANSACTIONS,
)


def corridor_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report amounts, clients and rule hits per country pair, with subtotals by origin and destination."""
    inputs = Inputs(spark, input_dir)
    return reports.corridor_exposure(
        inputs.read(TRANSACTIONS), inputs.read(COUNTRY_RATINGS)
    )


def portfolio_risk_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize client rule scores by home country and customer type."""
    return reports.portfolio_summary(
        views.build_scored_clients(Inputs(spark, input_dir), settings)
    )


def review_queue(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 20 highest-risk clients per country, excluding those referred in the last 90 days."""
    inputs = Inputs(spark, input_dir)
    return reports.review_queue(
        views.build_scored_clients(inputs, settings),
        inputs.read(REVIEW_CASES),
        settings.as_of,
    )


def client_case_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a JSON dossier per flagged client to ``case_files``, then read them back and return an index."""
    inputs = Inputs(spark, input_dir)
    dossier_parts = dossiers.build_dossiers(
        views.build_scored_clients(inputs, settings),
        inputs.read(DOCUMENTS),
        inputs.read(REVIEW_CASES),
        views.build_scored_transactions(inputs, settings),
    )
    return dossiers.dossier_index(
        Outputs(spark, output_dir).write_json("case_files", dossier_parts)
    )


def approx_amount_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amount per origin country and transaction type."""
    return reports.amount_quantiles(Inputs(spark, input_dir).read(TRANSACTIONS))


def approx_active_clients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the rolling 90-day distinct client count per day and destination country."""
    inputs = Inputs(spark, input_dir)
    return reports.active_clients(
        inputs.read(TRANSACTIONS), inputs.read(COUNTRY_RATINGS)
    )


def time_to_verification(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the share of unverified clients by customer type and days since registration (Kaplan-Meier)."""
    inputs = Inputs(spark, input_dir)
    durations_df = survival.verification_waits(
        inputs.read(CLIENTS), inputs.read(DOCUMENTS), settings.as_of
    )
    keys = ("customer_type", "waiting_days")
    count_cols = ("waiting_clients", "verified_clients", "censored_clients")
    return survival.kaplan_meier(durations_df, *keys, ended="verified").toDF(
        *keys, *count_cols, "unverified_share"
    )
