"""Views over the input tables, shared by multiple jobs."""

from pyspark.sql import DataFrame

from riskloom.models.features import with_client_features
from riskloom.operators import activity, decisions, enrichment, rules
from riskloom.settings import Settings
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import (
    CLIENTS,
    CORE_TABLES,
    COUNTRY_RATINGS,
    DOCUMENTS,
    TRANSACTIONS,
)
from riskloom.sources.scratch import materialize


def load_rated_transactions(inputs: Inputs) -> DataFrame:
    """Load typed transactions with the destination country rating and cross-border flags."""
    return enrichment.rate_destinations(
        inputs.read(TRANSACTIONS), inputs.read(COUNTRY_RATINGS)
    )


def load_client_details(inputs: Inputs) -> DataFrame:
    """Load the master data and latest document for each client ID."""
    return enrichment.client_details(inputs.read(CLIENTS), inputs.read(DOCUMENTS))


def enriched_transactions(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return typed transactions enriched with client and document data, ratings, day counts and flags."""
    transactions_df = inputs.require(*CORE_TABLES).read_spread(TRANSACTIONS)
    ratings_df = inputs.read(COUNTRY_RATINGS)
    return enrichment.enrich_transactions(
        transactions_df, load_client_details(inputs), ratings_df, settings.as_of
    )


def enrich_for_rules(
    transactions_df: DataFrame, inputs: Inputs, settings: Settings
) -> DataFrame:
    """Enrich typed transactions with the columns referenced by the catalog's transaction rules.

    The built-in rules need only country ratings. The expensive join to clients and documents runs only
    if the catalog requires additional columns.
    """
    ratings_df = inputs.read(COUNTRY_RATINGS)
    rated_df = enrichment.rate_transactions(transactions_df, ratings_df)
    if rules.has_required_columns(settings.transaction_rules, rated_df):
        return rated_df
    return enrichment.with_client_details(
        rated_df, load_client_details(inputs), settings.as_of
    )


def build_scored_transactions(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return typed transactions with their ratings and rule scores."""
    enriched_df = enrich_for_rules(inputs.read(TRANSACTIONS), inputs, settings)
    return rules.score_transactions(enriched_df, settings.transaction_rules)


def aggregate_client_metrics(rated_df: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate the transaction metrics used in client profiles under the given settings."""
    return activity.client_activity(
        rated_df, settings.as_of, with_periods=settings.is_corrected
    )


def build_client_profiles(
    inputs: Inputs, settings: Settings, metrics_df: DataFrame | None = None
) -> DataFrame:
    """Build one profile per client, computing metrics from all transactions unless ``metrics_df`` is given."""
    inputs.require(*CORE_TABLES)
    if metrics_df is None:
        metrics_df = aggregate_client_metrics(load_rated_transactions(inputs), settings)
    clients_df = inputs.read(CLIENTS)
    documents_df = inputs.read(DOCUMENTS)
    return enrichment.enrich_clients(
        clients_df, metrics_df, documents_df, inputs.read(COUNTRY_RATINGS)
    )


def build_scored_clients(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return client profiles with their rule scores."""
    return rules.score_clients(
        build_client_profiles(inputs, settings), settings.client_rules
    )


def build_client_exposure(inputs: Inputs) -> DataFrame:
    """Return master data with the home country rating and three all-time risk counts; documents are not required."""
    inputs.require(CLIENTS, TRANSACTIONS, COUNTRY_RATINGS)
    counts_df = activity.aggregate_by_client(
        load_rated_transactions(inputs), *activity.counts(activity.risk_conditions())
    )
    clients_df = enrichment.rate_clients(
        inputs.read(CLIENTS), inputs.read(COUNTRY_RATINGS)
    )
    return enrichment.with_activity(clients_df, counts_df)


def build_client_features(inputs: Inputs) -> DataFrame:
    """Build the client model features, materializing their inputs so transactions are scanned only once."""
    input_cols = (
        "client_id",
        "registration_date",
        "kyc_status",
        *activity.RISK_COUNT_COLUMNS,
    )
    return with_client_features(
        materialize(
            build_client_exposure(inputs).select(
                *input_cols, "client_country_aml_score"
            )
        )
    )


def apply_decision_panel(
    cases_df: DataFrame, inputs: Inputs, settings: Settings
) -> DataFrame:
    """Add the configured panel's votes and verdict to each case."""
    return decisions.decide(
        cases_df, inputs.read(COUNTRY_RATINGS), settings.policy, settings.panel()
    )
