"""Jobs that score clients and transactions with the built-in rules or a custom catalog."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.catalog import CLIENT, WINDOWED_COUNT_COLUMNS, TRANSACTION, Rule
from riskloom.operators import activity, enrichment, rules
from riskloom.plans import views
from riskloom.settings import CORRECTED, DEFAULT, DEFAULTS, Settings
from riskloom.sources.inputs import Inputs, create_empty_table
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import COMPLIANCE_RULES, CORE_TABLES, TRANSACTIONS


def _empty_tables_by_scope(
    spark: SparkSession, scopes: Sequence[str]
) -> dict[str, DataFrame]:
    """Build an empty enriched table per scope, for validating rule conditions against its schema."""
    clients_df, documents_df, transactions_df, ratings_df = (
        create_empty_table(spark, table) for table in CORE_TABLES
    )
    tables = {}
    if CLIENT in scopes:
        metrics_df = activity.client_activity(
            enrichment.rate_destinations(transactions_df, ratings_df), DEFAULTS.as_of
        )
        tables[CLIENT] = enrichment.enrich_clients(
            clients_df, metrics_df, documents_df, ratings_df
        )
    if TRANSACTION in scopes:
        details_df = enrichment.client_details(clients_df, documents_df)
        tables[TRANSACTION] = enrichment.enrich_transactions(
            transactions_df, details_df, ratings_df, DEFAULTS.as_of
        )
    return tables


def load_rules(
    spark: SparkSession, folder: str, scopes: Sequence[str] = (CLIENT, TRANSACTION)
) -> tuple[Rule, ...]:
    """Load the usable rules from the folder's ``compliance_rules`` table, for ``Settings(rules=...)``."""
    return rules.usable_rules(
        Inputs(spark, folder).read(COMPLIANCE_RULES),
        _empty_tables_by_scope(spark, scopes),
    )


def client_rule_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the rule score and triggered rules for each client."""
    profiles_df = views.build_client_profiles(Inputs(spark, input_dir), settings)
    summary_df = rules.client_summary(profiles_df, settings.client_rules)
    return Outputs(spark, output_dir).write("client_rule_summary", summary_df)


def tx_rule_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the rule score and triggered rules for each transaction row."""
    inputs = Inputs(spark, input_dir)
    enriched_df = views.enrich_for_rules(inputs.read(TRANSACTIONS), inputs, settings)
    summary_df = rules.transaction_summary(enriched_df, settings.transaction_rules)
    return Outputs(spark, output_dir).write("tx_rule_summary", summary_df)


def client_rule_summary_corrected(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score clients over 7-, 30- and 90-day lookback windows, alongside the default all-time score."""
    corrected_settings = settings.under(CORRECTED)
    profiles_df = views.build_client_profiles(
        Inputs(spark, input_dir), corrected_settings
    )
    baseline_df = rules.score(
        profiles_df, settings.under(DEFAULT).client_rules, "default_score"
    )
    return rules.score_clients(baseline_df, corrected_settings.client_rules).select(
        "client_id",
        *WINDOWED_COUNT_COLUMNS.values(),
        "total_risk_score",
        "triggered_rules",
        "default_score"
    )


def tx_rule_summary_corrected(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score transactions with both active and inactive rules, alongside the default score."""
    inputs = Inputs(spark, input_dir)
    corrected_settings = settings.under(CORRECTED)
    enriched_df = views.enrich_for_rules(
        inputs.read(TRANSACTIONS), inputs, corrected_settings
    )
    baseline_df = rules.score(
        enriched_df, settings.under(DEFAULT).transaction_rules, "default_score"
    )
    return rules.score_transactions(
        baseline_df, corrected_settings.transaction_rules
    ).select(
        "transaction_id",
        "client_id",
        "transaction_risk_score",
        "triggered_rules",
        "default_score",
    )


def rule_catalog_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each rule in the custom catalog and report the reason for any that cannot run."""
    catalog_df = Inputs(spark, input_dir).read(COMPLIANCE_RULES)
    validation_df = rules.check_catalog(
        catalog_df, _empty_tables_by_scope(spark, (CLIENT, TRANSACTION))
    )
    return validation_df.select("rule_id", "scope", "label", "risk_weight", "state")


def catalog_client_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each client's score using the custom catalog, so rules can be updated without code changes."""
    catalog_settings = replace(settings, rules=load_rules(spark, input_dir, [CLIENT]))
    scores_df = views.build_scored_clients(
        Inputs(spark, input_dir), catalog_settings
    ).select("client_id", "total_risk_score", "rule_count", "triggered_rules")
    return Outputs(spark, output_dir).write("catalog_client_scores", scores_df)


def catalog_tx_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each transaction row's score using the custom catalog."""
    catalog_settings = replace(
        settings, rules=load_rules(spark, input_dir, [TRANSACTION])
    )
    scores_df = views.build_scored_transactions(
        Inputs(spark, input_dir), catalog_settings
    ).select(
        "transaction_id",
        "client_id",
        "transaction_risk_score",
        "rule_count",
        "triggered_rules",
    )
    return Outputs(spark, output_dir).write("catalog_tx_scores", scores_df)
