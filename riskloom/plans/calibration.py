"""Jobs that backtest and calibrate rules, thresholds and models on historical data and investigation outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.catalog import CLIENT, TRANSACTION
from riskloom.models.anomaly import AnomalyModel, build_client_population
from riskloom.models.ensemble import compute_ensemble_ranks
from riskloom.models.features import with_client_features
from riskloom.models.rule_weights import learn_rule_weights
from riskloom.models.validation import ranking_quality
from riskloom.operators import tuning
from riskloom.operators.outcomes import client_labels
from riskloom.plans import views
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import (
    CLIENTS,
    COUNTRY_RATINGS,
    INVESTIGATIONS,
    REVIEW_CASES,
    TRANSACTIONS,
)
from riskloom.sources.scratch import materialize

# Scorers compared during validation, as a mapping from score column to scorer name.
_SCORERS = {
    "total_risk_score": "rules",
    "forest_rank": "forest",
    "lof_rank": "local_outlier",
    "svm_rank": "one_class",
    "ensemble_score": "ensemble",
}


def rule_overlap(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count how often each rule, enabled or not, triggers alone and together with each other rule."""
    inputs = Inputs(spark, input_dir)
    full_settings = settings.with_all_rules_on()
    transactions = views.enrich_for_rules(
        inputs.read(TRANSACTIONS), inputs, full_settings
    )
    client_overlap = tuning.rule_overlap(
        views.build_client_profiles(inputs, full_settings),
        full_settings.client_rules,
        CLIENT,
    )
    return client_overlap.unionByName(
        tuning.rule_overlap(transactions, full_settings.transaction_rules, TRANSACTION)
    )


def rule_backtest(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each client rule's precision and recall on investigated clients."""
    inputs = Inputs(spark, input_dir)
    profiles = views.build_client_profiles(inputs, settings)
    return tuning.rule_backtest(
        profiles, settings.client_rules, inputs.read(INVESTIGATIONS)
    )


def verdict_backtest(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the rate of subsequently confirmed misconduct for each decision panel verdict."""
    inputs = Inputs(spark, input_dir)
    decisions = views.apply_decision_panel(inputs.read(REVIEW_CASES), inputs, settings)
    return tuning.verdict_backtest(decisions, inputs.read(INVESTIGATIONS))


def rule_weight_calibration(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit client rule weights on past investigations and return them alongside the configured weights."""
    inputs = Inputs(spark, input_dir)
    profiles = views.build_client_profiles(inputs, settings)
    return learn_rule_weights(
        profiles, settings.client_rules, inputs.read(INVESTIGATIONS)
    )


def amount_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report alert volume and coverage of confirmed clients across a range of amount thresholds."""
    inputs = Inputs(spark, input_dir)
    return tuning.threshold_sweep(
        inputs.read(TRANSACTIONS), inputs.read(INVESTIGATIONS)
    )


def country_rerating_impact(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate the impact on alerts and rejections of changing each country's risk rating to High."""
    inputs = Inputs(spark, input_dir)
    scored = views.build_scored_transactions(inputs, settings)
    return tuning.rerating_impact(
        scored, inputs.read(CLIENTS), inputs.read(COUNTRY_RATINGS)
    )


def contamination_calibration(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate client model contamination rates from 5% to 50% against past investigation outcomes."""
    inputs = Inputs(spark, input_dir)
    clients = views.build_client_features(inputs)
    model = AnomalyModel.fit(build_client_population(clients), settings.client_forest)
    return tuning.contamination_sweep(model.score(clients), inputs.read(INVESTIGATIONS))


def tx_feature_drift(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly feature drift for the transaction model relative to its training period."""
    return tuning.feature_drift(
        views.load_rated_transactions(Inputs(spark, input_dir)),
        settings.training_cutoff,
    )


def below_the_line_sample(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw a reproducible, weighted audit sample of the transactions that no rule flagged."""
    return tuning.unflagged_sample(
        views.build_scored_transactions(Inputs(spark, input_dir), settings)
    )


def model_validation_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare how well the rules, the three anomaly models and their ensemble rank confirmed offenders.

    No scorer is trained on investigation outcomes. Metrics are computed from ``validation_scores``, which stores
    every client's scores and label. ``auc_gain`` is a scorer's ROC AUC minus that of the forest baseline.
    """
    inputs = Inputs(spark, input_dir).require(INVESTIGATIONS)
    outputs = Outputs(spark, output_dir)
    clients = materialize(
        with_client_features(views.build_scored_clients(inputs, settings))
    )
    population = build_client_population(clients)
    ranks = compute_ensemble_ranks(population, settings.client_forest)
    scores = population.spread(ranks, clients, "client_id", "total_risk_score").select(
        "client_id", *_SCORERS
    )
    labelled = scores.withColumnsRenamed(_SCORERS).join(
        client_labels(inputs.read(INVESTIGATIONS)), "client_id", "left"
    )
    metrics = materialize(
        ranking_quality(
            outputs.write("validation_scores", labelled), list(_SCORERS.values())
        )
    )
    baseline = metrics.where("scorer = 'forest'").first()
    return outputs.write(
        "model_validation",
        metrics.withColumn("auc_gain", F.col("roc_auc") - F.lit(baseline.roc_auc)),
    )
