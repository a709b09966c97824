"""Jobs that train models and mine rules and patterns from past investigation outcomes."""

import logging
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import graph_network, proposals, sequences, supervised, triage
from riskloom.operators.outcomes import client_labels
from riskloom.plans import views
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import (
    CLIENTS,
    COUNTRY_RATINGS,
    DOCUMENTS,
    INVESTIGATIONS,
    NETWORK_INVESTIGATIONS,
    TRANSACTIONS,
    Table,
)
from riskloom.sources.scratch import materialize

log = logging.getLogger(__name__)

# Investigations closed within this many days before the as-of date are held out from triage model training.
_HOLDOUT_DAYS = 90

# One in N labelled clients is held out from graph neural network training.
_HOLDOUT_MODULUS = 5


def _report_holdout_metrics(
    name: str, holdout_predictions: DataFrame, outputs: Outputs
) -> None:
    metrics = outputs.write(
        f"models/{name}_quality", supervised.quality(holdout_predictions)
    )
    log.info("Quality of %s on unseen outcomes: %s", name, metrics.first().asDict())


def alert_triage_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the triage model on older investigations, and predict outcomes for those closed in the last 90 days."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    examples = triage.investigation_inputs(
        inputs.read(INVESTIGATIONS),
        inputs.read(CLIENTS),
        inputs.read(DOCUMENTS),
        views.load_rated_transactions(inputs),
        inputs.read(COUNTRY_RATINGS),
    )
    examples = materialize(examples)
    is_holdout = F.col("closed_on") >= settings.as_of - timedelta(days=_HOLDOUT_DAYS)
    model = triage.fit(examples.where(~is_holdout & F.col("confirmed").isNotNull()))
    model.write().overwrite().save(outputs.path("models/alert_triage"))
    # Reload the model to avoid serializing the fitted model's training summary into every task.
    reloaded_model = PipelineModel.load(outputs.path("models/alert_triage"))
    predictions = supervised.predict(reloaded_model, examples.where(is_holdout)).drop(
        "closed_on"
    )
    predictions = outputs.write("alert_triage_estimates", predictions)
    _report_holdout_metrics("alert_triage", predictions, outputs)
    return predictions


def _train_and_score_graph_model(
    name: str, label_table: Table, inputs: Inputs, outputs: Outputs, seed: int
) -> DataFrame:
    """Train, save and evaluate the graph neural network on ``label_table``, and write each client's probability."""
    rated_transactions = views.load_rated_transactions(inputs.require(label_table))
    nodes = graph_network.build_node_inputs(
        inputs.read(CLIENTS), rated_transactions, inputs.read(COUNTRY_RATINGS)
    )
    labels = client_labels(inputs.read(label_table)).withColumnRenamed(
        "positive", "confirmed"
    )
    is_holdout = (
        F.pmod(F.xxhash64(F.lit(seed), "client_id"), F.lit(_HOLDOUT_MODULUS)) == 0
    )
    in_training = F.col("confirmed").isNotNull() & ~is_holdout
    examples = materialize(
        nodes.join(labels, "client_id", "left").withColumn("in_training", in_training)
    )
    model = graph_network.fit(examples.where("in_training"), seed)
    model.write().overwrite().save(outputs.path(f"models/{name}"))
    scores = outputs.write(f"{name}_scores", supervised.predict(model, examples))
    _report_holdout_metrics(name, scores.where(~F.col("in_training")), outputs)
    return scores


def transfer_graph_neural_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a graph neural network on investigated clients, and predict every client's probability of misconduct.

    ``confirmed`` is the client's label, if known, and ``in_training`` marks clients in the training set.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    return _train_and_score_graph_model(
        "transfer_graph_neural",
        INVESTIGATIONS,
        inputs,
        outputs,
        settings.client_forest.seed,
    )


def network_participation_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a graph neural network on network investigations, and predict participation in laundering networks.

    Participation depends more on a client's counterparties than on its own features, so rules and anomaly scores
    tend to miss it. The output schema matches :func:`transfer_graph_neural_scores`.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    return _train_and_score_graph_model(
        "network_participation",
        NETWORK_INVESTIGATIONS,
        inputs,
        outputs,
        settings.client_forest.seed,
    )


def rule_proposals(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mine candidate client rules: itemsets of traits frequent among confirmed clients and rare among cleared ones.

    An itemset needs 5% support among confirmed clients (at least three) and a lift of 2, and must beat all its subsets.
    """
    inputs = Inputs(spark, input_dir)
    labels = client_labels(inputs.read(INVESTIGATIONS)).join(
        inputs.read(CLIENTS), "client_id", "left_semi"
    )
    profiles = views.build_client_profiles(inputs, settings)
    rated_transactions = views.load_rated_transactions(inputs)
    return proposals.propose_rules(
        proposals.client_traits(profiles, settings.client_rules, rated_transactions),
        labels,
    )


def confirmed_case_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mine frequent transaction sequences preceding confirmed cases, and report their frequency before cleared ones.

    A sequence has two to five steps and needs 5% support among confirmed clients (at least three) in a 90-day window.
    """
    inputs = Inputs(spark, input_dir)
    return sequences.case_sequences(
        inputs.read(TRANSACTIONS), inputs.read(INVESTIGATIONS)
    )
