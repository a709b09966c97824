"""Anomaly detection jobs: feature preparation, model persistence, explanations and alternative detectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.catalog import CLIENT, TRANSACTION
from riskloom.models import anomaly, explanations, store
from riskloom.models.anomaly import CLIENT_SCORE_COLUMNS, AnomalyModel
from riskloom.models.ensemble import compute_ensemble_ranks
from riskloom.models.features import (
    CLIENT_FEATURES,
    TRANSACTION_FEATURES,
    Population,
    feature_values,
    with_transaction_features,
)
from riskloom.models.neighbours import local_outlier_factors
from riskloom.models.one_class import OneClassModel
from riskloom.models.peers import PeerModel, build_peer_features
from riskloom.operators.activity import deduplicate_transactions
from riskloom.plans import views
from riskloom.plans.assessment import CLIENT_MODEL, TRANSACTION_MODEL
from riskloom.session import run_concurrently
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.scratch import materialize


def _clients_and_population(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, Population]:
    clients = views.build_client_features(Inputs(spark, input_dir))
    return clients, Population(clients, CLIENT_FEATURES)


def client_features_standardized(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each client's five model features with their z-scores, and save the scaling parameters."""
    clients, population = _clients_and_population(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    store.save_parameters(
        spark, outputs.path("models/client_scaling"), population.scaling
    )
    z_score_cols = (
        "z_kyc_status",
        "z_cross_border",
        "z_high_risk",
        "z_failed",
        "z_aml_score",
    )
    features = clients.select(
        "client_id",
        *feature_values(CLIENT_FEATURES),
        *population.scaling.z_columns(z_score_cols)
    )
    return outputs.write("client_features_standardized", features)


def tx_feature_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each pattern of the transaction model's four flags with its frequency and z-scores."""
    population = anomaly.build_transaction_population(
        views.load_rated_transactions(Inputs(spark, input_dir))
    )
    z_scores = population.scaling.z_columns(
        ("z_large", "z_dest", "z_cross_border", "z_withdrawal")
    )
    return population.vectors.select(
        *TRANSACTION_FEATURES, F.col("weight").alias("row_count"), *z_scores
    )


def client_forest_nodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save the client forest, and list its nodes for inspection."""
    population = anomaly.build_client_population(
        views.build_client_exposure(Inputs(spark, input_dir))
    )
    model = AnomalyModel.fit(population, settings.client_forest)
    return model.save(spark, Outputs(spark, output_dir).path(CLIENT_MODEL))


def tx_forest_nodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save the transaction forest, and list its nodes for inspection."""
    population = anomaly.build_transaction_population(
        views.load_rated_transactions(Inputs(spark, input_dir))
    )
    model = AnomalyModel.fit(population, settings.transaction_forest)
    return model.save(spark, Outputs(spark, output_dir).path(TRANSACTION_MODEL))


def anomaly_score_ranges(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each forest's score range, and how far ties keep its flagged share below the contamination rate."""
    inputs = Inputs(spark, input_dir)
    clients = views.build_client_exposure(inputs)
    rated_transactions = views.load_rated_transactions(inputs)
    client_summary, transaction_summary = run_concurrently(
        spark,
        lambda: anomaly.summarize_scores(
            CLIENT, anomaly.build_client_population(clients), settings.client_forest
        ),
        lambda: anomaly.summarize_scores(
            TRANSACTION,
            anomaly.build_transaction_population(rated_transactions),
            settings.transaction_forest,
        ),
    )
    return client_summary.unionByName(transaction_summary)


def saved_model_client_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all clients with a saved model, using the scaling from its training data.

    Without ``model_dir``, a model is first fitted on the clients registered before the training cutoff.
    """
    in_training = F.coalesce(
        F.col("registration_date") < settings.training_cutoff, F.lit(False)
    )
    clients = views.build_client_features(Inputs(spark, input_dir)).withColumn(
        "in_training", in_training
    )
    outputs = Outputs(spark, output_dir)
    if model_dir is None:
        model_dir = outputs.path("models/established_client_forest")
        population = anomaly.build_client_population(clients.where("in_training"))
        AnomalyModel.fit(population, settings.client_forest, min_rows=2).save(
            spark, model_dir
        )
    scored_clients = anomaly.score_clients(
        clients, AnomalyModel.load(spark, model_dir, CLIENT_FEATURES)
    )
    return outputs.write(
        "saved_model_client_scores",
        scored_clients.select("client_id", "in_training", *CLIENT_SCORE_COLUMNS),
    )


def client_score_attribution(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each client's anomaly score to its five features using exact Shapley values."""
    clients, population = _clients_and_population(spark, input_dir)
    model = AnomalyModel.fit(population, settings.client_forest)
    return explanations.shapley_values(clients, "client_id", population, model)


def tx_score_attribution(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each suspicious transaction's anomaly score to its four flags using exact Shapley values."""
    rated_transactions = views.load_rated_transactions(Inputs(spark, input_dir))
    population = anomaly.build_transaction_population(rated_transactions)
    model = AnomalyModel.fit(population, settings.transaction_forest)
    flagged = model.score(with_transaction_features(rated_transactions)).where(
        F.col("ml_anomaly_score") < 0
    )
    return explanations.shapley_values(
        deduplicate_transactions(flagged, *TRANSACTION_FEATURES),
        "transaction_id",
        population,
        model,
    )


def client_local_surrogates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explain each flagged client with a linear surrogate model that locally approximates the forest."""
    clients, population = _clients_and_population(spark, input_dir)
    model = AnomalyModel.fit(population, settings.client_forest)
    return explanations.fit_local_surrogates(
        clients, "client_id", population, model, settings.client_forest.seed
    )


def client_local_outlier_factor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each client profile's local outlier factor from its twenty nearest neighbours."""
    clients, population = _clients_and_population(spark, input_dir)
    return population.spread(
        local_outlier_factors(population), clients, "client_id"
    ).drop(*CLIENT_FEATURES)


def client_one_class_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save a one-class model, and score how far each client lies inside its decision boundary."""
    clients, population = _clients_and_population(spark, input_dir)
    model = OneClassModel.fit(population, settings.client_forest.seed)
    outputs = Outputs(spark, output_dir)
    model.save(spark, outputs.path("models/client_one_class"))
    scores = population.spread(
        model.score(population.vectors.select(*CLIENT_FEATURES)), clients, "client_id"
    )
    return outputs.write("client_one_class_scores", scores.drop(*CLIENT_FEATURES))


def client_anomaly_ensemble(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank clients with an ensemble of the forest, the local outlier factor and the one-class model."""
    clients, population = _clients_and_population(spark, input_dir)
    ranks = compute_ensemble_ranks(population, settings.client_forest)
    return population.spread(ranks, clients, "client_id").drop(*CLIENT_FEATURES)


def client_peer_groups(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster clients into up to eight peer groups by activity, save the model, and find each group's outliers."""
    features = materialize(
        build_peer_features(views.load_rated_transactions(Inputs(spark, input_dir)))
    )
    model = PeerModel.fit(features)
    outputs = Outputs(spark, output_dir)
    model.save(spark, outputs.path("models/peer_groups"))
    return outputs.write("client_peer_groups", model.place(features))
