"""Calibrated anomaly models for clients and transactions: fitting, scoring, saving and loading."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.flags import sum_or_zero
from riskloom.models import features, store
from riskloom.models.features import (
    CLIENT_FEATURES,
    TRANSACTION_FEATURES,
    Population,
    Scaling,
)
from riskloom.models.forest import NODE_SCHEMA, Forest, grow_forest
from riskloom.operators.joins import lookup
from riskloom.session import run_concurrently
from riskloom.settings import ForestSettings
from riskloom.sources import files
from riskloom.sources.scratch import materialize, create_parameter_table

ANOMALOUS, ORDINARY = -1, 1
SUSPICIOUS, NORMAL = "Suspicious", "Normal"
NO_REASON = "None"

# Client risk bands and their inclusive upper bounds on the 0-100 risk score.
RISK_BANDS = {"Low Risk": 20, "Medium Risk": 60, "High Risk": 100}

CLIENT_SCORE_COLUMNS = (
    "ml_anomaly_score",
    "ml_anomaly_flag",
    "ml_risk_score",
    "ml_risk_category",
)
TRANSACTION_SCORE_COLUMNS = (
    "ml_anomaly_flag",
    "ml_anomaly_score",
    "ml_risk_score",
    "ml_risk_category",
    "reason",
)


@dataclass(frozen=True)
class Calibration:
    """The contamination percentile, minimum and maximum of the raw training scores."""

    offset: float
    lowest: float
    highest: float


def _raw_score(forest: Forest) -> Column:
    return (
        forest.flag_score_column()
        if forest.features == TRANSACTION_FEATURES
        else forest.score_column()
    )


def _calibrate(vectors: DataFrame, settings: ForestSettings) -> Calibration:
    offset = F.percentile("raw_score", settings.contamination, F.col("weight"))
    return Calibration(
        *vectors.agg(offset, F.min("raw_score"), F.max("raw_score")).first()
    )


def _hash_forest(forest: Forest) -> str:
    node_values = forest.nodes.drop(columns="feature").to_numpy(float)
    return hashlib.sha256(np.nan_to_num(node_values).tobytes()).hexdigest()


@dataclass(frozen=True)
class AnomalyModel:
    """An isolation forest with the parameters needed to score new rows on the same scale as its training data.

    ``calibration`` is None if there were too few training rows, in which case all scores are null.
    """

    forest: Forest
    scaling: Scaling
    calibration: Calibration | None

    @classmethod
    def fit(
        cls, population: Population, settings: ForestSettings, min_rows: int = 1
    ) -> "AnomalyModel":
        """Train a forest and calibrate it on the full population."""
        forest = grow_forest(population, settings)
        if population.size < min_rows:
            return cls(forest, population.scaling, None)
        scored = population.vectors.withColumn("raw_score", _raw_score(forest))
        return cls(forest, population.scaling, _calibrate(scored, settings))

    @property
    def anomaly_scores(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that computes ``ml_anomaly_score`` for an array of points and is cheap to serialize to tasks."""
        forest = self.forest
        offset = self.calibration.offset if self.calibration else np.nan
        return lambda points: forest.raw_scores(points) - offset

    def score(self, df: DataFrame) -> DataFrame:
        """Add the anomaly score (negative is anomalous), its flag and a risk score from 0 to 100.

        An existing ``raw_score`` column is reused rather than recomputed.
        """
        anomaly_score = risk_score = F.lit(None).cast("double")
        if calibration := self.calibration:
            if "raw_score" not in df.columns:
                df = df.withColumn("raw_score", _raw_score(self.forest))
            anomaly_score = F.col("raw_score") - calibration.offset
            if calibration.highest > calibration.lowest:
                scaled = (
                    100
                    * (calibration.highest - F.col("raw_score"))
                    / (calibration.highest - calibration.lowest)
                )
                risk_score = (
                    F.rint(F.greatest(F.lit(0.0), F.least(F.lit(100.0), scaled)) * 100)
                    / 100
                )
        anomaly_flag = F.when(anomaly_score < 0, ANOMALOUS).when(
            anomaly_score >= 0, ORDINARY
        )
        scores = {
            "ml_anomaly_score": anomaly_score,
            "ml_anomaly_flag": anomaly_flag,
            "ml_risk_score": risk_score,
        }
        return df.withColumns(scores).drop("raw_score")

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the node table, scaling and calibration to ``path`` and return the saved node table."""
        nodes = create_parameter_table(spark, self.forest.nodes, NODE_SCHEMA)
        calibration = asdict(self.calibration) if self.calibration else None
        digest = _hash_forest(self.forest)
        saved_nodes, _ = run_concurrently(
            spark,
            lambda: files.write_table(nodes.coalesce(1), f"{path}/nodes"),
            lambda: store.save_parameters(
                spark, path, self.scaling, calibration=calibration, digest=digest
            ),
        )
        return saved_nodes

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully written model exists at ``path``."""
        return store.has_parameters(spark, path) and files.is_complete(
            spark, f"{path}/nodes"
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, expected_features: Sequence[str]
    ) -> "AnomalyModel":
        """Load a saved model, raising if it is missing, partially overwritten or trained on different features."""
        scaling, parameters = store.load_parameters(spark, path, expected_features)
        nodes = files.read_table(spark, f"{path}/nodes", NODE_SCHEMA)
        forest = Forest.from_nodes(scaling.features, nodes.toArrow().to_pandas())
        if _hash_forest(forest) != parameters["digest"]:
            raise store.ModelError(
                f"The trees and the calibration at {path} come from different fits"
            )
        calibration = parameters["calibration"]
        return cls(forest, scaling, Calibration(**calibration) if calibration else None)


def build_client_population(profiles: DataFrame) -> Population:
    """Build the population of feature vectors from client profiles."""
    return Population(features.with_client_features(profiles), CLIENT_FEATURES)


def build_transaction_population(transactions: DataFrame) -> Population:
    """Build the population of feature patterns from transactions with destination risk ratings."""
    return Population(
        features.with_transaction_features(transactions), TRANSACTION_FEATURES
    )


def summarize_scores(
    model_name: str, population: Population, settings: ForestSettings
) -> DataFrame:
    """Fit a forest to the population and return a one-row summary of counts, score range and flagged fraction."""
    scored = AnomalyModel.fit(population, settings).score(population.vectors)
    flagged_count = sum_or_zero(
        F.when(F.col("ml_anomaly_flag") == ANOMALOUS, F.col("weight"))
    )
    return scored.agg(
        F.lit(model_name).alias("model"),
        sum_or_zero("weight").alias("row_count"),
        F.count("*").alias("distinct_vectors"),
        F.min("ml_anomaly_score").alias("lowest_score"),
        F.max("ml_anomaly_score").alias("highest_score"),
        F.lit(settings.contamination).alias("assumed_share"),
        F.try_divide(flagged_count, F.sum("weight")).alias("flagged_share"),
    )


def risk_band(risk_score: Column) -> Column:
    """Map a 0-100 risk score to its band, or null if the score is null."""
    return F.coalesce(
        *(
            F.when(risk_score <= upper_bound, band)
            for band, upper_bound in RISK_BANDS.items()
        )
    )


def score_clients(profiles: DataFrame, model: AnomalyModel) -> DataFrame:
    """Add the status code, anomaly score, flag, risk score and risk band to client profiles."""
    scored = model.score(features.with_client_features(profiles))
    return scored.withColumn("ml_risk_category", risk_band(F.col("ml_risk_score")))


def fit_on_clients(
    profiles: DataFrame, settings: ForestSettings
) -> tuple[AnomalyModel, DataFrame]:
    """Fit a model and return it with the :func:`score_clients` output. Only distinct vectors are sent to Python."""
    population = build_client_population(profiles)
    if not population.size:
        model = AnomalyModel.fit(population, settings)
        return model, score_clients(profiles, model)
    forest = grow_forest(population, settings)
    vector = F.array(*features.feature_values(CLIENT_FEATURES))
    scored = materialize(
        population.vectors.withColumns(
            {"vector": vector, "raw_score": _raw_score(forest)}
        )
    )
    model = AnomalyModel(forest, population.scaling, _calibrate(scored, settings))
    featurized = features.with_client_features(profiles).withColumn("vector", vector)
    return model, score_clients(
        lookup(featurized, scored.select("vector", "raw_score"), ["vector"]).drop(
            "vector"
        ),
        model,
    )


def label_patterns(df: DataFrame, model: AnomalyModel) -> DataFrame:
    """Score and label transaction feature rows, listing the active features as the reason for suspicious ones."""
    is_normal = F.col("ml_anomaly_flag") == ORDINARY
    active_features = F.concat_ws(
        ", ", *(F.when(F.col(name) == 1, name) for name in TRANSACTION_FEATURES)
    )
    return model.score(df).withColumns(
        {
            "ml_risk_category": F.when(is_normal, NORMAL).when(~is_normal, SUSPICIOUS),
            "reason": F.when(is_normal, NO_REASON).when(~is_normal, active_features),
        }
    )


def score_transactions(transactions: DataFrame, model: AnomalyModel) -> DataFrame:
    """Add the five :func:`label_patterns` columns to transactions with destination risk ratings."""
    labelled = label_patterns(features.with_transaction_features(transactions), model)
    return labelled.select(*transactions.columns, *TRANSACTION_SCORE_COLUMNS)
