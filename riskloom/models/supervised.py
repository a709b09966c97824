"""Shared training, prediction and evaluation helpers for models trained on investigation outcomes."""

from collections.abc import Callable

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Round probabilities so that results do not depend on task completion order.
_DECIMALS = 6


def _constant_probability_stages(probability: float) -> list[Transformer]:
    """Build pipeline stages that assign the same ``probability`` vector to every row."""
    constant_stage = SQLTransformer(
        statement=f"SELECT *, {1 - probability}D AS cleared, {probability}D AS upheld FROM __THIS__"
    )
    return [
        constant_stage,
        VectorAssembler(inputCols=["cleared", "upheld"], outputCol="probability"),
    ]


def fit_classifier(
    train: Callable[[DataFrame], list[Transformer]], examples: DataFrame
) -> PipelineModel:
    """Fit a classifier on rows with a numeric ``inputs`` array and a boolean ``confirmed`` label.

    ``train`` receives the rows with ``features`` and ``label`` added. Unless both classes are present,
    the model falls back to a constant probability given by Laplace's rule of succession.
    """
    total_count, confirmed_count = examples.agg(
        F.count("*"), F.count_if("confirmed")
    ).first()
    if confirmed_count in (0, total_count):
        return PipelineModel(
            _constant_probability_stages((confirmed_count + 1) / (total_count + 2))
        )
    training_columns = {
        "features": array_to_vector("inputs"),
        "label": F.col("confirmed").cast("double"),
    }
    return PipelineModel(train(examples.withColumns(training_columns)))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Replace ``inputs`` with the predicted ``probability`` of a confirmed outcome."""
    scored = model.transform(df.withColumn("features", array_to_vector("inputs")))
    probability = F.round(vector_to_array("probability")[1], _DECIMALS).alias(
        "probability"
    )
    return scored.select(
        *(name for name in df.columns if name != "inputs"), probability
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics comparing ``probability`` with ``confirmed``, ignoring unlabelled rows.

    Probabilities are rounded, so the ranking window covers at most a million distinct values.
    """
    probability = F.col("probability")
    positives = F.col("hits")
    negatives = F.col("misses")
    negatives_below = F.sum(negatives).over(Window.orderBy(probability)) - negatives / 2
    labelled_count = F.sum(positives + negatives)
    return (
        predictions.groupBy(probability)
        .agg(
            F.count_if("confirmed").alias("hits"),
            F.count_if(~F.col("confirmed")).alias("misses"),
        )
        .withColumn("pairs_in_order", positives * negatives_below)
        .agg(
            F.coalesce(labelled_count, F.lit(0)).alias("decided"),
            F.try_divide(F.sum(positives), labelled_count).alias("confirmed_share"),
            F.try_divide(
                F.sum(probability * (positives + negatives)), labelled_count
            ).alias("mean_probability"),
            F.try_divide(
                F.sum(positives * (1 - probability) ** 2 + negatives * probability**2),
                labelled_count,
            ).alias("brier_score"),
            F.try_divide(
                F.try_divide(F.sum("pairs_in_order"), F.sum(positives)),
                F.sum(negatives),
            ).alias("area_under_roc"),
        )
    )
