"""Rank-averaging ensemble of the isolation forest, local outlier factor and one-class model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.anomaly import AnomalyModel
from riskloom.models.features import Population
from riskloom.models.neighbours import local_outlier_factors
from riskloom.models.one_class import OneClassModel
from riskloom.operators.joins import lookup
from riskloom.operators.ranks import percentiles, value_ranks
from riskloom.settings import ForestSettings
from riskloom.sources.scratch import materialize

RANK_COLUMNS = ("forest_rank", "lof_rank", "svm_rank")


def compute_ensemble_ranks(
    population: Population, settings: ForestSettings
) -> DataFrame:
    """Return each vector's features, per-model ranks, mean rank and a flag for the highest mean ranks.

    The models' scores are on different scales, so each is converted to the fraction of rows that the model
    scores as strictly less anomalous. Ties are never split, even if that means flagging fewer rows.
    """
    features = list(population.features)
    forest = AnomalyModel.fit(population, settings)
    one_class = OneClassModel.fit(population, settings.seed)
    scored = one_class.score(forest.score(population.vectors)).join(
        local_outlier_factors(population), features
    )
    outlier_scores = (
        -F.col("ml_anomaly_score"),
        F.col("outlier_factor"),
        -F.col("svm_score"),
    )
    wide_scores = scored.withColumns(
        {name: F.round(value, 9) for name, value in zip(RANK_COLUMNS, outlier_scores)}
    )
    long_scores = materialize(
        wide_scores.unpivot(
            [*features, "weight"], list(RANK_COLUMNS), "member", "oddness"
        )
    )

    ranks = value_ranks(long_scores, ["member"], "oddness", "weight").select(
        "member", "oddness", "below"
    )
    ranked = lookup(long_scores, ranks, ["member", "oddness"])
    wide_ranks = (
        ranked.groupBy(*features, "weight")
        .pivot("member", list(RANK_COLUMNS))
        .max("below")
        .fillna(0)
    )
    # Keep ranks as integer row counts until the end, so floating-point error cannot break ties.
    totals = materialize(
        wide_ranks.withColumns(
            {"total": sum(map(F.col, RANK_COLUMNS)), "everyone": F.lit(True)}
        )
    )
    # Interpolation is unnecessary: no total lies between a percentile's lower neighbour and its interpolated value.
    quantiles = {"cutoff": 1 - settings.contamination}
    cutoff_row = percentiles(
        totals, ["everyone"], "total", quantiles, "weight", interpolate=False
    ).first()
    row_count = max(population.size, 1)
    return totals.select(
        *features,
        *((F.col(name) / row_count).alias(name) for name in RANK_COLUMNS),
        (F.col("total") / (len(RANK_COLUMNS) * row_count)).alias("ensemble_score"),
        (F.col("total") > (cutoff_row.cutoff if cutoff_row else 0)).alias(
            "ensemble_flag"
        ),
    )
