"""Exact metrics for how well scores rank confirmed offenders above other clients, without a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranks import value_ranks
from riskloom.sources.scratch import materialize, create_parameter_table


def _deterministic_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(28, 14)")).cast("double")


def ranking_quality(scores: DataFrame, scorers: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` and ``average_precision`` per ``scorer``; both are null unless both classes are present.

    Scores equal to nine decimal places are tied. Clients are pre-aggregated by score, so a very common
    score does not cause skew.

    Args:
        scores: One column per scorer (higher is riskier) and a ``positive`` label. Unlabelled rows are ignored.
    """
    unpivoted = scores.where(F.col("positive").isNotNull()).unpivot(
        "positive", list(scorers), "scorer", "score"
    )
    counts = unpivoted.groupBy("scorer", F.round("score", 9).alias("score"))
    counts = materialize(
        counts.agg(
            F.count("*").alias("clients"), F.count_if("positive").alias("positives")
        )
    )
    client_ranks, positive_ranks = (
        value_ranks(counts, ["scorer"], "score", name).toDF(
            "scorer", "score", name, f"all_{name}", f"{name}_below"
        )
        for name in ("clients", "positives")
    )
    negative_share_below = F.expr(
        "(clients_below - positives_below + (clients - positives) / 2) / (all_clients - all_positives)"
    )
    precision = F.expr(
        "(all_positives - positives_below) / (all_clients - clients_below)"
    )

    def mean_over_positives(value: Column) -> Column:
        weighted = F.when(
            F.expr("all_positives BETWEEN 1 AND all_clients - 1"),
            F.col("positives") * value,
        )
        return F.try_divide(_deterministic_sum(weighted), F.sum("positives"))

    metrics = (
        client_ranks.join(positive_ranks, ["scorer", "score"])
        .groupBy("scorer")
        .agg(
            F.sum("clients").alias("labelled_clients"),
            F.sum("positives").alias("positive_clients"),
            mean_over_positives(negative_share_below).alias("roc_auc"),
            mean_over_positives(precision).alias("average_precision"),
        )
    )
    all_scorers = create_parameter_table(
        scores.sparkSession, {"scorer": list(scorers)}, "scorer string"
    )
    return all_scorers.join(metrics, "scorer", "left").fillna(
        0, ["labelled_clients", "positive_clients"]
    )
