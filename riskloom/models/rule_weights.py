"""Learn rule weights from past investigations to validate the manually configured weights."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.catalog import Rule
from riskloom.functions.flags import sum_or_zero
from riskloom.models.newton import Derivatives, minimize, sigmoid, sum_over_batches
from riskloom.operators.tuning import labelled_patterns
from riskloom.sources.scratch import materialize_with_metrics, create_parameter_table


def _log_loss_sums(patterns: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    """Return the summed log loss, gradient and Hessian for a batch of patterns as one flat array."""
    design_matrix = np.array([[*hits, 1] for hits in patterns["hits"]], float)
    labels = patterns["positive"].to_numpy(float)
    counts = patterns["count"].to_numpy()
    logits = design_matrix @ weights
    probabilities = sigmoid(logits)
    loss = counts @ (np.logaddexp(0, logits) - labels * logits)
    hessian = design_matrix.T @ (
        design_matrix * (counts * probabilities * (1 - probabilities))[:, None]
    )
    return np.concatenate(
        [[loss], (counts * (probabilities - labels)) @ design_matrix, hessian.ravel()]
    )


def _fit_logistic(patterns: DataFrame, width: int, example_count: int) -> np.ndarray:
    """Minimize the summed log loss plus the L2 penalty ``|w|^2 / 2``. The intercept (last weight) is not penalized."""
    penalty = np.append(np.ones(width - 1), 0)

    def mean_objective(weights: np.ndarray) -> Derivatives:
        sums = sum_over_batches(patterns, partial(_log_loss_sums, weights=weights))
        (loss,), gradient, hessian = np.split(sums, [1, width + 1])
        return (
            (loss + penalty @ weights**2 / 2) / example_count,
            (gradient + penalty * weights) / example_count,
            (hessian.reshape(width, width) + np.diag(penalty)) / example_count,
        )

    return minimize(mean_objective, np.zeros(width), tolerance=1e-15)


def learn_rule_weights(
    profiles: DataFrame, rules: Sequence[Rule], investigations: DataFrame
) -> DataFrame:
    """Fit a logistic regression on confirmed misconduct and return each rule's weight and the intercept.

    Clients with the same rule hits are interchangeable, so they are aggregated to one count per
    pattern and outcome. Each optimization step is one Spark pass, regardless of the number of patterns.
    The learned weights are null unless both classes are present.
    """
    count = F.col("count")
    count_exprs = [
        count * F.col("positive").cast("int"),
        *(count * F.col("hits")[i] for i in range(len(rules))),
        count,
    ]
    observed_patterns = labelled_patterns(profiles, rules, investigations).where(
        count > 0
    )
    patterns, (positive_count, *hit_counts) = materialize_with_metrics(
        observed_patterns, [sum_or_zero(expr) for expr in count_exprs]
    )
    has_both_classes = 0 < positive_count < hit_counts[-1]
    terms = {
        "term": [*(rule.label for rule in rules), "intercept"],
        "stock_weight": [*(rule.weight for rule in rules), None],
        "examples_fired": hit_counts,
        "learned_weight": (
            _fit_logistic(patterns, len(hit_counts), hit_counts[-1])
            if has_both_classes
            else [None] * len(hit_counts)
        ),
    }
    schema = (
        "term string, stock_weight double, examples_fired bigint, learned_weight double"
    )
    return create_parameter_table(profiles.sparkSession, terms, schema)
