"""Newton's method for the convex models, with sums over the data computed in Spark."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# An objective's value, gradient and Hessian at a given parameter vector.
Derivatives = tuple[float, np.ndarray, np.ndarray]

_MAX_EVALUATIONS = 200

# Each task returns one Hessian to the driver, so cap the number of partitions.
_SUMMING_TASKS = 256


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pd.DataFrame], np.ndarray]
) -> np.ndarray:
    """Sum the flat arrays of doubles that ``batch_fn`` returns for each batch. ``df`` must not be empty."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame(
            {"sums": [np.asarray(sum(map(batch_fn, batches)), float).tobytes()]}
        )

    partition_sums = (
        df.coalesce(_SUMMING_TASKS).mapInPandas(sum_partition, "sums binary").collect()
    )
    return sum(np.frombuffer(row.sums) for row in partition_sums)


def minimize(
    objective: Callable[[np.ndarray], Derivatives],
    initial_parameters: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return parameters at which a smooth convex objective is within ``tolerance`` of its minimum."""
    parameters, (value, gradient, hessian), step_size = (
        initial_parameters,
        objective(initial_parameters),
        1.0,
    )
    for _ in range(_MAX_EVALUATIONS):
        newton_step = np.linalg.solve(
            hessian + 1e-12 * np.eye(len(initial_parameters)), gradient
        )
        if gradient @ newton_step / 2 <= tolerance:
            return parameters - newton_step
        candidate = parameters - step_size * newton_step
        evaluation = objective(candidate)
        if evaluation[0] < value:
            parameters, (value, gradient, hessian), step_size = (
                candidate,
                evaluation,
                min(1.0, 4 * step_size),
            )
        else:
            step_size /= 4
    raise ArithmeticError(
        f"The fit did not converge within {_MAX_EVALUATIONS} evaluations"
    )
