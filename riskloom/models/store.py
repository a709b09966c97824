"""Persist fitted parameters as plain tables, which any tool can read and which execute no code on load."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from riskloom.models.features import Scaling
from riskloom.sources import files
from riskloom.sources.scratch import create_parameter_table

_SCHEMA = "features array<string>, means array<double>, deviations array<double>, parameters string"


class ModelError(ValueError):
    """Raised when a saved model is incompatible with the input data."""


def save_parameters(
    spark: SparkSession, model_dir: str, scaling: Scaling, **parameters: Any
) -> None:
    """Save a model's feature names and scaling, with any extra parameters serialized as JSON."""
    row = {
        "features": [scaling.features],
        "means": [scaling.means],
        "deviations": [scaling.deviations],
        "parameters": [json.dumps(parameters)],
    }
    files.write_table(
        create_parameter_table(spark, row, _SCHEMA), f"{model_dir}/parameters"
    )


def has_parameters(spark: SparkSession, model_dir: str) -> bool:
    """Return whether :func:`save_parameters` has finished writing to ``model_dir``."""
    return files.is_complete(spark, f"{model_dir}/parameters")


def load_parameters(
    spark: SparkSession, model_dir: str, expected_features: Sequence[str]
) -> tuple[Scaling, dict[str, Any]]:
    """Load the output of :func:`save_parameters`, raising if it is missing or its features do not match."""
    row = files.read_table(spark, f"{model_dir}/parameters", _SCHEMA).first()
    if row.features != list(expected_features):
        raise ModelError(
            f"The model at {model_dir} takes {row.features}, not {list(expected_features)}"
        )
    return Scaling(
        tuple(row.features), tuple(row.means), tuple(row.deviations)
    ), json.loads(row.parameters)
