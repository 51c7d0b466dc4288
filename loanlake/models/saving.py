"""JSON persistence for fitted models. Saving appends a version, and loading reads the latest."""

from typing import Any

from pyspark.sql import SparkSession

from loanlake.storage.journal import Journal


def save_model(spark: SparkSession, path: str, params: dict[str, Any]) -> None:
    """Save a model's parameters as a new version in a directory."""
    Journal(spark, path).append(params)


def load_model(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the latest model parameters from a directory."""
    params = Journal(spark, path).latest()
    if params is None:
        raise FileNotFoundError(f"model not found: {path}")
    return params
