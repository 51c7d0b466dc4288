"""SparkSession setup for the CLI. Library functions use the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Recording the Python call site of every column expression triples the time to build a plan.
_DEFAULTS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}


def build_session(
    app_name: str = "loanlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, leaving storage and cluster configuration to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
