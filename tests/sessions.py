"""Test helpers for configuring Spark sessions and inspecting query execution."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanlake.scale import settings
from loanlake.storage import files
from loanlake.storage.scratch import scratch_path

# Force the large-input code paths on small data: split groups, salt keys and disable broadcasts.
LARGE_INPUT_CONF = {
    settings.BLOCK_ROWS: "2",
    settings.BROADCAST_ROWS: "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
}

# Disable shuffle partition coalescing and read files in splits of a few lines.
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}

# Force shuffle joins, and disable AQE so partitions are neither coalesced nor split.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash in the middle of a job."""


def stop(*_arguments: object, **_options: object) -> None:
    """Raise ``SimulatedCrash``. Accepts any arguments so it can replace any function."""
    raise SimulatedCrash


@contextmanager
def configured(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set session config values. Keys are unset on exit, not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, without truncating metadata."""
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the application so far."""
    sc = spark._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    executors = sc.statusStore().executorList(False)
    return sum(executors.apply(i).totalShuffleWrite() for i in range(executors.size()))


def get_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of the application's current scratch tables."""
    return set(files.list_names(spark, scratch_path(spark, "probe").rpartition("/")[0]))
