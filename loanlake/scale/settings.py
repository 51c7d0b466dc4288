"""Spark session settings that control broadcasting, salting and group splitting."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BLOCK_ROWS = "spark.loanlake.blockRows"
BROADCAST_ROWS = "spark.loanlake.broadcastRows"


def block_rows(spark: SparkSession) -> int:
    """Return the minimum average number of rows per block when a group is split across tasks."""
    return int(spark.conf.get(BLOCK_ROWS, "8192"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for a broadcast table."""
    return int(spark.conf.get(BROADCAST_ROWS, "2000000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return Spark's auto-broadcast join threshold in bytes, which is negative when disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set on the session."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
