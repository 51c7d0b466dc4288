"""Helpers for starting streaming queries and replaying tables as streams."""

import math
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from loanlake.functions.times import received_before
from loanlake.operators.changes import compute_batch_boundaries
from loanlake.scale.settings import unless_set
from loanlake.storage import files
from loanlake.storage.scratch import scratch_path

FILES_PER_BATCH = 1000

_STATE_STORE = "spark.sql.streaming.stateStore"
_SETTINGS_LOCK = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query, triggered every ``interval`` or with ``availableNow`` if unset.

    Per-loan state can exceed the heap, so RocksDB is used unless the session sets a state store.
    """
    default_conf = {
        f"{_STATE_STORE}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    }
    if spark.sparkContext.master.startswith("local"):
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session config when it starts.
    with _SETTINGS_LOCK, unless_set(spark, default_conf):
        return (
            writer.option("checkpointLocation", str(checkpoint))
            .trigger(**trigger)
            .start()
        )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    query = start(spark, writer, checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a directory recursively as a file stream. Each file must appear atomically."""
    return spark.readStream.schema(schema).load(
        files.escape_globs(str(source_dir)),
        format=file_format,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        # Moved files keep their modification time, and Spark skips week-old files by default.
        maxFileAge="36500d",
    )


def replay(df: DataFrame, batches: int) -> DataFrame:
    """Replay a table in several micro-batches, to run a streaming job over historical data."""
    spark = df.sparkSession
    replay_dir = scratch_path(spark, "replay")
    boundaries = compute_batch_boundaries(df, batches)
    if boundaries:
        batch_index = sum(
            F.when(received_before(boundary), 0).otherwise(1) for boundary in boundaries
        )
        df.withColumn("arrival", batch_index).write.parquet(
            replay_dir, partitionBy="arrival"
        )
    else:
        df.write.parquet(replay_dir)
    return read_file_stream(
        spark, replay_dir, df.schema, batch_size(spark, replay_dir, batches)
    )


def batch_size(spark: SparkSession, source_dir: str, batches: int) -> int:
    """Return the files per batch to split a backlog into ``batches``, up to ``FILES_PER_BATCH``."""
    num_files = files.list_recursively(spark, source_dir).count()
    return min(max(math.ceil(num_files / batches), 1), FILES_PER_BATCH)
