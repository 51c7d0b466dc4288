"""A Parquet table that supports streaming upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loanlake.storage import files
from loanlake.storage.journal import Journal

_BATCH = "_batch"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: batches write only changed rows; reads return the latest per key.

    Attributes:
        max_folders: Compaction threshold. If a read would need more batch directories, the batch
            rewrites the whole table. Directories the journal no longer references may be expired.
    """

    spark: SparkSession
    root: str
    max_folders: int = 20

    def sink(self, stream: DataFrame, keys: Sequence[str]) -> DataStreamWriter:
        """Build a writer that upserts the updated rows of a streaming aggregation."""
        return stream.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self.upsert(batch_df, keys, batch_id)
        )

    def upsert(self, df: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Insert or replace rows by key. A committed batch is never applied twice."""
        journal = self._journal()
        entry = journal.latest()
        if entry is not None and batch_id < entry["batch"]:
            raise ValueError(f"{self.root} is ahead of this stream's checkpoint")
        if entry is not None and batch_id == entry["batch"]:
            # Force evaluation: the stream's state only advances when its batch is computed.
            df.write.save(format="noop", mode="append")
            return

        df = df.withColumn(_BATCH, F.lit(batch_id).cast("long"))
        previous_dirs = entry["folders"] if entry else []
        if len(previous_dirs) >= self.max_folders:
            df = _latest_per_key(self._scan(entry).unionByName(df), keys)
            previous_dirs = []
        batch_dir = f"batch-{batch_id:010d}"
        df.write.parquet(files.join(self.root, batch_dir), mode="overwrite")
        journal.append(
            {
                "batch": batch_id,
                "folders": [*previous_dirs, batch_dir],
                "keys": list(keys),
                "schema": df.schema.jsonValue(),
            }
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        entry = self._journal().latest()
        if entry is None:
            raise FileNotFoundError(f"no batch has been written to {self.root}")
        return _latest_per_key(self._scan(entry), entry["keys"]).drop(_BATCH)

    def _scan(self, entry: dict[str, Any]) -> DataFrame:
        paths = (files.join(self.root, batch_dir) for batch_dir in entry["folders"])
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *paths
        )

    def _journal(self) -> Journal:
        return Journal(self.spark, files.join(self.root, "_batches"))


def _latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(F.max_by(values, _BATCH).alias("latest"))
    return latest.select(*keys, "latest.*").select(*df.columns)
