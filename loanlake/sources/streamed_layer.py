"""A processed layer built incrementally from batches of raw files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loanlake.operators.cleaning import impute_interest_rate
from loanlake.schema import PROCESSED_RECORD_SCHEMA, PROVENANCE_SCHEMA
from loanlake.storage import files
from loanlake.storage.journal import Journal

_BATCH_FIELD = StructField("batch", LongType())
_RECORDS_SCHEMA = StructType(
    [*PROCESSED_RECORD_SCHEMA, *PROVENANCE_SCHEMA, _BATCH_FIELD]
)
_COLUMNS = _RECORDS_SCHEMA.names[:-1]
_FILES_SCHEMA = StructType(
    [PROVENANCE_SCHEMA["file_name"], StructField("version", LongType()), _BATCH_FIELD]
)

# Disabled on write: a _SUCCESS marker would make an uncommitted batch look like a complete layer.
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class StreamedLayer:
    """A layer partitioned by grade and batch, with a manifest of each batch's source files.

    Only the latest batch that read a file supplies its records. A redelivered file therefore
    supersedes its earlier records, as in the raw layer. The same applies to a file with new parts.
    """

    spark: SparkSession
    path: str

    def has_batches(self) -> bool:
        """Return whether any batch has been committed."""
        return self._finished_batches() > 0

    def add(self, manifest_df: DataFrame, cleaned_df: DataFrame) -> None:
        """Commit a batch of records with the ``file_name`` and ``version`` of each source file."""
        batch_id = self._finished_batches()
        batch_id_col = F.lit(batch_id).cast("long")
        cleaned_df.withColumn(_BATCH_FIELD.name, batch_id_col).write.options(
            partitionOverwriteMode="dynamic", **{_MARK_SUCCESS: False}
        ).parquet(
            str(self.path),
            mode="overwrite",
            partitionBy=["loan_grade", _BATCH_FIELD.name],
        )
        manifest_path = files.join(
            self.path, "_files", f"{_BATCH_FIELD.name}={batch_id}"
        )
        manifest_df.select("file_name", "version").write.parquet(
            manifest_path, mode="overwrite"
        )
        self._journal().append({"batch": batch_id})

    def files(self) -> DataFrame:
        """Return the manifest rows: ``file_name``, ``version``, ``batch`` and ``is_current``."""
        latest_batch = F.max(_BATCH_FIELD.name).over(Window.partitionBy("file_name"))
        manifest_df = self._finished(_FILES_SCHEMA, files.join(self.path, "_files"))
        return manifest_df.withColumn(
            "is_current", F.col(_BATCH_FIELD.name) == latest_batch
        )

    def read(self) -> DataFrame:
        """Read the current records, imputing missing interest rates with their overall mean."""
        stale_df = self.files().where("NOT is_current")
        df = self._finished(_RECORDS_SCHEMA, self.path)
        current_df = df.join(stale_df, ["file_name", _BATCH_FIELD.name], "anti")
        return impute_interest_rate(
            (df if stale_df.isEmpty() else current_df).select(*_COLUMNS)
        )

    def _finished(self, schema: StructType, path: str) -> DataFrame:
        batch_count = self._finished_batches()
        df = self.spark.read.schema(schema).parquet(
            *([str(path)] if batch_count else [])
        )
        return df.where(F.col(_BATCH_FIELD.name) < batch_count)

    def _finished_batches(self) -> int:
        entry = self._journal().latest()
        return entry["batch"] + 1 if entry else 0

    def _journal(self) -> Journal:
        return Journal(self.spark, files.join(self.path, "_batches"))
