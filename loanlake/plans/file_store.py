"""An append-only store of typed records with exactly-once file ingestion."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loanlake.operators.records import SOURCE_COLUMNS, parse_typed_records
from loanlake.scale.joins import lookup_join
from loanlake.scale.ordered import OrderedGroups
from loanlake.scale.stored import paginate_rows, store
from loanlake.schema import LINES_SCHEMA, RECORD_SCHEMA
from loanlake.sources.csv_files import CsvFiles, list_csv_files, read_csv_files
from loanlake.storage import files, scratch
from loanlake.storage.journal import Journal
from loanlake.storage.parquet import replace_table

log = logging.getLogger(__name__)

FILES_PER_RUN = 5000

_FILES_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ("file_name", "digest", "outcome", "copy_of")
    ]
)
_RECORDS_SCHEMA = StructType(
    [*(LINES_SCHEMA[name] for name in SOURCE_COLUMNS), *RECORD_SCHEMA]
)


@dataclass(frozen=True)
class FileStore:
    """Writes each run to its own folders, visible only once the run is committed to the journal."""

    spark: SparkSession
    root: str

    def load(self, source: str, files_per_run: int = FILES_PER_RUN) -> int:
        """Ingest new files from the source and return their count.

        Only new files are read, in name order. A file with the same lines as an earlier file is
        marked as a duplicate and adds no records. A large backlog is split into several runs,
        so an interruption loses at most one run's work.
        """
        pending = list_csv_files(self.spark, source).join(
            self.files(), "file_name", "anti"
        )
        backlog = store(pending)
        for file_batch in paginate_rows(backlog.frame, "file_name", files_per_run):
            with scratch.scope(self.spark):
                self._run(read_csv_files(self.spark, source, only=file_batch))
        backlog.release()
        return backlog.row_count

    def files(self) -> DataFrame:
        """Return every file seen so far with its digest, outcome and the file it duplicates."""
        return self._read("files", _FILES_SCHEMA, range(self._finished_runs()))

    def records(self) -> DataFrame:
        """Return the typed records of all loaded files, with source file and line number."""
        return self._read("records", _RECORDS_SCHEMA, range(self._finished_runs()))

    def report(self) -> DataFrame:
        """Return every file seen so far with its stored record count and total principal."""
        file_totals = (
            self.records()
            .groupBy("file_name")
            .agg(F.count("*").alias("records"), F.sum("loan_amnt").alias("amount"))
        )
        return (
            self.files()
            .join(file_totals, "file_name", "left")
            .select(
                "file_name",
                "outcome",
                "copy_of",
                F.zeroifnull("records").alias("stored_records"),
                F.zeroifnull("amount").alias("stored_amount"),
            )
        )

    def _run(self, new_files: CsvFiles) -> None:
        run_id = self._finished_runs()
        outcomes = _classify_new_files(
            store(file_digests(new_files)).frame, self.files()
        )
        file_count = replace_table(outcomes, self._folder("files", run_id))
        files_to_load = self._read("files", _FILES_SCHEMA, [run_id]).where(
            F.col("outcome") == "loaded"
        )
        record_count = replace_table(
            parse_typed_records(new_files.only(files_to_load)),
            self._folder("records", run_id),
        )
        self._journal().append({"runs": run_id + 1})
        log.info("took in %d files with %d new records", file_count, record_count)

    def _read(
        self, table: str, schema: StructType, run_ids: Iterable[int]
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(self._folder(table, run_id) for run_id in run_ids)
        )

    def _folder(self, table: str, run_id: int) -> str:
        return files.join(self.root, table, f"run-{run_id:06d}")

    def _finished_runs(self) -> int:
        entry = self._journal().latest()
        return entry["runs"] if entry else 0

    def _journal(self) -> Journal:
        return Journal(self.spark, files.join(self.root, "_runs"))


def file_digests(csv: CsvFiles) -> DataFrame:
    """Compute a content digest per file to identify files with the same lines in the same order.

    Each line is hashed with its position and the hashes are XORed, which avoids shuffling a whole
    file to one task. Positions are computed with a running count only if line numbers have gaps.
    """
    if csv.headers.frame.where("has_gaps").isEmpty():
        position = F.col("line_no") - F.col("header_no") + 1
        indexed_lines = lookup_join(csv.lines, csv.headers, ["file_name"]).withColumn(
            "place", position
        )
    else:
        ordered_lines = OrderedGroups.of(csv.lines, ["file_name"], ["line_no"])
        indexed_lines = ordered_lines.scan(running={"place": F.lit(1)}).frame

    line_hash = F.sha2(F.concat_ws(":", "place", "line_text"), 256).alias("hash")
    hash_chunks = (
        F.conv(F.substring("hash", start, 15), 16, 10) for start in (1, 16, 31, 46)
    )
    digest = F.concat_ws(
        "-", *(F.hex(F.bit_xor(chunk.cast("long"))) for chunk in hash_chunks)
    )
    return (
        indexed_lines.select("file_name", line_hash)
        .groupBy("file_name")
        .agg(digest.alias("digest"))
    )


def _classify_new_files(new_files: DataFrame, seen_files: DataFrame) -> DataFrame:
    """Mark new files as loaded or skipped, deduplicating by digest.

    Files from earlier runs take precedence, with ties broken by file name.
    """
    candidates = (
        seen_files.where(F.col("outcome") == "loaded")
        .select("file_name", "digest", F.lit(False).alias("is_new"))
        .unionByName(new_files.withColumn("is_new", F.lit(True)))
    )
    originals = candidates.groupBy("digest").agg(
        F.min(F.struct("is_new", "file_name"))["file_name"].alias("original")
    )
    is_duplicate = F.col("file_name") != F.col("original")
    return new_files.join(originals, "digest").select(
        "file_name",
        "digest",
        F.when(is_duplicate, "skipped").otherwise("loaded").alias("outcome"),
        F.when(is_duplicate, F.col("original")).alias("copy_of"),
    )
