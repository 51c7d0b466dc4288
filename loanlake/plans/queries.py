"""Query wrappers for the lake's jobs. Each runs in a new scratch folder and returns its output."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators import reporting
from loanlake.operators.changes import split_into_arrival_batches, build_version_history
from loanlake.operators.cleaning import clean_loans
from loanlake.operators.records import SOURCE_COLUMNS, explode_extra_columns
from loanlake.operators.summary import gold_columns
from loanlake.operators.totals import summarize_book
from loanlake.plans import stages
from loanlake.plans.file_store import FILES_PER_RUN, FileStore
from loanlake.plans.incremental_gold import IncrementalGold
from loanlake.plans.lake import Lake
from loanlake.plans.maintenance import grade_totals
from loanlake.plans.quarantine import quarantine_records
from loanlake.plans.questions import QUESTIONS, answer_questions, union_answers
from loanlake.plans.stored_book import StoredBook
from loanlake.schema import CORE_SCHEMA, RECORD_SCHEMA
from loanlake.sources import export, layers
from loanlake.sources.csv_files import list_csv_files, read_csv_files
from loanlake.sources.tables import (
    deliveries_path,
    read_deliveries,
    read_loans,
    read_updates,
)
from loanlake.storage.parquet import replace_table
from loanlake.storage.scratch import scratch_path


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files and return every line of the raw layer."""
    return read_csv_files(spark, _prepare_raw_layer(spark, data_dir)).lines


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files and return metadata for each landed file."""
    return _new_lake(spark).land(deliveries_path(data_dir))


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw layer as typed records."""
    raw = stages.scan_raw_csv(spark, _prepare_raw_layer(spark, data_dir), RECORD_SCHEMA)
    return raw.select(*RECORD_SCHEMA.names)


def raw_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw layer and return the processed layer."""
    path = scratch_path(spark, "processed")
    stages.build_processed(spark, _prepare_raw_layer(spark, data_dir), path)
    layer = layers.scan_layer(spark, path)
    return layer.select(*RECORD_SCHEMA.names, "loan_status_label", "risk_bucket")


def carry_further_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the source files and unpivot columns outside the core schema into typed values."""
    path = scratch_path(spark, "processed")
    stages.build_processed(spark, deliveries_path(data_dir), path, declared=CORE_SCHEMA)
    extras = explode_extra_columns(
        layers.scan_layer(spark, path), *SOURCE_COLUMNS, "loan_grade"
    )
    value_columns = ("column_type", "integer_value", "double_value", "text_value")
    return extras.select(*SOURCE_COLUMNS, "column_name", "loan_grade", *value_columns)


def write_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned loans and return summary statistics for each grade partition."""
    return grade_totals(scan_processed(spark, data_dir))


def scan_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned loans back from the processed layer."""
    return layers.scan_layer(spark, _prepare_processed_layer(spark, data_dir))


def scan_processed_grades(
    spark: SparkSession, data_dir: str, grades: Sequence[str] = ("E", "F", "G")
) -> DataFrame:
    """Read only the given grade partitions of the processed layer."""
    return layers.scan_layer(
        spark, _prepare_processed_layer(spark, data_dir), grades
    ).select(
        "loan_id",
        "loan_grade",
        "loan_intent",
        "loan_amnt",
        "loan_int_rate",
        "loan_status_label",
        "risk_bucket",
    )


def processed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the aggregation job on the processed layer and return the gold layer."""
    path = scratch_path(spark, "gold")
    stages.build_gold(spark, _prepare_processed_layer(spark, data_dir), path)
    return gold_columns(layers.scan_layer(spark, path))


def write_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold layer and return the segment and loan counts for each grade partition."""
    return (
        scan_gold(spark, data_dir)
        .groupBy("loan_grade")
        .agg(F.count("*").alias("segments"), F.sum("total_loans").alias("total_loans"))
    )


def scan_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the gold layer, with the grade as the last column."""
    return layers.scan_layer(spark, _prepare_gold_layer(spark, data_dir))


def export_gold_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export job and return the exported records with their row numbers."""
    return export.with_row_numbers(scan_gold_csv(spark, data_dir))


def scan_gold_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the gold layer's CSV export."""
    return export.scan_gold_csv(spark, _prepare_gold_export(spark, data_dir))


def refresh_report_table(
    spark: SparkSession,
    data_dir: str,
    rate_edges: Sequence[float] = reporting.RATE_EDGES,
    count_edges: Sequence[float] = reporting.COUNT_EDGES,
    amount_edges: Sequence[float] = reporting.AMOUNT_EDGES,
) -> DataFrame:
    """Build the dashboard table from the CSV export."""
    edges = {
        "rate_edges": rate_edges,
        "count_edges": count_edges,
        "amount_edges": amount_edges,
    }
    return stages.load_report(spark, _prepare_gold_export(spark, data_dir), **edges)


def run_lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, clean, aggregate and export the source files, and return the export."""
    lake = _new_lake(spark)
    lake.run(deliveries_path(data_dir))
    return export.scan_gold_csv(spark, lake.path("export"))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and reconcile rows, loans, principal and defaults across layers."""
    lake = _new_lake(spark)
    lake.run(deliveries_path(data_dir))
    return lake.reconcile()


def answer_lake_questions(
    spark: SparkSession, data_dir: str, questions: Sequence[str] = tuple(QUESTIONS)
) -> DataFrame:
    """Run the pipeline, then run the business queries against its persisted layers."""
    lake = _new_lake(spark)
    lake.run(deliveries_path(data_dir))
    return union_answers(answer_questions(lake, questions))


def load_new_files(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Load all source files incrementally in batches and report each file's load status."""
    source = deliveries_path(data_dir)
    files_per_run = math.ceil(list_csv_files(spark, source).count() / runs)
    file_store = FileStore(spark, scratch_path(spark, "file-store"))
    file_store.load(source, min(files_per_run, FILES_PER_RUN))
    return file_store.report()


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source records and return the quarantined lines with rejection reasons."""
    accepted = scratch_path(spark, "accepted")
    rejected = scratch_path(spark, "quarantine")
    quarantine_records(read_deliveries(spark, data_dir), accepted, rejected)
    return spark.read.parquet(rejected)


def merge_loan_updates(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Write the loan book, merge the change feed into it in batches, and return the result."""
    book = StoredBook(spark, scratch_path(spark, "book"))
    book.start_from(read_loans(spark, data_dir))
    for batch in split_into_arrival_batches(read_updates(spark, data_dir), batches):
        book.merge(batch)
    return book.read()


def refresh_gold_incrementally(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Build the gold table, refresh it from the change feed in batches, and return the result."""
    gold = IncrementalGold(spark, scratch_path(spark, "incremental-gold"))
    gold.start_from(read_loans(spark, data_dir))
    for batch in split_into_arrival_batches(read_updates(spark, data_dir), batches):
        gold.refresh(batch)
    return gold_columns(gold.read())


def loan_version_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Overwrite and return the SCD Type 2 history of each loan's grade, status and rate."""
    path = path or scratch_path(spark, "history")
    history = build_version_history(
        read_loans(spark, data_dir), read_updates(spark, data_dir)
    )
    replace_table(history, path)
    return spark.read.schema(history.schema).parquet(path)


def _new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, scratch_path(spark, "lake"))


def _prepare_raw_layer(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "raw")
    stages.land_raw(spark, deliveries_path(data_dir), path)
    return path


def _prepare_processed_layer(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "processed")
    layers.write_processed(clean_loans(read_loans(spark, data_dir)), path)
    return path


def _prepare_gold_layer(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "gold")
    layers.write_gold(summarize_book(read_loans(spark, data_dir)), path)
    return path


def _prepare_gold_export(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "export")
    stages.export_gold(spark, _prepare_gold_layer(spark, data_dir), path)
    return path
