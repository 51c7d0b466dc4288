"""Pipeline stages. Each reads one persisted layer and produces the next.

source -> raw (CSV text) -> processed (Parquet) -> gold (Parquet) -> export (CSV) -> report
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlake.functions.exact import ExactSum
from loanlake.functions.loans import is_kept
from loanlake.operators.cleaning import clean_loans
from loanlake.operators.records import (
    infer_schema,
    parse_typed_records,
    parse_records_with_extras,
)
from loanlake.operators.reporting import build_report_table
from loanlake.operators.summary import (
    add_derived_gold_columns,
    group_segments,
    preview_gold,
)
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.schema import CORE_SCHEMA, PROVENANCE_SCHEMA, RECORD_SCHEMA
from loanlake.sources.csv_files import read_csv_files, write_raw
from loanlake.sources.export import export_gold_csv, scan_gold_csv
from loanlake.sources.layers import (
    rebalance_by_grade,
    scan_layer,
    write_layer,
    write_processed,
)
from loanlake.storage import files

log = logging.getLogger(__name__)

RowCounts = dict[str, int]


def land_raw(
    spark: SparkSession, source: str, raw_path: str, *, keep_other_files: bool = True
) -> None:
    """Copy the source files into the raw layer unchanged. Fails if the source is missing."""
    csv = read_csv_files(spark, source)
    files.require_disjoint_paths(spark, source, raw_path)
    files.make_folder(spark, raw_path)
    write_raw(csv, raw_path, keep_other_files=keep_other_files)
    log.info("landed %s in %s", source, raw_path)


def scan_raw_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV records, matching columns by header name.

    Columns outside the declared schema go into the ``further_columns`` map. If no schema is given,
    an extra scan infers one that covers every header name.
    """
    csv = read_csv_files(spark, path)
    if schema is None:
        return parse_typed_records(csv, infer_schema(csv), keep=())
    return parse_records_with_extras(csv, schema, keep=())


def build_processed(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    rules: Rules = DEFAULT_RULES,
    declared: StructType = RECORD_SCHEMA,
) -> RowCounts:
    """Clean all raw records and overwrite the processed layer.

    Each row keeps its ``file_name`` and ``line_no``. The nine core columns and any declared columns
    stay top-level. All other columns go into ``further_columns``, with types inferred per file.
    """
    files.require_disjoint_paths(spark, raw_path, processed_path)
    raw = parse_records_with_extras(
        read_csv_files(spark, raw_path), _with_loan_columns(declared)
    )
    valid_loan_rate = F.when(is_kept(rules), F.col("loan_int_rate")).alias("rate")
    mean_expr = ExactSum.over("rate").mean().alias("mean_rate")
    raw_count, mean_rate = (
        raw.select(valid_loan_rate).agg(F.count("*"), mean_expr).first()
    )
    cleaned = clean_loans(raw, rules, mean_rate=F.lit(mean_rate).cast("double"))
    return _log_row_counts(
        raw=raw_count, processed=write_processed(cleaned, processed_path)
    )


def build_gold(
    spark: SparkSession,
    processed_path: str,
    gold_path: str,
    rules: Rules = DEFAULT_RULES,
) -> RowCounts:
    """Aggregate the processed layer and overwrite the gold layer."""
    files.require_disjoint_paths(spark, processed_path, gold_path)
    gold = add_derived_gold_columns(
        group_segments(scan_layer(spark, processed_path)), rules
    )
    observation = Observation()
    observed = rebalance_by_grade(gold).observe(
        observation, F.sum("total_loans").alias("loans")
    )
    gold_count = write_layer(observed, gold_path)
    return _log_row_counts(processed=observation.get["loans"] or 0, gold=gold_count)


def export_gold(
    spark: SparkSession, gold_path: str, export_path: str, preview_rows: int = 20
) -> RowCounts:
    """Export the gold layer as a single CSV file, optionally printing a preview first."""
    files.require_disjoint_paths(spark, gold_path, export_path)
    gold = scan_layer(spark, gold_path)
    if preview_rows:
        preview_gold(gold, preview_rows).show(preview_rows, truncate=False)
    gold_count = export_gold_csv(gold, export_path)
    return _log_row_counts(gold=gold_count, export=gold_count)


def load_report(
    spark: SparkSession, export_path: str, **edges: Sequence[float]
) -> DataFrame:
    """Build the dashboard table from an export. Fails if the export is missing or lacks a column.

    Args:
        edges: Any of ``rate_edges``, ``count_edges`` and ``amount_edges``.
    """
    return build_report_table(scan_gold_csv(spark, export_path), **edges)


def _with_loan_columns(declared: StructType) -> StructType:
    """Merge the declared schema with the core schema, whose names and types take precedence."""
    fields = {field.name.lower(): field for field in (*declared, *CORE_SCHEMA)}
    if reserved := fields.keys() & {
        *PROVENANCE_SCHEMA.names,
        "loan_status_label",
        "risk_bucket",
    }:
        raise ValueError(
            f"the cleaning job makes these columns itself: {', '.join(sorted(reserved))}"
        )
    return StructType(list(fields.values()))


def _log_row_counts(**row_counts: int) -> RowCounts:
    for layer, row_count in row_counts.items():
        log.info("%s: %d rows", layer, row_count)
    return row_counts
