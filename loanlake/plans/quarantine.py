"""Validate raw records and quarantine the rejected lines for repair."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.loans import drop_reason
from loanlake.operators.records import (
    SOURCE_COLUMNS,
    standardize_types,
    parse_text_records,
)
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.scale.stored import store
from loanlake.schema import NUMERIC_CORE_COLUMNS, RECORD_SCHEMA
from loanlake.sources.csv_files import CsvFiles
from loanlake.storage import files
from loanlake.storage.parquet import replace_table

log = logging.getLogger(__name__)


def validate_records(csv: CsvFiles, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return every typed record with its source line and first rejection ``reason``, if any.

    Reasons in order of precedence: ``field_count``, ``bad_number`` (sets ``bad_column``),
    ``age_missing``, ``age_out_of_range`` and ``employment_too_long``.
    """
    text = parse_text_records(
        csv, RECORD_SCHEMA.names, keep=[*SOURCE_COLUMNS, "line_text", "is_ragged"]
    )
    not_null_flags = {
        f"{name}_given": F.col(name).isNotNull() for name in NUMERIC_CORE_COLUMNS
    }
    first_bad_column = F.coalesce(
        *(
            F.when(F.col(f"{name}_given") & F.isnull(name), name)
            for name in NUMERIC_CORE_COLUMNS
        )
    )
    reason = (
        F.when(F.col("is_ragged"), "field_count")
        .when(F.col("bad_column").isNotNull(), "bad_number")
        .otherwise(drop_reason(rules))
    )
    return (
        standardize_types(text.withColumns(not_null_flags))
        .withColumn("bad_column", F.when(~F.col("is_ragged"), first_bad_column))
        # Unlike a projection, explode blocks predicate pushdown on reason, avoiding a second parse.
        .withColumn("reason", F.explode(F.array(reason)))
        .select(
            *SOURCE_COLUMNS, "line_text", "reason", "bad_column", *RECORD_SCHEMA.names
        )
    )


def quarantine_records(
    csv: CsvFiles,
    accepted_path: str,
    quarantine_path: str,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, int]:
    """Validate records, overwrite the accepted and quarantine tables, and return row counts."""
    files.require_disjoint_paths(csv.lines.sparkSession, accepted_path, quarantine_path)
    is_accepted = F.col("reason").isNull()
    rejected_line = F.when(~is_accepted, F.col("line_text"))
    # Materialize once for both tables, since parsing costs more than reading Parquet.
    validated = store(
        validate_records(csv, rules).withColumn("line_text", rejected_line)
    )
    accepted = validated.frame.where(is_accepted).select(
        *SOURCE_COLUMNS, *RECORD_SCHEMA.names
    )
    rejected = validated.frame.where(~is_accepted).drop(*RECORD_SCHEMA.names)
    counts = {
        "accepted": replace_table(accepted, accepted_path),
        "rejected": replace_table(rejected.hint("rebalance"), quarantine_path),
    }
    validated.release()
    log.info("accepted %(accepted)d records, rejected %(rejected)d", counts)
    return counts
