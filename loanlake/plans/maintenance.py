"""Partition-level maintenance for layers partitioned by grade: backfills and compaction."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.bands import position_in
from loanlake.functions.exact import ExactSum
from loanlake.functions.measures import total_loan_amount
from loanlake.operators.cleaning import clean_loans
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.scale.joins import join_on
from loanlake.scale.stored import paginate_rows, store
from loanlake.sources.layers import (
    GRADE,
    GradeSwap,
    grade_folders,
    has_grade,
    scan_layer,
    write_layer,
    write_processed,
)
from loanlake.storage import files

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

GRADES_PER_PASS = 500


class CompactionError(RuntimeError):
    """Raised when compacted row counts differ from the originals. The original files are kept."""


def rebuild_grade(
    loans: DataFrame, path: str, grade: str, rules: Rules = DEFAULT_RULES
) -> int:
    """Backfill one grade partition of the processed layer and return its new row count.

    ``loans`` is the full loan book: missing rates are imputed with the global mean, not the
    grade's mean. Other partitions are untouched. Layer columns missing from ``loans`` become null.
    """
    spark = loans.sparkSession
    empty_layer = scan_layer(spark, path).limit(0)
    swap = GradeSwap.begin(spark, path)
    cleaned = clean_loans(loans, rules).where(F.col(GRADE) == grade)
    rebuilt = empty_layer.unionByName(cleaned, allowMissingColumns=True).to(
        empty_layer.schema
    )
    row_count = write_processed(rebuilt, swap.staged)
    swap.commit(spark, [grade])
    log.info("rebuilt grade %s with %d rows", grade, row_count)
    return row_count


def grade_totals(layer: DataFrame) -> DataFrame:
    """Return the row count, principal and unrounded mean rate per grade of a processed layer."""
    return layer.groupBy(GRADE).agg(
        F.count("*").alias("row_count"),
        total_loan_amount(),
        ExactSum.over("loan_int_rate").mean().alias("avg_interest_rate"),
    )


def compact_layer(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    grades_per_pass: int = GRADES_PER_PASS,
) -> DataFrame:
    """Compact the grade partitions that have more files than the target file size requires.

    Row counts are validated before the new files replace the old ones. Concurrent writes to the
    layer are not supported.

    Returns:
        Per grade, the resulting row count and principal, and the file counts before and after.
    """
    GradeSwap.finish_pending(spark, path)
    before = store(data_file_stats(spark, path)).frame
    fragmented = before.withColumns(
        {
            "wanted": F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1)),
            "name": F.coalesce(GRADE, F.lit("")),
        }
    ).where("wanted < files")
    for page in paginate_rows(fragmented, "name", grades_per_pass):
        target_file_counts = {row[GRADE]: row.wanted for row in page}
        swap = GradeSwap.begin(spark, path)
        layer = scan_layer(spark, path)
        write_layer(_task_per_file(layer, target_file_counts), swap.staged)
        _check_row_counts(
            layer, scan_layer(spark, swap.staged), list(target_file_counts)
        )
        swap.commit(spark, list(target_file_counts))
        log.info("compacted %d grades of %s", len(target_file_counts), path)

    report = grade_totals(scan_layer(spark, path)).drop("avg_interest_rate")
    for name, stats in (
        ("files_before", before),
        ("files_after", data_file_stats(spark, path)),
    ):
        file_counts = stats.select(GRADE, F.col("files").alias(name))
        report = join_on(report, file_counts, [GRADE], "left", match_nulls=True)
    return report


def data_file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Count data ``files`` and total ``bytes`` per grade, without reading file contents."""
    if not grade_folders(spark, path):
        return spark.createDataFrame([], f"{GRADE} string, files bigint, bytes bigint")
    listing = spark.read.load(
        str(path), "binaryFile", f"{files.LISTING_SCHEMA}, {GRADE} string"
    )
    return listing.groupBy(GRADE).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _task_per_file(
    layer: DataFrame, file_counts: Mapping[str | None, int]
) -> DataFrame:
    """Select the given grades and repartition each to its target number of output files.

    Large grades are coalesced to avoid a shuffle, unless they have too few input splits.
    Grades that fit into one file are small enough to shuffle.
    """
    small = [grade for grade, count in file_counts.items() if count == 1]
    partition_id = F.zeroifnull(
        position_in(F.col(GRADE), [grade for grade in small if grade])
    )
    grade_dfs = [
        layer.where(has_grade(small)).repartitionById(len(small) + 1, partition_id)
    ]
    for grade, count in file_counts.items():
        if count > 1:
            df = layer.where(has_grade([grade]))
            can_coalesce = df.rdd.getNumPartitions() >= count
            grade_dfs.append(
                df.coalesce(count) if can_coalesce else df.repartition(count)
            )
    return reduce(DataFrame.unionByName, grade_dfs)


def _check_row_counts(
    old: DataFrame, new: DataFrame, grades: Sequence[str | None]
) -> None:
    expected, actual = (
        dict(df.where(has_grade(grades)).groupBy(GRADE).count().collect())
        for df in (old, new)
    )
    if expected != actual:
        raise CompactionError(f"expected the row counts {expected}, but wrote {actual}")
