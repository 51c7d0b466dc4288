"""Data quality checks for delivered file layouts and originator feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.times import (
    LATE_AFTER_DAYS,
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
)
from loanlake.operators.records import normalize_header_names, split_records
from loanlake.scale.ranks import cumulative_counts, interpolated_quantile
from loanlake.schema import CORE_COLUMNS
from loanlake.sources.csv_files import CsvFiles


def check_file_headers(csv: CsvFiles) -> DataFrame:
    """Report each file's missing and extra columns and count records with the wrong field count."""

    def to_sorted_string(names: Column) -> Column:
        return F.array_join(F.array_sort(names), ",")

    required = F.lit(list(CORE_COLUMNS))
    missing = F.array_except(required, "names")
    record_counts = (
        split_records(csv)
        .groupBy("file_name")
        .agg(F.count("*").alias("records"), F.count_if("is_ragged").alias("ragged"))
    )
    return (
        normalize_header_names(csv)
        .join(record_counts, "file_name", "left")
        .select(
            "file_name",
            to_sorted_string(missing).alias("missing_columns"),
            to_sorted_string(F.array_except("names", required)).alias("extra_columns"),
            F.zeroifnull("records").alias("record_count"),
            F.zeroifnull("ragged").alias("ragged_records"),
            ((F.size(missing) == 0) & F.isnotnull("records")).alias("is_complete"),
        )
    )


def late_arrival_report(
    loans: DataFrame, originators: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Report late, undated and duplicate records per originator in the raw loans."""
    lag, loan_count = F.col("lag"), F.col("count")
    loan_lags = (
        loans.groupBy("loan_id", "originator_id", "reported_at", "received_at")
        .agg(F.count("*").alias("rows"))
        .withColumn("lag", micros_between(F.col("reported_at"), F.col("received_at")))
        .withColumn("is_dated", lag.isNotNull())
    )
    keys = ["originator_id", "is_dated"]
    feed_stats = (
        cumulative_counts(loan_lags, keys, "lag", extra=[F.sum("rows").alias("rows")])
        .groupBy("originator_id")
        .agg(
            F.sum(loan_count).alias("loan_count"),
            F.sum(F.col("rows") - loan_count).alias("repeated_rows"),
            _count_loans_where(lag.isNull()).alias("undated_loans"),
            _count_loans_where(lag > late_after_days * MICROS_PER_DAY).alias(
                "late_loans"
            ),
            (interpolated_quantile("lag", 0.5) / MICROS_PER_SECOND).alias(
                "median_lag_seconds"
            ),
            (F.max(lag) / MICROS_PER_SECOND).alias("max_lag_seconds"),
        )
    )
    known_originators = originators.select(
        "originator_id", F.lit(True).alias("is_known")
    )
    return feed_stats.join(known_originators, "originator_id", "left").select(
        "originator_id",
        F.isnotnull("is_known").alias("is_known"),
        *feed_stats.columns[1:]
    )


def _count_loans_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
