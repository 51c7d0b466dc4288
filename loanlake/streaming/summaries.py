"""Streaming aggregations over loan records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanlake.functions import measures
from loanlake.functions.loans import is_kept
from loanlake.functions.times import LATE_AFTER_DAYS, arrived_late
from loanlake.operators.cleaning import kept_rows
from loanlake.operators.summary import high_default_flag
from loanlake.operators.totals import gold_from_totals, segment_totals
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.sources.layers import refresh_gold
from loanlake.streaming.repeats import once_each
from loanlake.streaming.upserts import UpsertTable

# Spark aligns windows with 1970-01-01, a Thursday.
_MONDAY_WINDOW_OFFSET = "4 days"


def publish_gold(
    loans: DataFrame, gold_path: str, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Build a writer that refreshes the gold layer each batch. State is one row per segment."""

    def publish_batch(totals: DataFrame, _batch_id: int) -> None:
        refresh_gold(gold_from_totals(totals, rules), gold_path)

    return (
        segment_totals(loans, rules)
        .writeStream.outputMode("complete")
        .foreachBatch(publish_batch)
    )


def count_daily_intake(
    loans: DataFrame,
    table: UpsertTable,
    late_after_days: int = LATE_AFTER_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Build a writer that counts distinct loans (total, late and valid) per reporting day."""
    flagged_loans = loans.where(F.isnotnull("reported_at")).select(
        "loan_id",
        F.to_date("reported_at").alias("report_day"),
        arrived_late(late_after_days).alias("is_late"),
        is_kept(rules).alias("is_kept"),
        "loan_amnt",
    )
    valid_amount = F.sum(F.when(F.col("is_kept"), F.col("loan_amnt")))
    daily_totals = (
        once_each(flagged_loans, "loan_id")
        .groupBy("report_day")
        .agg(
            F.count("*").alias("loan_count"),
            F.count_if("is_late").alias("late_loans"),
            F.count_if("is_kept").alias("kept_loans"),
            F.zeroifnull(valid_amount).alias("kept_amount"),
        )
    )
    return table.sink(daily_totals, ["report_day"])


def flag_rolling_defaults(
    loans: DataFrame, table: UpsertTable, weeks: int = 4, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Build a writer that flags high default rates by grade, bucket and Monday-aligned window."""
    window = F.window(
        "reported_at", f"{7 * weeks} days", "7 days", _MONDAY_WINDOW_OFFSET
    )
    keys = ["window_start", "loan_grade", "risk_bucket"]
    rates = (
        kept_rows(loans, rules)
        .groupBy(window, "loan_grade", "risk_bucket")
        .agg(measures.total_loans(), measures.default_rate_pct())
        .withColumn("window_start", F.to_date("window.start"))
        .select(*keys, "total_loans", "default_rate_pct")
    )
    return table.sink(high_default_flag(rates, rules.high_default_pct), keys)
