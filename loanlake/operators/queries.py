"""Each cleaning, summary and reporting step as a query over a directory of input tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from loanlake.functions import measures
from loanlake.functions.loans import is_kept
from loanlake.operators import changes, cleaning, records, reporting, summary
from loanlake.operators.totals import summarize_book
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.schema import CORE_COLUMNS
from loanlake.sources.tables import read_deliveries, read_loans, read_updates


def standardize_loan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered files into the declared schema; unparseable values become null."""
    return records.parse_typed_records(read_deliveries(spark, data_dir))


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column names and types from all of its records."""
    return records.infer_columns(read_deliveries(spark, data_dir))


def filter_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans whose borrower has a valid age."""
    return cleaning.filter_age(read_loans(spark, data_dir))


def fill_emp_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans with null employment lengths set to 0."""
    return cleaning.fill_emp_length(read_loans(spark, data_dir))


def filter_emp_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out loans with an implausible employment length."""
    return cleaning.filter_emp_length(read_loans(spark, data_dir))


def mean_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rate of the valid loans, which cleaning uses for imputation."""
    return cleaning.mean_interest_rate(read_loans(spark, data_dir).where(is_kept()))


def impute_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid loans with null rates set to their mean rate."""
    return cleaning.impute_interest_rate(read_loans(spark, data_dir).where(is_kept()))


def label_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans with their status label."""
    return cleaning.label_status(read_loans(spark, data_dir))


def bucket_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans with their risk bucket."""
    return cleaning.bucket_risk(read_loans(spark, data_dir))


def clean_loans(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the loan book after all cleaning steps."""
    return cleaning.clean_loans(read_loans(spark, data_dir), rules)


def group_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight aggregate measures for each segment."""
    return summary.group_segments(clean_loans(spark, data_dir))


def total_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of loans per segment."""
    return _aggregate_by_segment(spark, data_dir, measures.total_loans())


def defaulted_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of defaulted loans per segment."""
    return _aggregate_by_segment(spark, data_dir, measures.defaulted_loans())


def default_rate_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate per segment."""
    return _aggregate_by_segment(spark, data_dir, measures.default_rate_pct())


def avg_loan_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean principal per segment."""
    return _aggregate_by_segment(spark, data_dir, measures.avg_loan_amount())


def total_loan_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total principal per segment."""
    return _aggregate_by_segment(spark, data_dir, measures.total_loan_amount())


def avg_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean interest rate per segment, including imputed rates."""
    return _aggregate_by_segment(spark, data_dir, measures.avg_interest_rate())


def avg_person_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean borrower income per segment."""
    return _aggregate_by_segment(spark, data_dir, measures.avg_person_income())


def avg_loan_percent_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean loan-to-income ratio per segment."""
    return _aggregate_by_segment(spark, data_dir, measures.avg_loan_percent_income())


def paid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, defaulted and paid loan counts per segment."""
    counts = _aggregate_by_segment(
        spark, data_dir, measures.total_loans(), measures.defaulted_loans()
    )
    return summary.paid_loans(counts)


def high_default_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's default rate and whether it reaches the threshold."""
    return summary.high_default_flag(
        _aggregate_by_segment(spark, data_dir, measures.default_rate_pct())
    )


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold summary of the loan book, riskiest segment first."""
    return gold_columns(spark, data_dir).orderBy(*summary.gold_order())


def gold_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table's 13 columns for every segment, in no particular row order."""
    return summarize_book(read_loans(spark, data_dir))


def gold_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Build the gold table from data received before ``as_of``, for audits and restatements."""
    loans = read_loans(spark, data_dir)
    updates = read_updates(spark, data_dir)
    return summarize_book(changes.book_as_of(loans, updates, as_of, CORE_COLUMNS))


def rank_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all segments by default rate, highest first."""
    return summary.rank_segments(gold_columns(spark, data_dir))


def top_segments(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Return the ``n`` segments with the highest default rates."""
    return summary.top_segments(gold_columns(spark, data_dir), n)


def preview_gold(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows of the gold table in key order."""
    return summary.preview_gold(gold_columns(spark, data_dir), n)


def grade_sort_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table with a sort key for loan grades."""
    return reporting.grade_sort_key(gold_columns(spark, data_dir))


def risk_sort_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table with a sort key for risk buckets."""
    return reporting.risk_sort_key(gold_columns(spark, data_dir))


def interest_rate_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table with average interest rate bands."""
    return reporting.interest_rate_band(gold_columns(spark, data_dir))


def loan_count_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table with loan count bands."""
    return reporting.loan_count_band(gold_columns(spark, data_dir))


def loan_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table with average principal bands."""
    return reporting.loan_amount_band(gold_columns(spark, data_dir))


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table with display labels for purpose and risk."""
    return reporting.report_labels(gold_columns(spark, data_dir))


def _aggregate_by_segment(
    spark: SparkSession, data_dir: str, *agg_exprs: Column
) -> DataFrame:
    return summary.group_segments(clean_loans(spark, data_dir), measures=agg_exprs)
