"""Queries that run the data quality checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from loanlake.functions.times import LATE_AFTER_DAYS
from loanlake.operators.cleaning import kept_rows
from loanlake.operators.totals import summarize_book
from loanlake.quality import audits, deliveries, profiles, suspects
from loanlake.sources.tables import read_deliveries, read_loans, read_originators


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's layout against the core loan columns."""
    return deliveries.check_file_headers(read_deliveries(spark, data_dir))


def late_arrival_report(
    spark: SparkSession, data_dir: str, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Report each originator's late, undated and duplicate records, and whether its id is known."""
    loans = read_loans(spark, data_dir)
    originators = read_originators(spark, data_dir)
    return deliveries.late_arrival_report(loans, originators, late_after_days)


def profile_loan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each core column's nulls, cardinality, range and spread before cleaning."""
    return profiles.profile_loan_columns(read_loans(spark, data_dir))


def map_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map grade and purpose spellings to standard values to find variants that split segments."""
    return profiles.map_category_spellings(read_loans(spark, data_dir))


def standardized_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold summary with standardized spellings, merging segments split by variants."""
    return summarize_book(profiles.standardize_spellings(read_loans(spark, data_dir)))


def ratio_mismatch_loans(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Find loans whose reported loan-to-income ratio does not match their amount and income."""
    return suspects.ratio_mismatch_loans(
        kept_rows(read_loans(spark, data_dir)), tolerance
    )


def find_rebooked_loans(
    spark: SparkSession, data_dir: str, within_days: int = 3
) -> DataFrame:
    """Find loans that were probably booked twice under different ids."""
    return suspects.find_rebooked_loans(read_loans(spark, data_dir), within_days)


def rate_outliers_by_grade(
    spark: SparkSession, data_dir: str, iqr_scale: float = 3.0
) -> DataFrame:
    """Find loans whose interest rate is an outlier for their grade, using the IQR rule."""
    return suspects.rate_outliers_by_grade(
        kept_rows(read_loans(spark, data_dir)), iqr_scale
    )


def cleaning_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule drops, imputes or gives a default label, per grade."""
    return audits.cleaning_rule_audit(read_loans(spark, data_dir))


def imputation_bias_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how imputing missing rates with the global mean biases each grade's average."""
    return audits.imputation_bias_by_grade(kept_rows(read_loans(spark, data_dir)))


def audit_gold_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each gold segment's measures are consistent with each other."""
    return audits.audit_gold_invariants(summarize_book(read_loans(spark, data_dir)))
