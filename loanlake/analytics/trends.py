"""Portfolio trends by issue date, computed over deduplicated loans.

Window functions run over monthly aggregates per grade, so the number of months bounds each
window partition's size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanlake.functions.exact import percentage
from loanlake.functions.loans import has_outcome, is_default
from loanlake.functions.measures import total_loan_amount
from loanlake.functions.times import month_number
from loanlake.operators.cleaning import deduplicate_loans
from loanlake.scale.ordered import OrderedGroups
from loanlake.scale.stored import store
from loanlake.schema import SEGMENT_KEYS

# Clamp shares to this minimum so that the log ratio in the PSI is always defined.
_MIN_SHARE = 0.0001


def monthly_default_trend(loans: DataFrame) -> DataFrame:
    """Compute volume and default rate per grade and month.

    Also includes the trailing 12-month rate and the rate for the same month of the prior year.
    """
    monthly_totals = (
        _with_issue_period(loans, "month", "loan_grade", "loan_amnt", "loan_status")
        .groupBy("loan_grade", "issue_month")
        .agg(
            F.count("*").alias("loan_count"),
            total_loan_amount(),
            F.count_if(is_default()).alias("defaults"),
            F.count_if(has_outcome()).alias("outcomes"),
        )
    )

    def default_rate_over(window: WindowSpec) -> Column:
        return percentage(
            F.sum("defaults").over(window), F.sum("outcomes").over(window)
        )

    grade_window = Window.partitionBy("loan_grade").orderBy(month_number("issue_month"))
    rates = {
        "default_rate_pct": percentage(F.col("defaults"), F.col("outcomes")),
        "trailing_rate_pct": default_rate_over(grade_window.rangeBetween(-11, 0)),
        "prior_year_rate_pct": default_rate_over(grade_window.rangeBetween(-12, -12)),
    }
    return monthly_totals.withColumns(rates).drop("defaults", "outcomes")


def population_drift_by_quarter(loans: DataFrame, base_year: int) -> DataFrame:
    """Compute the quarterly population stability index (PSI) of grade, risk bucket and purpose."""
    counts = store(
        _with_issue_period(loans, "quarter", *SEGMENT_KEYS)
        .groupBy("issue_quarter", *SEGMENT_KEYS)
        .count()
        .withColumn(
            "in_base", F.when(F.year("issue_quarter") == base_year, F.col("count"))
        )
    ).frame
    base_total = counts.agg(F.sum("in_base")).scalar()
    quarterly_totals = (
        counts.groupBy("issue_quarter")
        .agg(F.sum("count").alias("loan_count"))
        .agg(F.collect_list(F.struct("issue_quarter", "loan_count")))
        .scalar()
    )
    value_counts = (
        counts.unpivot(
            ["issue_quarter", "count", "in_base"], SEGMENT_KEYS, "dimension", "value"
        )
        .groupBy("dimension", "value", "issue_quarter")
        .agg(F.sum("count").alias("count"), F.sum("in_base").alias("in_base"))
        .groupBy("dimension", "value")
        .agg(
            F.sum("in_base").alias("in_base"),
            F.map_from_entries(
                F.collect_list(F.struct("issue_quarter", "count"))
            ).alias("counts"),
        )
    )

    def clamped_share(count: Column, total: Column) -> Column:
        clamped = F.greatest(F.zeroifnull(count) / total, F.lit(_MIN_SHARE))
        return F.when(total.isNotNull(), clamped)

    actual = clamped_share(
        F.try_element_at("counts", "issue_quarter"), F.col("loan_count")
    )
    expected = clamped_share(F.col("in_base"), F.col("base_loans"))
    return (
        value_counts.withColumns(
            {"quarters": quarterly_totals, "base_loans": base_total}
        )
        .select("*", F.inline("quarters"))
        .groupBy("issue_quarter", "dimension", "loan_count")
        .agg(F.sum((actual - expected) * F.log(actual / expected)).alias("psi"))
    )


def borrower_running_exposure(loans: DataFrame) -> DataFrame:
    """Compute the borrower's cumulative exposure and rolling 30-day loan count at each loan."""
    eligible_df = loans.where(F.isnotnull("borrower_id") & F.isnotnull("issue_date"))
    deduplicated_df = deduplicate_loans(
        eligible_df, "borrower_id", "issue_date", "loan_amnt"
    )
    histories = (
        OrderedGroups.of(deduplicated_df, ["borrower_id"], ["issue_date", "loan_id"])
        .scan(
            running={"loan_no": F.lit(1), "running_amount": F.zeroifnull("loan_amnt")},
            previous={"previous_date": F.col("issue_date")},
        )
        .count_recent("loans_in_30_days", days=30)
    )
    return histories.frame.select(
        "loan_id",
        "borrower_id",
        "issue_date",
        F.col("loan_no").cast("int"),
        "running_amount",
        F.datediff("issue_date", "previous_date").alias("days_since_previous"),
        "loans_in_30_days",
    )


def _with_issue_period(loans: DataFrame, period: str, *columns: str) -> DataFrame:
    """Deduplicate loans with an issue date, adding the period start date as ``issue_<period>``."""
    name = f"issue_{period}"
    df = loans.where(F.isnotnull("issue_date")).withColumn(
        name, F.trunc("issue_date", period)
    )
    return deduplicate_loans(df, name, *columns)
