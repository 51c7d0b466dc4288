"""Loan lifecycle reports that track changes after the initial extract.

Loans and their updates are unioned and aggregated by ``loan_id`` instead of joined. This
deduplicates in the same shuffle, and map-side aggregation limits skew from heavily updated loans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.exact import percentage
from loanlake.functions.loans import is_default, is_delete
from loanlake.functions.times import month_number
from loanlake.operators.changes import union_records, precedence
from loanlake.scale.stored import store

_PORTFOLIO_TOTALS = ("loan_count", "total_loan_amount", "defaulted_amount")


def vintage_default_curves(
    loans: DataFrame,
    updates: DataFrame,
    months_on_book: Sequence[int] = range(3, 37, 3),
) -> DataFrame:
    """Compute the cumulative first-default rate by issue quarter and months on book."""
    issued_df = loans.where(F.isnotnull("issue_date")).select(
        "loan_id",
        "issue_date",
        F.when(is_default(), F.col("reported_at")).alias("defaulted_at"),
    )
    default_events_df = updates.where(is_default() & ~is_delete()).select(
        "loan_id", F.col("reported_at").alias("defaulted_at")
    )
    age_at_default = month_number("defaulted_at") - month_number("issue_date")
    per_loan_df = (
        issued_df.unionByName(default_events_df, allowMissingColumns=True)
        .groupBy("loan_id")
        .agg(
            F.max("issue_date").alias("issue_date"),
            F.min("defaulted_at").alias("defaulted_at"),
        )
        .where(F.isnotnull("issue_date"))
        .withColumns(
            {"issue_quarter": F.trunc("issue_date", "quarter"), "age": age_at_default}
        )
    )
    curve_points = (
        F.struct(
            F.lit(age).alias("months_on_book"),
            F.count("*").alias("cohort_loans"),
            F.count_if(F.col("age") <= age).alias("defaulted_so_far"),
        )
        for age in months_on_book
    )
    default_pct = percentage(F.col("defaulted_so_far"), F.col("cohort_loans"))
    return (
        per_loan_df.groupBy("issue_quarter")
        .agg(F.array(*curve_points).alias("curve"))
        .select("issue_quarter", F.inline("curve"))
        .withColumn("cumulative_default_pct", default_pct)
    )


def grade_migration_matrix(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Count performing loans by initial grade and final state: a grade, default or deleted."""
    performing_df = loans.where(F.col("loan_status") == 0)
    initial_state = F.when(F.isnull("update_id"), F.struct("loan_grade"))
    state = F.struct("loan_grade", "loan_status", "is_deleted")
    outcome = (
        F.when(F.col("is_deleted"), "deleted")
        .when(is_default(), "default")
        .otherwise("active")
    )
    from_grade_total = F.sum("loan_count").over(Window.partitionBy("from_grade"))
    return (
        union_records(performing_df, updates, ["loan_grade", "loan_status"])
        .groupBy("loan_id")
        .agg(
            F.max(initial_state).alias("first"),
            F.max_by(state, precedence()).alias("final"),
        )
        .where(F.isnotnull("first"))
        .select(F.col("first.loan_grade").alias("from_grade"), "final.*")
        .groupBy(
            "from_grade",
            outcome.alias("outcome"),
            F.when(outcome == "active", F.col("loan_grade")).alias("to_grade"),
        )
        .agg(F.count("*").alias("loan_count"))
        .withColumn("share", F.col("loan_count") / from_grade_total)
    )


def month_end_exposure(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute loan count and principal per grade at each reported month end, from uncleaned loans.

    To avoid expanding each loan across all months, each change adds its new state and subtracts
    the previous one. Running sums over these monthly deltas give the portfolio totals.
    """
    deltas_df = store(_monthly_deltas(loans, updates)).frame
    months = deltas_df.agg(F.collect_set("month_end")).scalar()
    grade_window = Window.partitionBy("loan_grade").orderBy("month_end")
    month_spine_df = (
        deltas_df.select("loan_grade")
        .distinct()
        .withColumn("months", months)
        .select("loan_grade", F.explode("months").alias("month_end"))
    )
    return (
        month_spine_df.unionByName(deltas_df, allowMissingColumns=True)
        .groupBy("month_end", "loan_grade")
        .agg(
            *(
                F.sum(F.sum(name)).over(grade_window).alias(name)
                for name in _PORTFOLIO_TOTALS
            )
        )
        .where(F.col("loan_count") > 0)
    )


def _monthly_deltas(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the monthly net change in each grade's totals, keeping rows that net to zero."""
    records_df = union_records(
        loans, updates, ["reported_at", "loan_grade", "loan_amnt", "loan_status"]
    )
    on_book_flag = (~F.col("is_deleted")).cast("long")
    amount = on_book_flag * F.zeroifnull("loan_amnt")
    record = F.struct(
        precedence().alias("precedence"),
        "loan_grade",
        on_book_flag.alias("loan_count"),
        amount.alias("total_loan_amount"),
        F.when(is_default(), amount).otherwise(0).alias("defaulted_amount"),
    )

    def build_delta(state_col: str, sign: int) -> Column:
        state = F.col(state_col)
        return F.struct(
            state["loan_grade"].alias("loan_grade"),
            *((state[name] * sign).alias(name) for name in _PORTFOLIO_TOTALS),
        )

    # A loan has at most one row per month here, so the month count bounds each window partition.
    loan_window = Window.partitionBy("loan_id").orderBy("month_end")
    previous_record = F.max("record").over(
        loan_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        records_df.where(F.isnotnull("reported_at"))
        .groupBy("loan_id", F.last_day("reported_at").alias("month_end"))
        .agg(F.max(record).alias("record"))
        .withColumn("before", previous_record)
        .withColumn("after", F.greatest("before", "record"))
        .select(
            "month_end",
            F.inline(F.array(build_delta("after", 1), build_delta("before", -1))),
        )
        .groupBy("month_end", "loan_grade")
        .agg(*(F.sum(name).alias(name) for name in _PORTFOLIO_TOTALS))
    )
