"""Query plan tests for column pruning, predicate pushdown and shuffle counts."""

import re
from itertools import product

import pytest

from loanlake import clean_loans, gold_summary
from loanlake.analytics.sql import SEGMENT_CUBE
from loanlake.catalog import all_queries
from loanlake.scale import settings
from loanlake.schema import CORE_COLUMNS
from loanlake.sources.tables import read_loans
from tests.books import loan, write_tables
from tests.compare import assert_matches_sql
from tests.sessions import configured, get_physical_plan

QUERIES = all_queries()


def get_scanned_columns(plan: str) -> list[set[str]]:
    scans = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


def test_gold_summary_uses_single_scan_with_pruning_and_pushdown(spark, small_dir):
    plan = get_physical_plan(QUERIES["gold_summary"](spark, small_dir))
    assert get_scanned_columns(plan) == [set(CORE_COLUMNS)]
    assert "GreaterThanOrEqual(person_age,18)" in plan
    assert "LessThanOrEqual(person_emp_length,60.0)" in plan


def test_mean_imputation_scans_three_columns_without_join(spark, small_dir):
    plan = get_physical_plan(QUERIES["clean_loans"](spark, small_dir))
    assert {"person_age", "person_emp_length", "loan_int_rate"} in get_scanned_columns(
        plan
    )
    assert "Join" not in plan


def test_building_cleaning_and_summary_plan_triggers_no_jobs(spark, small_dir):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "")
    gold_summary(clean_loans(read_loans(spark, small_dir)))
    spark.sparkContext.setJobGroup("other", "")
    assert not tracker.getJobIdsForGroup("planning")


def test_csv_lines_are_split_once_and_never_shuffled(spark, small_dir):
    adults_df = QUERIES["standardize_loan_types"](spark, small_dir).where(
        "person_age >= 18"
    )
    plan = get_physical_plan(adults_df)
    assert plan.count("split(line_text") == 1
    assert (
        plan.count("regexp_extract_all") == 2
    ), "once for the records and once for the headers"
    assert "Exchange hashpartitioning" not in plan
    assert "Python" not in plan


def test_top_n_limit_is_applied_before_first_shuffle(spark, small_dir):
    plan = get_physical_plan(QUERIES["largest_loans_per_segment"](spark, small_dir))
    assert "WindowGroupLimit" in plan[plan.rindex("Exchange") :]


@pytest.mark.parametrize(
    "name",
    ["gold_as_of", "vintage_default_curves", "grade_migration_matrix", "segment_cube"],
)
def test_loans_are_partially_aggregated_before_shuffle_without_joins(
    spark, small_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert "partial_" in plan[plan.rindex("Exchange") :]
    assert "Join" not in plan
    assert all("loan_note" not in scan for scan in get_scanned_columns(plan))


def test_segment_cube_counts_borrowers_with_one_shuffle_and_no_windows(spark, tmp_path):
    labels = ("A", "B", None)
    ratios = (0.1, 0.3, None)
    loans = [
        loan(
            n,
            borrower_id=n % 5,
            loan_grade=grade,
            loan_intent=intent,
            loan_percent_income=ratio,
        )
        for n, (grade, intent, ratio) in enumerate(product(labels, labels, ratios))
    ]
    data_dir = write_tables(tmp_path, loans=[*loans, loan(99, borrower_id=None)] * 2)
    cube_df = QUERIES["segment_cube"](spark, data_dir)
    plan = get_physical_plan(cube_df)
    assert len(re.findall(r"Exchange hashpartitioning\(.*borrower_id", plan)) == 1
    assert "Window" not in plan
    assert_matches_sql(cube_df, SEGMENT_CUBE, data_dir)


def test_correlations_use_broadcast_joins_for_low_cardinality_columns(
    spark, medium_dir
):
    with configured(spark, {settings.BROADCAST_ROWS: "300"}):
        plan = get_physical_plan(QUERIES["risk_factor_correlations"](spark, medium_dir))
    for low_cardinality_column in ("loan_status", "person_age", "person_emp_length"):
        assert re.search(
            rf"BroadcastHashJoin \[[^,\]]*{low_cardinality_column}[^,\]]*\]", plan
        )
