"""Check every query that has a SQL equivalent against DuckDB on the same input tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from loanlake.analytics import sql as analytics_sql
from loanlake.catalog import all_queries
from loanlake.models import sql as models_sql
from loanlake.networks import sql as networks_sql
from loanlake.operators import sql as operators_sql
from loanlake.plans import sql as plans_sql
from loanlake.quality import sql as quality_sql
from loanlake.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql
from tests.sessions import LARGE_INPUT_CONF, configured

QUERIES = all_queries()

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        operators_sql,
        plans_sql,
        analytics_sql,
        quality_sql,
        networks_sql,
        models_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
} | {
    "gold_columns": operators_sql.GOLD_SUMMARY,
    "processed_to_gold": operators_sql.GOLD_SUMMARY,
    "scan_gold_csv": plans_sql.SCAN_GOLD,
    "stream_raw_to_processed": plans_sql.RAW_TO_PROCESSED,
    "stream_gold_summary": operators_sql.GOLD_SUMMARY,
    "stream_daily_intake": streaming_sql.DAILY_INTAKE,
    "stream_rolling_default_flags": streaming_sql.ROLLING_DEFAULT_FLAGS,
    "stream_merge_loan_updates": streaming_sql.LATEST_LOAN_STATES,
    "stream_watchlist_alerts": streaming_sql.WATCHLIST_ALERTS,
    "stream_early_defaults": streaming_sql.EARLY_DEFAULTS,
}

SIZE_DEPENDENT_QUERIES = [
    "connected_borrower_groups",
    "default_contagion_distance",
    "originator_tree_rollup",
    "standardize_loan_types",
    "land_raw",
    "load_new_files",
    "merge_loan_updates",
    "loan_version_history",
    "watchlist_loans",
    "segment_percentiles",
    "income_decile_risk",
    "borrower_concentration",
    "ratio_cutoff_curve",
    "risk_ranking_power",
    "risk_factor_correlations",
    "originator_scorecard",
    "borrower_running_exposure",
    "late_arrival_report",
    "find_rebooked_loans",
    "rate_outliers_by_grade",
    "calibrate_ratio_default_curve",
]


def compare_selected(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the selected tests' comparisons concurrently, since a single one leaves cores idle."""

    def compare_query(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)

    selected = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_typical_tables(request, spark, small_dir):
    return compare_selected(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_dir):
    return compare_selected(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return compare_selected(request, spark, empty_dir)


@pytest.fixture(scope="module")
def on_large_paths(request, spark, odd_dir):
    with configured(spark, LARGE_INPUT_CONF):
        return compare_selected(request, spark, odd_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_typical_tables(on_typical_tables, name):
    on_typical_tables[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_tables(on_odd_tables, name):
    on_odd_tables[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_splitting_and_salting(on_large_paths, name):
    on_large_paths[name].result()
