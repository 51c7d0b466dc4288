"""Boundary tests for time-based reports, using datasets small enough to verify by hand."""

from datetime import date, datetime, timedelta
from math import log

from loanlake.catalog import all_queries
from tests.books import deletion, loan, update, write_tables
from tests.compare import assert_same_rows

QUERIES = all_queries()
ONE_MICROSECOND = timedelta(microseconds=1)


def test_month_end_exposure(spark, tmp_path):
    february = datetime(2023, 2, 1)
    loans = [
        *[loan(1, reported_at=february - ONE_MICROSECOND, loan_amnt=100)] * 2,
        loan(2, reported_at=february, loan_amnt=None, loan_grade=None),
        loan(3, reported_at=None),
    ]
    updates = [
        update(11, 1, 2, loan_grade="B", loan_amnt=70, loan_status=1),
        update(10, 1, 2, loan_grade="C"),
        deletion(12, 2, 4),
    ]
    data_dir = write_tables(tmp_path, loans=loans, loan_updates=updates)
    assert_same_rows(
        QUERIES["month_end_exposure"](spark, data_dir),
        [
            (date(2023, 1, 31), "A", 1, 100, 0),
            (date(2023, 2, 28), "B", 1, 70, 70),
            (date(2023, 2, 28), None, 1, 0, 0),
            (date(2023, 4, 30), "B", 1, 70, 70),
        ],
    )


def test_loan_version_history(spark, tmp_path):
    updates = [
        update(10, 1, 1, loan_int_rate=None, loan_amnt=1),
        update(12, 1, 2, loan_grade="C"),
        update(11, 1, 2, loan_grade="a"),
        deletion(13, 1, 3),
        *[update(14, 1, 4, loan_grade="C")] * 2,
        deletion(15, 2, 1),
    ]
    loans = [loan(1, reported_at=None, loan_int_rate=None), loan(2)]
    data_dir = write_tables(tmp_path, loans=loans, loan_updates=updates)
    january, february, march, april = (
        datetime(2023, month, 1) for month in range(1, 5)
    )
    assert_same_rows(
        QUERIES["loan_version_history"](spark, data_dir),
        [
            (1, 1, "A", 0, None, None, february, False),
            (1, 2, "a", 0, 10.0, february, february, False),
            (1, 3, "C", 0, 10.0, february, march, False),
            (1, 4, "C", 0, 10.0, april, None, True),
            (2, 1, "A", 0, 10.0, datetime(2022, 3, 1), january, False),
        ],
    )


def test_population_drift_by_quarter(spark, tmp_path):
    loans = [
        *[loan(1, issue_date=date(2021, 10, 1))] * 3,
        loan(2, issue_date=date(2021, 12, 31), loan_grade=None),
        loan(3, issue_date=date(2022, 1, 1)),
        loan(4, issue_date=None, loan_grade="G"),
    ]
    data_dir = write_tables(tmp_path, loans=loans)
    expected_psi = (1 - 0.5) * log(1 / 0.5) + (0.0001 - 0.5) * log(0.0001 / 0.5)
    assert_same_rows(
        QUERIES["population_drift_by_quarter"](spark, data_dir).where(
            "dimension = 'loan_grade'"
        ),
        [
            (date(2021, 10, 1), "loan_grade", 2, 0.0),
            (date(2022, 1, 1), "loan_grade", 1, expected_psi),
        ],
    )
    no_baseline_df = QUERIES["population_drift_by_quarter"](spark, data_dir, 2020)
    assert_same_rows(no_baseline_df.select("psi"), [(None,)] * 6)


def test_vintage_default_curves(spark, tmp_path):
    loans = [loan(n, issue_date=date(2023, 1, 31)) for n in range(1, 5)]
    loans += [loan(5, issue_date=date(2023, 3, 31), loan_status=1, reported_at=None)]
    updates = [
        update(
            10, 1, 4, loan_status=1, reported_at=datetime(2023, 5, 1) - ONE_MICROSECOND
        ),
        update(11, 1, 6, loan_status=0),
        update(12, 2, 5, loan_status=1),
        update(13, 3, 5, loan_status=1, change_type="delete"),
        update(14, 4, 5, loan_status=1, reported_at=datetime(2026, 1, 31)),
        update(15, 99, 5, loan_status=1),
    ]
    data_dir = write_tables(tmp_path, loans=loans, loan_updates=updates)
    defaults = dict.fromkeys(range(3, 37, 3), 2) | {3: 1, 36: 3}
    assert_same_rows(
        QUERIES["vintage_default_curves"](spark, data_dir),
        [
            (date(2023, 1, 1), months, 5, count, 20.0 * count)
            for months, count in defaults.items()
        ],
    )


def test_gold_as_of(spark, tmp_path):
    cutoff = datetime(2024, 1, 1)
    loans = [
        *[loan(1, loan_int_rate=None, received_at=cutoff - ONE_MICROSECOND)] * 2,
        loan(2, loan_int_rate=99.0, received_at=cutoff),
        loan(3),
        loan(4),
    ]
    updates = [
        update(
            10,
            3,
            1,
            loan_grade="B",
            loan_int_rate=12.0,
            reported_at=datetime(2030, 1, 1),
        ),
        update(
            11,
            3,
            1,
            loan_grade="C",
            reported_at=datetime(2031, 1, 1),
            received_at=cutoff,
        ),
        deletion(12, 4, 1),
    ]
    gold_df = QUERIES["gold_as_of"](
        spark, write_tables(tmp_path, loans=loans, loan_updates=updates)
    )
    rates_df = gold_df.select("loan_grade", "total_loans", "avg_interest_rate")
    assert_same_rows(rates_df, [("A", 1, 12.0), ("B", 1, 12.0)])
