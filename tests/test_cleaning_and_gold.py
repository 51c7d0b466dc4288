import math
from fractions import Fraction
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from loanlake import Rules, clean_loans, gold_summary, summarize_book
from loanlake.functions.exact import ExactSum, rounded_quotient
from loanlake.operators.reporting import build_report_table
from loanlake.operators.summary import top_segments
from loanlake.operators.totals import merge_totals, gold_from_totals, segment_totals
from loanlake.schema import GOLD_SCHEMA
from loanlake.sources.tables import read_loans
from tests.books import frame, loan, loans_frame
from tests.compare import assert_same_rows

NAN, INF = math.nan, math.inf

EDGE_CASE_SCHEMA = (
    "loan_id long, person_age int, person_emp_length double, loan_intent string, "
    "loan_grade string, loan_amnt int, loan_int_rate double, loan_status int, "
    "loan_percent_income double, remark string"
)
EDGE_CASE_LOANS = [
    (1, 18, 0.0, "EDUCATION", "A", 5000, 8.0, 0, 0.10, "lowest age"),
    (2, 100, 60.0, "EDUCATION", "A", 9500, 10.0, 1, 0.19, "highest age and length"),
    (3, 30, None, "EDUCATION", "A", 7500, None, 0, 0.15, "two gaps"),
    (4, 30, -1.0, "EDUCATION", "A", 2500, 12.0, 0, 0.05, "negative length"),
    (5, 30, 5.0, "MEDICAL", "B", 10000, 12.0, 1, 0.20, "on the medium edge"),
    (6, 30, 5.0, "MEDICAL", "B", 19500, 14.0, None, 0.39, "unknown status"),
    (7, 30, 5.0, "VENTURE", "C", 20000, 16.0, None, 0.40, "on the high edge"),
    (8, 30, 5.0, "VENTURE", "C", 1000, None, None, None, "unknown ratio"),
    (9, 17, 5.0, "PERSONAL", "D", 5000, 99.0, 1, 0.10, "too young"),
    (10, 101, 5.0, "PERSONAL", "D", 5000, 99.0, 1, 0.10, "too old"),
    (11, None, 5.0, "PERSONAL", "D", 5000, 99.0, 1, 0.10, "unknown age"),
    (12, 30, 61.0, "PERSONAL", "D", 5000, 99.0, 1, 0.10, "too long employed"),
    (13, 30, NAN, "PERSONAL", "D", 5000, 99.0, 1, 0.10, "length is NaN"),
]
EDGE_CASE_GOLD = [
    (
        "B",
        "medium",
        "MEDICAL",
        2,
        1,
        1,
        100.0,
        14750.0,
        29500,
        13.0,
        50000.0,
        0.295,
        True,
    ),
    (
        "A",
        "low",
        "EDUCATION",
        4,
        3,
        1,
        25.0,
        6125.0,
        24500,
        10.5,
        50000.0,
        0.1225,
        True,
    ),
    (
        "C",
        "high",
        "VENTURE",
        2,
        None,
        None,
        None,
        10500.0,
        21000,
        14.0,
        50000.0,
        0.4,
        False,
    ),
]


@pytest.fixture(scope="module")
def edge_loans(spark):
    return frame(spark, EDGE_CASE_LOANS, EDGE_CASE_SCHEMA).withColumn(
        "person_income", F.lit(50_000)
    )


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return (magnitude if value >= 0 else -magnitude) / 10**places


def test_cleaning_filters_imputes_and_labels(edge_loans):
    cleaned_df = clean_loans(edge_loans).select(
        "person_emp_length",
        "loan_int_rate",
        "loan_status_label",
        "risk_bucket",
        "remark",
    )
    assert_same_rows(
        cleaned_df,
        [
            (0.0, 8.0, "paid", "low", "lowest age"),
            (60.0, 10.0, "default", "low", "highest age and length"),
            (0.0, 12.0, "paid", "low", "two gaps"),
            (-1.0, 12.0, "paid", "low", "negative length"),
            (5.0, 12.0, "default", "medium", "on the medium edge"),
            (5.0, 14.0, "paid", "medium", "unknown status"),
            (5.0, 16.0, "paid", "high", "on the high edge"),
            (5.0, 12.0, "paid", "high", "unknown ratio"),
        ],
    )


def test_cleaning_is_idempotent(edge_loans):
    assert_same_rows(clean_loans(clean_loans(edge_loans)), clean_loans(edge_loans))


def test_custom_rules_override_all_thresholds(edge_loans):
    rules = Rules(
        17, 30, 61, missing_emp_length=2, risk_edges=(0.1, 0.2), high_default_pct=100
    )
    cleaned_by_id = {
        row.loan_id: row for row in clean_loans(edge_loans, rules).collect()
    }
    assert sorted(cleaned_by_id) == [1, 3, 4, 5, 6, 7, 8, 9, 12]
    assert cleaned_by_id[3].person_emp_length == 2
    assert [cleaned_by_id[n].risk_bucket for n in (4, 1, 5)] == [
        "low",
        "medium",
        "high",
    ]
    flagged_df = (
        summarize_book(edge_loans, rules)
        .where("high_default_flag")
        .select("loan_grade")
    )
    assert_same_rows(flagged_df, [("B",), ("D",)])


@pytest.mark.parametrize("change", [{"min_age": 101}, {"risk_edges": (0.4, 0.2)}])
def test_rejects_inconsistent_rules(change):
    with pytest.raises(ValueError):
        Rules(**change)


def test_edge_case_gold_has_expected_rows_and_order(edge_loans):
    assert [
        tuple(row) for row in gold_summary(clean_loans(edge_loans)).collect()
    ] == EDGE_CASE_GOLD
    ranked = top_segments(summarize_book(edge_loans), n=2).collect()
    assert [tuple(row) for row in ranked] == [
        (1, *EDGE_CASE_GOLD[0]),
        (2, *EDGE_CASE_GOLD[1]),
    ]


def test_rates_stay_null_when_no_valid_loan_has_a_rate(spark):
    loans_df = loans_frame(spark, [loan(1, loan_int_rate=None), loan(2, person_age=5)])
    assert clean_loans(loans_df).first().loan_int_rate is None
    assert summarize_book(loans_df).first().avg_interest_rate is None


def test_gold_is_identical_across_code_paths_and_partitioning(spark, odd_dir):
    loans_df = read_loans(spark, odd_dir)
    two_step_df = gold_summary(clean_loans(loans_df.repartition(3)))
    assert set(two_step_df.collect()) == set(
        summarize_book(loans_df.repartition(7)).collect()
    )


def test_quotients_round_half_away_from_zero(spark):
    pairs = list(product((-1005, -1, 0, 1, 1005, 10**15 + 5), (3, 8, 1000)))
    quotient = rounded_quotient("top", "bottom", 2)
    actual = (
        frame(spark, [*pairs, (1, 0)], "top long, bottom long")
        .select(quotient)
        .collect()
    )
    expected = [round_half_away_from_zero(Fraction(*pair), 2) for pair in pairs]
    assert [repr(row[0]) for row in actual] == [*map(repr, expected), "None"]


def test_rounded_means_match_decimal_arithmetic(spark):
    rng = Random(0)
    pool = [
        "1.005",
        "-1.005",
        "0.01",
        "2.675",
        "0.125",
        "10.3",
        "0.00499",
        "0.00001",
        "12345.675",
    ]
    groups = [rng.choices(pool, k=rng.choice([1, 2, 4, 10])) for _ in range(2000)]
    rows = [
        (group_id, float(value))
        for group_id, values in enumerate(groups)
        for value in values
    ]
    mean = ExactSum.over("value").rounded_mean(2)
    grouped = frame(spark, rows, "number int, value double").groupBy("number")
    means = dict(grouped.agg(mean).collect())
    for group_id, values in enumerate(groups):
        exact_mean = sum(map(Fraction, values)) / len(values)
        assert means[group_id] == round_half_away_from_zero(exact_mean, 2), values


def test_means_of_extreme_values_follow_double_semantics(spark):
    groups = [[1.0, NAN], [1.0, INF], [1.0, -INF], [INF, -INF], [1e300, 3e300], [None]]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    total = ExactSum.over("value")
    grouped = frame(spark, rows, "number int, value double").groupBy("number")
    expected = [
        (n, mean, mean) for n, mean in enumerate([NAN, INF, -INF, NAN, 2e300, None])
    ]
    assert_same_rows(grouped.agg(total.mean(), total.rounded_mean(2)), expected)


def test_retracting_loans_restores_totals_even_with_nan(spark):
    retained = [loan(1), loan(2, loan_int_rate=None)]
    retracted = [loan(3, loan_int_rate=NAN), loan(4, loan_grade="G")]
    totals_df = merge_totals(
        segment_totals(loans_frame(spark, retained + retracted)),
        segment_totals(loans_frame(spark, retracted), weight="-1"),
    )
    assert_same_rows(
        gold_from_totals(totals_df), summarize_book(loans_frame(spark, retained))
    )


def test_report_bands_include_lower_bound(spark):
    columns = "loan_grade risk_bucket loan_intent avg_interest_rate total_loans avg_loan_amount"
    segments = [
        ("A", "low", "DEBTCONSOLIDATION", 9.99, 9, 9999.99),
        ("G", "medium", " home_Improvement", 10.0, 10, 15000.0),
        ("a", "high", "MEDICAL", 20.0, 1000, 20000.0),
        (None, "high", None, None, 499, None),
    ]
    gold_df = frame(
        spark, [dict(zip(columns.split(), row)) for row in segments], GOLD_SCHEMA
    )
    derived_values = [
        row[len(GOLD_SCHEMA) :] for row in build_report_table(gold_df).collect()
    ]
    assert [row[:4] for row in derived_values] == [
        (1, 1, 1, "Under 10%"),
        (7, 2, 2, "10% to under 15%"),
        (8, 3, 4, "20% and over"),
        (8, 3, None, None),
    ]
    assert [row[4:] for row in derived_values] == [
        (1, "Under 10", 1, "Under 10,000", "Debt consolidation", "Low risk"),
        (
            2,
            "10 to under 100",
            3,
            "15,000 to under 20,000",
            "Home improvement",
            "Medium risk",
        ),
        (5, "1,000 and over", 4, "20,000 and over", "Medical", "High risk"),
        (3, "100 to under 500", None, None, "Not stated", "High risk"),
    ]
