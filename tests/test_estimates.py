"""Approximate and randomized results, validated against exact results computed with pandas."""

import numpy as np
import pytest

from loanlake.analytics import distributions, estimates, queries
from loanlake.operators.cleaning import kept_rows
from loanlake.operators.sql import KEPT_ROWS
from loanlake.sources.tables import read_loans
from tests.books import loan, loans_frame, write_tables
from tests.compare import assert_same_rows, run_sql

NULL_PLACEHOLDER = "(none)"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def book(data_dir):
    loans = run_sql(KEPT_ROWS, data_dir).to_pandas()
    return loans.fillna(
        {"loan_grade": NULL_PLACEHOLDER, "loan_intent": NULL_PLACEHOLDER}
    )


def filter_by_grade(loans, grade):
    return loans[loans.loan_grade == (grade or NULL_PLACEHOLDER)]


def test_quantile_rank_error_is_within_one_percent(spark, data_dir, book):
    result = queries.approx_grade_quantiles(spark, data_dir).collect()
    assert len(result) == book.loan_grade.nunique() * 3 * 5
    for row in result:
        values = filter_by_grade(book, row.loan_grade)[row.measure].dropna()
        quantile = row.percentile / 100
        assert row.value_count == len(values)
        assert (values < row.estimate).sum() <= (quantile + 0.01) * len(values) + 1
        assert (values <= row.estimate).sum() >= (quantile - 0.01) * len(values) - 1


def test_distinct_borrower_counts_are_within_five_percent(spark, data_dir, book):
    loans = book.dropna(subset=["borrower_id", "issue_date"])
    loans = loans.assign(month=[day.replace(day=1) for day in loans.issue_date])
    result = queries.approx_distinct_borrowers(spark, data_dir).collect()
    assert sum(row.row_count for row in result) == len(loans)
    loans_by_grade = dict(
        list(loans[["month", "borrower_id"]].groupby(loans.loan_grade))
    )
    for row in result:
        grade_loans = loans_by_grade[row.loan_grade or NULL_PLACEHOLDER]
        monthly_count = grade_loans.borrower_id[
            grade_loans.month == row.issue_month
        ].nunique()
        cumulative_count = grade_loans.borrower_id[
            grade_loans.month <= row.issue_month
        ].nunique()
        assert row.month_borrowers == pytest.approx(monthly_count, rel=0.05, abs=2)
        assert row.borrowers_to_date == pytest.approx(cumulative_count, rel=0.05, abs=2)


def test_sampled_default_rates_are_within_sampling_error(spark, data_dir, book):
    result = queries.sampled_default_rates(spark, data_dir).collect()
    assert len(result) == 3
    for bucket, sample_size, estimated_count, rate, margin in result:
        statuses = book.loan_status[
            (book.risk_bucket == bucket) & book.loan_status.isin([0, 1])
        ]
        assert abs(sample_size - len(statuses) / 10) <= 1.5 * len(statuses) ** 0.5 + 1
        assert abs(rate - statuses.mean()) <= 2.5 / sample_size**0.5
        assert estimated_count == 10 * sample_size
        assert margin == pytest.approx(1.96 * (rate * (1 - rate) / sample_size) ** 0.5)


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    result = queries.sampled_default_rates(
        spark, write_tables(tmp_path, loans=[loan(1)] * 10_000)
    )
    assert result.first().sample_rows == pytest.approx(1000, abs=150)


def test_audit_sample_is_representative_of_population(spark, data_dir, book):
    segment_keys = ["loan_grade", "risk_bucket", "loan_intent"]
    sample = (
        queries.segment_audit_sample(spark, data_dir)
        .fillna(NULL_PLACEHOLDER)
        .toPandas()
    )
    ids_by_segment = book.groupby(segment_keys).loan_id.agg(set)
    assert sample.loan_id.is_unique
    assert sample.sample_weight.sum() == pytest.approx(book.loan_id.nunique())
    has_low_id = sample.loan_id < book.loan_id.drop_duplicates().median()
    assert has_low_id.mean() == pytest.approx(0.5, abs=0.05)
    for segment, group in sample.groupby(segment_keys):
        assert set(group.loan_id) <= ids_by_segment[segment]
        assert set(group.segment_loans) == {len(ids_by_segment[segment])}
        assert sorted(group.pick_no) == list(
            range(1, min(25, len(ids_by_segment[segment])) + 1)
        )


def test_bootstrap_matches_analytic_standard_error(spark, data_dir, book):
    eligible = book[
        book.loan_status.isin([0, 1]) & (book.loan_amnt > 0)
    ].drop_duplicates("loan_id")
    result = queries.bootstrap_defaulted_share(spark, data_dir).collect()
    assert len(result) == eligible.loan_grade.nunique()
    for row in result:
        grade_loans = filter_by_grade(eligible, row.loan_grade)
        weights = grade_loans.loan_amnt / grade_loans.loan_amnt.sum()
        share = weights @ grade_loans.loan_status
        std_error = np.linalg.norm(weights * (grade_loans.loan_status - share))
        assert (row.loan_count, row.defaulted_share) == (
            len(grade_loans),
            pytest.approx(share),
        )
        if (
            min(grade_loans.loan_status.sum(), (1 - grade_loans.loan_status).sum())
            >= 50
        ):
            assert row.std_error == pytest.approx(std_error, rel=0.25)
            assert row.lower_share == pytest.approx(
                share - 1.96 * std_error, abs=std_error
            )
            assert row.upper_share == pytest.approx(
                share + 1.96 * std_error, abs=std_error
            )


@pytest.mark.parametrize(
    "estimate",
    [
        estimates.segment_audit_sample,
        estimates.bootstrap_defaulted_share,
        estimates.approx_distinct_borrowers,
    ],
)
def test_estimates_are_invariant_to_partitioning_and_duplicates(
    spark, medium_dir, estimate
):
    loans = kept_rows(read_loans(spark, medium_dir))
    shuffled = loans.union(loans.sample(0.3, seed=1)).repartition(5)
    assert_same_rows(
        estimate(shuffled).drop("row_count"), estimate(loans).drop("row_count")
    )


def test_sample_is_independent_of_row_order(spark, medium_dir, tmp_path):
    reordered = (
        read_loans(spark, medium_dir).repartition(3).sortWithinPartitions("loan_amnt")
    )
    reordered.write.parquet(str(tmp_path / "loans.parquet"))
    samples = (
        queries.sampled_default_rates(spark, str(path))
        for path in (tmp_path, medium_dir)
    )
    assert_same_rows(*samples)


def test_different_seeds_produce_different_samples(spark, medium_dir):
    first, second = (
        queries.segment_audit_sample(spark, medium_dir, seed=n) for n in (1, 2)
    )
    assert set(first.collect()) != set(second.collect())


def test_gini_matches_pairwise_definition(spark):
    amounts = [100, 100, 250, 900, 900, 900, 4000]
    loans = loans_frame(
        spark, [loan(n, loan_amnt=amount) for n, amount in enumerate(amounts)]
    )
    pairwise_diff_sum = sum(abs(a - b) for a in amounts for b in amounts) / 2
    result = distributions.borrower_concentration(loans).first()
    assert result.gini == pytest.approx(pairwise_diff_sum / len(amounts) / sum(amounts))


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_grade_quantiles,
        queries.approx_distinct_borrowers,
        queries.sampled_default_rates,
        queries.segment_audit_sample,
        queries.bootstrap_defaulted_share,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
