"""Models are checked on held-out loans, or against a direct computation with NumPy."""

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlake.models import (
    default_odds,
    default_scores,
    pockets,
    pricing,
    profiles,
    queries,
    segment_factors,
)
from loanlake.models.binning import Bins, fit_bins
from loanlake.models.pockets import discover_risk_segments
from loanlake.models.scorecard import Scorecard
from loanlake.models.segment_factors import fit_segment_risk_factors
from loanlake.operators.cleaning import kept_rows
from loanlake.operators.sql import KEPT_LOANS
from loanlake.scale import settings
from loanlake.schema import GRADES, PURPOSES, SEGMENT_KEYS
from loanlake.sources.tables import read_loans
from tests.books import frame, loan, loans_frame
from tests.compare import assert_same_rows, run_sql
from tests.sessions import configured, stop

GRADE_NUMBERS = {grade: index for index, grade in enumerate(GRADES)}


def kept_loans(data_dir: str) -> pd.DataFrame:
    return (
        run_sql(KEPT_LOANS, data_dir)
        .to_pandas(date_as_object=False)
        .set_index("loan_id")
    )


def join_result_to_loans(result, loans: pd.DataFrame) -> pd.DataFrame:
    """Join the result to the loans on loan_id, asserting it has exactly one row per loan."""
    result_pdf = result.toPandas().set_index("loan_id")
    assert sorted(result_pdf.index) == sorted(loans.index)
    return loans.join(result_pdf, rsuffix="_returned")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank() @ labels - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def kept(spark, records):
    return kept_rows(loans_frame(spark, records))


def build_feature_matrix(loans: pd.DataFrame, *extra_cols: str) -> np.ndarray:
    log_amounts = np.log(loans[["person_income", "loan_amnt"]])
    return np.column_stack(
        [loans[["person_age", "person_emp_length", *extra_cols]].fillna(0), log_amounts]
    )


@pytest.fixture(params=["small_dir", "medium_dir"])
def typical_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_scores_outperform_grade_baseline_on_holdout(spark, typical_dir):
    scores = queries.score_default_probability(spark, typical_dir)
    scored = join_result_to_loans(scores, kept_loans(typical_dir))
    has_valid_label = scored.loan_status.isin([0, 1])
    assert (
        scored.in_training == (has_valid_label & (scored.issue_date < "2023-01-01"))
    ).all()
    assert scored.default_probability.between(0, 1).all()
    holdout = scored[has_valid_label & ~scored.in_training]
    grade_auc = area_under_curve(
        holdout.loan_grade.map(GRADE_NUMBERS).fillna(7), holdout.loan_status
    )
    margin = 0.04 if len(holdout) >= 2000 else 0
    assert (
        area_under_curve(holdout.default_probability, holdout.loan_status)
        > grade_auc + margin
    )
    assert holdout.default_probability.mean() == pytest.approx(
        holdout.loan_status.mean(), abs=0.07
    )


def test_holdout_labels_do_not_leak_and_contributions_sum_to_score(
    spark, odd_dir, tmp_path
):
    loans = kept_rows(read_loans(spark, odd_dir))
    flipped_status = F.expr("if(year(issue_date) < 2023, loan_status, 1 - loan_status)")
    original = default_scores.split_train_holdout(loans, date(2023, 1, 1))
    flipped = default_scores.split_train_holdout(
        loans.withColumn("loan_status", flipped_status), date(2023, 1, 1)
    )
    model = default_scores.train_scorecard(original, str(tmp_path))
    scores = model.score(original).select("loan_id", "default_probability")
    flipped_scores = Scorecard.fit(flipped.where("in_training").repartition(5)).score(
        flipped
    )
    assert_same_rows(flipped_scores.select(*scores.columns), scores)

    reasons = model.explain(original, reasons=len(model.bins)).toPandas()
    log_odds = reasons.groupby("loan_id").log_odds_effect.sum() + model.average_log_odds
    assert_same_rows((1 / (1 + np.exp(-log_odds))).items(), scores)
    magnitudes = reasons.pivot(
        index="loan_id", columns="reason_no", values="log_odds_effect"
    ).abs()
    assert (np.diff(magnitudes) <= 0).all()


def test_bins_include_their_lower_edge(spark):
    values = [None, -5.0, 0.1, 0.2, 0.29, 0.3, 7.0, float("nan")]
    bin_index = Bins("value", edges=[0.1, 0.2, 0.3]).number()
    result = frame(spark, zip(values), "value double").select(bin_index).collect()
    assert [row[0] for row in result] == [0, 1, 2, 3, 3, 4, 4, 4]


def test_score_matches_sum_of_bin_points(spark, odd_dir):
    loans = kept_rows(read_loans(spark, odd_dir)).where("loan_status IN (0, 1)")
    model = Scorecard.fit(loans)
    bin_cols = (bins.number().alias(name) for name, bins in model.bins.items())
    for row in model.score(loans).select("default_probability", *bin_cols).collect():
        points = sum(model.points[name][row[name]] for name in model.bins)
        interaction_points = model.joint_points[row.housing][row.loan_percent_income]
        log_odds = model.intercept + points + interaction_points
        assert row.default_probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_top_reason_identifies_feature_driving_defaults(spark):
    records = [
        loan(
            n,
            loan_intent=PURPOSES[n % 4],
            loan_status=int(n % 4 == 3),
            person_age=20 + n % 7,
        )
        for n in range(400)
    ]
    loans = kept(spark, records)
    top_reason = (
        Scorecard.fit(loans).explain(loans.where("loan_id = 3"), reasons=1).first()
    )
    assert (top_reason.reason, top_reason.direction) == (
        "Purpose: MEDICAL",
        "raises risk",
    )


def test_scorecard_trained_without_defaults_scores_unseen_loans(spark):
    model = Scorecard.fit(kept(spark, [loan(1)]))
    unseen = kept(
        spark, [{"loan_id": 2, "person_age": 40, "loan_percent_income": float("nan")}]
    )
    assert model.score(unseen).first().default_probability == pytest.approx(0.25)


def test_odds_model_minimizes_regularized_loss(spark, any_dir):
    loans = kept_loans(any_dir)
    has_known_categories = loans.loan_grade.isin(GRADES) & loans.loan_intent.isin(
        PURPOSES
    )
    loans = loans[
        has_known_categories
        & loans.loan_status.isin([0, 1])
        & (loans.person_income > 0)
    ]
    design = pd.get_dummies(
        loans[list(SEGMENT_KEYS)], prefix=["grade", "bucket", "intent"]
    ).assign(intercept=1.0, log_income=np.log(loans.person_income / 60_000))
    fitted = queries.fit_default_odds_model(spark, any_dir).toPandas().set_index("term")
    assert len(fitted) == 15 and (fitted.loan_count == len(loans)).all()
    coefficients = np.log(fitted.odds_ratio)
    features = design[fitted.index].astype(float)
    errors = 1 / (1 + np.exp(-features @ coefficients)) - loans.loan_status
    gradient = features.T @ errors + coefficients * (fitted.index != "intercept")
    assert gradient.abs().max() < 1e-8


def test_odds_ratios_are_null_for_single_class_input(spark):
    fitted = default_odds.fit_default_odds(kept(spark, [loan(1), loan(2)]))
    assert_same_rows(fitted.drop("term"), [(None, 2)] * 15)


def assert_margins_match(fitted: pd.DataFrame, within: float = 1e-8) -> None:
    for key in SEGMENT_KEYS:
        sums = fitted.groupby(key, dropna=False)[
            ["default_count", "fitted_defaults"]
        ].sum()
        np.testing.assert_allclose(
            sums.fitted_defaults, sums.default_count, rtol=within
        )


def test_segment_factors_match_iterative_proportional_fitting(spark, any_dir):
    fitted = queries.fit_segment_risk_factors(spark, any_dir).toPandas()
    assert_margins_match(fitted)
    raked = fitted.assign(raked=fitted.loan_count.astype(float))
    for key in SEGMENT_KEYS * 100:
        sums = raked.groupby(key, dropna=False)[["default_count", "raked"]].transform(
            "sum"
        )
        raked["raked"] *= (sums.default_count / sums.raked).fillna(0)
    np.testing.assert_allclose(fitted.fitted_defaults, raked.raked, rtol=1e-7)


def test_segment_factors_converge_when_a_fitted_value_tends_to_zero(spark):
    cells = [
        ("A", "MEDICAL", 1),
        ("A", "VENTURE", 0),
        ("B", "VENTURE", 1),
        (None, "VENTURE", 0),
    ]
    records = [
        loan(n, loan_grade=grade, loan_intent=intent, loan_status=status)
        for n, (grade, intent, status) in enumerate(cells)
    ]
    assert_margins_match(fit_segment_risk_factors(kept(spark, records)).toPandas())
    with configured(spark, {settings.BROADCAST_ROWS: "3"}):
        assert_margins_match(
            fit_segment_risk_factors(kept(spark, records)).toPandas(), within=1e-6
        )


def test_fits_over_100k_segments_without_collecting_to_driver(spark, monkeypatch):
    loans = spark.range(400_000).selectExpr(
        "id AS loan_id",
        "string(pmod(hash(id, 1), 300)) AS loan_grade",
        "if(id % 3 = 0, 'high', 'low') AS risk_bucket",
        "string(pmod(hash(id, 2), 300)) AS loan_intent",
        "int(pmod(hash(id, 3), 1000) < int(loan_grade) + 100 * int(id % 3 = 0)) AS loan_status",
    )
    monkeypatch.setattr(segment_factors, "_solve_directly", stop)
    fitted = fit_segment_risk_factors(loans).toArrow().to_pandas()
    assert len(fitted) > 100_000
    assert_margins_match(fitted, within=1e-6)


def test_predicted_rates_outperform_global_mean_baseline(spark, typical_dir):
    rates = join_result_to_loans(
        queries.impute_rates_by_model(spark, typical_dir), kept_loans(typical_dir)
    )
    assert np.isfinite(rates.predicted_rate).all()
    assert rates.reported_rate.equals(rates.loan_int_rate)
    assert rates.filled_rate.equals(rates.reported_rate.fillna(rates.predicted_rate))
    baseline_mae = (rates.reported_rate - rates.reported_rate.mean()).abs().mean()
    assert (
        rates.reported_rate - rates.predicted_rate
    ).abs().mean() <= 0.4 * baseline_mae


def test_reported_rate_does_not_leak_into_own_prediction(spark):
    def predict_rate(reported_rate: float) -> float:
        others = [
            loan(n, loan_int_rate=8.0 + n % 5, loan_amnt=1000 * n) for n in range(1, 30)
        ]
        rates = pricing.impute_rates(
            kept(spark, [loan(0, loan_int_rate=reported_rate), *others])
        )
        return rates.where("loan_id = 0").first().predicted_rate

    assert predict_rate(reported_rate=5.0) == pytest.approx(
        predict_rate(reported_rate=25.0)
    )


def test_rate_imputation_handles_missing_training_data(spark):
    result = pricing.impute_rates(kept(spark, [loan(1, loan_int_rate=None)]))
    assert result.first() == (1, None, None, None)
    assert np.isfinite(
        pricing.impute_rates(kept(spark, [loan(1)])).first().predicted_rate
    )


def test_imputes_all_null_rates_from_single_known_rate(spark):
    records = [
        loan(0, loan_int_rate=12.0),
        *(loan(n, loan_int_rate=None) for n in range(1, 30)),
    ]
    assert_same_rows(
        pricing.impute_rates(kept(spark, records)).select("filled_rate"), [(12.0,)] * 30
    )


def test_predicted_grades_are_accurate_on_holdout(spark, typical_dir):
    graded = join_result_to_loans(
        queries.predict_loan_grades(spark, typical_dir), kept_loans(typical_dir)
    )
    has_valid_grade = graded.loan_grade.isin(GRADES)
    assert (
        graded.in_training == (has_valid_grade & (graded.issue_date < "2023-01-01"))
    ).all()
    assert graded.predicted_grade.isin(GRADES).all()
    holdout = graded[has_valid_grade & ~graded.in_training]
    majority_grade = graded.loan_grade[graded.in_training].mode()[0]
    abs_error = (
        holdout.predicted_grade.map(GRADE_NUMBERS)
        - holdout.loan_grade.map(GRADE_NUMBERS)
    ).abs()
    assert (abs_error == 0).mean() >= (
        holdout.loan_grade == majority_grade
    ).mean() + 0.25
    assert (abs_error <= 1).mean() >= 0.85


def test_holdout_grades_do_not_leak_into_predictions(spark, odd_dir):
    loans = kept_rows(read_loans(spark, odd_dir))
    masked_grade = F.expr("if(year(issue_date) < 2023, loan_grade, 'G')")
    original_predictions, masked_predictions = (
        pricing.predict_grades(df, date(2023, 1, 1)).drop("loan_grade").collect()
        for df in (loans, loans.withColumn("loan_grade", masked_grade))
    )
    assert {row.predicted_grade for row in original_predictions} <= set(GRADES)
    assert_same_rows(original_predictions, masked_predictions)


def test_clusters_are_compact_and_report_distance_to_centroid(spark, any_dir):
    loans = kept_loans(any_dir).query("person_income > 0 and loan_amnt > 0")
    result = join_result_to_loans(queries.cluster_loan_profiles(spark, any_dir), loans)
    points = (
        build_feature_matrix(result) - build_feature_matrix(result).mean(axis=0)
    ) / build_feature_matrix(result).std(axis=0)
    assert set(result.cluster_id) == set(range(6))
    centroids = np.array(
        [points[result.cluster_id == label].mean(axis=0) for label in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[range(len(result)), result.cluster_id]
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize("distinct_points", [1, 6])
def test_each_distinct_point_gets_its_own_cluster(spark, distinct_points):
    records = [loan(n, person_age=30 + min(n, distinct_points - 1)) for n in range(200)]
    points = profiles.build_profile_features(kept(spark, records))
    result = profiles.ProfileClusters.fit(points).assign(points).toPandas()
    assert set(result.cluster_id) == set(range(distinct_points))
    assert result.distance.max() < 1e-9


def test_outlier_scores_are_squared_mahalanobis_distances(spark, any_dir):
    loans = kept_loans(any_dir).query("person_income > 0 and loan_amnt > 0")
    loans = loans[loans.loan_int_rate.notna()]
    result = join_result_to_loans(queries.flag_unusual_loans(spark, any_dir), loans)
    centred = build_feature_matrix(result, "loan_int_rate") - build_feature_matrix(
        result, "loan_int_rate"
    ).mean(axis=0)
    expected = (centred @ np.linalg.inv(np.cov(centred.T, bias=True)) * centred).sum(
        axis=1
    )
    np.testing.assert_allclose(result.outlier_score, expected)
    assert (result.is_unusual == (expected > 25)).all()


@pytest.mark.parametrize("rate_per_year_of_age", [0.0, 0.1])
def test_singular_covariance_flags_no_outliers(spark, small_dir, rate_per_year_of_age):
    rate = 7.3 + F.col("person_age") * rate_per_year_of_age
    loans = kept_rows(read_loans(spark, small_dir)).withColumn("loan_int_rate", rate)
    assert_same_rows(
        profiles.flag_outlier_loans(loans).drop("loan_id").distinct(), [(None, False)]
    )


def test_rule_discovery_finds_injected_segment_and_ignores_known_segments(spark):
    rng = Random(0)

    def make_loan(loan_id: int) -> dict:
        age = rng.randrange(20, 60)
        grade = rng.choice("AG")
        housing = rng.choice(["OWNER", "it's a boat"])
        risk = (0.4 if grade == "G" else 0.05) + (
            0.5 if age < 30 and housing != "OWNER" else 0
        )
        status = int(rng.random() < risk)
        return loan(
            loan_id,
            person_age=age,
            housing=housing,
            loan_grade=grade,
            loan_status=status,
        )

    loans = kept(spark, map(make_loan, range(4000)))
    top_segment, *other_segments = discover_risk_segments(loans).collect()
    assert top_segment.rule in {
        f"housing = 'it''s a boat' AND person_age < {age}" for age in (29, 30, 31)
    }
    assert top_segment.is_confirmed and top_segment.holdout_lift > 2
    assert (top_segment.loan_count, top_segment.default_count) == tuple(
        loans.where(top_segment.rule).agg(F.count("*"), F.sum("loan_status")).first()
    )
    assert all(segment.rule != "loan_grade = 'G'" for segment in other_segments)


def test_risk_segment_in_rarest_of_25_purposes_is_found_and_explained(spark):
    def make_loan(loan_id: int) -> dict:
        purpose = min(loan_id // 200, 24)
        housing = ("OWNER", "TENANT")[loan_id % 2]
        status = int(loan_id % 21 == 0 or (purpose, housing) == (24, "TENANT"))
        return loan(
            loan_id, loan_intent=f"P{purpose}", housing=housing, loan_status=status
        )

    loans = kept(spark, map(make_loan, range(4950)))
    top_segment = discover_risk_segments(loans).first()
    assert top_segment.rule == "housing = 'TENANT' AND loan_intent = 'P24'"
    explanation = Scorecard.fit(loans).explain(loans.where("loan_id = 4949"), reasons=1)
    assert explanation.first().reason == "Purpose: P24"


def test_risk_segment_is_found_regardless_of_candidate_rank(spark, monkeypatch):
    def duplicate_top_candidate(*args):
        top_candidate, *other_candidates = original_candidate_rules(*args)
        return [top_candidate] * 100 + other_candidates

    def make_loan(loan_id: int) -> dict:
        age = 20 + loan_id % 37
        housing = f"H{loan_id % 11}"
        status = int(age < 24 or housing == "H0")
        return loan(loan_id, person_age=age, housing=housing, loan_status=status)

    original_candidate_rules = pockets._candidate_rules
    monkeypatch.setattr(pockets, "_candidate_rules", duplicate_top_candidate)
    result = discover_risk_segments(kept(spark, map(make_loan, range(3000)))).collect()
    assert {row.rule.split()[0] for row in result[:2]} == {"person_age", "housing"}


def test_extreme_values_are_clipped_when_fitting_bins(spark):
    rates = [*range(10, 20), *[1e300] * 10]
    loans = kept(
        spark, [loan(n, loan_int_rate=float(rate)) for n, rate in enumerate(rates)]
    )
    assert fit_bins(loans, most_bands=4)["loan_int_rate"].edges == [15.0, 1e12]


@pytest.mark.parametrize(
    "query",
    [
        queries.score_default_probability,
        queries.explain_default_scores,
        queries.fit_segment_risk_factors,
        queries.discover_risk_segments,
        queries.impute_rates_by_model,
        queries.predict_loan_grades,
        queries.cluster_loan_profiles,
        queries.flag_unusual_loans,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
