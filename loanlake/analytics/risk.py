"""Default risk statistics over deduplicated loans with a ``loan_status`` of 0 or 1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.bands import position_in
from loanlake.functions.exact import percentage
from loanlake.operators.cleaning import outcomes
from loanlake.rules import DEFAULT_RULES
from loanlake.scale.joins import lookup_join
from loanlake.scale.ranks import cumulative_counts
from loanlake.scale.stored import store
from loanlake.schema import GRADES, SEGMENT_KEYS

Z_95 = 1.96
LOSS_GIVEN_DEFAULT = 0.45


def default_counts(loans: DataFrame, *keys: str) -> DataFrame:
    """Return ``loan_count`` and ``default_count`` grouped by the given keys."""
    return (
        outcomes(loans, *keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("loan_status").alias("default_count"),
        )
    )


def wilson_interval(
    defaults: Column, total: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds of a proportion, exactly 0 and 1 at the extremes."""
    centre = defaults + z**2 / 2
    margin = z * F.sqrt(defaults * (1 - defaults / total) + z**2 / 4)
    lower = F.when(defaults == 0, 0.0).otherwise((centre - margin) / (total + z**2))
    upper = F.when(defaults == total, 1.0).otherwise((centre + margin) / (total + z**2))
    return lower, upper


def segment_default_intervals(
    loans: DataFrame,
    threshold_pct: float = DEFAULT_RULES.high_default_pct,
    z: float = Z_95,
) -> DataFrame:
    """Compute each segment's default rate and compare its confidence interval to the threshold."""
    defaults = F.col("default_count")
    total = F.col("loan_count")
    lower, upper = wilson_interval(defaults, total, z)
    verdict = (
        F.when(F.col("lower_pct") >= threshold_pct, "above")
        .when(F.col("upper_pct") < threshold_pct, "below")
        .otherwise("unclear")
    )
    rates = {
        "default_rate_pct": percentage(defaults, total),
        "lower_pct": lower * 100,
        "upper_pct": upper * 100,
    }
    return (
        default_counts(loans, *SEGMENT_KEYS)
        .withColumns(rates)
        .withColumn("verdict", verdict)
    )


def segment_expected_loss(
    loans: DataFrame, loss_given_default: float = LOSS_GIVEN_DEFAULT
) -> DataFrame:
    """Compute expected loss and amount-weighted interest rate of performing loans per segment."""
    amount = F.col("loan_amnt")
    rate = F.col("loan_int_rate")
    exposure = F.when((F.col("loan_status") == 0) & (amount > 0), amount)
    total_exposure = F.zeroifnull(F.sum(exposure))
    weighted_rate = F.try_divide(
        F.sum(exposure * rate), F.sum(F.when(rate.isNotNull(), exposure))
    )
    return (
        outcomes(loans, *SEGMENT_KEYS, "loan_amnt", "loan_int_rate")
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.avg("loan_status").alias("default_share"),
            total_exposure.alias("sound_amount"),
            (total_exposure * F.avg("loan_status") * loss_given_default).alias(
                "expected_loss"
            ),
            weighted_rate.alias("weighted_interest_rate"),
        )
    )


def ratio_cutoff_curve(loans: DataFrame) -> DataFrame:
    """Compute approvals and approved/declined default rates per grade and loan-to-income cutoff."""
    loans_with_ratio = loans.where(F.isnotnull("loan_percent_income"))
    cutoffs = cumulative_counts(
        outcomes(loans_with_ratio, "loan_grade", "loan_percent_income", "loan_amnt"),
        ["loan_grade"],
        "loan_percent_income",
        extra=[
            F.zeroifnull(F.sum("loan_amnt")).alias("amount"),
            F.sum("loan_status").alias("defaults"),
        ],
        accumulate=["amount", "defaults"],
    )
    declined_count = F.col("count_total") - F.col("count_upto")
    declined_defaults = F.col("defaults_total") - F.col("defaults_upto")
    return cutoffs.select(
        "loan_grade",
        F.col("loan_percent_income").alias("cutoff"),
        F.col("count_upto").alias("approved_loans"),
        F.col("amount_upto").alias("approved_amount"),
        percentage(F.col("defaults_upto"), F.col("count_upto")).alias(
            "approved_default_pct"
        ),
        percentage(declined_defaults, declined_count).alias("declined_default_pct"),
    )


def discrimination_metrics(
    labelled_df: DataFrame, scores: dict[str, Column]
) -> DataFrame:
    """Compute the exact AUC and Kolmogorov-Smirnov statistic of each score against ``loan_status``.

    Both are derived from cumulative class counts per distinct score, avoiding pairwise comparisons.
    """
    scores_df = (
        labelled_df.select(
            "loan_status", *(s.cast("double").alias(n) for n, s in scores.items())
        )
        .unpivot("loan_status", list(scores), "factor", "score")
        .where(F.isnotnull("score"))
    )
    score_counts = cumulative_counts(
        scores_df,
        ["factor"],
        "score",
        extra=[
            F.sum("loan_status").alias("bad"),
            F.sum(1 - F.col("loan_status")).alias("good"),
        ],
        accumulate=["bad", "good"],
    )

    def class_share(count: Column, label: str) -> Column:
        return F.try_divide(count, F.col(f"{label}_total"))

    concordance = class_share(F.col("good_upto") - F.col("good") / 2, "good")
    cdf_diff = class_share(F.col("bad_upto"), "bad") - class_share(
        F.col("good_upto"), "good"
    )
    metrics = score_counts.groupBy("factor").agg(
        F.sum("count").alias("loan_count"),
        F.sum("bad").alias("default_count"),
        F.sum(class_share(F.col("bad"), "bad") * concordance).alias("auc"),
        F.max(F.abs(cdf_diff)).alias("ks"),
    )
    factors = labelled_df.sparkSession.tvf.explode(F.lit(list(scores))).toDF("factor")
    return factors.join(metrics, "factor", "left").fillna(
        0, ["loan_count", "default_count"]
    )


def risk_ranking_power(loans: DataFrame) -> DataFrame:
    """Measure how well grade, interest rate, loan-to-income ratio and income predict default."""
    scores = {
        "loan_grade": position_in(F.col("loan_grade"), GRADES),
        "loan_int_rate": F.col("loan_int_rate"),
        "loan_percent_income": F.col("loan_percent_income"),
        "person_income": -F.col("person_income").cast("long"),
    }
    return discrimination_metrics(outcomes(loans, *scores), scores)


def originator_scorecard(loans: DataFrame, originators: DataFrame) -> DataFrame:
    """Compare each originator's actual defaults with those expected from its segment mix."""
    counts = store(default_counts(loans, "originator_id", *SEGMENT_KEYS)).frame
    segment_default_rates = counts.groupBy(*SEGMENT_KEYS).agg(
        (F.sum("default_count") / F.sum("loan_count")).alias("share")
    )
    originator_totals = (
        lookup_join(counts, segment_default_rates, SEGMENT_KEYS, match_nulls=True)
        .groupBy("originator_id")
        .agg(
            F.sum("loan_count").alias("loan_count"),
            F.sum("default_count").alias("default_count"),
            F.sum(F.col("loan_count") * F.col("share")).alias("expected_defaults"),
        )
    )
    return (
        originators.select("originator_id", "originator_name", "channel")
        .join(originator_totals, "originator_id", "full")
        .fillna(0, ["loan_count", "default_count", "expected_defaults"])
        .withColumn(
            "actual_to_expected", F.try_divide("default_count", "expected_defaults")
        )
    )
