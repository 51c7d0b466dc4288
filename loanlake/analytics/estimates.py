"""Approximate aggregations, random sampling and bootstrap estimates."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.analytics.distributions import unpivot_measures
from loanlake.analytics.risk import Z_95
from loanlake.functions.draws import deterministic_uniform
from loanlake.functions.loans import has_outcome
from loanlake.operators.cleaning import outcomes
from loanlake.scale import settings
from loanlake.scale.joins import lookup_join
from loanlake.scale.stored import store
from loanlake.schema import SEGMENT_KEYS

# Limits the relative rank error to 1 / 1000.
_QUANTILE_ACCURACY = 1000

# 2^14 registers give a standard error of 0.8% and use 16 KB per sketch.
_SKETCH_BITS = 14

# Minimum number of shards over which each grade's resampling is distributed.
_MIN_BOOTSTRAP_SHARDS = 16

_COPIES_PER_ROW = 4096

# Resample 0 holds the totals of the original data.
_RESAMPLED_SCHEMA = (
    "loans double, amount double, defaulted double, loan_grade string, resample int"
)


def approx_grade_quantiles(
    loans: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate income, principal and rate quantiles per grade, using one mergeable sketch each."""
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        unpivot_measures(loans, "loan_grade")
        .groupBy("loan_grade", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("percentile", "estimate"))
        .select("loan_grade", "measure", "percentile", "value_count", "estimate")
    )


def approx_distinct_borrowers(loans: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct borrowers per grade with HyperLogLog sketches."""

    def estimate_cardinality(sketch_col: str) -> Column:
        # A merged sketch is estimated from its registers alone, so row order has no effect.
        return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))

    cumulative_window = Window.partitionBy("loan_grade").orderBy("issue_month")
    return (
        loans.where(F.isnotnull("borrower_id") & F.isnotnull("issue_date"))
        .groupBy("loan_grade", F.trunc("issue_date", "month").alias("issue_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("borrower_id", _SKETCH_BITS).alias("month"),
        )
        .withColumn("to_date", F.hll_union_agg("month").over(cumulative_window))
        .select(
            "loan_grade",
            "issue_month",
            "row_count",
            estimate_cardinality("month").alias("month_borrowers"),
            estimate_cardinality("to_date").alias("borrowers_to_date"),
        )
    )


def sampled_default_rates(
    loans: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each risk bucket's size and default rate from a sample, with a 95% margin of error.

    Each duplicate row is sampled by loan ID and copy index, so the result does not depend on row
    order or partitioning. Heavily duplicated loans are split across tasks to limit skew.
    """
    start_index = F.col("first_copy")
    n_copies = F.col("count")
    counts_df = (
        loans.where(has_outcome())
        .groupBy("loan_id", "risk_bucket", "loan_status")
        .count()
    )
    chunk_size = F.lit(_COPIES_PER_ROW)
    extra_chunks_df = counts_df.where(n_copies > chunk_size).withColumn(
        "first_copy", F.explode(F.sequence(chunk_size, n_copies - 1, chunk_size))
    )
    copy_indices = F.sequence(
        start_index, F.least(start_index + chunk_size, n_copies) - 1
    )
    sample_size = F.count("*")
    default_rate = F.avg("loan_status")
    return (
        counts_df.withColumn("first_copy", F.lit(0))
        .union(
            extra_chunks_df.repartition(settings.shuffle_partitions(loans.sparkSession))
        )
        .withColumn("copy", F.explode(copy_indices))
        .where(deterministic_uniform("loan_id", "copy", seed=seed) < fraction)
        .groupBy("risk_bucket")
        .agg(
            sample_size.alias("sample_rows"),
            F.round(sample_size / fraction).cast("long").alias("estimated_loans"),
            default_rate.alias("default_share"),
            (Z_95 * F.sqrt(default_rate * (1 - default_rate) / sample_size)).alias(
                "margin"
            ),
        )
    )


def segment_audit_sample(loans: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Draw a reproducible sample stratified by segment, with inverse-probability weights.

    The loans with the highest random priorities are selected. A histogram of floored priorities
    gives each segment's size and priority cutoff, so only about ``2 * size`` loans per segment
    are sorted.
    """
    priority = -F.log2(1 - deterministic_uniform("loan_id", seed=seed))
    population_df = loans.select("loan_id", *SEGMENT_KEYS)
    window = Window.partitionBy(*SEGMENT_KEYS)
    n_above = F.sum("count").over(window.orderBy(F.desc("level"))) - F.col("count")
    cutoffs_df = (
        population_df.distinct()
        .groupBy(*SEGMENT_KEYS, F.floor(priority).alias("level"))
        .count()
        .withColumn("needed_level", F.when(n_above < size, F.col("level")))
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.sum("count").alias("segment_loans"),
            F.min("needed_level").alias("lowest_level"),
        )
    )
    weight = F.col("segment_loans") / F.least("segment_loans", F.lit(size))
    return (
        lookup_join(population_df, cutoffs_df, SEGMENT_KEYS, match_nulls=True)
        .where(priority >= F.col("lowest_level"))
        .distinct()
        .withColumn(
            "pick_no", F.row_number().over(window.orderBy(priority.desc(), "loan_id"))
        )
        .where(F.col("pick_no") <= size)
        .select(
            *SEGMENT_KEYS,
            "pick_no",
            "loan_id",
            "segment_loans",
            weight.alias("sample_weight")
        )
    )


def bootstrap_defaulted_share(
    loans: DataFrame, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Compute each grade's defaulted share of principal, with bootstrap standard error and 95% CI.

    In a Poisson bootstrap every loan is drawn Poisson(1) times, so ``n`` loans with the same
    amount and status are together drawn Poisson(n) times. The cost of resampling therefore scales
    with the number of distinct amounts, not the number of loans.
    """

    def resample_shard(shard_pdf: pd.DataFrame) -> pd.DataFrame:
        shard_pdf = shard_pdf.sort_values(["loan_amnt", "loan_status"])
        rng = np.random.default_rng(int(shard_pdf["seed"].iloc[0]) % 2**64)
        counts = shard_pdf["count"].to_numpy()
        amounts = shard_pdf["loan_amnt"].to_numpy(float)
        weights = np.stack(
            [np.ones_like(amounts), amounts, amounts * shard_pdf["loan_status"]]
        )
        sums = [
            weights @ counts,
            *(weights @ rng.poisson(counts) for _ in range(resamples)),
        ]
        return pd.DataFrame(sums, columns=["loans", "amount", "defaulted"]).assign(
            loan_grade=shard_pdf["loan_grade"].iloc[0], resample=range(resamples + 1)
        )

    is_original = F.col("resample") == 0
    resampled_share = F.when(~is_original, F.col("share"))
    frequency_table = store(
        outcomes(loans.where(F.col("loan_amnt") > 0), "loan_grade", "loan_amnt")
        .groupBy("loan_grade", "loan_amnt", "loan_status")
        .count()
    )
    n_blocks = frequency_table.row_count // settings.block_rows(loans.sparkSession)
    shard_id = F.pmod(F.hash("loan_amnt"), F.lit(max(n_blocks, _MIN_BOOTSTRAP_SHARDS)))
    return (
        frequency_table.frame.withColumn(
            "seed", F.xxhash64(F.lit(seed), "loan_grade", shard_id)
        )
        .groupBy("loan_grade", "seed")
        .applyInPandas(resample_shard, _RESAMPLED_SCHEMA)
        .groupBy("loan_grade", "resample")
        .agg(
            F.sum("loans").cast("long").alias("loans"),
            F.try_divide(F.sum("defaulted"), F.sum("amount")).alias("share"),
        )
        .groupBy("loan_grade")
        .agg(
            F.max(F.when(is_original, F.col("loans"))).alias("loan_count"),
            F.max(F.when(is_original, F.col("share"))).alias("defaulted_share"),
            F.stddev(resampled_share).alias("std_error"),
            F.percentile(resampled_share, 0.025).alias("lower_share"),
            F.percentile(resampled_share, 0.975).alias("upper_share"),
        )
    )
