"""Pearson and Spearman correlations between the numeric loan columns."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.operators.cleaning import outcomes
from loanlake.scale.joins import lookup_join
from loanlake.scale.ranks import cumulative_counts
from loanlake.scale.stored import store, store_partitioned
from loanlake.schema import NUMERIC_CORE_COLUMNS

_VARIABLES = sorted(NUMERIC_CORE_COLUMNS)


def risk_factor_correlations(loans: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations over complete cases with a known outcome.

    Ranks, means and variances are derived from value counts, which avoids sorting the loans. One
    more scan averages the products of the standardized values and ranks. A join only shuffles when
    a variable's cardinality is too high to broadcast, and its counts already identify skewed keys.
    """
    feature_cols = [name for name in _VARIABLES if name != "loan_status"]
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in feature_cols)
    complete_df = store(
        outcomes(loans.where(not_null_filter), *feature_cols).drop("loan_id")
    ).frame
    z_scores_df = _standardize(store(_mean_ranks(complete_df)).frame)

    scored_df = complete_df
    for name, table in store_partitioned(z_scores_df, "variable", _VARIABLES).items():
        lookup_df = table.frame.select(
            F.col("original").try_cast(complete_df.schema[name].dataType).alias(name),
            F.col("value").alias(f"{name}_value"),
            F.col("rank").alias(f"{name}_rank"),
            "count",
        )
        scored_df = lookup_join(
            scored_df, table.narrowed_to(lookup_df), [name], matches="count"
        ).drop("count")
    pairs = (
        _correlation_struct(col_a, col_b)
        for col_a, col_b in combinations(_VARIABLES, 2)
    )
    return scored_df.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def _mean_ranks(df: DataFrame) -> DataFrame:
    """Return the count and average rank of each distinct value, per variable."""
    values_df = df.unpivot([], _VARIABLES, "variable", "value")
    mean_rank = F.col("count_upto") - (F.col("count") - 1) / 2
    counts_df = cumulative_counts(values_df, ["variable"], "value")
    return counts_df.select("variable", "value", "count", mean_rank.alias("rank"))


def _standardize(ranks_df: DataFrame) -> DataFrame:
    """Scale ``value`` and ``rank`` to mean 0 and variance 1; null for a constant variable."""

    def add_moments(df: DataFrame, power: int) -> DataFrame:
        moments = (
            (F.sum(F.col(name) ** power * F.col("count")) / F.sum("count")).alias(name)
            for name in ("value", "rank")
        )
        moments_or_null = F.when(F.count("*") > 1, F.struct(*moments)).alias("mean")
        moments_df = df.groupBy("variable").agg(moments_or_null)
        return df.drop("mean").join(F.broadcast(moments_df), "variable")

    centered_df = add_moments(
        ranks_df.withColumn("original", F.col("value")), power=1
    ).withColumns(
        {name: F.col(name) - F.col(f"mean.{name}") for name in ("value", "rank")}
    )
    z_scores = (
        F.try_divide(name, F.sqrt(f"mean.{name}")).alias(name)
        for name in ("value", "rank")
    )
    return add_moments(centered_df, power=2).select(
        "variable", "original", "count", *z_scores
    )


def _correlation_struct(a: str, b: str) -> Column:
    return F.expr(
        f"""struct('{a}' AS column_a, '{b}' AS column_b, count(*) AS loan_count,
                   try_divide(sum({a}_value * {b}_value), count(*)) AS pearson,
                   try_divide(sum({a}_rank * {b}_rank), count(*)) AS spearman)"""
    )
