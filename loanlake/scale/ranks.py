"""Exact ranks, quantiles and top-N rows without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.scale.ordered import OrderedGroups
from loanlake.scale.stored import store


def cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    extra: Sequence[Column] = (),
    accumulate: Sequence[str] = (),
) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct value.

    Counts are pre-aggregated before the shuffle, so only distinct values are sorted.

    Args:
        extra: Additional named aggregates per distinct value.
        accumulate: Names of the extra aggregates to sum cumulatively. They must not be null.

    Returns:
        The keys, the value, ``count`` and the extra aggregates. For ``count`` and each name in
        ``accumulate``, ``<name>_upto`` is the running sum up to and including the current value,
        and ``<name>_total`` is the group total.
    """
    histogram = store(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("count"), *extra)
    )
    sum_cols = ("count", *accumulate)
    return (
        OrderedGroups.of(histogram, keys, [value_col])
        .scan(
            running={f"{name}_upto": F.col(name) for name in sum_cols},
            total={f"{name}_total": F.col(name) for name in sum_cols},
        )
        .frame
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate :func:`cumulative_counts` output to the value at a 1-based sorted position."""
    return F.min(F.when(F.col("count_upto") >= position, F.col(value_col)))


def interpolated_quantile(value_col: str, quantile: float) -> Column:
    """Aggregate :func:`cumulative_counts` output to a linearly interpolated quantile."""
    offset = F.when(F.isnotnull(value_col), (F.col("count_total") - 1) * quantile)
    lower = value_at(value_col, F.floor(offset) + 1).cast("double")
    upper = value_at(value_col, F.ceil(offset) + 1).cast("double")
    weight = F.max(offset - F.floor(offset))
    return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * weight)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank: str
) -> DataFrame:
    """Return the top ``n`` distinct rows of each group, numbered from 1 in the column ``rank``.

    Each input partition selects its local top ``n`` first, so the final ranking sees few rows and
    deduplication avoids shuffling the full table. Rows that tie in ``order`` must be duplicates.
    """
    partition_window = Window.partitionBy(*keys, "_partition").orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    candidates = (
        df.withColumn("_partition", F.spark_partition_id())
        .withColumn(rank, F.dense_rank().over(partition_window))
        .where(F.col(rank) <= n)
        .select(*df.columns)
        .distinct()
    )
    return candidates.withColumn(rank, F.row_number().over(group_window)).where(
        F.col(rank) <= n
    )
