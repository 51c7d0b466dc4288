"""The gold summary: default, exposure, rate and income measures per segment.

A segment is a combination of grade, risk bucket and purpose. Segment-level tables stay small
regardless of loan count, so they are the only tables ranked with unpartitioned windows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.measures import gold_measures
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.schema import GOLD_COLUMNS, SEGMENT_KEYS


def group_segments(
    loans: DataFrame,
    keys: Sequence[str] = SEGMENT_KEYS,
    measures: Sequence[Column] | None = None,
) -> DataFrame:
    """Aggregate loans by ``keys``. String keys are not normalized; nulls form their own group."""
    return loans.groupBy(*keys).agg(
        *(gold_measures() if measures is None else measures)
    )


def paid_loans(gold: DataFrame) -> DataFrame:
    """Add the number of loans that have not defaulted."""
    return gold.withColumn(
        "paid_loans", F.col("total_loans") - F.col("defaulted_loans")
    )


def high_default_flag(
    gold: DataFrame, threshold: float = DEFAULT_RULES.high_default_pct
) -> DataFrame:
    """Flag rows whose rounded default rate is at least ``threshold``. Null rates yield false."""
    is_high_default = F.coalesce(F.col("default_rate_pct") >= threshold, F.lit(False))
    return gold.withColumn("high_default_flag", is_high_default)


def gold_columns(gold: DataFrame) -> DataFrame:
    """Select the 13 gold columns in their published order."""
    return gold.select(*GOLD_COLUMNS)


def add_derived_gold_columns(
    segments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the derived columns to segment aggregates and select the gold columns."""
    return gold_columns(high_default_flag(paid_loans(segments), rules.high_default_pct))


def gold_summary(cleaned_loans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the gold summary from cleaned loans, sorted by descending default rate."""
    return add_derived_gold_columns(group_segments(cleaned_loans), rules).orderBy(
        *gold_order()
    )


def key_order(keys: Sequence[str] = SEGMENT_KEYS) -> list[Column]:
    """Return ascending sort expressions for ``keys``, used as a deterministic tie-breaker."""
    return [F.asc_nulls_last(key) for key in keys]


def gold_order(keys: Sequence[str] = SEGMENT_KEYS) -> list[Column]:
    """Return the gold sort order: default rate and loan count descending, then keys; nulls last."""
    return [F.desc("default_rate_pct"), F.desc("total_loans"), *key_order(keys)]


def rank_segments(gold: DataFrame) -> DataFrame:
    """Add a 1-based ``segment_rank`` using the gold sort order."""
    rank = F.row_number().over(Window.orderBy(*gold_order()))
    return gold.select(rank.alias("segment_rank"), "*")


def top_segments(gold: DataFrame, n: int = 30) -> DataFrame:
    """Return the top ``n`` segments by default rate, with no minimum loan count."""
    return rank_segments(gold.orderBy(*gold_order()).limit(n))


def preview_gold(gold: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` gold rows in key order as a deterministic preview."""
    return gold.orderBy(*key_order()).limit(n)
