"""Cube aggregation over grade, risk bucket and purpose."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.exact import percentage
from loanlake.schema import SEGMENT_KEYS

_ROLLUP_FLAGS = ("all_grades", "all_buckets", "all_intents")
_LAST_IN_GROUP_FLAGS = tuple(
    f"last_{grouping_id}" for grouping_id in range(2 ** len(SEGMENT_KEYS))
)

# Every subset of the three keys is a prefix of a rotation, so three sort orders cover the cube.
_SORT_ORDERS = {
    f"by_{key}": SEGMENT_KEYS[i:] + SEGMENT_KEYS[:i]
    for i, key in enumerate(SEGMENT_KEYS)
}


def segment_cube(loans: DataFrame) -> DataFrame:
    """Aggregate loans, distinct borrowers, defaults and principal for all eight grouping sets.

    The ``all_*`` flags distinguish a rolled-up dimension from a null value. A distinct count inside
    a cube would shuffle every borrower eight times. Flagging each borrower's last segment in each
    group makes the count additive, so the cube's input has at most two rows per segment.
    """
    totals_df = loans.groupBy(*SEGMENT_KEYS).agg(
        F.count("*").alias("loans"),
        F.count("loan_status").alias("statuses"),
        F.sum("loan_status").alias("defaults"),
        F.sum("loan_amnt").alias("amount"),
    )
    segments_df = totals_df.unionByName(
        _count_distinct_borrowers(loans), allowMissingColumns=True
    )
    flags = (
        (F.grouping(key) == 1).alias(flag)
        for key, flag in zip(SEGMENT_KEYS, _ROLLUP_FLAGS)
    )
    borrower_count = F.get(
        F.array(*map(F.sum, _LAST_IN_GROUP_FLAGS)), F.grouping_id().cast("int")
    )
    return segments_df.cube(*SEGMENT_KEYS).agg(
        *flags,
        F.sum("loans").alias("total_loans"),
        F.zeroifnull(borrower_count).alias("borrower_count"),
        F.sum("defaults").alias("defaulted_loans"),
        percentage(F.sum("defaults"), F.sum("statuses")).alias("default_rate_pct"),
        F.sum("amount").alias("total_loan_amount"),
    )


def _count_distinct_borrowers(loans: DataFrame) -> DataFrame:
    """Count borrowers per segment and grouping ID, only in their last segment of each group.

    Each borrower's segments are collected into one array, bounded by the number of segments, and
    sorted within the row. Window functions would buffer all of a task's rows once per sort order.
    """
    by_borrower = loans.where(F.isnotnull("borrower_id")).groupBy("borrower_id")
    segments_df = by_borrower.agg(F.collect_set(F.struct(*SEGMENT_KEYS)).alias("held"))
    sorted_df = segments_df.select(
        *(
            F.sort_array(
                F.arrays_zip(*(segments_df["held"][key].alias(key) for key in order))
            ).alias(name)
            for name, order in _SORT_ORDERS.items()
        )
    )
    next_segments = (
        F.slice(name, 2, F.size(name)).alias(f"next_{name}") for name in _SORT_ORDERS
    )
    return (
        sorted_df.select(F.inline(F.arrays_zip(*_SORT_ORDERS, *next_segments)))
        .select(F.inline(F.array(*map(_segment_with_last_flags, _SORT_ORDERS))))
        .groupBy(*SEGMENT_KEYS)
        .agg(*(F.count_if(name).alias(name) for name in _LAST_IN_GROUP_FLAGS))
    )


def _segment_with_last_flags(order: str) -> Column:
    """Build a struct of segment keys and last-in-group flags for this sort order's grouping IDs."""
    segment = F.col(order)
    next_segment = F.col(f"next_{order}")
    flags = [F.lit(False)] * len(_LAST_IN_GROUP_FLAGS)
    is_last = next_segment.isNull()
    grouping_id = len(_LAST_IN_GROUP_FLAGS) - 1
    if _SORT_ORDERS[order] == SEGMENT_KEYS:
        flags[0], flags[grouping_id] = F.lit(True), is_last
    for key in _SORT_ORDERS[order][:-1]:
        is_last |= ~next_segment[key].eqNullSafe(segment[key])
        grouping_id -= 2 ** SEGMENT_KEYS[::-1].index(key)
        flags[grouping_id] = is_last
    keys = (segment[key].alias(key) for key in SEGMENT_KEYS)
    return F.struct(
        *keys, *(flag.alias(name) for flag, name in zip(flags, _LAST_IN_GROUP_FLAGS))
    )
