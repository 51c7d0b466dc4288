"""Per-grade default probability curves that are non-decreasing in the loan-to-income ratio."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from loanlake.analytics.risk import default_counts
from loanlake.scale.joins import lookup_join
from loanlake.scale.ordered import OrderedGroups
from loanlake.scale.stored import store

_RATIO = "loan_percent_income"


def calibrate_ratio_default_curve(loans: DataFrame) -> DataFrame:
    """Fit an isotonic regression of default on the ratio; return one row per grade and ratio.

    The fit uses counts per distinct ratio. If a grade has many distinct ratios, they are pooled
    within blocks first and only the resulting pools are merged in one task. This produces the same
    curve.
    """
    ratio_counts = store(
        default_counts(loans.where(F.isnotnull(_RATIO)), "loan_grade", _RATIO)
    )
    grade_groups = OrderedGroups.of(ratio_counts, ["loan_grade"], [_RATIO])
    pooled_df = _pool_adjacent_violators(grade_groups.by_block())
    if grade_groups.is_split:
        block_pools = store(pooled_df.drop("fitted_probability")).frame
        pool_counts = block_pools.groupBy(
            "loan_grade", F.col("pool").alias(_RATIO)
        ).agg(
            F.sum("loan_count").alias("loan_count"),
            F.sum("default_count").alias("default_count"),
        )
        fitted_df = _pool_adjacent_violators(pool_counts.groupBy("loan_grade")).select(
            "loan_grade", F.col(_RATIO).alias("pool"), "fitted_probability"
        )
        pooled_df = lookup_join(
            block_pools, fitted_df, ["loan_grade", "pool"], match_nulls=True
        )
    return pooled_df.drop("pool")


def _pool_adjacent_violators(grouped_counts: GroupedData) -> DataFrame:
    """Merge adjacent pools until default rates increase, keying each ``pool`` by its first ratio."""

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.select(
            ["loan_grade", _RATIO, "loan_count", "default_count"]
        ).sort_by(_RATIO)
        counts = zip(
            group["loan_count"].to_pylist(), group["default_count"].to_pylist()
        )
        pools: list[tuple[int, int, int]] = []
        for start, (n_loans, n_defaults) in enumerate(counts):
            while pools and pools[-1][2] * n_loans >= n_defaults * pools[-1][1]:
                start, prev_loans, prev_defaults = pools.pop()
                n_loans = n_loans + prev_loans
                n_defaults = n_defaults + prev_defaults
            pools.append((start, n_loans, n_defaults))
        starts, n_loans, n_defaults = np.array(pools).T
        lengths = np.diff(starts, append=len(group))
        pooled_table = group.append_column(
            "pool", group[_RATIO].take(starts.repeat(lengths))
        )
        return pooled_table.append_column(
            "fitted_probability", [(n_defaults / n_loans).repeat(lengths)]
        )

    return grouped_counts.applyInArrow(
        fit_group,
        f"loan_grade string, {_RATIO} double, loan_count bigint, default_count bigint, "
        "pool double, fitted_probability double",
    )
