"""Window functions over groups of any size.

A plain window sends each group to one task. Here a large group is first range-partitioned into
blocks at sampled boundaries. Each block is windowed independently, then adjusted with values
carried from the other blocks. Results are exact, and with no large group the plan is a plain window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from loanlake.functions.draws import deterministic_uniform
from loanlake.scale import settings
from loanlake.scale.joins import join_on, lookup_join
from loanlake.scale.stored import Stored, store

_BLOCK = "_block"
_BOUNDARIES = "_cuts"
_HAS_BOUNDARIES = "_has_cuts"
_CARRY = "_carry"

_BOUNDARIES_PER_TASK = 8

# A group with fewer sampled rows than this is small enough for one task.
_MIN_BOUNDARIES = 3


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which is unique per group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_split: bool

    @classmethod
    def of(
        cls, source: DataFrame | Stored, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Detect large groups and split them into blocks. Triggers a sampling job."""
        df = source.frame if isinstance(source, Stored) else source
        target_count = _BOUNDARIES_PER_TASK * settings.shuffle_partitions(
            df.sparkSession
        )
        boundaries = _sample_boundaries(source, keys, order, target_count)
        if boundaries is None:
            return cls(df, keys, order, is_split=False)
        joined = join_on(df, F.broadcast(boundaries), keys, "left", match_nulls=True)
        return cls(
            _assign_block_ids(joined, order, 2 * target_count),
            keys,
            order,
            is_split=True,
        )

    @property
    def frame(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal block columns."""
        return self.rows.drop(_BLOCK, _HAS_BOUNDARIES)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows. Subsequent scans reuse the blocks and the shuffle."""
        return replace(self, rows=self.rows.where(condition))

    def scan(
        self,
        *,
        running: Mapping[str, Column] | None = None,
        total: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> "OrderedGroups":
        """Add window columns. Each argument maps output column names to input expressions.

        Inputs must be non-null; wrap a nullable expression in a struct.

        Args:
            running: Running sums within the group, including the current row.
            total: Sums over the whole group.
            previous: Values from the previous row (lag); null in the group's first row.
            following: Values from the next row (lead); null in the group's last row.
        """
        exprs = _ScanExpressions(
            running or {}, total or {}, previous or {}, following or {}
        )
        windowed = self.rows.withColumns(exprs.within(self._each_block(), self.order))
        if not self.is_split:
            return replace(self, rows=windowed)

        # Safe to broadcast: one row per block of a split group, so at most two per boundary.
        carries = (
            self._split_rows()
            .groupBy(*self.keys, _BLOCK)
            .agg(*exprs.block_summary(self.order))
            .select(
                *self.keys,
                _BLOCK,
                exprs.carry(Window.partitionBy(*self.keys)).alias(_CARRY),
            )
        )
        joined = join_on(
            windowed,
            F.broadcast(carries),
            [*self.keys, _BLOCK],
            "left",
            match_nulls=True,
        )
        return replace(self, rows=joined.withColumns(exprs.corrected()).drop(_CARRY))

    def count_recent(self, name: str, days: int) -> "OrderedGroups":
        """Add a rolling count of the group's rows over the ``days`` days ending on each row's date.

        The first order column must be a date.
        """
        date_col = self.order[0]

        def rolling_sum(weight: Column, window: WindowSpec) -> Column:
            # Subtract two expanding frames, since a sliding frame would buffer all its rows.
            by_day = window.orderBy(F.unix_date(date_col))
            cumulative = F.sum(weight).over(
                by_day.rangeBetween(Window.unboundedPreceding, 0)
            )
            expired = F.sum(weight).over(
                by_day.rangeBetween(Window.unboundedPreceding, -days)
            )
            return cumulative - F.zeroifnull(expired)

        with_counts = self.rows.withColumn(
            name, rolling_sum(F.lit(1), self._each_block())
        )
        if not self.is_split:
            return replace(self, rows=with_counts)

        group_count = rolling_sum(F.col("count"), Window.partitionBy(*self.keys)).alias(
            _CARRY
        )
        daily_counts = self._split_rows().groupBy(*self.keys, date_col).count()
        joined = lookup_join(
            with_counts,
            daily_counts.select(*self.keys, date_col, group_count),
            [*self.keys, date_col],
            "left",
            match_nulls=True,
        )
        return replace(
            self, rows=joined.withColumn(name, F.coalesce(_CARRY, name)).drop(_CARRY)
        )

    def by_block(self) -> GroupedData:
        """Group the rows by block. An unsplit group is a single block."""
        return self.rows.groupBy(*self._block_keys())

    def _each_block(self) -> WindowSpec:
        return Window.partitionBy(*self._block_keys())

    def _block_keys(self) -> list[str]:
        return [*self.keys, _BLOCK] if self.is_split else list(self.keys)

    def _split_rows(self) -> DataFrame:
        return self.rows.where(F.col(_HAS_BOUNDARIES))


@dataclass(frozen=True)
class _ScanExpressions:
    """Column expressions for each step of :meth:`OrderedGroups.scan`."""

    running: Mapping[str, Column]
    total: Mapping[str, Column]
    previous: Mapping[str, Column]
    following: Mapping[str, Column]

    def within(
        self, block_window: WindowSpec, order: Sequence[str]
    ) -> dict[str, Column]:
        """Return the window expressions evaluated independently within each block."""
        ordered = block_window.orderBy(*order)
        cumulative = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        unbounded = ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{
                name: F.sum(value).over(cumulative)
                for name, value in self.running.items()
            },
            **{
                name: F.sum(value).over(unbounded) for name, value in self.total.items()
            },
            **{
                name: F.lag(value).over(ordered)
                for name, value in self.previous.items()
            },
            **{
                name: F.lead(value).over(ordered)
                for name, value in self.following.items()
            },
        }

    def block_summary(self, order: Sequence[str]) -> list[Column]:
        """Return the per-block aggregates needed to compute the carry values."""
        sort_key = F.struct(*order)
        return [
            *(
                F.sum(value).alias(name)
                for name, value in {**self.running, **self.total}.items()
            ),
            *(
                F.max_by(value, sort_key).alias(name)
                for name, value in self.previous.items()
            ),
            *(
                F.min_by(value, sort_key).alias(name)
                for name, value in self.following.items()
            ),
        ]

    def carry(self, group_window: WindowSpec) -> Column:
        """Return a struct of the values carried into a block from the rest of its group."""
        ordered = group_window.orderBy(_BLOCK)
        preceding = ordered.rowsBetween(Window.unboundedPreceding, -1)
        return F.struct(
            *(F.sum(name).over(preceding).alias(name) for name in self.running),
            *(F.sum(name).over(group_window).alias(name) for name in self.total),
            *(F.lag(name).over(ordered).alias(name) for name in self.previous),
            *(F.lead(name).over(ordered).alias(name) for name in self.following),
        )

    def corrected(self) -> dict[str, Column]:
        """Combine the per-block results with the carry values to produce the final columns."""
        carry = F.col(_CARRY)
        return {
            **{name: F.col(name) + F.zeroifnull(carry[name]) for name in self.running},
            **{name: F.coalesce(carry[name], name) for name in self.total},
            **{
                name: F.coalesce(name, carry[name])
                for name in (*self.previous, *self.following)
            },
        }


def _sample_boundaries(
    source: DataFrame | Stored,
    keys: Sequence[str],
    order: Sequence[str],
    target_count: int,
) -> DataFrame | None:
    """Sample sorted block boundaries for each large group, up to ``2 * target_count`` in total."""
    uniform = deterministic_uniform(*keys, *order)
    if isinstance(source, Stored):
        block_rows = settings.block_rows(source.frame.sparkSession)
        candidates = source
        estimated_rows = source.row_count
    else:
        block_rows = settings.block_rows(source.sparkSession)
        candidates = store(source.select(*keys, *order).where(uniform < 1 / block_rows))
        estimated_rows = candidates.row_count * block_rows
    if estimated_rows < _MIN_BOUNDARIES * block_rows:
        return None

    boundaries = store(
        candidates.frame.where(
            uniform < min(1 / block_rows, target_count / estimated_rows)
        )
        .limit(2 * target_count)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias(_BOUNDARIES))
        .where(F.size(_BOUNDARIES) >= _MIN_BOUNDARIES)
    )
    return boundaries.frame if boundaries.row_count else None


def _assign_block_ids(
    df: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Count the boundaries at or before each row by binary search, with one projection per step.

    Never filter on the block id: predicate pushdown would inline every step into the next.
    """
    block_id = F.col(_BLOCK)
    sort_key = F.struct(*order)
    df = df.withColumns({_HAS_BOUNDARIES: F.isnotnull(_BOUNDARIES), _BLOCK: F.lit(0)})
    for power in reversed(range(max_boundaries.bit_length())):
        step = 2**power
        reached_boundary = F.get(_BOUNDARIES, block_id + (step - 1)) <= sort_key
        df = df.withColumn(
            _BLOCK, F.when(reached_boundary, block_id + step).otherwise(block_id)
        )
    return df.drop(_BOUNDARIES)
