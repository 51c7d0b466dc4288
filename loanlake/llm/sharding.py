"""Stratified sharding that preserves the corpus's source mixture by proportional interleaving.

The rows of each source are shuffled by a seeded hash and ranked. A row's fractional rank within its
source sets its position in a global order, which spreads every source evenly. Any contiguous range
of that order, such as a shard or a batch, contains each source in proportion.

Both sort keys are uniformly distributed from 0 to 1. Rows are therefore ranked within narrow slices
of that range and offset by the row counts of preceding slices, so no task sorts a whole source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.draws import deterministic_uniform
from loanlake.llm.corpus import pack_columns, unpack_columns
from loanlake.scale import settings
from loanlake.scale.joins import hashable_columns
from loanlake.scale.stored import store

_SLICES_PER_TASK = 8


def assign_shards(
    docs: DataFrame, shards: int, strata: Sequence[str] = ("source",), seed: int = 0
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its contiguous, zero-based ``slot`` in that shard.

    Shard sizes differ by at most one row. Null is treated as its own stratum. Duplicate rows and
    rows with a null id each get their own slot.

    Args:
        shards: Number of shards. If there are fewer rows than shards, the last ones are empty.
        strata: Columns to stratify by. Every shard preserves their distribution.
        seed: Random seed that determines the row order.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    n_partitions = settings.shuffle_partitions(docs.sparkSession)
    n_slices = _SLICES_PER_TASK * n_partitions

    def with_slice(df: DataFrame, fraction: Column) -> DataFrame:
        return df.withColumns(
            {"fraction": fraction, "slice": F.floor(fraction * n_slices)}
        )

    packed = pack_columns(docs, F.struct(*strata).alias("stratum"))
    shuffled = with_slice(packed, deterministic_uniform("row.doc_id", seed=seed))
    stratum_offsets = _compute_slice_offsets(shuffled, ["stratum"])
    ranked = _with_group_rank(
        shuffled,
        stratum_offsets,
        ["stratum"],
        F.xxhash64(*hashable_columns(packed.schema)),
    )

    # Jitter each stratum by its own offset so that small strata do not cluster in the middle.
    position = (F.col("rank") + deterministic_uniform("stratum", seed=seed)) / F.col(
        "total"
    )
    slice_ranks = F.sequence("before", F.col("before") + F.col("count") - 1)
    all_ranks = stratum_offsets.repartition(n_partitions).withColumn(
        "rank", F.explode(slice_ranks)
    )
    global_offsets = _compute_slice_offsets(with_slice(all_ranks, position), [])
    positioned = with_slice(ranked, position).select(
        "row", "stratum", "fraction", "slice"
    )
    ordered = _with_group_rank(positioned, global_offsets, [], F.col("stratum"))

    # The first ``total % shards`` shards get one extra row.
    base_size = F.expr(f"total div {shards}")
    remainder = F.col("total") % shards
    rank = F.col("rank")
    shard = F.when(
        rank < remainder * (base_size + 1), _safe_int_divide(rank, base_size + 1)
    ).otherwise(_safe_int_divide(rank - remainder, base_size))
    slot = rank - shard * base_size - F.least(shard, remainder)
    return unpack_columns(ordered, {"shard": shard.cast("int"), "slot": slot})


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory as Parquet, partitioned by shard.

    Each shard is written by multiple tasks. Reading its files in name order yields rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(str(path))


def _compute_slice_offsets(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each slice's row ``count``, its offset in the group (``before``) and the group ``total``."""
    group_window = Window.partitionBy(*group_cols)
    offset = F.sum("count").over(group_window.orderBy("slice")) - F.col("count")
    counts = df.groupBy(*group_cols, "slice").count()
    return store(
        counts.withColumns(
            {"before": offset, "total": F.sum("count").over(group_window)}
        )
    ).frame


def _with_group_rank(
    df: DataFrame, offsets: DataFrame, group_cols: list[str], tie_breaker: Column
) -> DataFrame:
    """Add each row's zero-based ``rank`` by ``fraction`` within its group, and the group ``total``."""
    slice_window = Window.partitionBy(*group_cols, "slice").orderBy(
        "fraction", tie_breaker
    )
    return (
        df.withColumn("rank", F.row_number().over(slice_window))
        .join(offsets, [*group_cols, "slice"])
        .withColumn("rank", F.col("before") + F.col("rank") - 1)
    )


def _safe_int_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))
