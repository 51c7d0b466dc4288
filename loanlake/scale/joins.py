"""Many-to-one joins that handle skewed (hot) keys."""

import math
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlake.functions.csv_fields import identifier
from loanlake.scale import settings
from loanlake.scale.stored import Stored, store

_SALT = "_salt"

# A hot key gets this many salt values for each average task's worth of rows.
_SALTS_PER_TASK = 8

# Keys with fewer occurrences than this in a one-row-per-block sample are never treated as hot.
_MIN_SAMPLE_COUNT = 3


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Stored,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    matches: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one row per key.

    The lookup table is materialized first to get its size. A small one is broadcast to avoid
    shuffling ``df``; otherwise the join falls back to :func:`salted_join`.
    """
    stored = lookup if isinstance(lookup, Stored) else store(lookup)
    if stored.fits_broadcast():
        return join_on(
            df, F.broadcast(stored.frame), keys, how, match_nulls=match_nulls
        )
    return salted_join(
        df, stored.frame, keys, how, match_nulls=match_nulls, matches=matches
    )


def join_unique(
    df: DataFrame, lookup: Stored, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like :func:`lookup_join` without salting, for input known to have no hot keys."""
    lookup_df = F.broadcast(lookup.frame) if lookup.fits_broadcast() else lookup.frame
    return df.join(lookup_df, list(keys), how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    matches: str | None = None,
) -> DataFrame:
    """Shuffle-join ``df`` to a lookup table that has at most one row per key.

    Hot keys are salted across tasks in proportion to their row counts, and only their lookup rows
    are replicated. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

    Args:
        matches: A ``lookup`` column with each key's row count in ``df``. Skips sampling if given.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    if matches is None:
        sample_fraction = 1 / settings.block_rows(df.sparkSession)
        key_counts = df.select(key_hash, F.lit(1)).sample(sample_fraction, seed=0)
    else:
        key_counts = lookup.select(key_hash, matches)
    hot_keys = _hot_key_salt_counts(key_counts.toDF("key_hash", "count"))
    if not hot_keys:
        return join_on(df, lookup, keys, how, match_nulls=match_nulls)

    salt_counts = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in hot_keys.items())})"
    )
    num_salts = F.when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(
        1
    )
    # The partition id spreads duplicate rows and, unlike rand(), is stable across task retries.
    row_salt = F.pmod(
        F.hash(*hashable_columns(df.schema), F.spark_partition_id()), num_salts
    )
    return join_on(
        df.withColumn(_SALT, row_salt),
        lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*keys, _SALT],
        how,
        match_nulls=match_nulls,
    ).drop(_SALT)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    match_nulls: bool,
) -> DataFrame:
    """Perform an equi-join, optionally null-safe, keeping one copy of the join keys."""
    if not match_nulls:
        return left.join(right, list(keys), how)
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def hashable_columns(
    schema: StructType, parent: Column | None = None
) -> Iterator[Column]:
    """Yield the columns and nested fields that Spark can hash, skipping maps and variants."""
    for field in schema:
        column = F.col(identifier(field.name)) if parent is None else parent[field.name]
        if not re.search(r"\b(map<|variant\b)", field.dataType.simpleString()):
            yield column
        elif isinstance(field.dataType, StructType):
            yield from hashable_columns(field.dataType, column)


def _hot_key_salt_counts(key_counts: DataFrame) -> dict[int, int]:
    """Return salt counts by key hash for keys with more than half an average partition's rows."""
    num_partitions = settings.shuffle_partitions(key_counts.sparkSession)
    top_keys = (
        key_counts.rollup("key_hash")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= _MIN_SAMPLE_COUNT)
        .orderBy(F.desc("count"))
        .limit(2 * num_partitions + 1)
    )
    counts = dict(top_keys.collect())
    total_count = counts.pop(None, 0)
    return {
        key_hash: math.ceil(_SALTS_PER_TASK * num_partitions * count / total_count)
        for key_hash, count in counts.items()
        if 2 * num_partitions * count > total_count
    }
