"""Deterministic, hash-based pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_uniform(*key_cols: Column | str, seed: int = 0) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key columns.

    Unlike ``rand()``, the result is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)
