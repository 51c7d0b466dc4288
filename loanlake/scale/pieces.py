"""Hash bucketing by ``loan_id``, so that a few loans can be looked up or replaced cheaply."""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.scale import settings

HASH_BUCKET = "piece"

# Ratio of rows per bucket to bucket count. Both grow with the square root of the table size.
_ROWS_PER_BUCKET_COUNT = 128


def choose_bucket_count(loans: DataFrame) -> int:
    """Choose the number of hash buckets for a table.

    The count is a divisor or multiple of the shuffle partition count. Spark uses the same hash as
    :func:`hash_bucket_of`, so any shuffle by ``loan_id`` also clusters rows by bucket for writing.
    """
    num_partitions = settings.shuffle_partitions(loans.sparkSession)
    num_buckets = max(math.isqrt(loans.count() // _ROWS_PER_BUCKET_COUNT), 1)
    while num_buckets % num_partitions and num_partitions % num_buckets:
        num_buckets += 1
    return num_buckets


def hash_bucket_of(num_buckets: int) -> Column:
    """Return a row's hash bucket. Hashing balances the buckets however ids are assigned."""
    return F.pmod(F.hash(F.col("loan_id").cast("bigint")), F.lit(num_buckets)).alias(
        HASH_BUCKET
    )


def find_buckets_for_loans(loans: DataFrame, num_buckets: int) -> set[int]:
    """Return the hash buckets that contain any of the given loans."""
    return {
        bucket
        for (bucket,) in loans.select(hash_bucket_of(num_buckets)).distinct().collect()
    }


def in_hash_buckets(buckets: Collection[int]) -> Column:
    """Return a partition filter that prunes a scan to the given hash buckets."""
    return F.expr(f"{HASH_BUCKET} IN ({', '.join(map(str, [-1, *buckets]))})")
