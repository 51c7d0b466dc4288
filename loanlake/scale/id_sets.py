"""Filter wide rows against an id set of any size with minimal shuffling."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.scale import settings
from loanlake.scale.joins import lookup_join
from loanlake.scale.stored import Stored, store

# Each 64-bit word of the Bloom filter is broadcast along with its index.
_BYTES_PER_WORD = 16


@dataclass(frozen=True)
class IdSet:
    """A set of non-null integer ids.

    If the set is too large to broadcast, a Bloom filter is broadcast instead. Only the rows that
    pass the filter are shuffled for the exact join.

    Attributes:
        words: The Bloom filter, if any, as rows of a ``_word`` index and its 64 ``_bits``.
        word_count: Size of the Bloom filter in 64-bit words.
    """

    ids: Stored
    words: DataFrame | None = None
    word_count: int = 0

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "IdSet":
        """Build the set from a column's distinct values, materialized in scratch tables."""
        spark = df.sparkSession
        ids = store(
            df.select(F.col(key).cast("bigint").alias("id")).dropna().distinct()
        )
        max_words = settings.broadcast_bytes(spark) // _BYTES_PER_WORD
        word_count = min(ids.row_count, settings.broadcast_rows(spark), max_words)
        if word_count < 1 or ids.fits_broadcast():
            return cls(ids)
        word_index, mask = _word_index_and_mask("id", word_count)
        words = ids.frame.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        return cls(ids, store(words).frame, word_count)

    def matching(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is in the set."""
        candidates = df if self.words is None else self._filtered(df, key, "semi")
        return self._joined(candidates, key, "semi")

    def others(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is not in the set. The input may be scanned twice."""
        if self.words is None:
            return self._joined(df, key, "anti")
        false_positives = self._joined(self._filtered(df, key, "semi"), key, "anti")
        return self._filtered(df, key, "anti").unionByName(false_positives)

    def _joined(self, df: DataFrame, key: str, how: str) -> DataFrame:
        return lookup_join(
            df, self.ids.narrowed_to(self.ids.frame.toDF(key)), [key], how
        )

    def _filtered(self, df: DataFrame, key: str, how: str) -> DataFrame:
        word_index, mask = _word_index_and_mask(key, self.word_count)
        might_contain = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.words), might_contain, how)


def _word_index_and_mask(key: str, word_count: int) -> tuple[Column, Column]:
    """Return an id's Bloom filter word index and two-bit mask. Shift amounts wrap modulo 64."""
    word_hash, hash1, hash2 = (
        F.hash(F.col(key).cast("bigint"), F.lit(seed)) for seed in range(3)
    )
    one = F.lit(1).cast("bigint")
    masks = [F.call_function("shiftleft", one, shift) for shift in (hash1, hash2)]
    return F.pmod(word_hash, F.lit(word_count)), masks[0].bitwiseOR(masks[1])
