"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), one per language.

Spark counts the n-grams and derives continuation counts, discounts and weights. Each fitted model
consists of two sorted hash arrays and their values, which tasks query with vectorised lookups::

    P(c | context) = weight(context + c) + backoff(context) * P(c | shorter context)
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.tasks import SLICE_SIZE, iter_slices
from loanlake.scale.ordered import OrderedGroups
from loanlake.scale.stored import store

# Left-pads the context at the start of a text. Never appears in normalised text.
_START_SYMBOL = "^"

# The lowest order backs off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 1 << 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEAST_DISCOUNT, _MOST_DISCOUNT = 0.1, 0.9


def normalize_text(text: Column) -> Column:
    """Lowercase the text and collapse each run of anything but letters and marks to one space."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]", " "))


@dataclass(frozen=True)
class SortedHashes:
    """A lookup table from string hashes to numeric values, sorted by hash."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, keys: np.ndarray, values: np.ndarray) -> "SortedHashes":
        """Build the table by summing values by key."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return cls(unique_keys, np.bincount(inverse, values, len(unique_keys)))

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up the value of each key, returning 0 for missing keys."""
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], 0)


@dataclass(frozen=True)
class CharacterModels:
    """Character n-gram models for a set of languages.

    Attributes:
        order: Characters per n-gram.
        languages: Sorted language names.
        weights: Per language, the discounted probability of each n-gram given its context.
        spent: Per language, the sum of each context's weights. The backoff weight is 1 minus this.
    """

    order: int
    languages: list[str]
    weights: list[SortedHashes]
    spent: list[SortedHashes]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last code point | context) for each language and each row of ``ngrams``."""
        probs = np.full((len(self.languages), len(ngrams)), 1 / _ALPHABET_SIZE)
        for length in range(1, self.order + 1):
            keys, first_indices, inverse = np.unique(
                _hash_rows(ngrams[:, -length:]), return_index=True, return_inverse=True
            )
            contexts = _hash_rows(ngrams[first_indices, -length:-1])
            for lang_probs, weights, context_mass in zip(
                probs, self.weights, self.spent
            ):
                lang_probs *= (1 - context_mass.get(contexts))[inverse]
                lang_probs += weights.get(keys)[inverse]
        return probs

    def cross_entropies(self, texts: Sequence[str]) -> np.ndarray:
        """Return bits per character for each normalised text and language; 0 for empty text."""
        bits = np.zeros((len(self.languages), len(texts)))
        for ngrams, ngram_indices, text_indices in _iter_ngram_blocks(
            texts, self.order
        ):
            for lang_bits, ngram_bits in zip(
                bits, -np.log2(self.probabilities(ngrams))
            ):
                lang_bits += np.bincount(
                    text_indices, ngram_bits[ngram_indices], len(texts)
                )
        return (bits / np.maximum([len(text) for text in texts], 1)).T


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count each ``gram`` in normalised ``text``, grouped by the other (non-null) columns."""
    labels = texts.drop("text").schema

    def build_batch(
        label: tuple, ngrams: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        ngram_strings = pa.array(ngrams.view(f"<U{order}").ravel())
        columns = [
            *(pa.repeat(value, len(ngrams)) for value in label),
            ngram_strings,
            counts,
        ]
        return pa.record_batch(columns, [*labels.names, "gram", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_by_label = defaultdict(list)
            for row, label in enumerate(
                zip(*(batch[name].to_pylist() for name in labels.names))
            ):
                rows_by_label[label].append(row)
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for label, rows in rows_by_label.items():
                for chunk in iter_slices(sizes[rows]):
                    chunk_texts = batch["text"].take(rows[chunk]).to_pylist()
                    for ngrams, ngram_indices, _ in _iter_ngram_blocks(
                        chunk_texts, order
                    ):
                        yield build_batch(label, ngrams, np.bincount(ngram_indices))

    return (
        texts.mapInArrow(
            count_partition, f"{labels.toDDL()}, gram string, count bigint"
        )
        .groupBy(*labels.names, "gram")
        .agg(F.sum("count").alias("count"))
    )


def estimate(counts: DataFrame, order: int, max_ngrams: int) -> CharacterModels:
    """Fit the models from highest-order n-gram counts (``lang``, ``gram``, ``count``).

    All counts contribute to the estimates. If there are more than ``max_ngrams`` n-grams in total,
    the largest languages have their rarest n-grams pruned. The pruned weight moves to the backoff,
    so no probability mass is lost.
    """
    ngrams = store(_kneser_ney_counts(counts, order))
    params = _discounts_and_budgets(ngrams.frame, max_ngrams)
    context_totals = ngrams.frame.groupBy("lang", "context").agg(
        F.sum("count").alias("total")
    )
    candidates = ngrams.frame
    within_budget = F.lit(True)
    if ngrams.row_count > max_ngrams:
        by_frequency = OrderedGroups.of(ngrams, ["lang"], ["rarity", "length", "gram"])
        candidates = by_frequency.scan(running={"place": F.lit(1)}).frame
        within_budget = F.col("place") <= F.col("room")
    weight_table = (
        candidates.join(F.broadcast(params), ["lang", "length"])
        .where(within_budget)
        .join(context_totals, ["lang", "context"])
        .selectExpr("lang", "gram", "(count - discount) / total AS weight")
        .toArrow()
        .sort_by("gram")
    )
    ngrams.release()

    languages = sorted({row["lang"] for row in params.collect()})
    weights, context_mass = [], []
    for language in languages:
        rows = weight_table.filter(pc.field("lang") == language)
        padded = pc.utf8_lpad(rows["gram"], order, "\0").to_numpy().astype(f"<U{order}")
        code_points = padded.view("<u4").reshape(-1, order)
        weights.append(
            SortedHashes.of_sums(_hash_rows(code_points), rows["weight"].to_numpy())
        )
        context_mass.append(
            SortedHashes.of_sums(
                _hash_rows(code_points[:, :-1]), rows["weight"].to_numpy()
            )
        )
    return CharacterModels(order, languages, weights, context_mass)


def _kneser_ney_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return every n-gram suffix with its Kneser-Ney ``count`` and ``rarity`` (negated frequency).

    Lower orders use the continuation count: the number of distinct preceding characters.
    """
    length = F.col("length")
    extensions = (
        counts.withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(order))))
        .groupBy("lang", "length", F.right("gram", length + 1).alias("extended"))
        .agg(F.sum("count").alias("seen"))
    )
    return (
        extensions.groupBy("lang", "length", F.right("extended", length).alias("gram"))
        .agg(F.sum("seen").alias("seen"), F.count("*").alias("extensions"))
        .select(
            "lang",
            "length",
            "gram",
            F.left("gram", length - 1).alias("context"),
            F.when(length == order, F.col("seen"))
            .otherwise(F.col("extensions"))
            .alias("count"),
            (-F.col("seen")).alias("rarity"),
        )
    )


def _discounts_and_budgets(ngrams: DataFrame, max_ngrams: int) -> DataFrame:
    """Compute the ``discount`` per language and length, and each language's budget (``room``)."""
    sizes = Counter()
    singletons = Counter()
    doubletons = Counter()
    histogram = ngrams.groupBy("lang", "length").agg(
        F.count("*"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)
    )
    for language, length, n_ngrams, n_singletons, n_doubletons in histogram.collect():
        sizes[language] += n_ngrams
        singletons[language, length] += n_singletons
        doubletons[language, length] += n_doubletons

    # Allocate to the smallest languages first so that larger ones can split the unused budget.
    budgets, remaining = {}, max_ngrams
    for language in sorted(sizes, key=lambda name: (sizes[name], name)):
        budgets[language] = min(
            sizes[language], remaining // (len(sizes) - len(budgets))
        )
        remaining -= budgets[language]

    def estimate_discount(key: tuple[str, int]) -> float:
        ney_estimate = (singletons[key] + 1) / (
            singletons[key] + 2 * doubletons[key] + 2
        )
        return min(max(ney_estimate, _LEAST_DISCOUNT), _MOST_DISCOUNT)

    columns = {
        "lang": pa.array([language for language, _ in singletons], pa.string()),
        "length": pa.array([length for _, length in singletons], pa.int32()),
        "discount": pa.array(map(estimate_discount, singletons), pa.float64()),
        "room": pa.array([budgets[language] for language, _ in singletons], pa.int64()),
    }
    return ngrams.sparkSession.createDataFrame(pa.table(columns))


def _iter_ngram_blocks(
    texts: Sequence[str], order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each bounded block's distinct n-grams and per-character n-gram and text indices."""
    padding = _START_SYMBOL * (order - 1)
    stream = "".join(padding + text for text in texts)
    ends = np.cumsum([len(padding) + len(text) for text in texts])
    block_size = 2 * SLICE_SIZE
    for start in range(len(padding), len(stream), block_size):
        block_bytes = stream[start - len(padding) : start + block_size].encode(
            "utf-32-le"
        )
        windows = sliding_window_view(np.frombuffer(block_bytes, "<u4"), order)
        positions = np.flatnonzero(windows[:, -1] != ord(_START_SYMBOL))
        encoded = pa.array(_hash_rows(windows)[positions]).dictionary_encode()
        ngram_indices = encoded.indices.to_numpy()
        unique_positions = np.empty(len(encoded.dictionary), dtype=np.int64)
        unique_positions[ngram_indices] = positions
        lengths = np.diff(np.searchsorted(positions, ends - start), prepend=0)
        yield windows[unique_positions], ngram_indices, np.repeat(
            np.arange(len(texts)), lengths
        )


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    """Hash each row. Leading zeros do not affect the hash."""
    hashes = np.zeros(len(code_points), dtype=np.uint64)
    for column in code_points.T:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return hashes
