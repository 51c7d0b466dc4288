"""Exact top-k inner product search using score histograms.

Each query tracks a score range containing its k-th highest score. Each pass computes all scores in
tiles (a block of queries against a block of candidates), sums the per-tile histograms of that
range, and narrows it to one bin. Once all ranges have converged, a final pass selects the
candidates within or above each range.

The full score matrix is never stored, sorted or shuffled: a tile emits at most k rows per query in
any pass.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm.corpus import short_lived_shuffles
from loanlake.scale import settings
from loanlake.scale.stored import Stored, store

# Scores are clamped to this magnitude so that the width of any score range fits in a long.
SCORE_LIMIT = 2**62 - 1

_MAX_EXACT_DOUBLE = 2.0**52
_SCORES_PER_BATCH = 1 << 19


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Quantize components to ``floor(scale * x)``; return null if any is null, NaN or infinite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(scale * x.cast("double")))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own: bool = True,
    block_rows: int = 8192,
    bins: int = 2048,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending ``vec_id``. A query with fewer than ``k`` candidates returns all of
    them. Rows with a null id, vector or vector element are dropped, and shorter vectors are
    zero-padded. Rows are deduplicated; if a query id has several distinct vectors, the smallest is
    used. Other columns are ignored. Score magnitudes are clamped to ``SCORE_LIMIT``.

    Args:
        queries: DataFrame with ``query_id`` and an integer ``vector``.
        candidates: DataFrame with ``vec_id`` and an integer ``vector``.
        skip_own: Whether to exclude self-matches, where ``vec_id`` equals ``query_id``.
        block_rows: Upper bound on the average number of queries, and of candidates, per tile.
        bins: Number of histogram bins, i.e. the factor by which each pass narrows a range.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1, and bins at least 2")
    spark = queries.sparkSession
    with short_lived_shuffles(spark):
        stored_candidates = store(
            _filter_valid_vectors(candidates, "vec_id").distinct()
        )
        tiling = _Tiling(stored_candidates, block_rows, skip_own)
        ranges = _initial_score_ranges(
            _filter_valid_vectors(queries, "query_id"), stored_candidates.frame, k
        )
        top_bins = partial(_top_bins, bins=bins)
        while n_open := (open_ranges := ranges.frame.where("is_open")).count():
            histograms = tiling.apply(top_bins, ["bin", "count"], open_ranges, n_open)
            ranges = store(
                _narrow_score_ranges(ranges.frame, histograms, bins), replacing=[ranges]
            )

    top_candidates = tiling.apply(
        _select_top_candidates, ["vec_id", "score"], ranges.frame, ranges.row_count
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = top_candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class _ScoreBlock:
    """Scores for a batch of queries (rows) and a block of candidates (columns, sorted by id)."""

    query_ids: np.ndarray
    vec_ids: np.ndarray
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    wanted: np.ndarray

    @property
    def in_range(self) -> np.ndarray:
        return (self.values >= self.low[:, None]) & (self.values <= self.high[:, None])


@dataclass(frozen=True)
class _Tiling:
    """A blocked cross join that pairs every query block with every candidate block."""

    candidates: Stored
    block_rows: int
    skip_own: bool

    def apply(
        self,
        func: Callable[[_ScoreBlock], list[np.ndarray]],
        result_columns: list[str],
        queries: DataFrame,
        n_queries: int,
    ) -> DataFrame:
        """Apply ``func`` to each tile's scores, returning ``query_id`` and two result columns."""
        n_partitions = settings.shuffle_partitions(queries.sparkSession)
        n_query_blocks = max(math.ceil(n_queries / self.block_rows), 1)
        n_candidate_blocks = math.ceil(
            max(
                self.candidates.row_count / self.block_rows,
                n_partitions / n_query_blocks,
            )
        )
        output_columns = ["query_id", *result_columns]
        skip_own = self.skip_own

        def process_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            parts = [
                func(scores)
                for scores in _iter_score_blocks(query_table, candidate_table, skip_own)
            ]
            empty_columns = [np.empty(0, dtype=np.int64)] * len(output_columns)
            return pa.table(
                [np.concatenate(column) for column in zip(empty_columns, *parts)],
                output_columns,
            )

        def replicate_to_tiles(
            df: DataFrame, first_tile: Column, step: int, count: int
        ) -> DataFrame:
            tiles = F.sequence(first_tile, first_tile + step * (count - 1), F.lit(step))
            return df.withColumn("tile", F.explode(tiles)).repartition(
                n_partitions, "tile"
            )

        query_block = F.pmod(F.xxhash64("query_id"), n_query_blocks)
        candidate_block = F.pmod(F.xxhash64("vec_id"), n_candidate_blocks)
        return (
            replicate_to_tiles(
                queries, query_block * n_candidate_blocks, 1, n_candidate_blocks
            )
            .groupBy("tile")
            .cogroup(
                replicate_to_tiles(
                    self.candidates.frame,
                    candidate_block,
                    n_candidate_blocks,
                    n_query_blocks,
                ).groupBy("tile")
            )
            .applyInArrow(
                process_tile, ", ".join(f"{name} bigint" for name in output_columns)
            )
        )


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_column).cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.where(F.isnotnull(id_column) & F.forall("vector", F.isnotnull))


def _initial_score_ranges(queries: DataFrame, candidates: DataFrame, k: int) -> Stored:
    """Initialise each query's range to cover all its scores, using the Cauchy-Schwarz bound."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    max_norm = candidates.agg(F.max(norm)).first()[0] or 0.0
    bound = F.least(F.ceil(norm * (1.001 * max_norm)), F.lit(SCORE_LIMIT))
    return store(
        queries.groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
        .withColumns({"low": -bound, "high": bound, "wanted": F.lit(k).cast("bigint")})
        .withColumn("is_open", F.lit(True))
    )


def _narrow_score_ranges(
    ranges: DataFrame, histograms: DataFrame, bins: int
) -> DataFrame:
    """Narrow each open range to the bin containing the query's lowest top-k score.

    A range closes when the whole bin belongs in the top k, or when the bin has a width of one.
    """
    bin_window = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    cutoff_bins = (
        histograms.groupBy("query_id", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("above", F.sum("count").over(bin_window) - F.col("count"))
        .withColumn("is_lowest", F.lead("bin").over(bin_window).isNull())
        .join(ranges, "query_id")
        .where("above < wanted AND (above + count >= wanted OR is_lowest)")
    )
    bin_width = F.expr(f"(high - low) div {bins} + 1")
    low = F.col("low") + F.col("bin") * bin_width
    remaining = F.col("wanted") - F.col("above")
    narrowed_ranges = cutoff_bins.withColumns(
        {
            "low": low,
            "high": low + F.least(bin_width - 1, F.col("high") - low),
            "wanted": remaining,
            "is_open": (bin_width > 1) & (F.col("count") > remaining),
        }
    )
    return ranges.where("NOT is_open").union(narrowed_ranges.select(*ranges.columns))


def _top_bins(scores: _ScoreBlock, bins: int) -> list[np.ndarray]:
    """Return each query's highest histogram bins, until their total count reaches ``wanted``.

    Lower bins cannot contain the cutoff score, regardless of the counts from other tiles.
    """
    rows, columns = np.nonzero(scores.in_range)
    bin_width = (scores.high - scores.low) // bins + 1
    bin_ids = (scores.values[rows, columns] - scores.low[rows]) // bin_width[rows]
    counts = np.bincount(
        rows * bins + bin_ids, minlength=len(bin_width) * bins
    ).reshape(-1, bins)
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, top_bin_ids = np.nonzero(
        (counts > 0) & (counts_above < scores.wanted[:, None])
    )
    return [scores.query_ids[rows], top_bin_ids, counts[rows, top_bin_ids]]


def _select_top_candidates(scores: _ScoreBlock) -> list[np.ndarray]:
    """Select all candidates above each final range, plus the first ``wanted`` by id within it."""
    in_range = scores.in_range
    in_range &= in_range.cumsum(axis=1) <= scores.wanted[:, None]
    rows, columns = np.nonzero(in_range | (scores.values > scores.high[:, None]))
    return [
        scores.query_ids[rows],
        scores.vec_ids[columns],
        scores.values[rows, columns],
    ]


def _iter_score_blocks(
    queries: pa.Table, candidates: pa.Table, skip_own: bool
) -> Iterator[_ScoreBlock]:
    if not len(queries) or not len(candidates):
        return
    candidates = candidates.sort_by("vec_id")
    vec_ids = candidates["vec_id"].to_numpy()
    candidate_matrix = _to_matrix(candidates["vector"])
    query_matrix = _to_matrix(queries["vector"])
    n_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
    compute_scores = _inner_products(
        query_matrix[:, :n_dims], candidate_matrix[:, :n_dims].T
    )
    query_state = [
        queries[name].to_numpy() for name in ("query_id", "low", "high", "wanted")
    ]
    batch_size = math.ceil(_SCORES_PER_BATCH / max(len(candidates), 1024))
    for start in range(0, len(queries), batch_size):
        rows = slice(start, start + batch_size)
        query_ids, *ranges = (column[rows] for column in query_state)
        values = compute_scores(rows)
        if skip_own:
            values[query_ids[:, None] == vec_ids] = -SCORE_LIMIT - 1
        yield _ScoreBlock(query_ids, vec_ids, values, *ranges)


def _inner_products(
    left: np.ndarray, right: np.ndarray
) -> Callable[[slice], np.ndarray]:
    """Return a function computing ``left[rows] @ right`` exactly, using doubles when lossless."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    upper_bound = np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(
        initial=0
    )

    def compute_products(rows: slice) -> np.ndarray:
        if upper_bound < _MAX_EXACT_DOUBLE:
            return (left_float[rows] @ right_float).astype(np.int64)
        values = left[rows] @ right
        may_overflow = np.abs(left_float[rows]) @ np.abs(right_float) > SCORE_LIMIT / 2
        for row, column in zip(*np.nonzero(may_overflow)):
            exact_product = left[rows][row].astype(object) @ right[:, column].astype(
                object
            )
            values[row, column] = max(-SCORE_LIMIT, min(exact_product, SCORE_LIMIT))
        return values

    return compute_products


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), dtype=np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
