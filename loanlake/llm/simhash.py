"""Near-duplicate detection using SimHash and deletion-variant signatures.

Fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, so one segment
differs in at most one bit (Zhang et al., "HmSearch", 2013). The fingerprints that share a segment's
value form a *cell*. Each cell is indexed under the variants of its value with one bit as a
wildcard, and an equi-join on the variants pairs the cells that are one bit apart.

A variant belongs to at most two cells, so that join has no hot key. Oversized cells are split into
tiles that are verified by separate tasks. Each task emits a spanning forest instead of all pairs.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanlake.llm.corpus import (
    join_on_document_key,
    document_key,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from loanlake.llm.tasks import SLICE_SIZE, apply_in_slices
from loanlake.networks.graphs import connected_components, min_node_per_component
from loanlake.scale.joins import lookup_join
from loanlake.scale.stored import Stored, store, stored_result

_BITS = 64
_SEED = 42
_CELL_KEY = ["segment", "value"]
_WORD_BREAK = re.compile(rb"\s|\Z")

# A task flushes its buffered edges as a spanning forest once it has this many.
_LINKS_PER_FOREST = 1 << 19


def label_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, tile_size: int = 512
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the smallest id in its component.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows
    get the same labels. Rows with a null id are excluded from matching and get null for both.

    Args:
        shingle_words: Words per shingle. A shorter text is treated as a single shingle.
        max_distance: Maximum Hamming distance between matching fingerprints.
        tile_size: Average number of fingerprints from an oversized cell that are verified together.
    """
    labels = _label_components(docs, shingle_words, max_distance, tile_size)
    joined = join_on_document_key(pack_columns(docs, document_key()), labels)
    return unpack_columns(
        joined, {name: F.col(name) for name in ("fingerprint", "component_id")}
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, tile_size: int = 512
) -> DataFrame:
    """Keep the document with the smallest id in each component from :func:`label_near_duplicates`.

    Rows with the same id and text are deduplicated. A row with a null id is its own component.
    """
    labels = _label_components(docs, shingle_words, max_distance, tile_size)
    duplicate_keys = labels.frame.where(
        F.col("component_id") < F.col("key.doc_id")
    ).select("key")
    unique_docs = pack_columns(docs, document_key()).dropDuplicates(["key"])
    return unpack_columns(
        join_on_document_key(unique_docs, labels.narrowed_to(duplicate_keys), "anti"),
        {},
    )


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute SimHash as the strict bitwise majority of the XXH64 of lowercased word shingles."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_fingerprint, texts.to_pylist(), repeat(shingle_words)), pa.int64()
        )

    return apply_in_slices(compute_fingerprints, "bigint", text.cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = 512
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct fingerprints just as all matching pairs would."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    n_segments = max_distance // 2 + 1
    bit_ranges = [
        range(_BITS * i // n_segments, _BITS * (i + 1) // n_segments)
        for i in range(n_segments)
    ]
    segment_values = [
        F.col("fingerprint").bitwiseAND(_bitmask(bits)) for bits in bit_ranges
    ]
    members = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*segment_values)).alias(*_CELL_KEY)
    )
    cells = store(
        members.groupBy(*_CELL_KEY).agg(
            F.ceil(F.count("*") / tile_size).cast("int").alias("tiles"),
            F.bit_and("fingerprint").alias("in_all"),
            F.bit_or("fingerprint").alias("in_any"),
        )
    )
    tile_pairs = _tile_pairs(
        _candidate_cell_pairs(cells.frame, bit_ranges, max_distance),
        _build_tiles(members, cells),
    )
    edges = tile_pairs.mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, max_distance), "a long, b long"
    )
    # A retried task may produce a different forest, so materialize the edges before any shuffle.
    return store(edges).frame


@stored_result
def _label_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` for each document ``key``."""
    hashed = store(
        docs.where(F.isnotnull("doc_id")).select(
            document_key(), simhash(text_or_empty(), shingle_words).alias("fingerprint")
        )
    ).frame
    first_id = F.min("key.doc_id").alias("first_id")
    doc_count = F.count("*").alias("copies")
    fingerprints = store(hashed.groupBy("fingerprint").agg(first_id, doc_count)).frame
    leaders = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, tile_size)
    )
    with_leaders = fingerprints.join(
        leaders.select(F.col("node").alias("fingerprint"), "leader"),
        "fingerprint",
        "left",
    ).withColumn("leader", F.coalesce("leader", "fingerprint"))
    component_stats = with_leaders.groupBy("leader").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("members")
    )
    components = lookup_join(
        with_leaders, component_stats, ["leader"], matches="members"
    )
    components = components.select("fingerprint", "copies", "component_id")
    return (
        lookup_join(hashed, components, ["fingerprint"], matches="copies")
        .drop("copies")
        .distinct()
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_BITS, dtype=np.int64)
    n_shingles = 0
    for block in _iter_shingle_blocks(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, block, repeat(_SEED)), dtype=">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "big", signed=True)


def _iter_shingle_blocks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in bounded blocks. Case and whitespace handling is ASCII-only."""
    overlap: list[bytes] = []
    start = n_words = 0
    while start < len(text):
        end = _WORD_BREAK.search(text, start + SLICE_SIZE).end()
        words = overlap + text[start:end].lower().split()
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        n_words += len(words) - len(overlap)
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
        start = end
    if 0 < n_words < shingle_words:
        yield iter([b" ".join(overlap)])


def _bitmask(bits: range) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _candidate_cell_pairs(
    cells: DataFrame, bit_ranges: list[range], max_distance: int
) -> DataFrame:
    """Return candidate pairs: cells one bit apart, and each multi-fingerprint cell with itself."""
    segment_bits = F.array(
        *(F.sequence(F.lit(bits[0]), F.lit(bits[-1])) for bits in bit_ranges)
    )
    wildcard = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))
    variants = cells.withColumn(
        "bit", F.explode(segment_bits[F.col("segment")])
    ).withColumn("variant", F.col("value").bitwiseOR(wildcard))
    bit_unset = variants.where(F.col("variant") != F.col("value")).alias("zero")
    bit_set = variants.where(F.col("variant") == F.col("value")).alias("one")
    # Lower bound on the Hamming distance between the two cells. Exact if each has one fingerprint.
    min_distance = F.expr(
        "bit_count(zero.in_all & ~one.in_any | one.in_all & ~zero.in_any)"
    )
    neighbours = (
        bit_unset.join(bit_set, ["bit", "variant"])
        .where(min_distance <= max_distance)
        .select("zero.segment", "zero.value", "zero.tiles", "variant", "one.tiles")
    )
    self_pairs = cells.where("in_all != in_any").select(
        *_CELL_KEY, "tiles", "value", "tiles"
    )
    output_cols = [*_CELL_KEY, "tiles", "other_value", "other_tiles"]
    return neighbours.toDF(*output_cols).union(self_pairs.toDF(*output_cols))


def _build_tiles(members: DataFrame, cells: Stored) -> DataFrame:
    """Hash-partition each cell into tiles and collect the ``fingerprints`` of each ``tile``."""
    oversized_cells = cells.frame.where(F.col("tiles") > 1).select(*_CELL_KEY, "tiles")
    tile = F.pmod(F.hash("fingerprint"), F.coalesce("tiles", F.lit(1))).alias("tile")
    return store(
        lookup_join(members, oversized_cells, _CELL_KEY, "left")
        .groupBy(*_CELL_KEY, tile)
        .agg(F.collect_list("fingerprint").alias("fingerprints"))
    ).frame


def _tile_pairs(cell_pairs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return the fingerprints of each tile pair. Each side is exploded after a separate shuffle."""
    left_tiles = cell_pairs.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    first_right_tile = F.when(
        F.col("value") == F.col("other_value"), F.col("tile")
    ).otherwise(0)
    pairs = left_tiles.join(tiles, [*_CELL_KEY, "tile"]).select(
        F.col("fingerprints").alias("ours"),
        "segment",
        F.col("other_value").alias("value"),
        F.explode(F.sequence(first_right_tile, F.col("other_tiles") - 1)).alias("tile"),
    )
    return pairs.join(tiles, [*_CELL_KEY, "tile"]).select("ours", "fingerprints")


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edges, n_edges = [], 0
    for batch in batches:
        for left, right in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        ):
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_idx, right_idx = np.nonzero(distances <= max_distance)
            if len(left_idx):
                edges.append(np.stack([left[left_idx], right[right_idx]]))
                n_edges += len(left_idx)
            if n_edges >= _LINKS_PER_FOREST:
                yield _spanning_forest(edges)
                edges, n_edges = [], 0
    if edges:
        yield _spanning_forest(edges)


def _spanning_forest(edges: list[np.ndarray]) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    roots = nodes[min_node_per_component(endpoints.reshape(2, -1), len(nodes))]
    return pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})
