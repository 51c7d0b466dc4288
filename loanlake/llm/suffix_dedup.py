"""Exact substring deduplication using sharded run-length indexes.

A byte is removed if a window of ``min_bytes`` covering it also occurs in a document with a smaller
id (Lee et al., "Deduplicating training data makes language models better", 2022). A corpus-wide
index would not fit on one machine, and streaming every text through every shard would be quadratic.
Passages are therefore routed to shards by anchor, and each shard's index verifies the matches:

1. Every anchor shared by multiple documents gets an *owner*, the first passage that contains it.
2. The owner's windows with that anchor become *sources* of a shard, and all others become *probes*
   of the same shard. Adjacent windows with the same owner are shuffled as one passage.
3. Each shard builds the run-length index of its sources and streams its probes through it. A
   window is a duplicate if its matching statistic reaches ``min_bytes``.
4. A window that shares only the anchor with its owner may still equal another such window. These
   few are reprocessed, with whole windows as anchors, until none remain.

Fingerprint collisions only cause extra probes, so the result is exact.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm import spans
from loanlake.llm.anchors import Anchoring, AnchorRuns
from loanlake.llm.corpus import document_key, short_lived_shuffles, unpack_columns
from loanlake.llm.run_length_index import RunLengthIndex
from loanlake.llm.tasks import as_lists, run_last_indices, run_starts
from loanlake.scale import settings
from loanlake.scale.joins import lookup_join
from loanlake.scale.stored import Stored, store, stored_result

_PASSAGE_SCHEMA = "doc_id bigint, version bigint, start int, text binary"
_ROUTED_SCHEMA = (
    f"{_PASSAGE_SCHEMA}, owner_id bigint, owner_start int, is_source boolean"
)
_MATCHED_SCHEMA = f"{_PASSAGE_SCHEMA}, end int"
_CLAIMS_SCHEMA = (
    "bucket bigint, block bigint, first_slot bigint, fingerprint binary,"
    " doc_id array<bigint>, start array<int>, is_shared array<boolean>"
)
_ANCHOR_OWNERS_SCHEMA = (
    "block bigint, slot array<int>, owner_id array<bigint>, owner_start array<int>"
)


@dataclass(frozen=True)
class TaskSizes:
    """Bytes of text that a task holds at once. These bound memory use and do not affect results.

    Attributes:
        piece: Longer documents are split into overlapping chunks of this size.
        block: Average size of a block of passages whose anchors are computed together.
        shard: Average size of the sources in one index.
        probes: Average size of the probes streamed through one index replica.
    """

    piece: int = 1 << 18
    block: int = 1 << 23
    shard: int = 1 << 19
    probes: int = 1 << 22


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in an earlier document.

    Matches are computed on the original input and never cross document boundaries. Duplicates
    within one document, or between rows with the same id, are kept. Rows with a null id are
    excluded from matching and keep their text. Null text is treated as empty. Adds these columns:

    - ``removed_spans``: the merged removed spans, as UTF-8 byte offsets;
    - ``n_removed``: the number of bytes removed;
    - ``kept_bytes``: the remaining bytes. A removal may split a multi-byte character;
    - ``kept_text``: the same bytes as valid UTF-8, with partial characters replaced by U+FFFD.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    with short_lived_shuffles(docs.sparkSession):
        runs = _find_duplicate_runs(docs, min_bytes, sizes)
    deduplicated_text = spans.replace_spans(F.col("text"), F.col("runs"))
    return unpack_columns(
        spans.with_runs(docs, runs),
        {
            "removed_spans": F.col("runs"),
            "n_removed": spans.count_covered_bytes(F.col("runs")),
            "kept_bytes": deduplicated_text.cast("binary"),
            "kept_text": F.make_valid_utf8(deduplicated_text),
        },
    )


@stored_result
def _find_duplicate_runs(docs: DataFrame, window: int, sizes: TaskSizes) -> DataFrame:
    """Return the ``runs`` to remove for each document ``key`` that contains duplicates."""
    pending = _chunk_documents(docs, window, sizes.piece)
    anchoring = Anchoring.sparse(window)
    duplicates = docs.sparkSession.createDataFrame([], _MATCHED_SCHEMA).limit(0)
    while n_bytes := pending.agg(F.sum(F.length("text"))).first()[0]:
        routed = store(_route_passages(pending, n_bytes, anchoring, sizes))
        matched = store(
            _match_passages(routed, window, sizes), replacing=[routed]
        ).frame
        duplicates = duplicates.union(matched.where(F.isnull("text")))
        pending = matched.where(F.isnotnull("text")).drop("end")
        anchoring = Anchoring(window, places=1, seed=anchoring.seed + 1)
    return spans.merge_spans_per_document(
        duplicates.withColumn("key", F.struct("doc_id", "version"))
    )


def _chunk_documents(docs: DataFrame, window: int, chunk_size: int) -> DataFrame:
    """Split documents into bounded, overlapping passages so that each window is in exactly one."""
    texts = docs.where(
        F.isnotnull("doc_id") & (F.octet_length("text") >= window)
    ).select(document_key(), F.col("text").cast("binary"))
    chunks = F.transform(
        F.sequence(F.lit(0), F.length("text") - window, F.lit(chunk_size)),
        lambda start: F.struct(
            start.alias("start"),
            F.substring("text", start + 1, chunk_size + window - 1).alias("text"),
        ),
    )
    return texts.select("key.*", F.inline(chunks))


def _route_passages(
    passages: DataFrame, n_bytes: int, anchoring: Anchoring, sizes: TaskSizes
) -> DataFrame:
    """Extract the sources and probes from the passages and tag each with its owner.

    Anchors are deduplicated within each block before the shuffle, which avoids hot buckets.
    """
    n_partitions = settings.shuffle_partitions(passages.sparkSession)
    # When every window is its own anchor, use smaller blocks to stay within the same memory.
    block_bytes = sizes.block if anchoring.places > 1 else sizes.block / 4
    n_blocks = max(math.ceil(n_bytes / block_bytes), n_partitions)
    by_block = (
        passages.withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), n_blocks))
        .repartition(n_partitions, "block")
        .groupBy("block")
    )
    anchor_owners = (
        by_block.applyInArrow(
            lambda block: _claim_anchors(block, anchoring, n_blocks), _CLAIMS_SCHEMA
        )
        .repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda claims: _resolve_anchor_owners(claims, anchoring),
            _ANCHOR_OWNERS_SCHEMA,
        )
        .repartition(n_partitions, "block")
    )
    return by_block.cogroup(anchor_owners.groupBy("block")).applyInArrow(
        lambda block, owners: _extract_shared_passages(block, owners, anchoring),
        _ROUTED_SCHEMA,
    )


def _match_passages(routed: Stored, window: int, sizes: TaskSizes) -> DataFrame:
    """Return duplicate spans (with null ``text``) and unmatched passages for the next iteration.

    A shard with many probes, such as one that owns a widely copied text, is replicated across tasks.
    """
    passages = routed.frame
    is_source = F.col("is_source")
    n_partitions = settings.shuffle_partitions(passages.sparkSession)
    bytes_by_side = dict(
        passages.groupBy(is_source).agg(F.sum(F.length("text"))).collect()
    )
    n_shards = max(math.ceil(bytes_by_side.get(True, 0) / sizes.shard), n_partitions)
    probe_bytes = min(sizes.probes, 2 * bytes_by_side.get(False, 0) // n_partitions + 1)

    passages = passages.withColumn(
        "shard", F.pmod(F.xxhash64("owner_id", "owner_start"), n_shards)
    )
    skewed_shards = store(
        passages.where(~is_source)
        .groupBy("shard")
        .agg(F.ceil(F.sum(F.length("text")) / probe_bytes).alias("copies"))
        .where(F.col("copies") > 1)
    )
    n_replicas = F.coalesce("copies", F.lit(1))
    replica_ids = F.when(is_source, F.sequence(F.lit(0), n_replicas - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id", "start"), n_replicas))
    )
    return (
        lookup_join(passages, skewed_shards, ["shard"], "left")
        .withColumn("copy", F.explode(replica_ids))
        .repartition(n_partitions, "shard", "copy")
        .groupBy("shard", "copy")
        .applyInArrow(lambda shard: _probe_shard_index(shard, window), _MATCHED_SCHEMA)
    )


class _Owners(NamedTuple):
    """Distinct fingerprints in ascending order, each with the first passage that contains it."""

    fingerprint: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    is_shared: np.ndarray

    def reduced(self) -> tuple["_Owners", np.ndarray]:
        """Deduplicate by fingerprint, and also return each input entry's slot (index) in the result."""
        order = np.argsort(self.fingerprint)
        fingerprint, doc_id, start, is_shared = (column[order] for column in self)
        group_starts = run_starts(fingerprint)
        group_ids = np.arange(len(group_starts), dtype=np.int32).repeat(
            np.diff(group_starts, append=len(order))
        )
        first_id = np.minimum.reduceat(doc_id, group_starts)
        is_later = doc_id != first_id[group_ids]
        start[is_later] = np.iinfo(start.dtype).max
        slots = np.empty_like(group_ids)
        slots[order] = group_ids
        is_group_shared = np.logical_or.reduceat(is_shared | is_later, group_starts)
        first_start = np.minimum.reduceat(start, group_starts)
        return (
            _Owners(fingerprint[group_starts], first_id, first_start, is_group_shared),
            slots,
        )


def _compute_block_anchors(
    block: pa.Table, anchoring: Anchoring
) -> tuple[AnchorRuns, _Owners, np.ndarray]:
    """Return a block's anchor runs, its distinct anchors, and each run's index into those anchors."""
    anchor_runs = anchoring.stretches(block["text"].to_pylist())
    doc_id, start = (
        block[name].to_numpy()[anchor_runs.passage] for name in ("doc_id", "start")
    )
    is_shared = np.zeros(len(doc_id), dtype=bool)
    return (
        anchor_runs,
        *_Owners(anchor_runs.fingerprint, doc_id, start, is_shared).reduced(),
    )


def _fingerprint_dtype(anchoring: Anchoring) -> type:
    """Use 32 bits within a bucket for sparse anchors, where a collision only causes reprocessing."""
    return np.uint32 if anchoring.places > 1 else np.uint64


def _claim_anchors(block: pa.Table, anchoring: Anchoring, n_buckets: int) -> pa.Table:
    """Return the block's distinct anchors, bucketed by fingerprint range with one row per bucket."""
    _, owners, _ = _compute_block_anchors(block, anchoring)
    bucket = ((owners.fingerprint >> 32) * n_buckets >> 32).astype(np.int64)
    bucket_starts = run_starts(bucket)
    to_lists = partial(as_lists, sizes=np.diff(bucket_starts, append=len(bucket)))
    fingerprints = owners.fingerprint.astype(_fingerprint_dtype(anchoring))
    return pa.table(
        {
            "bucket": bucket[bucket_starts],
            "block": pa.repeat(block["block"][0], len(bucket_starts)),
            "first_slot": bucket_starts,
            "fingerprint": [
                part.tobytes() for part in np.split(fingerprints, bucket_starts[1:])
            ],
            **{
                name: to_lists(getattr(owners, name))
                for name in ("doc_id", "start", "is_shared")
            },
        }
    )


def _resolve_anchor_owners(claims: pa.Table, anchoring: Anchoring) -> pa.Table:
    """Return, for each block, the owners of its anchors that occur in multiple documents."""
    fingerprints = np.frombuffer(
        b"".join(claims["fingerprint"].to_pylist()), _fingerprint_dtype(anchoring)
    )
    claim_columns = (
        _flatten_to_numpy(claims[name]) for name in ("doc_id", "start", "is_shared")
    )
    owners, slots = _Owners(fingerprints, *claim_columns).reduced()
    shared_idx = np.flatnonzero(owners.is_shared[slots])
    sizes = pc.list_value_length(claims["doc_id"]).to_numpy()
    row_idx = np.searchsorted(np.cumsum(sizes), shared_idx, side="right")
    slot_offsets = claims["first_slot"].to_numpy() - (np.cumsum(sizes) - sizes)
    row_starts = run_starts(row_idx)
    to_lists = partial(as_lists, sizes=np.diff(row_starts, append=len(row_idx)))
    return pa.table(
        {
            "block": claims["block"].take(row_idx[row_starts]),
            "slot": to_lists((shared_idx + slot_offsets[row_idx]).astype(np.int32)),
            "owner_id": to_lists(owners.doc_id[slots[shared_idx]]),
            "owner_start": to_lists(owners.start[slots[shared_idx]]),
        }
    )


def _extract_shared_passages(
    block: pa.Table, owners: pa.Table, anchoring: Anchoring
) -> pa.Table:
    """Extract a block's windows with a shared anchor, merging adjacent ones with the same owner."""
    anchor_runs, anchors, slots = _compute_block_anchors(block, anchoring)
    owner_by_slot = np.full(len(anchors.fingerprint), -1)
    shared_slots = _flatten_to_numpy(owners["slot"])
    owner_by_slot[shared_slots] = np.arange(len(shared_slots))
    shared_idx = np.flatnonzero(owner_by_slot[slots] >= 0)
    owner_id, owner_start = (
        _flatten_to_numpy(owners[name])[owner_by_slot[slots[shared_idx]]]
        for name in ("owner_id", "owner_start")
    )
    gaps_before = shared_idx - np.arange(len(shared_idx))
    group_starts = run_starts(
        anchor_runs.passage[shared_idx], gaps_before, owner_id, owner_start
    )
    first_run = shared_idx[group_starts]
    last_run = shared_idx[run_last_indices(group_starts, len(shared_idx))]
    passage = anchor_runs.passage[first_run]
    owner_id = owner_id[group_starts]
    owner_start = owner_start[group_starts]
    doc_id, start = (block[name].to_numpy()[passage] for name in ("doc_id", "start"))
    ends = anchor_runs.last[last_run] + anchoring.window
    return pa.table(
        {
            **_slice_passages(block, passage, anchor_runs.first[first_run], ends),
            "owner_id": owner_id,
            "owner_start": owner_start,
            "is_source": (doc_id == owner_id) & (start == owner_start),
        }
    )


def _probe_shard_index(shard: pa.Table, window: int) -> pa.Table:
    """Build an index of a shard's sources and match its probes against it."""
    sources = shard["text"].filter(shard["is_source"]).unique()
    probes = shard.filter(pc.invert(shard["is_source"]))
    index = RunLengthIndex.of(sources.to_pylist())
    is_full_length = (
        index.matching_statistics(probes["text"].to_pylist(), window) == window
    )

    window_counts = pc.binary_length(probes["text"]).to_numpy() - window + 1
    passage = np.repeat(np.arange(len(probes), dtype=np.int32), window_counts)
    is_match = is_full_length[np.arange(len(passage)) + passage * window]
    first_idx = run_starts(passage, is_match)
    last_idx = run_last_indices(first_idx, len(passage))
    # A match with an earlier chunk of the same document is neither removed nor reprocessed.
    is_later = pc.not_equal(probes["doc_id"], probes["owner_id"]).to_numpy()
    should_emit = ~is_match[first_idx] | is_later[passage[first_idx]]
    first_idx = first_idx[should_emit]
    last_idx = last_idx[should_emit]

    offsets = (np.cumsum(window_counts) - window_counts)[passage[first_idx]]
    columns = _slice_passages(
        probes, passage[first_idx], first_idx - offsets, last_idx - offsets + window
    )
    columns["text"] = pc.if_else(is_match[first_idx], None, columns["text"])
    columns["end"] = (columns["start"] + last_idx - first_idx + window).astype(np.int32)
    return pa.table(columns)


def _slice_passages(
    passages: pa.Table, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Slice byte ranges from the given rows and return the columns of the resulting passages."""
    texts = passages["text"].to_pylist()
    parts = [
        texts[i][start:end]
        for i, start, end in zip(row_idx.tolist(), starts.tolist(), ends.tolist())
    ]
    return {
        "doc_id": passages["doc_id"].take(row_idx),
        "version": passages["version"].take(row_idx),
        "start": (passages["start"].to_numpy()[row_idx] + starts).astype(np.int32),
        "text": pa.array(parts, pa.binary()),
    }


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists.combine_chunks()).to_numpy(zero_copy_only=False)
