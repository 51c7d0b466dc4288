"""Sentence-level deduplication using sliding spans of sentences.

Every span of consecutive sentences is hashed, and all but its first occurrence are removed
(Raffel et al., "Exploring the limits of transfer learning", 2020). Only hashes and offsets are
shuffled to find duplicates, and spans shared by many documents are aggregated map-side first.

A short span is a duplicate only if the matching context around it makes the match long enough. If
such a span occurs more than once, a second pass hashes it with every left/right split of the
context words it needs. This checks it against all earlier occurrences without pairwise comparison.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loanlake.llm import spans
from loanlake.llm.corpus import (
    join_on_document_key,
    document_key,
    short_lived_shuffles,
    unpack_columns,
    text_or_empty,
)
from loanlake.llm.tasks import as_lists, apply_in_slices, iter_slices
from loanlake.scale.joins import lookup_join
from loanlake.scale.stored import store, stored_result

# A sentence includes its closing punctuation and trailing whitespace.
_SENTENCE_END = re.compile(r"""[.!?]["')\]]{0,3}\s+|\n\s*|(?:。|！|？)\s*""".encode())
_FULL_WIDTH_ENDS = tuple(mark.encode() for mark in "。！？")
_UNSPACED_WORD_BYTES = 6

# Spans are keyed by 96 bits of their hash, so no collision is expected among 10**14 spans.
_DIGEST_DTYPE = np.dtype([("hash", "<i8"), ("check", "<i4"), ("unused", "<i4")])
_SPAN_KEY = ["hash", "check"]

# (digest, start, end, is_short). A short span has too few words to be a duplicate on its own.
_Span = tuple[bytes, int, int, bool]
_SPAN_DTYPE = np.dtype(
    [("digest", "S16"), ("start", "<i4"), ("end", "<i4"), ("is_short", "?")]
)
_HASHED_SPANS_TYPE = (
    "array<struct<hash: bigint, check: int, start: int, end: int, is_short: boolean>>"
)


@dataclass(frozen=True)
class SpanLength:
    """Limits on how far a span extends forwards or backwards from a sentence boundary.

    Attributes:
        sentences: Target sentences per span. Every window of this many sentences is also a span.
        min_words: A span is extended until it has this many words. A shorter window must reach
            this count with matching context words, so stock phrases are not treated as duplicates.
        enough_words: A span ends early at this many words, to catch long passages of few sentences.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30


def remove_repeated_sentences(
    docs: DataFrame, length: SpanLength = SpanLength()
) -> DataFrame:
    """Remove sentences covered by any span that occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Spans are
    compared word by word, ignoring whitespace differences. Rows with the same id are not
    deduplicated against each other. Rows with a null id are excluded from matching and keep their
    text. Null text is treated as empty.

    Adds the columns ``removed_spans`` (the merged removed spans, as UTF-8 byte offsets),
    ``n_removed`` (the number of bytes removed) and ``kept_text`` (the other sentences, unchanged).
    """
    with short_lived_shuffles(docs.sparkSession):
        runs = _find_duplicate_runs(docs, length)
    return unpack_columns(
        spans.with_runs(docs, runs),
        {
            "removed_spans": F.col("runs"),
            "n_removed": spans.count_covered_bytes(F.col("runs")),
            "kept_text": spans.replace_spans(F.col("text"), F.col("runs")),
        },
    )


@stored_result
def _find_duplicate_runs(docs: DataFrame, length: SpanLength) -> DataFrame:
    """Return the ``runs`` to remove for each document ``key`` that contains duplicates."""
    texts = docs.where(F.isnotnull("doc_id")).select(
        document_key(), text_or_empty().cast("binary").alias("text")
    )
    span_matches = _match_spans(
        texts.select("key", _hashed_spans(length).alias("spans"))
    ).frame
    short_candidates = store(
        span_matches.where(F.size("short_starts") > 0).select("key", "short_starts")
    )
    extended_matches = _match_spans(
        join_on_document_key(texts, short_candidates, "inner").select(
            "key", _hashed_extensions(length).alias("spans")
        )
    ).frame
    return spans.merge_spans_per_document(
        span_matches.union(extended_matches).select("key", F.inline("runs"))
    )


@stored_result
def _match_spans(listed: DataFrame) -> DataFrame:
    """Merge each ``key``'s long-enough ``spans`` that duplicate earlier ones into ``runs``.

    ``short_starts`` holds a start offset for each short span that also occurs earlier or later.
    """
    occurrences = store(listed).frame.select("key", F.inline("spans"))
    duplicate_hashes = (
        occurrences.groupBy(*_SPAN_KEY)
        .agg(F.min("key.doc_id").alias("first_id"), F.count("*").alias("count"))
        .where(F.col("count") > 1)
        .drop("count")
    )
    first_start = F.min("start").over(Window.partitionBy("key", *_SPAN_KEY))
    is_later = F.expr("key.doc_id > first_id OR start > first_start")
    is_short = F.col("is_short")
    return (
        lookup_join(occurrences, duplicate_hashes, _SPAN_KEY)
        .repartition("key")
        .withColumn("first_start", first_start)
        .groupBy("key")
        .agg(
            F.collect_set(F.when(is_later & ~is_short, F.struct("start", "end"))).alias(
                "later"
            ),
            F.collect_set(F.when(is_short, F.col("start"))).alias("short_starts"),
        )
        .select("key", spans.merged(F.col("later")).alias("runs"), "short_starts")
    )


def _hashed_spans(length: SpanLength) -> Column:
    """Hash every span of the binary ``text`` column."""
    return apply_in_slices(
        lambda texts: _to_struct_arrays(
            _iter_spans(text, length) for text in texts.to_pylist()
        ),
        _HASHED_SPANS_TYPE,
        F.col("text"),
    )


def _hashed_extensions(length: SpanLength) -> Column:
    """Hash every context extension of the spans at ``short_starts`` in the binary ``text`` column."""

    @F.arrow_udf(_HASHED_SPANS_TYPE)
    def extend_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, starts in batches:
            max_extensions = pc.list_value_length(starts).to_numpy() * np.int64(
                length.min_words
            )
            for batch_slice in iter_slices(
                pc.binary_length(texts).to_numpy() + max_extensions
            ):
                rows = zip(
                    texts[batch_slice].to_pylist(), starts[batch_slice].to_pylist()
                )
                yield _to_struct_arrays(
                    _iter_extensions(text, short_starts, length)
                    for text, short_starts in rows
                )

    return extend_spans("text", "short_starts")


def _to_struct_arrays(spans_per_text: Iterable[Iterator[_Span]]) -> pa.Array:
    span_arrays = [
        np.fromiter(_compact_spans(text_spans), _SPAN_DTYPE)
        for text_spans in spans_per_text
    ]
    flat_spans = np.concatenate(span_arrays, dtype=_SPAN_DTYPE)
    digests = np.frombuffer(flat_spans["digest"].tobytes(), dtype=_DIGEST_DTYPE)
    fields = {name: digests[name] for name in _SPAN_KEY}
    fields |= {name: flat_spans[name] for name in _SPAN_DTYPE.names[1:]}
    structs = pa.StructArray.from_arrays(
        [field.copy() for field in fields.values()], list(fields)
    )
    return as_lists(structs, [len(text_spans) for text_spans in span_arrays])


def _compact_spans(text_spans: Iterator[_Span]) -> Iterator[_Span]:
    """Compact one text's spans without changing what is removed. Input must be sorted by start.

    Overlapping or adjacent duplicates within the text are merged under the first one's digest,
    which marks the whole range as a duplicate. Two occurrences of a short span are enough for all
    of its occurrences to be extended.
    """
    seen, short_duplicates, duplicates = set(), {}, []
    for span in text_spans:
        digest, start, end, is_short = span
        if digest not in seen:
            seen.add(digest)
            yield span
        elif is_short:
            short_duplicates[digest] = span
        elif duplicates and start <= duplicates[-1][2]:
            duplicates[-1][2] = max(duplicates[-1][2], end)
        else:
            duplicates.append(list(span))
    yield from short_duplicates.values()
    yield from map(tuple, duplicates)


def _iter_spans(text: bytes, length: SpanLength) -> Iterator[_Span]:
    """Yield the hashed spans that start or end at each sentence."""
    boundaries, sentences, word_offsets = _split_sentences(text)
    for first, stop in sorted(set(_span_bounds(word_offsets, length))):
        is_short = word_offsets[stop] - word_offsets[first] < length.min_words
        yield xxh3_128_digest(b" ".join(sentences[first:stop])), boundaries[
            first
        ], boundaries[stop], is_short


def _iter_extensions(
    text: bytes, starts: list[int], length: SpanLength
) -> Iterator[_Span]:
    """Yield each short span equal to one at ``starts``, hashed in each window of ``min_words``."""
    boundaries, sentences, word_offsets = _split_sentences(text)
    leading_words = tuple(
        chain.from_iterable(
            _split_words(sentence, from_end=True) for sentence in sentences
        )
    )
    trailing_words = tuple(
        chain.from_iterable(
            _split_words(sentence, from_end=False) for sentence in sentences
        )
    )
    start_indices = (bisect_left(boundaries, start) for start in starts)
    candidates = {b" ".join(sentences[i : i + length.sentences]) for i in start_indices}
    seen = set()
    for first, (left, right) in enumerate(
        zip(word_offsets, word_offsets[length.sentences :])
    ):
        stop = first + length.sentences
        n_missing = length.min_words - (right - left)
        if (
            n_missing <= 0
            or (span_text := b" ".join(sentences[first:stop])) not in candidates
        ):
            continue
        before = leading_words[max(left - n_missing, 0) : left]
        after = trailing_words[right : right + n_missing]
        splits = range(n_missing - len(after), len(before) + 1)
        # If the span already occurred in this text with the same context, one window is enough.
        for n in splits[:1] if (before, span_text, after) in seen else splits:
            parts = (
                b" ".join(before[len(before) - n :]),
                span_text,
                b" ".join(after[: n_missing - n]),
            )
            yield xxh3_128_digest(b"\n".join(parts)), boundaries[first], boundaries[
                stop
            ], False
        seen.add((before, span_text, after))


def _split_sentences(text: bytes) -> tuple[list[int], list[bytes], list[int]]:
    """Return sentence boundaries, whitespace-normalized sentences and cumulative word counts."""
    text_start = len(text) - len(text.lstrip())
    ends = (match.end() for match in _SENTENCE_END.finditer(text, text_start))
    boundaries = sorted({text_start, *ends, len(text)})
    sentences = [
        b" ".join(text[start:end].split()) for start, end in pairwise(boundaries)
    ]
    return boundaries, sentences, [0, *accumulate(map(_word_count, sentences))]


def _span_bounds(
    word_offsets: list[int], length: SpanLength
) -> Iterator[tuple[int, int]]:
    """Yield each span as a half-open range of sentence indices, possibly more than once.

    Spans grow in both directions, since forward spans near the end of a passage extend past it.
    """
    for i, offset in enumerate(word_offsets):
        if i >= length.sentences:
            yield i - length.sentences, i

        min_words_bound = bisect_left(word_offsets, offset + length.min_words, i + 1)
        enough_words_bound = bisect_left(
            word_offsets, offset + length.enough_words, i + 1
        )
        stop = max(min_words_bound, min(i + length.sentences, enough_words_bound))
        if stop < len(word_offsets):
            yield i, stop

        min_words_bound = (
            bisect_right(word_offsets, offset - length.min_words, 0, i) - 1
        )
        enough_words_bound = (
            bisect_right(word_offsets, offset - length.enough_words, 0, i) - 1
        )
        first = min(min_words_bound, max(i - length.sentences, enough_words_bound))
        if first >= 0:
            yield first, i


def _word_count(sentence: bytes) -> int:
    """Count words, assuming two characters per word if the sentence ends in full-width punctuation."""
    if sentence.endswith(_FULL_WIDTH_ENDS):
        return len(sentence) // _UNSPACED_WORD_BYTES + 1
    return sentence.count(b" ") + 1


def _split_words(sentence: bytes, from_end: bool) -> list[bytes]:
    """Split into words as ``_word_count`` does, chunking unspaced text from the side next to the match."""
    if not sentence.endswith(_FULL_WIDTH_ENDS):
        return sentence.split(b" ")
    size = _UNSPACED_WORD_BYTES
    first = len(sentence) % size - size if from_end else 0
    starts = range(first, first + size * _word_count(sentence), size)
    return [sentence[max(start, 0) : start + size] for start in starts]
