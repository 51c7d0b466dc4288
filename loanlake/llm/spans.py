"""Helpers for arrays of text spans: half-open ``(start, end)`` ranges of zero-based UTF-8 byte offsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.corpus import (
    join_on_document_key,
    document_key,
    pack_columns,
    text_or_empty,
)
from loanlake.llm.expressions import bind, total
from loanlake.scale.stored import Stored

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    """Build a ``(start, end)`` span struct."""
    return F.struct(start.alias("start"), end.alias("end"))


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, maximal runs."""

    def merge_bounds(bounds: Column) -> Column:
        # With starts and ends sorted independently, a gap is where a start exceeds the previous end.
        starts, ends = bounds["start"], bounds["end"]
        last_idx = F.size(ends) - 1
        return F.zip_with(
            F.filter(starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))),
            F.filter(
                ends, lambda end, i: (i == last_idx) | (end < F.get(starts, i + 1))
            ),
            span,
        )

    return bind(
        span(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge_bounds
    )


def count_covered_bytes(runs: Column) -> Column:
    """Count the bytes covered by merged spans."""
    return total(runs, lambda run: run["end"] - run["start"])


def replace_spans(text: Column, runs: Column, mask: str = "") -> Column:
    """Replace each merged span in the text with ``mask``, leaving all other bytes unchanged."""

    def apply_mask(text_bytes: Column) -> Column:
        unmasked_parts = F.zip_with(
            F.array_prepend(runs["end"], 0),
            F.array_append(runs["start"], F.length(text_bytes)),
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(unmasked_parts, mask)

    return F.when(F.size(runs) > 0, bind(text.cast("binary"), apply_mask)).otherwise(
        text
    )


def merge_spans_per_document(spans: DataFrame) -> DataFrame:
    """Aggregate ``(key, start, end)`` rows into merged ``runs`` for each document."""
    grouped = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return grouped.select("key", merged(F.col("spans")).alias("runs"))


def with_runs(docs: DataFrame, runs: Stored) -> DataFrame:
    """Return the packed documents with their ``text`` and ``runs``, both defaulting to empty."""
    joined = join_on_document_key(pack_columns(docs, document_key()), runs)
    return joined.withColumns(
        {
            "text": F.col("row.text"),
            "runs": F.coalesce("runs", F.array().cast(SPANS_TYPE)),
        }
    ).withColumn("text", text_or_empty())
