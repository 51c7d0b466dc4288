"""Minimizer anchors for matching identical text windows without indexing every window.

A window's anchor is a substring selected by content alone, so identical windows have identical
anchors, and most adjacent windows share one (Groot Koerkamp and Pibiri, "The mod-minimizer",
2024). For 50-byte windows, this yields one 29-byte anchor per 15 windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from loanlake.llm.tasks import run_last_indices, run_starts, iter_slices

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

# Length of the hashed snippets. The one with the minimum hash determines the anchor position.
_SNIPPET_BYTES = 7

# Small enough for the intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor: passage index, first and last offset, and fingerprint."""

    passage: np.ndarray
    first: np.ndarray
    last: np.ndarray
    fingerprint: np.ndarray


@dataclass(frozen=True)
class Anchoring:
    """A minimizer scheme that assigns an anchor to every window.

    Attributes:
        window: Window size in bytes.
        places: Number of candidate anchor offsets per window. If 1, the anchor is the full window.
        seed: Hash seed for the fingerprints.
    """

    window: int
    places: int
    seed: int = 0

    @classmethod
    def sparse(cls, window: int) -> "Anchoring":
        """Use anchors just over half a window long, so they are few and rarely match by chance."""
        return cls(window, places=max((window - _SNIPPET_BYTES + 1) // 2, 1))

    def stretches(self, passages: Sequence[bytes]) -> AnchorRuns:
        """Group all windows into ordered anchor runs. Each passage needs at least one window."""
        sizes = np.fromiter(map(len, passages), dtype=np.int64)
        chunk_runs = [
            self._stretches(b"".join(passages[chunk]), sizes[chunk], chunk.start)
            for chunk in iter_slices(sizes, _CHUNK_BYTES)
        ]
        return AnchorRuns(*map(np.concatenate, zip(*chunk_runs)))

    def _stretches(
        self, data: bytes, sizes: np.ndarray, first_passage_id: int
    ) -> AnchorRuns:
        # View the eight bytes starting at each offset as a uint64.
        words = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
        window_counts = sizes - self.window + 1
        passage_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), window_counts)
        windows = np.arange(len(passage_ids), dtype=np.int32) + passage_ids * (
            self.window - 1
        )
        anchors = self._anchor_starts(words)[windows] if self.places > 1 else windows

        starts = run_starts(anchors)
        anchor_length = self.window - self.places + 1
        fingerprints = np.full(len(starts), self.seed, dtype=np.uint64)
        for offset in range(0, anchor_length, 8):
            excess_bits = np.uint64(8 * max(offset + 8 - anchor_length, 0))
            fingerprints = _mix_hash(
                fingerprints ^ words[anchors[starts] + offset] << excess_bits
            )
        boundaries = run_starts(passage_ids[starts], fingerprints)
        starts = starts[boundaries]
        fingerprints = _mix_hash(fingerprints[boundaries])
        passage_offsets = (np.cumsum(sizes) - sizes).astype(np.int32)[
            passage_ids[starts]
        ]
        return AnchorRuns(
            passage_ids[starts] + first_passage_id,
            windows[starts] - passage_offsets,
            windows[run_last_indices(starts, len(windows))] - passage_offsets,
            fingerprints,
        )

    def _anchor_starts(self, words: np.ndarray) -> np.ndarray:
        """Return the start of each window's minimum-hash snippet, wrapped to a candidate offset."""
        hashes = (
            _mix_hash(words << np.uint64(64 - 8 * _SNIPPET_BYTES)) * _HASH_MULTIPLIER
        ) & ~_LOW_32_BITS_MASK
        minima = hashes | np.arange(len(words), dtype=np.uint64)
        span = 1
        while span < 2 * self.places:
            step = min(span, 2 * self.places - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        starts = minima.astype(np.uint32).view(np.int32)
        needs_wrap = starts - np.arange(len(starts), dtype=np.int32) >= self.places
        return starts - needs_wrap * np.int32(self.places)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(32)
