"""Run-length Burrows-Wheeler transform (BWT) index of one shard, with matching statistics.

The index stores one entry per BWT run, with the suffix array sampled at both ends of the run
(Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded space", 2018).
Patterns are streamed from right to left. When the next symbol does not match the BWT, the search
jumps to the previous or next run of that symbol, whichever has the longer common prefix at its
sample (Boucher et al., "PHONI: streamed matching statistics", 2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loanlake.llm.tasks import run_last_indices, run_starts

# Sentinels sort before all bytes. Text and pattern use different separators so no match spans one.
_END, _TEXT_SEPARATOR, _PATTERN_SEPARATOR, _FIRST_BYTE = range(4)
_SYMBOL_BITS = 9

# A pattern is split into roughly this many lanes, which NumPy processes in lockstep.
_LANES = 4096


@dataclass(frozen=True)
class RunLengthIndex:
    """BWT runs, sorted by symbol and then by row.

    Attributes:
        text: The indexed symbols, read only on a mismatch.
        keys: Each run's symbol and last row, packed into one ascending sort key.
        first_row: The first row of each run.
        target: The last-to-first (LF) mapping of each run's first row.
        first_sample: Text position of the symbol in each run's first row.
        last_sample: Text position of the symbol in each run's last row.
    """

    text: np.ndarray
    keys: np.ndarray
    first_row: np.ndarray
    target: np.ndarray
    first_sample: np.ndarray
    last_sample: np.ndarray

    @classmethod
    def of(cls, passages: Sequence[bytes]) -> "RunLengthIndex":
        """Build an index of the passages. The full suffix array is discarded afterwards."""
        text = np.append(_encode_symbols(passages, _TEXT_SEPARATOR), np.uint16(_END))
        bwt_positions = (suffix_array(text) - 1) % len(text)
        bwt = text[bwt_positions]
        first = run_starts(bwt)
        last = run_last_indices(first, len(text))
        symbol_order = np.argsort(bwt[first], kind="stable")
        first = first[symbol_order]
        last = last[symbol_order]
        lengths = last - first + 1
        return cls(
            text=text,
            keys=bwt[first].astype(np.int64) * len(text) + last,
            first_row=first,
            target=np.cumsum(lengths) - lengths,
            first_sample=bwt_positions[first],
            last_sample=bwt_positions[last],
        )

    def matching_statistics(
        self, passages: Sequence[bytes], max_length: int
    ) -> np.ndarray:
        """Return the length of the longest indexed match starting at each byte of the passages.

        Lengths are exact up to ``max_length`` and capped there. The result has an extra zero entry
        after each passage.
        """
        pattern = _encode_symbols(passages, _PATTERN_SEPARATOR)
        size = len(pattern)
        # An odd length keeps the lanes from competing for the same cache lines.
        lane_size = max(size // _LANES, max_length) | 1
        pattern = np.pad(
            pattern, (0, lane_size + 2 * max_length), constant_values=_PATTERN_SEPARATOR
        )
        pattern_windows = sliding_window_view(pattern, max_length)
        text_windows = sliding_window_view(
            np.pad(self.text, (0, max_length)), max_length
        )

        def common_prefix_lengths(
            samples: np.ndarray, queries: np.ndarray
        ) -> np.ndarray:
            differs = np.ones((len(samples), max_length + 1), dtype=bool)
            np.not_equal(text_windows[samples], queries, out=differs[:, :max_length])
            return differs.argmax(axis=1)

        starts = np.arange(0, size, lane_size)
        rows, lengths = np.zeros((2, len(starts)), dtype=np.int64)
        statistics = np.zeros(len(pattern), dtype=np.int32)
        # Start past the end of each lane so that matches crossing the boundary are not truncated.
        for offset in reversed(range(lane_size + max_length - 1)):
            positions = starts + offset
            base_key = pattern[positions].astype(np.int64) * len(self.text)
            next_run = np.searchsorted(self.keys, base_key + rows)
            run = np.minimum(next_run, len(self.keys) - 1)
            run_offset = rows - self.first_row[run]
            can_extend = (
                (next_run == run)
                & (run_offset >= 0)
                & (self.keys[run] < base_key + len(self.text))
            )
            rows = self.target[run] + run_offset
            lengths = np.minimum(lengths + 1, max_length)

            mismatches = np.flatnonzero(~can_extend)
            run_above = np.maximum(next_run[mismatches] - 1, 0)
            run_below = run[mismatches]
            queries = pattern_windows[positions[mismatches]]
            lcp_above = common_prefix_lengths(self.last_sample[run_above], queries)
            lcp_below = common_prefix_lengths(self.first_sample[run_below], queries)
            last_row_above = self.keys[run_above] % len(self.text)
            target_above = (
                self.target[run_above] + last_row_above - self.first_row[run_above]
            )
            rows[mismatches] = np.where(
                lcp_above > lcp_below, target_above, self.target[run_below]
            )
            lengths[mismatches] = np.maximum(lcp_above, lcp_below)
            if offset < lane_size:
                statistics[positions] = lengths
        return statistics[:size]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends in a unique smallest symbol.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    size, depth = len(text), 63 // _SYMBOL_BITS
    keys = np.zeros(size, dtype=np.int64)
    for column in sliding_window_view(np.pad(text, (0, depth - 1)), depth).T:
        keys = keys << _SYMBOL_BITS | column
    order = np.arange(size)
    rank = np.empty(size, dtype=np.int64)
    tied = np.arange(size)
    while True:
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        group_starts = run_starts(keys[key_order])
        group_sizes = np.diff(group_starts, append=len(tied))
        rank[suffixes] = np.repeat(tied[group_starts], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        if not len(tied):
            return order
        keys = rank[order[tied]] * size + rank[order[tied] + depth]
        depth *= 2


def _encode_symbols(passages: Sequence[bytes], separator: int) -> np.ndarray:
    """Encode the passages' bytes as symbols, appending the separator to each passage."""
    joined = np.frombuffer(b"\0".join([*passages, b""]), dtype=np.uint8)
    symbols = joined.astype(np.uint16) + _FIRST_BYTE
    symbols[
        np.cumsum([len(passage) + 1 for passage in passages], dtype=np.int64) - 1
    ] = separator
    return symbols
