"""Byte-level BPE encoder and decoder, implemented as constant-memory streaming transducers.

A merge list has a *sufficient lookahead*: input beyond that distance cannot change a token
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder therefore merges one
window at a time and emits the tokens that end before the last lookahead bytes, regardless of word
length.
"""

import codecs
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from loanlake.llm.vocabulary import Vocabulary

# Token ids are packed as C ints, which are much faster to concatenate than lists.
TOKEN_TYPE = "i"

_NO_MERGE = 1 << 30
_WINDOW_IN_LOOKAHEADS = 3
_LONGEST_CONTRACTION = len("'ll")

# Trailing characters of a run to re-split with the next chunk: enough to match as the same run.
_CARRIED_CHARS = 2

_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 32


def sufficient_lookahead(
    merges: Sequence[tuple[int, int, int]], token_lengths: Sequence[int]
) -> int:
    """Return the maximum number of trailing bytes whose tokens can change with further input.

    Instability propagates left one token at a time, through merges of increasing rank: the last
    stable token becomes unstable if it could merge with the first unstable one. ``max_offset``
    tracks how far from the end each token can start while being the first unstable token.

    Args:
        merges: The left, right and merged token id of each merge, in rank order.
        token_lengths: The length of each token in bytes.
    """
    max_offset: dict[int, int] = defaultdict(int)
    for left, right, merged in merges:
        max_offset[left] = max(
            max_offset[left], token_lengths[left] + max_offset[right]
        )
        max_offset[merged] = max(max_offset[merged], max_offset[left])
    return max(max_offset.values(), default=0)


class Encoder(dict):
    """Streaming encoder from text to packed token ids. The underlying dict caches short words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        token_lengths = [len(token) for token in vocabulary.tokens]
        self.lookahead = sufficient_lookahead(vocabulary.merges, token_lengths)
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(vocabulary.merges)}
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def encode(self, text: str, chunk_chars: int = 1 << 16) -> Iterator[bytes]:
        """Encode text in chunks, flushing the transducer at each special token."""

        def encode_span(start: int, end: int) -> Iterator[bytes]:
            offsets = range(start, end, chunk_chars)
            return self.transduce(text[i : min(i + chunk_chars, end)] for i in offsets)

        position = 0
        for match in self._special.finditer(text):
            yield from encode_span(position, match.start())
            yield _pack_tokens([self.vocabulary.special_ids[match[0]]])
            position = match.end()
        yield from encode_span(position, len(text))

    def transduce(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Emit each token once no further chunk can change it.

        The state consists of the few characters whose word boundary is still undetermined, plus at
        most ``lookahead`` preceding bytes of the same word.
        """
        pending_text, unstable = "", b""
        for chunk in filter(None, chunks):
            words = self.vocabulary.split(pending_text + chunk)
            # A single trailing character may still join the previous word, like "l" in "'ll".
            trailing_char = (
                words.pop() if len(words) > 1 and len(words[-1]) == 1 else ""
            )
            partial_word = words.pop()
            if words:
                yield self._finish(unstable, words)
                unstable = b""
            if len(partial_word) > _LONGEST_CONTRACTION:
                stable, unstable = self._advance(
                    unstable + partial_word[:-_CARRIED_CHARS].encode()
                )
                partial_word = partial_word[-_CARRIED_CHARS:]
                yield stable
            pending_text = partial_word + trailing_char
        if pending_text:
            yield self._finish(unstable, self.vocabulary.split(pending_text))

    def __missing__(self, word: str) -> bytes:
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            return self._flush(word.encode())
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        tokens = self[word] = _pack_tokens(self._merge(word.encode()))
        return tokens

    def _finish(self, unstable: bytes, words: list[str]) -> bytes:
        """Encode complete words, prepending the unstable bytes to the first one."""
        if unstable:
            return self._flush(unstable + words[0].encode()) + self._finish(
                b"", words[1:]
            )
        return b"".join(map(self.__getitem__, words))

    def _flush(self, word: bytes) -> bytes:
        stable, remainder = self._advance(word)
        return stable + _pack_tokens(self._merge(remainder))

    def _advance(self, data: bytes) -> tuple[bytes, bytes]:
        """Return the stable tokens of a word prefix and the remaining unstable bytes."""
        stable, start = array(TOKEN_TYPE), 0
        token_bytes, end = self.vocabulary.tokens, 0
        while end < len(data) and len(data) - start > self.lookahead:
            end = min(end + _WINDOW_IN_LOOKAHEADS * self.lookahead + 1, len(data))
            for token in self._merge(data[start:end]):
                if start + len(token_bytes[token]) > end - self.lookahead:
                    break
                stable.append(token)
                start += len(token_bytes[token])
        return stable.tobytes(), data[start:]

    def _merge(self, window: bytes) -> list[int]:
        """Apply the merge of lowest rank, leftmost first, until none applies."""
        get_rank = self._ranks.get
        merges = self.vocabulary.merges
        tokens = list(map(self.vocabulary.byte_ids.__getitem__, window))
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            del ranks[i], tokens[i]
            merged = tokens[i] = merges[min_rank][2]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], merged), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((merged, tokens[i + 1]), _NO_MERGE)
        return tokens


class Decoder:
    """Streaming decoder from token ids to text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spellings = pa.array(vocabulary.tokens, pa.binary())

    def decode(self, ids: np.ndarray, chunk_tokens: int = 1 << 16) -> Iterator[str]:
        """Decode the token ids of a single text in chunks."""
        offsets = range(0, len(ids), chunk_tokens)
        return self.transduce(ids[i : i + chunk_tokens] for i in offsets)

    def transduce(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Emit each character once it is complete, buffering at most three bytes.

        Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for ids in chunks:
            token_bytes = self._spellings.take(
                ids[(ids >= 0) & (ids < len(self._spellings))]
            )
            if n_bytes := token_bytes.total_values_length:
                _, _, data_buffer = token_bytes.buffers()
                yield utf8_decoder.decode(data_buffer[:n_bytes].to_pybytes())
        yield utf8_decoder.decode(b"", final=True)


def _pack_tokens(tokens: list[int]) -> bytes:
    return array(TOKEN_TYPE, tokens).tobytes()
