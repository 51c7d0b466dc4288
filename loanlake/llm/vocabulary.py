"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` package."""

import json
import os
import re
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
from tokenizers import Regex, pre_tokenizers

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex, with placeholders for the letter, number and whitespace classes.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Bytes that map to themselves in a vocabulary file; the rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_BASIC_PLANE_END = 0x10000
_LAST_LETTER_PLANE_END = 0x40000
_BEYOND_BASIC_PLANE = re.compile("[\U00010000-\U0010ffff]")


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merges of a tokenizer.

    Attributes:
        tokens: Token bytes, indexed by id; empty for unused ids.
        byte_ids: The token id of each single byte.
        merges: The left, right and merged token id of each merge, in rank order.
        special_ids: The ids of special strings, which always encode as a single token.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    special_ids: dict[str, int]
    basic_words: re.Pattern
    all_words: re.Pattern

    def split(self, text: str) -> list[str]:
        """Pre-tokenize text into words. Merges never cross word boundaries.

        Text entirely within the Basic Multilingual Plane uses a faster pattern.
        """
        pattern = (
            self.all_words if _BEYOND_BASIC_PLANE.search(text) else self.basic_words
        )
        return pattern.findall(text)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

    Raises:
        ValueError: If the file does not define a plain byte-level BPE tokenizer.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    config = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"not a plain byte-level BPE tokenizer: {file}")

    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable_bytes)}
    vocab = config["model"]["vocab"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        vocab[token]: token.translate(unicode_to_byte).encode("latin-1", "ignore")
        for token in vocab
    }
    byte_to_id = {
        token[0]: token_id for token_id, token in id_to_bytes.items() if len(token) == 1
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in special_ids.items()}
    return Vocabulary(
        tokens=[
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        byte_ids=[byte_to_id[byte] for byte in range(256)],
        merges=_merges(config["model"]["merges"], vocab),
        special_ids=special_ids,
        basic_words=_word_pattern(_BASIC_PLANE_END),
        all_words=_word_pattern(_LAST_LETTER_PLANE_END),
    )


def _merges(raw_merges: list, vocab: dict[str, int]) -> list[tuple[int, int, int]]:
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges)
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    for rank, (left, right, _) in enumerate(merges):
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
            raise ValueError(f"merge {rank} uses a token that a later merge makes")
    return merges


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    )


def _word_pattern(code_point_limit: int) -> re.Pattern:
    def format_ranges(ranges: list[tuple[int, int]]) -> str:
        return "".join(
            f"\\U{low:08x}-\\U{high - 1:08x}"
            for low, high in ranges
            if low < code_point_limit
        )

    return re.compile(
        _WORD_PATTERN_TEMPLATE.format_map(
            {k: format_ranges(v) for k, v in _character_classes().items()}
        )
    )


@cache
def _character_classes() -> dict[str, list[tuple[int, int]]]:
    """Return the code point ranges that ``tokenizers`` treats as letters, numbers and whitespace.

    Python's own tables use a different Unicode version and would split recent scripts differently.
    """
    code_points = np.arange(_LAST_LETTER_PLANE_END, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")

    def find_ranges(pattern: str) -> list[tuple[int, int]]:
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        return [offsets for _, offsets in splitter.pre_tokenize_str(all_chars)]

    return {
        "L": find_ranges(r"\p{L}+"),
        "N": find_ranges(r"\p{N}+"),
        "S": find_ranges(r"\s+"),
    }
