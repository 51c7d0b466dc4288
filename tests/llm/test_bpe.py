import os
from array import array
from dataclasses import replace
from hashlib import sha256
from itertools import islice, repeat
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanlake.llm import bpe, queries
from loanlake.llm.transducer import TOKEN_TYPE, Decoder, Encoder, sufficient_lookahead
from loanlake.llm.vocabulary import DEFAULT_FILE, load_vocabulary
from tests.books import frame
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    read_column_by_doc_id,
    documents,
    edge_case_documents,
    check_edge_case_results,
)

EDGE_CASE_FRAGMENTS = [
    "'",
    "l",
    "s",
    "re",
    " ",
    "  ",
    "\n",
    "\x1c",
    "7",
    "!",
    "é",
    "😀",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|", "ing"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def unpack_token_ids(packed) -> list[int]:
    return array(TOKEN_TYPE, b"".join(packed)).tolist()


def test_round_trip_query_matches_reference_tokenizer(spark, small_dir, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [
        build_expected_row(*row) for row in read_column_by_doc_id(small_dir).items()
    ]
    assert_same_rows(queries.token_round_trip(spark, small_dir), expected)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join),
    st.integers(1, 9),
)
def test_encoding_is_independent_of_chunk_boundaries(
    encoder, library, text, chunk_chars
):
    assert (
        unpack_token_ids(encoder.encode(text, chunk_chars)) == library.encode(text).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "01", "-", "=-*'", " ", " \n", "ÃÂ", "語😀"]
)
def test_encodes_words_longer_than_lookahead(encoder, library, alphabet):
    text = (
        "x " + "".join(Random(0).choices(alphabet, k=20 * encoder.lookahead)) + "s end"
    )
    for chunk_chars in (37, 1000, 10**6):
        assert (
            unpack_token_ids(encoder.encode(text, chunk_chars))
            == library.encode(text).ids
        )


def test_unicode_splitting_matches_reference_tokenizer(encoder, library):
    code_points = [
        code for code in range(0, 0x34000, 23) if not 0xD800 <= code < 0xE000
    ]
    text = "".join(
        f"{chr(code)}'s" for code in [*range(0x3100), *code_points, 0xE0041, 0x10FFFF]
    )
    assert unpack_token_ids(encoder.encode(text)) == library.encode(text).ids


def test_emits_tokens_incrementally_for_unbounded_word(encoder, vocabulary):
    emitted = unpack_token_ids(islice(encoder.transduce(repeat("abc" * 50)), 20))
    n_bytes = sum(len(vocabulary.tokens[token]) for token in emitted)
    assert n_bytes >= 20 * 150 - 2 * encoder.lookahead


def test_lookahead_accounts_for_chained_merges():
    right_to_left = [(n, n + 1, 10 + n) for n in reversed(range(5))]
    assert sufficient_lookahead(right_to_left, [1] * 10) == 5
    assert sufficient_lookahead(right_to_left[::-1], [1] * 10) == 1


@pytest.mark.parametrize("seed", range(30))
def test_lookahead_is_sufficient_for_random_merge_lists(vocabulary, seed):
    rng = Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    for _ in range(12):
        left, right = rng.choices([*b"abc", *range(256, len(tokens))], k=2)
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    text = "".join(
        tokens[n].decode() for n in rng.choices(range(256, len(tokens)), k=300)
    )
    expected = text
    for left, right, merged in merges:
        expected = expected.replace(chr(left) + chr(right), chr(merged))
    small_vocabulary = replace(
        vocabulary, tokens=tokens, byte_ids=list(range(256)), merges=merges
    )
    assert unpack_token_ids(
        Encoder(small_vocabulary).encode(text, chunk_chars=1)
    ) == list(map(ord, expected))


def test_decoding_random_ids_matches_reference_tokenizer(vocabulary, library):
    rng, decoder = Random(0), Decoder(vocabulary)
    for _ in range(200):
        ids = rng.choices([*range(94, 256), 447, 8582, 50256, 60000], k=12)
        decoded = "".join(decoder.decode(np.array(ids), chunk_tokens=rng.randint(1, 4)))
        assert decoded == library.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, vocabulary):
    encoded = bpe.encode_documents(edge_case_documents(spark), vocabulary)
    rows_by_id = check_edge_case_results(bpe.decode_documents(encoded, vocabulary))
    assert all(
        row.decoded_text == (row.text or "")
        for rows in rows_by_id.values()
        for row in rows
    )
    assert bpe.encode_documents(documents(spark, {}), vocabulary).collect() == []


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    token_ids_df = frame(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "token_ids array<int>"
    )
    decoded = bpe.decode_documents(token_ids_df, vocabulary).select("decoded_text")
    assert_same_rows(decoded, [("",), ("",), ("ab",)])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
