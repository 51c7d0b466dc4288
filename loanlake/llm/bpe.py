"""Byte-level BPE encoding and decoding of a corpus. Neither requires a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.corpus import pack_columns, unpack_columns, text_or_empty
from loanlake.llm.tasks import as_lists, apply_in_slices, share
from loanlake.llm.transducer import TOKEN_TYPE, Decoder, Encoder
from loanlake.llm.vocabulary import Vocabulary


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for each text, without truncation, padding or extra special tokens.

    Rows are encoded independently. Null or empty text produces no tokens, special token strings
    map to their token IDs, and invalid UTF-8 bytes are read as U+FFFD.
    """
    get_encoder = share(docs.sparkSession, Encoder(vocabulary))
    token_ids = apply_in_slices(
        lambda texts: _encode(texts, get_encoder()),
        "array<int>",
        text_or_empty().cast("binary"),
    )
    return docs.withColumn("token_ids", token_ids)


def decode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column, keeping special tokens.

    A null array decodes to an empty string. Null and unknown IDs are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    get_decoder = share(docs.sparkSession, Decoder(vocabulary))
    token_ids = F.coalesce("token_ids", F.array()).cast("array<int>")
    decoded_text = apply_in_slices(
        lambda batch: _decode(batch, get_decoder()), "string", token_ids
    )
    return docs.withColumn("decoded_text", decoded_text)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fuse :func:`encode_documents` and :func:`decode_documents` in one Python worker per task."""
    get_transducers = share(
        docs.sparkSession, (Encoder(vocabulary), Decoder(vocabulary))
    )
    fields = ["token_ids", "decoded_text"]

    def round_trip(texts: pa.Array) -> pa.Array:
        encoder, decoder = get_transducers()
        token_ids = _encode(texts, encoder)
        return pa.StructArray.from_arrays(
            [token_ids, _decode(token_ids, decoder)], fields
        )

    result = apply_in_slices(
        round_trip,
        "token_ids array<int>, decoded_text string",
        text_or_empty().cast("binary"),
    )
    return unpack_columns(
        pack_columns(docs, result.alias("both")),
        {name: F.col("both")[name] for name in fields},
    )


def _encode(texts: pa.Array, encoder: Encoder) -> pa.ListArray:
    strings = (text.decode(errors="replace") for text in texts.to_pylist())
    packed = list(map(b"".join, map(encoder.encode, strings)))
    ids = np.frombuffer(b"".join(packed), dtype=TOKEN_TYPE)
    return as_lists(ids, [len(tokens) // ids.itemsize for tokens in packed])


def _decode(token_lists: pa.ListArray, decoder: Decoder) -> pa.Array:
    ids = token_lists.flatten().fill_null(-1).to_numpy()
    ends = np.cumsum(token_lists.value_lengths().to_numpy())
    return pa.array(
        map("".join, map(decoder.decode, np.split(ids, ends[:-1]))), pa.string()
    )
