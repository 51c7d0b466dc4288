"""Corpus table readers and helpers for attaching operator results to input rows."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.scale.joins import join_unique
from loanlake.scale.stored import Stored
from loanlake.storage import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Fields are nullable to match the schema of a stored key. A type mismatch would make joins cast
# the key and reshuffle texts that are already partitioned by it.
_KEY_TYPE = "struct<doc_id: bigint, version: bigint>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(files.join(data_dir, "documents.parquet"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(files.join(data_dir, "embeddings.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a null-safe join ``key`` from the document ID and a hash of the text."""
    return F.struct("doc_id", F.xxhash64("text")).cast(_KEY_TYPE).alias("key")


def pack_columns(docs: DataFrame, *temp_cols: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    return docs.select(F.struct("*").alias("row"), *temp_cols)


def unpack_columns(packed_df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the packed input columns and add ``results``, replacing columns of the same name."""
    # Compute results before unpacking. In a single projection, a lambda could resolve a temporary
    # column's name to an input column.
    result_df = packed_df.select(
        "row", *(col.alias(f"_{name}") for name, col in results.items())
    )
    input_names = packed_df.schema["row"].dataType.names
    input_cols = {name.lower(): F.col("row")[name].alias(name) for name in input_names}
    result_cols = {name.lower(): F.col(f"_{name}").alias(name) for name in results}
    return result_df.select(*(input_cols | result_cols).values())


def join_on_document_key(
    df: DataFrame, results: Stored, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``results``, which must have at most one row per document ``key``."""
    return join_unique(df, results, ["key"], how)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each job ends, rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
