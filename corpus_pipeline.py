"""Convert a raw corpus into training tokens: clean, deduplicate, redact, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve their input
columns, and each stage's output is written to Parquet before the next stage reads it.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import bpe, mixing
from loanlake.llm.corpus import (
    pack_columns,
    read_documents,
    unpack_columns,
    text_or_empty,
)
from loanlake.llm.quality import apply_quality_rules
from loanlake.llm.secret_scan import scan_secrets
from loanlake.llm.simhash import drop_near_duplicates
from loanlake.llm.vocabulary import load_vocabulary
from loanlake.scale.stored import store
from loanlake.session import build_session
from loanlake.storage import scratch


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out the documents and lines that fail the quality rules."""
    return _restore_with_text(
        apply_quality_rules(_pack_passthrough_columns(docs)).where("kept"), "clean_text"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact the secrets in each document without dropping any rows."""
    return _restore_with_text(
        scan_secrets(_pack_passthrough_columns(docs)), "redacted_text"
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus to half its tokens, rebalancing sources, languages and topics."""
    features_df = mixing.add_mixing_features(_pack_passthrough_columns(docs))
    mixture = mixing.fit_mixture(features_df, mixing.SMOOTHED_MIXTURE)
    return unpack_columns(
        mixing.sample_mixture(features_df, mixture), {"text": F.col("text")}
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE and flag whether it decodes back to the original text."""
    return bpe.encode_and_decode(docs, load_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded_text") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        with scratch.scope(spark) as retained_paths:
            output = store(stage(spark, docs, sf_dir), replacing=previous_outputs)
            retained_paths.add(output.path)
        docs, previous_outputs = output.frame, [output]
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack the other columns in a struct to avoid name clashes."""
    packed_df = pack_columns(docs, "doc_id", "text", "lang", "source")
    return packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))


def _restore_with_text(df: DataFrame, text_col: str) -> DataFrame:
    """Unpack the original columns, taking ``text`` from ``text_col`` and updating ``n_chars``."""
    n_chars = F.length(text_col).cast(df.schema["row"].dataType["n_chars"].dataType)
    return unpack_columns(df, {"text": F.col(text_col), "n_chars": n_chars})


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
