"""Run each corpus operator on a full table in a data directory, replacing long text with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import (
    bpe,
    language_id,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
    top_k,
)
from loanlake.llm.corpus import read_documents, read_embeddings, text_or_empty
from loanlake.llm.sentence_dedup import remove_repeated_sentences
from loanlake.llm.suffix_dedup import remove_repeated_bytes
from loanlake.llm.vocabulary import load_vocabulary


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    return simhash.label_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, removed line counts and quality filter result."""
    return quality.apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in quality.LINE_RULES),
        "n_lost_words",
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the top ``k`` neighbours of every hundredth vector by quantized inner product."""
    vectors = read_embeddings(spark, data_dir).select(
        "vec_id", top_k.quantize(F.col("embedding")).alias("vector")
    )
    queries = vectors.where(F.col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k.top_k_search(queries, vectors, k)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    identifier = language_id.fit_language_identifier(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs, identifier).select(
        "doc_id",
        "held_out",
        F.col("closest_lang").alias("lang_pred"),
        "score",
        "cross_entropy",
        "rejected",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.encode_and_decode(docs, load_vocabulary(tokenizer)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded_text")).alias("decoded_sha256"),
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Remove long substrings seen in earlier documents and return removal counts and a digest."""
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes).select(
        "doc_id", *_removal_counts(), _sha256(F.col("kept_bytes")).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans. Secrets classified as live also get a ``live`` span."""
    secrets = F.col("secrets")
    base_secrets = F.filter(secrets, lambda secret: secret["is_base"])
    live_secrets = F.filter(
        secrets, lambda secret: secret["verdict"] == secret_scan.LIVE
    )

    def count_secrets(field: str, value: str) -> Column:
        matches = F.filter(secrets[field], lambda x: x == value)
        return F.size(matches).cast("bigint").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        labels = F.transform(
            findings,
            lambda secret, i: F.struct(
                secret["start"],
                i,
                F.concat_ws(":", secret["kind"], secret["start"], secret["end"]).alias(
                    "label"
                ),
            ),
        )
        return F.array_join(F.array_distinct(F.sort_array(labels)["label"]), ",")

    def to_live_span(secret: Column) -> Column:
        value_span = secret.withField("start", secret["value_start"])
        return value_span.withField("kind", F.lit(secret_scan.LIVE))

    live_spans = F.transform(live_secrets, to_live_span)
    return secret_scan.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in ("assign", "access", "hex")),
        _sha256(format_spans(base_secrets)).alias("base_sha256"),
        format_spans(F.concat(secrets, live_spans)).alias("spans"),
        *(
            count_secrets("verdict", verdict)
            for verdict in (secret_scan.LIVE, secret_scan.EXAMPLE)
        ),
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, balanced by row count and stratified by source."""
    manifest = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (F.octet_length(text_or_empty()).cast("bigint") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence sequences that appeared earlier in the corpus from each document."""
    return remove_repeated_sentences(read_documents(spark, data_dir)).select(
        "doc_id", *_removal_counts(), "kept_text"
    )


def mixed_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Flag a sample of half the tokens, rebalanced across sources, languages and topics."""
    docs = mixing.add_mixing_features(read_documents(spark, data_dir))
    mixture = mixing.fit_mixture(docs, mixing.SMOOTHED_MIXTURE)
    return mixing.assign_sample_counts(docs, mixture, seed).select(
        "doc_id",
        "source",
        "lang",
        "topic",
        "n_tokens",
        F.col("rate").alias("probability"),
        (F.col("copies") > 0).alias("selected"),
    )


def _removal_counts() -> list[Column]:
    return [
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        F.col("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
    ]


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
