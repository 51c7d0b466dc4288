"""Incremental cleaning of CSV files as they arrive in the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanlake.operators.cleaning import apply_row_level_cleaning
from loanlake.operators.records import parse_records_with_extras
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.scale.stored import store
from loanlake.schema import PROCESSED_RECORD_SCHEMA
from loanlake.sources.csv_files import (
    list_text_files,
    read_text_files,
    logical_file_path,
)
from loanlake.sources.layers import rebalance_by_grade
from loanlake.sources.streamed_layer import StreamedLayer
from loanlake.storage import files, scratch
from loanlake.streaming.runner import FILES_PER_BATCH, read_file_stream


def clean_arriving_files(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Build a writer that adds valid records from new raw files to a layer partitioned by grade.

    The stream contains only paths, because a record cannot be parsed without its file's header.
    When any part of a file arrives, the whole file is read, unless its current version is already
    in the layer. Missing rates are imputed at read time, since their mean changes with new data.
    """
    layer = StreamedLayer(spark, processed_path)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_paths = {
            path
            for (path,) in batch_df.select(logical_file_path(F.col("path"))).collect()
        }
        source_files = list_text_files(spark, sorted(batch_paths), raw_path)
        ingested_files = layer.files().where("is_current")
        with scratch.scope(spark):
            new_files = store(
                source_files.join(ingested_files, ["file_name", "version"], "anti")
            ).frame
            if paths := [row.path for row in new_files.collect()]:
                records = parse_records_with_extras(
                    read_text_files(spark, paths, raw_path)
                )
                layer.add(
                    new_files,
                    rebalance_by_grade(apply_row_level_cleaning(records, rules)),
                )

    listing = read_file_stream(
        spark, raw_path, files.LISTING_SCHEMA, files_per_batch, "binaryFile"
    )
    return listing.select("path").writeStream.foreachBatch(process_batch)


def read_streamed_layer(spark: SparkSession, processed_path: str) -> DataFrame:
    """Read the cleaned records of all committed batches. Empty before the first commit."""
    return (
        StreamedLayer(spark, processed_path)
        .read()
        .select(*PROCESSED_RECORD_SCHEMA.names)
    )
