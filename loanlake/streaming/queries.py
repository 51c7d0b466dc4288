"""Query wrappers that replay input tables through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanlake.analytics.queries import watchlist
from loanlake.functions.times import LATE_AFTER_DAYS
from loanlake.operators.summary import gold_columns
from loanlake.plans.stages import land_raw
from loanlake.sources.layers import scan_layer
from loanlake.sources.tables import deliveries_path, read_loans, read_updates
from loanlake.storage.scratch import scratch_path
from loanlake.streaming import change_feed, raw_files, summaries
from loanlake.streaming.runner import batch_size, run_available_now, replay
from loanlake.streaming.upserts import UpsertTable

BATCHES = 3

_UNUSED_COLUMNS = ("borrower_id", "issue_date", "housing", "loan_note")


def stream_raw_to_processed(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream all delivered files through cleaning and return the processed records."""
    raw_path = scratch_path(spark, "raw")
    processed_path = scratch_path(spark, "processed")
    land_raw(spark, deliveries_path(data_dir), raw_path)
    files_per_batch = batch_size(spark, raw_path, batches)
    _run(
        spark,
        raw_files.clean_arriving_files(
            spark, raw_path, processed_path, files_per_batch
        ),
    )
    return raw_files.read_streamed_layer(spark, processed_path)


def stream_gold_summary(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream all loans and return the resulting gold layer."""
    gold_path = scratch_path(spark, "gold")
    _run(
        spark, summaries.publish_gold(_loan_stream(spark, data_dir, batches), gold_path)
    )
    return gold_columns(scan_layer(spark, gold_path))


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    late_after_days: int = LATE_AFTER_DAYS,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream all loans and return the total, late and valid counts per reporting day."""
    table = UpsertTable(spark, scratch_path(spark, "daily-intake"))
    loans = _loan_stream(spark, data_dir, batches)
    _run(spark, summaries.count_daily_intake(loans, table, late_after_days))
    return table.read()


def stream_rolling_default_flags(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Return default rates and flags per grade and risk bucket over sliding four-week windows."""
    table = UpsertTable(spark, scratch_path(spark, "rolling-flags"))
    _run(
        spark,
        summaries.flag_rolling_defaults(_loan_stream(spark, data_dir, batches), table),
    )
    return table.read()


def stream_merge_loan_updates(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream the full change feed and return the latest state of each changed loan."""
    table = UpsertTable(spark, scratch_path(spark, "latest-states"))
    _run(
        spark,
        change_feed.upsert_latest_states(
            _update_stream(spark, data_dir, batches), table
        ),
    )
    return table.read()


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Return an alert for each streamed update that reports a default in a watchlist segment."""
    updates = _update_stream(spark, data_dir, batches)
    return _materialize_stream(
        change_feed.watchlist_alerts(updates, watchlist(spark, data_dir))
    )


def stream_early_defaults(
    spark: SparkSession, data_dir: str, within_days: int = 90, batches: int = BATCHES
) -> DataFrame:
    """Join two streams to find defaults reported soon after a loan was reported as performing."""
    loans = _loan_stream(spark, data_dir, batches)
    updates = _update_stream(spark, data_dir, batches)
    return _materialize_stream(change_feed.early_defaults(loans, updates, within_days))


def _loan_stream(spark: SparkSession, data_dir: str, batches: int) -> DataFrame:
    return replay(read_loans(spark, data_dir).drop(*_UNUSED_COLUMNS), batches)


def _update_stream(spark: SparkSession, data_dir: str, batches: int) -> DataFrame:
    return replay(read_updates(spark, data_dir).drop(*_UNUSED_COLUMNS), batches)


def _run(spark: SparkSession, writer: DataStreamWriter) -> None:
    run_available_now(spark, writer, scratch_path(spark, "checkpoint"))


def _materialize_stream(stream: DataFrame) -> DataFrame:
    spark = stream.sparkSession
    path = scratch_path(spark, "appended")
    _run(spark, change_feed.append_to_table(stream, path))
    return spark.read.schema(stream.schema).parquet(path)
