"""Test that streaming jobs match their batch results when restarted between deliveries."""

import os
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loanlake import summarize_book
from loanlake.analytics.queries import watchlist
from loanlake.operators import sql as operators_sql
from loanlake.plans import sql as plans_sql
from loanlake.plans.lake import Lake
from loanlake.plans.stages import build_gold, land_raw
from loanlake.schema import GOLD_COLUMNS, LOANS_SCHEMA, UPDATES_SCHEMA
from loanlake.sources.layers import scan_layer
from loanlake.sources.tables import deliveries_path
from loanlake.storage.journal import Journal
from loanlake.streaming import change_feed, raw_files, sql, summaries
from loanlake.streaming.runner import run_available_now, read_file_stream, start
from loanlake.streaming.upserts import UpsertTable
from tests.books import (
    HEADER,
    csv_line,
    frame,
    loan,
    loans_frame,
    update,
    updates_frame,
    write_files,
    write_table,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_book import make_edge_case_tables
from tests.sessions import (
    LARGE_INPUT_CONF,
    MANY_PARTITIONS_CONF,
    FORCE_SHUFFLE_CONF,
    configured,
    get_scratch_tables,
    stop,
)

TABLES = make_edge_case_tables(seed=1)


class MicroBatchFeed:
    """Streams the edge-case tables in two batches, with duplicates and late rows across them."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.spark, self.folder = spark, base_dir
        self.output = str(base_dir / "output")
        self._deliver(0)
        self.loans = read_file_stream(spark, str(base_dir / "loans"), LOANS_SCHEMA)
        self.updates = read_file_stream(
            spark, str(base_dir / "loan_updates"), UPDATES_SCHEMA
        )

    def run(self, job) -> None:
        """Run the first batch, simulate a crash before its commit, then restart with the second."""
        checkpoint = self.folder / "checkpoint"
        run_available_now(self.spark, job, str(checkpoint))
        for commit in (checkpoint / "commits").iterdir():
            commit.unlink()
        self._deliver(1)
        run_available_now(self.spark, job, str(checkpoint))

    def _deliver(self, batch: int) -> None:
        for table in ("loans", "loan_updates"):
            write_table(
                self.folder / table / f"{batch}.parquet", table, TABLES[table][batch::2]
            )


@pytest.fixture
def feed(spark, tmp_path) -> MicroBatchFeed:
    return MicroBatchFeed(spark, tmp_path)


def test_gold_summary_matches_batch(spark, feed, odd_dir):
    feed.run(summaries.publish_gold(feed.loans, feed.output))
    gold_df = scan_layer(spark, feed.output).select(*GOLD_COLUMNS)
    assert_matches_sql(gold_df, operators_sql.GOLD_SUMMARY, odd_dir)


def test_daily_intake_matches_batch(spark, feed, odd_dir):
    table = UpsertTable(spark, feed.output)
    feed.run(summaries.count_daily_intake(feed.loans, table))
    assert_matches_sql(table.read(), sql.DAILY_INTAKE, odd_dir)


def test_rolling_default_flags_match_batch(spark, feed, odd_dir):
    table = UpsertTable(spark, feed.output, max_folders=1)
    feed.run(summaries.flag_rolling_defaults(feed.loans, table))
    assert_matches_sql(table.read(), sql.ROLLING_DEFAULT_FLAGS, odd_dir)


def test_latest_states_match_batch(spark, feed, odd_dir):
    table = UpsertTable(spark, feed.output)
    feed.run(change_feed.upsert_latest_states(feed.updates, table))
    assert_matches_sql(table.read(), sql.LATEST_LOAN_STATES, odd_dir)


@pytest.mark.parametrize("sizes", [{}, LARGE_INPUT_CONF])
def test_watchlist_alerts_match_batch(spark, feed, odd_dir, sizes):
    with configured(spark, sizes):
        alerts_df = change_feed.watchlist_alerts(
            feed.updates, watchlist(spark, odd_dir)
        )
    feed.run(change_feed.append_to_table(alerts_df, feed.output))
    output_df = spark.read.parquet(feed.output)
    assert not output_df.isEmpty()
    assert_matches_sql(output_df, sql.WATCHLIST_ALERTS, odd_dir)


def test_early_defaults_match_batch(spark, feed, odd_dir):
    matches = change_feed.early_defaults(feed.loans, feed.updates)
    feed.run(change_feed.append_to_table(matches, feed.output))
    output_df = spark.read.parquet(feed.output)
    assert {0, 90} <= {row.days_to_default for row in output_df.collect()}
    assert_matches_sql(output_df, sql.EARLY_DEFAULTS, odd_dir)


def test_non_defaulted_loans_are_not_replicated_per_salt(spark, tmp_path):
    loans = [loan(n, reported_at=datetime(2022, 12, 1)) for n in range(500)]
    defaults = [update(n, 1, month=1, loan_status=1) for n in range(20)]
    write_table(tmp_path / "loans" / "0.parquet", "loans", loans * 2)
    write_table(tmp_path / "updates" / "0.parquet", "loan_updates", defaults * 2)
    matches = change_feed.early_defaults(
        read_file_stream(spark, str(tmp_path / "loans"), LOANS_SCHEMA),
        read_file_stream(spark, str(tmp_path / "updates"), UPDATES_SCHEMA),
    )
    output = str(tmp_path / "output")
    query = start(
        spark,
        change_feed.append_to_table(matches, output),
        str(tmp_path / "checkpoint"),
    )
    query.awaitTermination()
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    assert (
        len(loans) <= sum(op.numRowsUpdated for op in state_operators) < 3 * len(loans)
    )
    assert_same_rows(
        spark.read.parquet(output).select("update_id"), list(zip(range(20)))
    )


def test_raw_files_split_across_micro_batches_match_batch(spark, odd_dir, tmp_path):
    raw_dir = str(tmp_path / "raw")
    processed_dir = str(tmp_path / "processed")
    with configured(spark, MANY_PARTITIONS_CONF):
        land_raw(spark, deliveries_path(odd_dir), raw_dir)
    job = raw_files.clean_arriving_files(
        spark, raw_dir, processed_dir, files_per_batch=5
    )
    run_available_now(spark, job, str(tmp_path / "checkpoint"))
    processed_df = raw_files.read_streamed_layer(spark, processed_dir)
    assert_matches_sql(processed_df, plans_sql.RAW_TO_PROCESSED, odd_dir)


def test_late_part_files_and_reingestion_match_batch(spark, tmp_path):
    def run_stream():
        run_available_now(spark, job, str(tmp_path / "checkpoint"))
        return scan_layer(spark, processed_dir)

    lines = [csv_line(n, loan_int_rate=n % 7 or None) + ",north" for n in range(60)]
    source_dir = write_files(
        tmp_path / "source", {"a.csv": [f"{HEADER},Branch", *lines]}
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    processed_dir = str(tmp_path / "streamed")
    with configured(spark, MANY_PARTITIONS_CONF):
        lake.run(source_dir)
    job = raw_files.clean_arriving_files(spark, lake.path("raw"), processed_dir)
    scratch_before = get_scratch_tables(spark)
    late_file = max(tmp_path.glob("lake/raw/*/part-*"))
    withheld_file = late_file.rename(tmp_path / "withheld")
    assert run_stream().count() < 60
    withheld_file.rename(late_file)
    assert run_stream().count() == 60 and get_scratch_tables(spark) == scratch_before

    land_raw(spark, source_dir, lake.path("raw"))
    assert_same_rows(
        run_stream().select(*lake.read("processed").columns), lake.read("processed")
    )
    build_gold(spark, processed_dir, str(tmp_path / "gold"))
    assert_same_rows(scan_layer(spark, str(tmp_path / "gold")), lake.read("gold"))


@pytest.mark.parametrize("job", ["early_defaults", "watchlist_alerts"])
def test_hot_key_matches_are_distributed_across_tasks(
    spark, as_if_large, monkeypatch, job
):
    monkeypatch.setattr(change_feed, "once_each", lambda df, _id_column: df)
    loans = loans_frame(
        spark, [loan(1, reported_at=datetime(2022, 12, 1)), loan(2, loan_status=1)]
    )
    updates = updates_frame(
        spark, [update(n, 1, month=1, loan_status=1) for n in range(800)]
    )
    with configured(spark, FORCE_SHUFFLE_CONF):
        if job == "early_defaults":
            matches = change_feed.early_defaults(loans, updates)
        else:
            matches = change_feed.watchlist_alerts(updates, summarize_book(loans))
        partition_sizes = Counter(matches.select(F.spark_partition_id()).collect())
    assert partition_sizes.total() == 800 and max(partition_sizes.values()) < 400


def test_csv_files_are_cleaned_once_despite_crash_or_old_mtime(
    spark, tmp_path, monkeypatch
):
    raw_dir = write_files(
        tmp_path / "raw", {"a [1].csv": [HEADER, csv_line(1, loan_int_rate=None)]}
    )
    processed_dir = str(tmp_path / "processed")
    checkpoint = str(tmp_path / "checkpoint")
    job = raw_files.clean_arriving_files(spark, raw_dir, processed_dir)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Journal, "append", stop)
        run_available_now(spark, job, checkpoint)
    assert raw_files.read_streamed_layer(spark, processed_dir).isEmpty()

    write_files(tmp_path / "raw", {"b.csv": [HEADER, csv_line(2, loan_int_rate=14.0)]})
    old_timestamp = 1_000_000_000
    os.utime(tmp_path / "raw" / "b.csv", (old_timestamp, old_timestamp))
    run_available_now(spark, job, checkpoint)
    rates = raw_files.read_streamed_layer(spark, processed_dir).select(
        "loan_id", "loan_int_rate"
    )
    assert_same_rows(rates, [(1, 14.0), (2, 14.0)])


def test_upsert_keeps_latest_row_per_key_and_limits_directory_count(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), max_folders=2)
    batches = [
        [("a", 1), (None, 2)],
        [("b", 3)],
        [(None, None)],
        [("a", 5)],
        [("a", 99)],
    ]
    for batch_id, rows in zip([0, 1, 2, 3, 3], batches):
        table.upsert(frame(spark, rows, "key string, value int"), ["key"], batch_id)
    assert_same_rows(table.read(), [("a", 5), ("b", 3), (None, None)])
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
    with pytest.raises(ValueError, match="ahead"):
        table.upsert(table.read(), ["key"], batch_id=0)
