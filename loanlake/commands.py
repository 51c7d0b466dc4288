"""CLI command implementations.

Positional parameters become CLI arguments, and keyword-only parameters become options.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loanlake.analytics.portfolio import watchlist
from loanlake.models.binning import ATTRIBUTES
from loanlake.models.scorecard import Scorecard
from loanlake.operators import reporting
from loanlake.operators.cleaning import deduplicate_loans, kept_rows
from loanlake.plans import maintenance, stages
from loanlake.plans.erasure import BookLake
from loanlake.plans.file_store import FileStore
from loanlake.plans.incremental_gold import IncrementalGold
from loanlake.plans.lake import Lake
from loanlake.plans.quarantine import quarantine_records
from loanlake.plans.questions import QUESTIONS, answer_questions
from loanlake.plans.stages import RowCounts
from loanlake.plans.star import ReportingStarSchema
from loanlake.plans.stored_book import StoredBook
from loanlake.rules import Rules
from loanlake.schema import (
    LOANS_SCHEMA,
    ORIGINATORS_SCHEMA,
    RECORD_SCHEMA,
    UPDATES_SCHEMA,
)
from loanlake.sources import tables
from loanlake.sources.csv_files import read_csv_files
from loanlake.sources.layers import scan_layer
from loanlake.streaming import change_feed, raw_files, runner, summaries
from loanlake.streaming.upserts import UpsertTable


class Tables(dict[str, DataFrame]):
    """A command result holding multiple DataFrames, keyed by table name."""


class Commands:
    """CLI jobs that share a Spark session and a set of business rules."""

    def __init__(self, spark: SparkSession, rules: Rules) -> None:
        self.spark = spark
        self.rules = rules

    def run(self, source: str, lake: str, *, resume: bool = False) -> RowCounts:
        """Ingest, clean, aggregate and export; --resume skips completed stages."""
        target = Lake(self.spark, lake, self.rules)
        return (target.resume(source) if resume else target.run(source)).row_counts

    def land(self, source: str, lake: str) -> DataFrame:
        """Ingest CSV files into the lake's raw layer, unchanged."""
        return Lake(self.spark, lake).land(source)

    def clean(self, raw: str, processed: str, *, declare: str = "") -> RowCounts:
        """Clean raw files into the processed layer; --declare adds columns, e.g. "Score int"."""
        schema = StructType(
            [*RECORD_SCHEMA, *(StructType.fromDDL(declare) if declare else ())]
        )
        return stages.build_processed(self.spark, raw, processed, self.rules, schema)

    def summarize(self, processed: str, gold: str) -> RowCounts:
        """Aggregate the processed layer and overwrite the gold layer."""
        return stages.build_gold(self.spark, processed, gold, self.rules)

    def export(self, gold: str, export: str) -> RowCounts:
        """Export the gold layer as a single CSV file."""
        return stages.export_gold(self.spark, gold, export)

    def report(
        self,
        export: str,
        *,
        rate_edges: Sequence[float] = reporting.RATE_EDGES,
        count_edges: Sequence[float] = reporting.COUNT_EDGES,
        amount_edges: Sequence[float] = reporting.AMOUNT_EDGES,
    ) -> DataFrame:
        """Load an export and add the dashboard's sort keys, bands and labels."""
        edges = {
            "rate_edges": rate_edges,
            "count_edges": count_edges,
            "amount_edges": amount_edges,
        }
        return stages.load_report(self.spark, export, **edges)

    def ask(self, lake: str, *, questions: Sequence[str] = tuple(QUESTIONS)) -> Tables:
        """Run the selected business queries (all by default) against an existing lake."""
        return Tables(answer_questions(Lake(self.spark, lake), questions))

    def star(self, loans: str, originators: str, root: str) -> RowCounts:
        """Publish cleaned loans as a fact table with segment, originator and date dimensions."""
        originators_df = self.spark.read.schema(ORIGINATORS_SCHEMA).parquet(originators)
        return ReportingStarSchema(self.spark, root, self.rules).load(
            self._loans(loans), originators_df
        )

    def erase(self, lake: str, borrowers: str, *, fill_from: str = "") -> DataFrame:
        """Erase a table's borrower_ids from a lake; --fill-from first loads a data directory."""
        book_lake = BookLake(self.spark, lake, self.rules)
        if fill_from:
            readers = tables.read_loans, tables.read_updates, tables.read_guarantors
            book_lake.fill(*(read(self.spark, fill_from) for read in readers))
        return book_lake.erase(self.spark.read.parquet(borrowers))

    def reconcile(self, lake: str) -> DataFrame:
        """Reconcile loan counts, principal and defaults across the lake's layers."""
        return Lake(self.spark, lake, self.rules).reconcile()

    def load_new(self, source: str, store: str) -> RowCounts:
        """Incrementally load new files into a typed store, skipping duplicates."""
        return {"new files": FileStore(self.spark, store).load(source)}

    def quarantine(self, source: str, accepted: str, rejected: str) -> RowCounts:
        """Split raw input into accepted records and rejected lines with rejection reasons."""
        csv = read_csv_files(self.spark, source)
        return quarantine_records(csv, accepted, rejected, self.rules)

    def merge(self, updates: str, book: str, *, start_from: str = "") -> RowCounts:
        """Merge updates into the loan book; --start-from first initialises it from an extract."""
        stored_book = StoredBook(self.spark, book)
        if start_from:
            stored_book.start_from(self._loans(start_from))
        return {"changed loans": stored_book.merge(self._updates(updates))}

    def refresh_gold(
        self, updates: str, root: str, *, start_from: str = ""
    ) -> RowCounts:
        """Refresh the gold layer from updates; --start-from first builds it from an extract."""
        gold = IncrementalGold(self.spark, root, self.rules)
        if start_from:
            gold.start_from(self._loans(start_from))
        return {"changed loans": gold.refresh(self._updates(updates))}

    def rebuild_grade(self, loans: str, processed: str, grade: str) -> RowCounts:
        """Backfill one grade of the processed layer from the full loan book."""
        return {
            "rows": maintenance.rebuild_grade(
                self._loans(loans), processed, grade, self.rules
            )
        }

    def compact(self, processed: str, *, target_mb: int = 128) -> DataFrame:
        """Compact the processed layer's small files; --target-mb sets the target file size."""
        return maintenance.compact_layer(self.spark, processed, target_mb * 1024 * 1024)

    def score(self, model: str, loans: str, *, explain: bool = False) -> DataFrame:
        """Score valid loans with a saved default risk model; --explain gives the main reasons."""
        scorecard = Scorecard.load(self.spark, model)
        valid_loans = deduplicate_loans(
            kept_rows(self._loans(loans), self.rules), *ATTRIBUTES
        )
        return (
            scorecard.explain(valid_loans) if explain else scorecard.score(valid_loans)
        )

    def stream_clean(self, raw: str, processed: str) -> DataStreamWriter:
        """Clean CSV files as they arrive in the raw layer."""
        return raw_files.clean_arriving_files(
            self.spark, raw, processed, rules=self.rules
        )

    def stream_gold(self, loans: str, gold: str) -> DataStreamWriter:
        """Update the gold layer from the loan stream."""
        return summaries.publish_gold(self._arriving_loans(loans), gold, self.rules)

    def stream_intake(self, loans: str, table: str) -> DataStreamWriter:
        """Count incoming loans per reporting day."""
        sink = UpsertTable(self.spark, table)
        return summaries.count_daily_intake(
            self._arriving_loans(loans), sink, rules=self.rules
        )

    def stream_flags(self, loans: str, table: str) -> DataStreamWriter:
        """Monitor the default rates of incoming loans over sliding four-week windows."""
        sink = UpsertTable(self.spark, table)
        return summaries.flag_rolling_defaults(
            self._arriving_loans(loans), sink, rules=self.rules
        )

    def stream_states(self, updates: str, table: str) -> DataStreamWriter:
        """Upsert each changed loan's latest state from the update stream."""
        sink = UpsertTable(self.spark, table)
        return change_feed.upsert_latest_states(self._arriving_updates(updates), sink)

    def stream_alerts(self, updates: str, gold: str, table: str) -> DataStreamWriter:
        """Append an alert for each incoming default in a segment on the gold layer's watchlist."""
        segments = watchlist(scan_layer(self.spark, gold))
        alerts = change_feed.watchlist_alerts(
            self._arriving_updates(updates), segments, self.rules
        )
        return change_feed.append_to_table(alerts, table)

    def stream_early_defaults(
        self, loans: str, updates: str, table: str
    ) -> DataStreamWriter:
        """Record defaults that occur within 90 days of a loan being reported as performing."""
        streams = self._arriving_loans(loans), self._arriving_updates(updates)
        return change_feed.append_to_table(change_feed.early_defaults(*streams), table)

    def _loans(self, path: str) -> DataFrame:
        return self.spark.read.schema(LOANS_SCHEMA).parquet(path)

    def _updates(self, path: str) -> DataFrame:
        return self.spark.read.schema(UPDATES_SCHEMA).parquet(path)

    def _arriving_loans(self, path: str) -> DataFrame:
        return runner.read_file_stream(self.spark, path, LOANS_SCHEMA)

    def _arriving_updates(self, path: str) -> DataFrame:
        return runner.read_file_stream(self.spark, path, UPDATES_SCHEMA)


def all_commands() -> dict[str, Callable]:
    """Return the public methods of :class:`Commands`, keyed by name."""
    return {
        name: method
        for name, method in vars(Commands).items()
        if not name.startswith("_")
    }
