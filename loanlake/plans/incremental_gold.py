"""Maintain the gold layer incrementally from the change feed, without a full recompute."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators.changes import (
    records_from_extract,
    filter_superseding_records,
    records_from_updates,
    get_latest_records,
)
from loanlake.operators.totals import merge_totals, gold_from_totals, segment_totals
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.scale.joins import join_unique
from loanlake.scale.pieces import (
    HASH_BUCKET,
    in_hash_buckets,
    choose_bucket_count,
    hash_bucket_of,
    find_buckets_for_loans,
)
from loanlake.scale.stored import Stored, store
from loanlake.schema import CORE_COLUMNS
from loanlake.sources.layers import refresh_gold, scan_layer
from loanlake.storage import files, scratch
from loanlake.storage.journal import Journal
from loanlake.storage.parquet import replace_table

log = logging.getLogger(__name__)


class _Ledger(NamedTuple):
    """Ledger metadata: the hash bucket count and the active batch IDs, oldest first."""

    pieces: int
    batches: list[int]


@dataclass(frozen=True)
class IncrementalGold:
    """Maintains the gold layer, its segment totals, and a ledger of the aggregated records.

    A refresh looks up each changed loan's previous record in the ledger and appends the new one.
    Only these two records are aggregated: the previous one is retracted from the totals and the
    new one is added. A batch is not committed until it is recorded in the journal, so an
    interrupted refresh is safe to retry.

    The ledger is hash-partitioned by ``loan_id``, and a refresh reads only the affected buckets.

    Attributes:
        max_folders: Compaction threshold. Once the ledger has this many batches, all but the
            first are compacted into the next batch. Folders that the journal no longer
            references may be expired.
    """

    spark: SparkSession
    root: str
    rules: Rules = DEFAULT_RULES
    max_folders: int = 20

    @property
    def gold_path(self) -> str:
        """Path to the gold layer."""
        return files.join(self.root, "gold")

    def start_from(self, loans: DataFrame) -> None:
        """Build the initial gold layer from the extract, deduplicated by ``loan_id``."""
        if self._journal().latest() is not None:
            raise FileExistsError(f"gold under {self.root} has already been started")
        ledger = _Ledger(pieces=choose_bucket_count(loans), batches=[0])
        records = records_from_extract(loans, CORE_COLUMNS).dropDuplicates(["loan_id"])
        self._enter(ledger, records)
        self._publish(
            ledger, segment_totals(self._scan(ledger.batches, records), self.rules)
        )

    def refresh(self, updates: DataFrame) -> int:
        """Apply a batch of updates and return the number of changed loans. Replays are no-ops."""
        ledger = self._ledger()
        with scratch.scope(self.spark):
            latest_updates = store(
                get_latest_records(records_from_updates(updates, CORE_COLUMNS))
            )
            current_records = self._standing(ledger, latest_updates)
            changes = store(
                filter_superseding_records(latest_updates.frame, current_records)
            )
            if not changes.row_count:
                return 0

            added = changes.frame.drop("replaced")
            retracted = changes.frame.where(F.isnotnull("replaced")).select(
                "replaced.*"
            )
            weighted = added.withColumn("weight", F.lit(1)).unionByName(
                retracted.withColumn("weight", F.lit(-1))
            )
            delta = segment_totals(
                weighted.where("NOT is_deleted"), self.rules, "weight"
            )
            totals = self._totals(ledger, like=delta)
            self._publish(self._extended(ledger, added), merge_totals(totals, delta))
        log.info("refreshed %s for %d changed loans", self.gold_path, changes.row_count)
        return changes.row_count

    def read(self) -> DataFrame:
        """Read the stored gold layer."""
        return scan_layer(self.spark, self.gold_path)

    def _standing(self, ledger: _Ledger, latest_updates: Stored) -> DataFrame:
        """Return the current ledger record for each updated loan, if one exists."""
        bucket_filter = in_hash_buckets(
            find_buckets_for_loans(latest_updates.frame, ledger.pieces)
        )
        entries = self._scan(ledger.batches, latest_updates.frame, bucket_filter)
        return get_latest_records(
            join_unique(entries, latest_updates, ["loan_id"], "semi")
        )

    def _extended(self, ledger: _Ledger, records: DataFrame) -> _Ledger:
        """Write the next batch, compacting at ``max_folders``, and return the updated ledger."""
        base_batch, *delta_batches = ledger.batches
        if len(ledger.batches) >= self.max_folders:
            records = get_latest_records(
                self._scan(delta_batches, records).union(records)
            )
            delta_batches = []
        updated_ledger = ledger._replace(
            batches=[base_batch, *delta_batches, ledger.batches[-1] + 1]
        )
        self._enter(updated_ledger, records)
        return updated_ledger

    def _enter(self, ledger: _Ledger, records: DataFrame) -> None:
        folder = self._folder("ledger", ledger.batches[-1])
        replace_table(
            records.select("*", hash_bucket_of(ledger.pieces)), folder, [HASH_BUCKET]
        )

    def _scan(
        self, batches: list[int], like: DataFrame, predicate: Column | str = "true"
    ) -> DataFrame:
        reader = self.spark.read.schema(
            f"{like.schema.toNullable().toDDL()}, {HASH_BUCKET} int"
        )
        reader = reader.option("basePath", files.join(self.root, "ledger"))
        entries = reader.parquet(*(self._folder("ledger", batch) for batch in batches))
        return entries.where(predicate).select(*like.columns)

    def _totals(self, ledger: _Ledger, like: DataFrame) -> DataFrame:
        folder = self._folder("totals", ledger.batches[-1])
        return self.spark.read.schema(like.schema).parquet(folder)

    def _publish(self, ledger: _Ledger, totals: DataFrame) -> None:
        replace_table(totals, self._folder("totals", ledger.batches[-1]))
        refresh_gold(
            gold_from_totals(self._totals(ledger, totals), self.rules), self.gold_path
        )
        self._journal().append({"ledger": ledger._asdict(), "rules": repr(self.rules)})

    def _ledger(self) -> _Ledger:
        entry = self._journal().latest()
        if entry is None:
            raise FileNotFoundError(f"no gold has been started under {self.root}")
        if entry["rules"] != repr(self.rules):
            raise ValueError(f"gold under {self.root} was built with {entry['rules']}")
        return _Ledger(**entry["ledger"])

    def _folder(self, table: str, batch: int) -> str:
        return files.join(self.root, table, f"batch={batch}")

    def _journal(self) -> Journal:
        return Journal(self.spark, files.join(self.root, "_refreshes"))
