"""Persisted table of the current loan book, maintained by merging the change feed."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators.changes import (
    records_from_extract,
    filter_superseding_records,
    book_from_latest_records,
    records_from_updates,
    get_latest_records,
)
from loanlake.scale.joins import join_unique
from loanlake.scale.pieces import (
    HASH_BUCKET,
    in_hash_buckets,
    choose_bucket_count,
    hash_bucket_of,
    find_buckets_for_loans,
)
from loanlake.scale.stored import store
from loanlake.schema import LOANS_SCHEMA
from loanlake.sources.layers import GRADE
from loanlake.storage import files, scratch
from loanlake.storage.journal import Journal
from loanlake.storage.parquet import replace_table

log = logging.getLogger(__name__)

_COPY = "copy"
_METADATA_SCHEMA = (
    f"update_id long, updated_at timestamp_ntz, is_deleted boolean, {_COPY} int"
)


@dataclass(frozen=True)
class StoredBook:
    """Copy-on-write loan table, partitioned by grade and by hash bucket of ``loan_id``.

    A merge rewrites only the affected buckets to an unused copy, then commits the bucket-to-copy
    mapping to the journal, so an interruption leaves the previous snapshot readable. Cancelled
    loans remain as ``is_deleted`` tombstones so late-arriving older updates cannot restore them.
    """

    spark: SparkSession
    root: str

    def start_from(self, loans: DataFrame) -> None:
        """Replace the table contents with the extract, deduplicated by ``loan_id``."""
        num_buckets = choose_bucket_count(loans)
        entry = self._journal().latest()
        records = records_from_extract(loans.dropDuplicates(["loan_id"]))
        copy_id = self._write(
            records, num_buckets, in_use=entry["copies"] if entry else []
        )
        self._journal().append({"copies": [copy_id] * num_buckets})

    def merge(self, updates: DataFrame) -> int:
        """Merge a batch of updates idempotently and return the number of changed loans."""
        copies = self._copies()
        with scratch.scope(self.spark):
            latest_updates = store(
                get_latest_records(records_from_updates(updates))
            ).frame
            book = self._scan(
                copies, find_buckets_for_loans(latest_updates, len(copies))
            )
            versions = book.select("loan_id", "update_id", "updated_at").where(
                "update_id IS NOT NULL"
            )
            changes = store(
                filter_superseding_records(latest_updates, versions).drop("replaced")
            )
            if not changes.row_count:
                return 0

            changed_buckets = find_buckets_for_loans(changes.frame, len(copies))
            changed_ids = store(changes.frame.select("loan_id"))
            unchanged = join_unique(
                book.where(in_hash_buckets(changed_buckets)),
                changed_ids,
                ["loan_id"],
                "anti",
            )
            records = unchanged.select(*changes.frame.columns).union(changes.frame)
            new_id = self._write(records, len(copies), in_use=copies)
        new_copies = [
            new_id if i in changed_buckets else old_id
            for i, old_id in enumerate(copies)
        ]
        self._journal().append({"copies": new_copies})
        log.info("merged changes to %d loans into %s", changes.row_count, self.root)
        return changes.row_count

    def read(self) -> DataFrame:
        """Return the current loans, each with its ``last_update_id``."""
        copies = self._copies()
        return book_from_latest_records(self._scan(copies, range(len(copies))))

    def _copies(self) -> list[int]:
        """Return the ID of the active copy for each hash bucket."""
        entry = self._journal().latest()
        if entry is None:
            raise FileNotFoundError(f"stored book not found: {self.root}")
        return entry["copies"]

    def _scan(self, copies: list[int], buckets: Collection[int]) -> DataFrame:
        paths = [
            self._folder(copy_id) for copy_id in {copies[bucket] for bucket in buckets}
        ]
        reader = self.spark.read.schema(
            f"{LOANS_SCHEMA.toDDL()}, {_METADATA_SCHEMA}, {HASH_BUCKET} int"
        )
        reader = reader.option("basePath", str(self.root))
        is_current = F.expr(
            f"{_COPY} = get(array({', '.join(map(str, copies))}), {HASH_BUCKET})"
        )
        return reader.parquet(*paths).where(is_current & in_hash_buckets(buckets))

    def _write(
        self, records: DataFrame, num_buckets: int, in_use: Collection[int]
    ) -> int:
        """Overwrite the first unused copy and return its ID."""
        active_ids = set(in_use)
        copy_id = next(
            candidate for candidate in count() if candidate not in active_ids
        )
        replace_table(
            records.select("*", hash_bucket_of(num_buckets)),
            self._folder(copy_id),
            [GRADE, HASH_BUCKET],
        )
        return copy_id

    def _folder(self, copy_id: int) -> str:
        return files.join(self.root, f"{_COPY}={copy_id}")

    def _journal(self) -> Journal:
        return Journal(self.spark, files.join(self.root, "_merges"))
