"""Erase borrower data from a lake's typed loan book and its derived tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators.cleaning import clean_loans
from loanlake.plans.stages import build_gold
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.scale.id_sets import IdSet
from loanlake.scale.settings import unless_set
from loanlake.scale.stored import store
from loanlake.sources.layers import (
    swap_staging_path,
    scan_layer,
    write_layer,
    write_processed,
)
from loanlake.storage import files, scratch
from loanlake.storage.journal import Journal
from loanlake.storage.parquet import replace_table

log = logging.getLogger(__name__)

TABLES = ("loans", "loan_updates", "loan_guarantors", "processed")

# An erasure writes each affected table twice, so the higher compression ratio is worth the cost.
_DENSE_FILES = {"spark.sql.parquet.compression.codec": "zstd"}

# Each task copying a layer sees few grade partitions. One open writer per grade avoids a sort.
_UNSORTED_COPY = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Per-loan counts compress so well that partitions sized by bytes would not fit in task memory.
_COUNTS_PER_TASK = 500_000


class RetainedCopyError(RuntimeError):
    """Raised when the lake retains old copies of data that an erasure cannot remove."""


@dataclass(frozen=True)
class BookLake:
    """The loan extract, change feed, guarantees, and processed and gold layers under one root.

    An erasure writes each affected table's remaining rows to a staging copy before overwriting the
    table from it. The journal tracks pending overwrites, so the next erasure completes an
    interrupted one. Neither copy contains erased rows afterwards.
    """

    spark: SparkSession
    root: str
    rules: Rules = DEFAULT_RULES

    def fill(self, loans: DataFrame, updates: DataFrame, guarantors: DataFrame) -> None:
        """Write the three input tables unchanged and build the processed and gold layers."""
        table_dfs = loans, updates, guarantors, clean_loans(loans, self.rules)
        with unless_set(self.spark, _DENSE_FILES):
            for name, df in zip(TABLES, table_dfs):
                write = write_processed if name == "processed" else replace_table
                write(df, files.join(self.root, name))
        self._finish([])

    def read(self, table: str) -> DataFrame:
        """Read one of ``TABLES`` or the ``gold`` layer."""
        return self._read(self.root, table)

    def erase(self, borrowers: DataFrame) -> DataFrame:
        """Delete the loans and guarantees of the given ``borrower_id``s, then rebuild gold.

        A loan is deleted if any of its rows in the extract or change feed references one of these
        borrowers. All other rows are unchanged, including their imputed rates.

        Returns:
            The ``rows_before`` and ``rows_after`` counts per ``table_name`` and ``loan_id``.

        Raises:
            RetainedCopyError: If folders replaced by a compaction or backfill still exist.
        """
        retained_path = swap_staging_path(files.join(self.root, "processed"))
        if files.usage(self.spark, retained_path).files:
            raise RetainedCopyError(
                f"expire the replaced folders under {retained_path} first"
            )
        if pending_tables := (self._journal().latest() or {}).get("due"):
            self._finish(pending_tables)

        counts_before = store(self._rows_per_loan("rows_before"))
        with scratch.scope(self.spark):
            erasure_ids = _Erased.of(
                borrowers, self.read("loans"), self.read("loan_updates")
            )
            pending_tables = [
                name for name in TABLES if self._holds_any(name, erasure_ids)
            ]
            for name in pending_tables:
                self._copy(erasure_ids.without(self.read(name)), self._spare, name)
        if pending_tables:
            self._journal().append({"due": pending_tables})
            self._finish(pending_tables)
        log.info("erased %d loans from %s", erasure_ids.loans.ids.row_count, self.root)

        counts = counts_before.frame.unionByName(
            self._rows_per_loan("rows_after"), allowMissingColumns=True
        )
        sums = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("rows_before", "rows_after")
        )
        num_partitions = counts_before.row_count // _COUNTS_PER_TASK + 1
        return (
            counts.repartition(num_partitions, "loan_id")
            .groupBy("table_name", "loan_id")
            .agg(*sums)
        )

    @property
    def _spare(self) -> str:
        return files.join(self.root, "_spare")

    def _holds_any(self, name: str, erasure_ids: "_Erased") -> bool:
        has_staging_copy = files.exists(
            self.spark, files.join(self._spare, name, "_SUCCESS")
        )
        folders = [self.root, self._spare] if has_staging_copy else [self.root]
        return any(
            erasure_ids.occurs_in(self._read(folder, name)) for folder in folders
        )

    def _finish(self, due: Sequence[str]) -> None:
        for name in due:
            self._copy(self._read(self._spare, name), self.root, name)
        processed_path, gold_path = (
            files.join(self.root, name) for name in ("processed", "gold")
        )
        build_gold(self.spark, processed_path, gold_path, self.rules)
        self._journal().append({"due": []})

    def _rows_per_loan(self, count_column: str) -> DataFrame:
        id_dfs = (
            self.read(n).select(F.lit(n).alias("table_name"), "loan_id") for n in TABLES
        )
        grouped = reduce(DataFrame.union, id_dfs).groupBy("table_name", "loan_id")
        return grouped.agg(F.count("*").alias(count_column))

    def _read(self, folder: str, name: str) -> DataFrame:
        path = files.join(folder, name)
        is_layer = name in ("processed", "gold")
        return (
            scan_layer(self.spark, path) if is_layer else self.spark.read.parquet(path)
        )

    def _copy(self, rows: DataFrame, folder: str, name: str) -> None:
        """Copy a stored table's rows. Layers are already clustered by grade and need no shuffle."""
        write = write_layer if name == "processed" else replace_table
        with unless_set(self.spark, _DENSE_FILES | _UNSORTED_COPY):
            write(rows, files.join(folder, name))

    def _journal(self) -> Journal:
        return Journal(self.spark, files.join(self.root, "_erasures"))


@dataclass(frozen=True)
class _Erased:
    """The borrower IDs and associated loan IDs to erase. Either set may be arbitrarily large."""

    borrowers: IdSet
    loans: IdSet

    @classmethod
    def of(
        cls, borrowers: DataFrame, loans: DataFrame, updates: DataFrame
    ) -> "_Erased":
        borrower_ids = IdSet.of(borrowers, "borrower_id")
        id_columns = ("loan_id", "borrower_id")
        id_pairs = loans.select(*id_columns).union(updates.select(*id_columns)).dropna()
        return cls(
            borrower_ids,
            IdSet.of(borrower_ids.matching(id_pairs, "borrower_id"), "loan_id"),
        )

    def occurs_in(self, rows: DataFrame) -> bool:
        return any(
            not ids.matching(rows, key).isEmpty() for key, ids in self._ids(rows)
        )

    def without(self, rows: DataFrame) -> DataFrame:
        remaining = rows
        for key, ids in self._ids(rows):
            remaining = ids.others(remaining, key)
        return remaining.to(rows.schema)

    def _ids(self, rows: DataFrame) -> list[tuple[str, IdSet]]:
        ids_by_column = {"loan_id": self.loans, "guarantor_id": self.borrowers}
        return [(key, ids) for key, ids in ids_by_column.items() if key in rows.columns]
