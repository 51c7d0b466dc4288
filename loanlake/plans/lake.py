"""Run the full lake pipeline, resume interrupted runs, and reconcile the layers."""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.loans import is_kept
from loanlake.operators.records import parse_typed_records
from loanlake.operators.summary import gold_summary
from loanlake.plans import stages
from loanlake.plans.stages import RowCounts
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.scale.stored import store
from loanlake.sources.csv_files import (
    describe_text_files,
    list_csv_files,
    read_csv_files,
)
from loanlake.sources.layers import scan_layer
from loanlake.storage import files
from loanlake.storage.journal import Journal

_RECONCILED_MEASURES = ("loan_count", "total_loan_amount", "defaulted_loans")

# Up to this many landed files are read by explicit path; above it, the whole raw layer is scanned.
_MAX_EXPLICIT_FOLDERS = 10_000


class ReconciliationError(RuntimeError):
    """Raised when totals differ between layers that must contain the same loans."""


@dataclass
class RunRecord:
    """A pipeline run's progress, as recorded in the lake's journal.

    Attributes:
        inputs: Fingerprint of the source files and rules.
        first_stage: The starting stage of the most recent attempt that had stages to run.
        finished: Row counts and output layer size for each completed stage.
    """

    inputs: str
    first_stage: str
    finished: dict[str, dict[str, Any]]

    @property
    def row_counts(self) -> RowCounts:
        """The row count of each layer built so far."""
        return {
            layer: count
            for stage in self.finished.values()
            for layer, count in stage["rows"].items()
        }


@dataclass(frozen=True)
class Lake:
    """The raw, processed, gold and export layers under one root folder."""

    spark: SparkSession
    root: str
    rules: Rules = DEFAULT_RULES

    def path(self, layer: str) -> str:
        """Return the path to the ``raw``, ``processed``, ``gold`` or ``export`` layer."""
        return files.join(self.root, layer)

    def read(self, layer: str) -> DataFrame:
        """Read the ``processed`` or ``gold`` layer. Fails if it is missing or incomplete."""
        return scan_layer(self.spark, self.path(layer))

    def land(self, source: str) -> DataFrame:
        """Add the source files to the raw layer and return metadata for each landed file."""
        spark, raw_path = self.spark, self.path("raw")
        raw_existed = files.exists(spark, raw_path)
        stages.land_raw(spark, source, raw_path)
        if not raw_existed:
            return describe_text_files(spark, [raw_path], raw_path)
        source_files = list_csv_files(spark, source)
        landed_files = list_csv_files(spark, raw_path).join(
            source_files, "file_name", "semi"
        )
        folders = [row.path for row in landed_files.take(_MAX_EXPLICIT_FOLDERS + 1)]
        scan_paths = folders if len(folders) <= _MAX_EXPLICIT_FOLDERS else [raw_path]
        return describe_text_files(spark, scan_paths, raw_path).join(
            source_files, "file_name", "semi"
        )

    def run(self, source: str) -> RunRecord:
        """Build all layers from the source, overwriting any previous output."""
        return self._run_remaining(source, self._identify(source), finished={})

    def resume(self, source: str) -> RunRecord:
        """Like :meth:`run`, but start from the first incomplete or invalidated stage.

        A stage is invalidated when the source, the rules or its output layer have changed.
        """
        fingerprint = self._identify(source)
        record = self.last_run()
        if record is None or record.inputs != fingerprint:
            return self._run_remaining(source, fingerprint, finished={})
        valid_stages = takewhile(
            lambda stage: stage[1]["size"] == self._size(stage[0]),
            record.finished.items(),
        )
        finished = dict(valid_stages)
        if finished.keys() == self.stages(source).keys():
            return record
        return self._run_remaining(source, fingerprint, finished)

    def last_run(self) -> RunRecord | None:
        """Return the latest run's record, whether or not it completed."""
        entry = self._journal().latest()
        return None if entry is None else RunRecord(**entry)

    def stages(self, source: str) -> Mapping[str, Callable[[], RowCounts | None]]:
        """Return the stages in execution order, keyed by output layer."""
        spark, rules = self.spark, self.rules
        raw_path, processed_path, gold_path, export_path = map(
            self.path, ("raw", "processed", "gold", "export")
        )
        return {
            "raw": lambda: stages.land_raw(
                spark, source, raw_path, keep_other_files=False
            ),
            "processed": lambda: stages.build_processed(
                spark, raw_path, processed_path, rules
            ),
            "gold": lambda: stages.build_gold(spark, processed_path, gold_path, rules),
            "export": lambda: stages.export_gold(
                spark, gold_path, export_path, preview_rows=0
            ),
        }

    def reconcile(self) -> DataFrame:
        """Recompute each layer's totals and fail if any differ among the post-cleaning layers."""
        raw = parse_typed_records(read_csv_files(self.spark, self.path("raw")))
        processed = self.read("processed")
        gold = self.read("gold")
        counts = store(layer_row_counts(raw, processed, gold, self.rules)).frame
        cleaned_totals = counts.where(F.col("layer") != "raw").collect()
        if (
            len(
                {
                    tuple(row[name] for name in _RECONCILED_MEASURES)
                    for row in cleaned_totals
                }
            )
            > 1
        ):
            raise ReconciliationError(
                f"layers under {self.root} disagree: {cleaned_totals}"
            )
        return counts

    def _run_remaining(
        self, source: str, fingerprint: str, finished: dict[str, dict[str, Any]]
    ) -> RunRecord:
        remaining = {
            name: run
            for name, run in self.stages(source).items()
            if name not in finished
        }
        for name in remaining:
            files.require_disjoint_paths(self.spark, source, self.path(name))
        journal = self._journal()
        record = RunRecord(
            fingerprint, first_stage=next(iter(remaining)), finished=finished
        )
        journal.append(asdict(record))
        for name, run_stage in remaining.items():
            row_counts = run_stage() or {}
            record.finished[name] = {"rows": row_counts, "size": self._size(name)}
            journal.append(asdict(record))
        return record

    def _identify(self, source: str) -> str:
        """Fingerprint the rules and the source file listing without reading file contents."""
        files.require_exists(self.spark, source, "source")
        listing = files.list_recursively(self.spark, source)
        file_count, digest = listing.agg(F.count("*"), files.listing_digest()).first()
        return f"{file_count} files, digest {digest}, {self.rules}"

    def _size(self, layer: str) -> list[int]:
        return list(files.usage(self.spark, self.path(layer)))

    def _journal(self) -> Journal:
        return Journal(self.spark, self.path("_runs"))


def layer_row_counts(
    raw: DataFrame, processed: DataFrame, gold: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute row, loan, principal and default totals for stored layers and intermediate results.

    The raw and cleaned totals share a single scan of the raw records.
    """

    def aggregate_layers(
        df: DataFrame, measure_exprs: tuple[str, ...], **layer_filters: Column
    ) -> DataFrame:
        def build_totals_struct(layer: str, predicate: Column) -> Column:
            sums = (
                F.zeroifnull(F.sum(F.when(predicate, F.expr(expr))))
                for expr in ("1", *measure_exprs)
            )
            fields = (
                total.alias(name)
                for total, name in zip(sums, ("row_count", *_RECONCILED_MEASURES))
            )
            return F.struct(F.lit(layer).alias("layer"), *fields)

        layer_totals = F.array(
            *(build_totals_struct(*item) for item in layer_filters.items())
        )
        return df.agg(layer_totals.alias("layers")).select(F.inline("layers"))

    include_all = F.lit(True)
    loan_measures = ("1", "loan_amnt", "loan_status")
    segment_measures = ("total_loans", "total_loan_amount", "defaulted_loans")
    return reduce(
        DataFrame.unionByName,
        [
            aggregate_layers(
                raw, loan_measures, raw=include_all, cleaned=is_kept(rules)
            ),
            aggregate_layers(processed, loan_measures, processed=include_all),
            aggregate_layers(
                gold_summary(processed, rules), segment_measures, gold=include_all
            ),
            aggregate_layers(gold, segment_measures, gold_reread=include_all),
        ],
    )
