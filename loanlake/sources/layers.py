"""Read and write the processed and gold layers as Parquet, partitioned by loan grade."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlake.schema import GOLD_COLUMNS
from loanlake.sources.streamed_layer import StreamedLayer
from loanlake.storage import files
from loanlake.storage.parquet import replace_table

GRADE = "loan_grade"

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Written after the data. It marks the layer as complete and keeps an empty layer readable.
_SCHEMA_FILE = "_schema.json"

# Marker file that exists only while a partition swap is in progress.
_SWAP_FILE = "_swap.json"


class IncompleteLayerError(RuntimeError):
    """Raised when reading a layer whose write job did not finish."""


def write_processed(cleaned: DataFrame, path: str) -> int:
    """Overwrite the processed layer and return its row count."""
    return write_layer(rebalance_by_grade(cleaned), path)


def write_gold(gold_df: DataFrame, path: str) -> int:
    """Overwrite the gold layer and return its row count."""
    return write_layer(rebalance_by_grade(gold_df.select(*GOLD_COLUMNS)), path)


def refresh_gold(gold_df: DataFrame, path: str) -> int:
    """Like :func:`write_gold`, but keep an existing layer readable, even if interrupted."""
    spark = gold_df.sparkSession
    if not files.exists(spark, files.join(path, _SCHEMA_FILE)):
        return write_gold(gold_df, path)
    swap = GradeSwap.begin(spark, path)
    row_count = write_gold(gold_df, swap.staged)
    swap.commit(spark)
    return row_count


def rebalance_by_grade(rows: DataFrame) -> DataFrame:
    """Coalesce each small grade into one task and split large ones to even out file sizes."""
    return rows.hint("rebalance", GRADE)


def write_layer(rows: DataFrame, path: str) -> int:
    """Overwrite an entire layer, removing stale grade partitions, and return its row count."""
    row_count = replace_table(rows, path, partition_by=[GRADE])
    files.create_text(
        rows.sparkSession, files.join(path, _SCHEMA_FILE), rows.schema.json()
    )
    return row_count


def scan_layer(
    spark: SparkSession, path: str, grades: Sequence[str] | None = None
) -> DataFrame:
    """Read a complete layer, or only the given grade partitions. The grade is the last column.

    For a layer written by a stream, only committed batches are read.
    """
    files.require_exists(spark, path, "layer")
    streamed_layer = StreamedLayer(spark, path)
    df = (
        streamed_layer.read()
        if streamed_layer.has_batches()
        else _scan_batch_layer(spark, path)
    )
    if df.columns[-1] != GRADE:
        df = df.to(StructType(sorted(df.schema, key=lambda field: field.name == GRADE)))
    return df if grades is None else df.where(has_grade(grades))


def _scan_batch_layer(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read
    schema_file = files.join(path, _SCHEMA_FILE)
    if files.exists(spark, schema_file):
        reader = reader.schema(
            StructType.fromJson(json.loads(files.read_text(spark, schema_file)))
        )
    elif not files.exists(spark, files.join(path, "_SUCCESS")):
        raise IncompleteLayerError(f"layer is incomplete: {path}")

    swap = GradeSwap.pending(spark, path)
    if swap is None:
        return reader.parquet(str(path))
    staged_df = scan_layer(spark, swap.staged)
    live_df = reader.schema(staged_df.schema).parquet(str(path))
    return live_df.where(~has_grade(swap.outdated_grades(spark))).unionByName(staged_df)


def has_grade(grades: Sequence[str | None]) -> Column:
    """Build an exact-match grade predicate that is never null and supports partition pruning."""
    in_grades = F.col(GRADE).isin([grade for grade in grades if grade is not None])
    return F.when(F.col(GRADE).isNull(), None in grades).otherwise(in_grades)


def grade_folders(spark: SparkSession, path: str) -> dict[str | None, str]:
    """Map each grade in a layer to its partition directory name."""
    partition_dirs: dict[str | None, str] = {}
    for name in files.list_names(spark, path):
        column, _, value = name.partition("=")
        if column == GRADE:
            partition_dirs[
                None if value == _NULL_PARTITION_VALUE else unquote(value)
            ] = name
    return partition_dirs


def swap_staging_path(layer_path: str) -> str:
    """Return the directory that holds a layer's staged and replaced grade partitions."""
    return f"{layer_path}_swaps"


@dataclass(frozen=True)
class GradeSwap:
    """A crash-safe swap of a layer's grade partitions.

    New partitions are first written to ``staged``. Once :meth:`commit` starts, readers use the
    staged copy of any partition not yet moved, and the next swap completes this one if it is
    interrupted. Nothing is deleted: old partitions are moved to ``replaced`` and left to expire
    under the storage retention policy.
    """

    layer: str
    work: str
    folders: Sequence[str] = ()

    @classmethod
    def begin(cls, spark: SparkSession, layer_path: str) -> "GradeSwap":
        """Start a swap in a new working directory alongside the layer."""
        cls.finish_pending(spark, layer_path)
        layer_path = files.qualify_path(spark, layer_path)
        return cls(
            layer_path, files.join(swap_staging_path(layer_path), uuid.uuid4().hex)
        )

    @classmethod
    def finish_pending(cls, spark: SparkSession, layer_path: str) -> None:
        """Complete an interrupted swap, if any."""
        pending_swap = cls.pending(spark, layer_path)
        if pending_swap is not None:
            pending_swap._exchange(spark)

    @classmethod
    def pending(cls, spark: SparkSession, layer_path: str) -> "GradeSwap | None":
        """Return the layer's committed but unfinished swap, if any."""
        marker_path = files.join(layer_path, _SWAP_FILE)
        if not files.exists(spark, marker_path):
            return None
        return cls(**json.loads(files.read_text(spark, marker_path)))

    @property
    def staged(self) -> str:
        """The staging path for new partitions, to be written with :func:`write_layer`."""
        return files.join(self.work, "staged")

    def outdated_grades(self, spark: SparkSession) -> list[str | None]:
        """Return the grades whose stale partitions are still in the layer."""
        moved = files.list_names(spark, files.join(self.work, "replaced"))
        stale = set(self.folders).difference(moved)
        return [
            grade
            for grade, name in grade_folders(spark, self.layer).items()
            if name in stale
        ]

    def commit(
        self, spark: SparkSession, grades: Sequence[str | None] | None = None
    ) -> None:
        """Swap in the staged partitions for the given grades, or for all grades by default.

        A selected grade with no staged partition is removed from the layer.
        """
        partition_dirs = grade_folders(spark, self.layer) | grade_folders(
            spark, self.staged
        )
        selected = (
            partition_dirs.keys()
            if grades is None
            else partition_dirs.keys() & set(grades)
        )
        swap = GradeSwap(
            self.layer, self.work, sorted(partition_dirs[grade] for grade in selected)
        )
        files.create_text(
            spark, files.join(self.layer, _SWAP_FILE), json.dumps(asdict(swap))
        )
        swap._exchange(spark)

    def _exchange(self, spark: SparkSession) -> None:
        for name in self.folders:
            live_path = files.join(self.layer, name)
            staged_path = files.join(self.staged, name)
            replaced_path = files.join(self.work, "replaced", name)
            if not files.exists(spark, replaced_path):
                # For a new grade, an empty placeholder directory marks this step as done.
                files.make_folder(spark, live_path)
                files.rename(spark, live_path, replaced_path)
            if files.exists(spark, staged_path):
                files.rename(spark, staged_path, live_path)
        files.rename(
            spark,
            files.join(self.layer, _SWAP_FILE),
            files.join(self.work, "done.json"),
        )
