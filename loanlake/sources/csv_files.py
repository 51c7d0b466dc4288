"""Read delivered CSV files as numbered lines and store them in the raw layer.

The raw layer has one partition directory per source file, ``file_name=<name>``. A large file is
written as multiple part files so that no single task has to process all of it. Concatenating the
parts in numeric order reconstructs the file. Lines end with LF or CRLF.
"""

import re
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.scale.joins import lookup_join
from loanlake.scale.stored import Stored, store
from loanlake.schema import LINES_SCHEMA
from loanlake.storage import files

# Matches a part file path in the raw layer, capturing its directory and the escaped file name.
_RAW_PART_PATTERN = r"^(.*/file_name=([^/]+))/[^/]+$"

# Each broadcast metadata row avoids shuffling a whole file, which justifies a higher threshold.
_FILE_LIST_LEEWAY = 16

BYTE_ORDER_MARK = "\ufeff"

# Extensions of files that Hadoop decompresses on read.
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|gzip|bz2|zst|zstd|lz4|snappy|deflate)$"


class CsvFiles:
    """A set of CSV files.

    Attributes:
        lines: ``file_name``, ``line_no`` and ``line_text`` of every line, including headers.
    """

    def __init__(self, lines_df: DataFrame, headers: Stored | None = None) -> None:
        self.lines = lines_df
        self._headers = headers

    @property
    def headers(self) -> Stored:
        """Header metadata with one row per file, computed on first access.

        ``header_no`` and ``header_line`` describe the file's lowest-numbered line, and
        ``has_gaps`` indicates whether any line numbers are missing.
        """
        if self._headers is None:
            self._headers = store(_find_headers(self.lines), _FILE_LIST_LEEWAY)
        return self._headers

    def with_headers(self, headers_df: DataFrame) -> "CsvFiles":
        """Return the same lines with a version of :attr:`headers` that has additional columns."""
        return CsvFiles(self.lines, store(headers_df, _FILE_LIST_LEEWAY))

    def in_stored_order(self) -> DataFrame:
        """Return the lines to write, partitioned so that line order is preserved across tasks."""
        return self.lines.repartitionByRange("file_name", "line_no")

    def only(self, names_df: DataFrame) -> "CsvFiles":
        """Filter to the files whose ``file_name`` appears in ``names_df``."""
        headers = store(
            self.headers.frame.join(names_df, "file_name", "semi"), _FILE_LIST_LEEWAY
        )
        return CsvFiles(
            lookup_join(self.lines, headers, ["file_name"], "semi"), headers
        )


class _TextFiles(CsvFiles):
    """Files read as text, whose input splits can be written as part files without a shuffle."""

    def __init__(self, raw_df: DataFrame, splits: Stored) -> None:
        headers_df = splits.frame.where(F.col("first_no") == 1).select(
            "file_name",
            F.col("first_no").alias("header_no"),
            "header_line",
            F.lit(False).alias("has_gaps"),
        )
        lines_df = raw_df.withColumn(
            "line_text", _strip_carriage_return(F.col("line_text"))
        )
        super().__init__(lines_df, splits.narrowed_to(headers_df))
        self._as_stored, self._splits = raw_df, splits

    def in_stored_order(self) -> DataFrame:
        if (
            self._splits.fits_broadcast()
            and self._splits.frame.where("is_read_early").isEmpty()
        ):
            return self._as_stored
        return CsvFiles(self._as_stored).in_stored_order()


def list_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """List the ``file_name`` and ``path`` of each file in a source without reading its content."""
    files.require_exists(spark, source, "source")
    if _is_table(source):
        names_df = read_csv_files(spark, source).lines.select("file_name").distinct()
        return names_df.withColumn("path", F.lit(str(source)))
    return list_text_files(spark, [source], source).drop("version")


def list_text_files(spark: SparkSession, paths: Sequence[str], root: str) -> DataFrame:
    """List each file's ``file_name``, ``path`` and a ``version`` that changes if any part does."""
    file_name = _file_name(
        F.col("_metadata.file_path"), files.qualify_path(spark, root)
    )
    return (
        files.list_recursively(spark, *paths)
        .groupBy(
            file_name.alias("file_name"), logical_file_path(F.col("path")).alias("path")
        )
        .agg(files.listing_digest().alias("version"))
    )


def logical_file_path(path: Column) -> Column:
    """Map a raw part file to its partition directory, leaving other paths unchanged."""
    return F.regexp_replace(path, _RAW_PART_PATTERN, "$1")


def read_csv_files(
    spark: SparkSession, source: str, only: Sequence[Row] | None = None
) -> CsvFiles:
    """Read a CSV file, a directory of CSV files, a raw layer, or a ``.parquet`` table of lines.

    Args:
        only: The files to read, as rows from :func:`list_csv_files`. Other files are not scanned.
    """
    files.require_exists(spark, source, "source")
    if not _is_table(source):
        paths = [str(source)] if only is None else [row.path for row in only]
        return read_text_files(spark, paths, root=source)
    lines_df = spark.read.schema(LINES_SCHEMA).parquet(str(source))
    if only is not None:
        lines_df = lines_df.where(
            F.col("file_name").isin([row.file_name for row in only])
        )
    return CsvFiles(lines_df)


def read_text_files(spark: SparkSession, paths: Sequence[str], root: str) -> CsvFiles:
    """Read text files and assign line numbers without shuffling the lines.

    An initial scan counts the lines in each input split to determine its starting line number.
    Files outside a raw layer are named by their path relative to ``root``.
    """
    scan_df = _scan_text(spark, paths)
    splits = store(_index_splits(scan_df, root), _FILE_LIST_LEEWAY)
    offset = F.col("row_id") - F.col("first_row_id")

    def with_bounds_check(value: Column) -> Column:
        error = F.raise_error(
            F.concat("path", F.lit(" changed while it was being read"))
        )
        return F.when(offset.between(0, F.col("line_count") - 1), value).otherwise(
            error
        )

    raw_df = lookup_join(scan_df, splits, ["path", "split"], "left").select(
        with_bounds_check(F.col("file_name")).alias("file_name"),
        with_bounds_check(F.col("first_no") + offset).alias("line_no"),
        _restore_bom(F.col("line_text"), F.col("lost_mark") & (offset == 0)).alias(
            "line_text"
        ),
    )
    return _TextFiles(raw_df, splits)


def describe_text_files(
    spark: SparkSession, paths: Sequence[str], root: str
) -> DataFrame:
    """Return each file's header, line count and byte count (excluding line endings) in one scan."""
    return (
        _index_splits(_scan_text(spark, paths), root)
        .groupBy("file_name")
        .agg(
            F.max("header_line").alias("header_line"),
            F.sum("line_count").alias("line_count"),
            F.sum("byte_count").alias("byte_count"),
        )
    )


def write_raw(csv_files: CsvFiles, path: str, *, keep_other_files: bool = True) -> None:
    """Write files as is, overwriting earlier copies. Every line is newline-terminated."""
    (
        csv_files.in_stored_order()
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line_text")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_files else "static")
        .partitionBy("file_name")
        .text(str(path))
    )


def _is_table(source: str) -> bool:
    return str(source).rstrip("/").endswith(".parquet")


def _find_headers(lines_df: DataFrame) -> DataFrame:
    stats_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"),
        (F.max("line_no") - F.min("line_no") >= F.count("*")).alias("has_gaps"),
    )
    # Predicate pushdown lets the Parquet scan skip the text in nearly all row groups.
    candidates_df = lines_df.where(
        F.col("line_no") <= stats_df.agg(F.max("line_no")).scalar()
    )
    return candidates_df.join(stats_df, ["file_name", "line_no"]).withColumnsRenamed(
        {"line_no": "header_no", "line_text": "header_line"}
    )


def _scan_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with their input split and row ID, preserving any trailing CR.

    Row IDs are consecutive within a split.
    """
    escaped_paths = [files.escape_globs(path) for path in paths]
    text_df = _text_session(spark).read.text(
        escaped_paths, lineSep="\n", recursiveFileLookup=True
    )
    lines_df = text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        "monotonically_increasing_id()",
        "value",
    )
    # A union uses its left side's session, so this binds the result to the caller's session.
    # The optimizer prunes the empty side.
    empty_df = spark.sql(
        "SELECT '' path, 0L size, 0L split, 0L row_id, '' line_text LIMIT 0"
    )
    return empty_df.union(lines_df)


def _index_splits(scan_df: DataFrame, root: str) -> DataFrame:
    """Return one row per input split, with ``header_line`` set on each file's first split.

    Hadoop strips a leading byte order mark (BOM) on read. ``lost_mark`` detects this by comparing
    the file size with the total bytes in its lines.
    """
    file_window = Window.partitionBy("file_name").orderBy(
        _part_sort_key(F.col("path")), "split"
    )
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    bytes_read = F.sum(F.col("bytes") + F.col("line_count"))
    missing_bytes = F.col("size") - bytes_read.over(
        Window.partitionBy("file_name", "path")
    )
    bom_stripped = (
        (F.col("split") == 0)
        & (missing_bytes > 0)
        & ~F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    )
    first_line = _restore_bom(
        _strip_carriage_return(F.col("first_line")), F.col("lost_mark")
    )
    file_name = _file_name(
        F.col("path"), files.qualify_path(scan_df.sparkSession, root)
    )
    bom_bytes = F.col("lost_mark").cast("int") * len(BYTE_ORDER_MARK.encode())
    return (
        scan_df.groupBy("path", "size", "split")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.octet_length("line_text")).alias("bytes"),
            F.count_if(F.col("line_text").endswith("\r")).alias("returns"),
            F.min("row_id").alias("first_row_id"),
            F.min_by("line_text", "row_id").alias("first_line"),
        )
        .withColumn("file_name", file_name)
        .withColumn(
            "first_no", F.zeroifnull(F.sum("line_count").over(preceding_splits)) + 1
        )
        .withColumn(
            "is_read_early",
            F.col("first_row_id") < F.lag("first_row_id").over(file_window),
        )
        .withColumn("lost_mark", bom_stripped)
        .withColumn("byte_count", F.col("bytes") - F.col("returns") + bom_bytes)
        .withColumn("header_line", F.when(F.col("first_no") == 1, first_line))
        .drop("size", "bytes", "returns", "first_line")
    )


def _restore_bom(line: Column, bom_stripped: Column) -> Column:
    return F.when(bom_stripped, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line)


def _strip_carriage_return(line: Column) -> Column:
    stripped = F.substring(
        line.cast("binary"), F.lit(1), F.octet_length(line) - 1
    ).cast("string")
    return F.when(line.endswith("\r"), stripped).otherwise(line)


def _part_sort_key(path: Column) -> Column:
    """Build a sort key from the task ID and file counter in a raw part file's name."""
    task_id = F.regexp_extract(path, r"/part-([0-9]+)-[^/]*$", 1)
    file_counter = F.regexp_extract(path, r"[.-]c([0-9]+)\.[^/]*$", 1)
    return F.array(task_id.try_cast("long"), file_counter.try_cast("long"))


def _file_name(uri: Column, root: str) -> Column:
    scheme_pattern = "^[^:/]+:/+"
    path = F.regexp_replace(_unescape(uri), scheme_pattern, "/")
    root_length = len(re.sub(scheme_pattern, "/", files.join(root, "")))
    return (
        F.when(
            path.rlike(_RAW_PART_PATTERN),
            _unescape(F.regexp_extract(path, _RAW_PART_PATTERN, 2)),
        )
        .when(F.length(path) > root_length, F.substr(path, F.lit(root_length + 1)))
        .otherwise(F.substring_index(path, "/", -1))
    )


def _unescape(text: Column) -> Column:
    """Decode percent-encoding, preserving plus signs because they are literal in paths."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _text_session(spark: SparkSession) -> SparkSession:
    """Clone the session and pin the settings that control text input splits.

    Line numbering requires identical splits in every scan, even if the configuration or executor
    count changes between scans. Parsing costs far more than opening a file, so splits are also
    kept smaller and more uniform than with Spark's defaults.
    """
    defaults = {
        "spark.sql.files.minPartitionNum": 4 * spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": "256k",
    }
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (defaults | spark.conf.getAll).items():
        if inherited_conf.get(key) != value:
            # Application-level settings cannot be set on a session, and already apply to it.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session
