"""Export the gold summary as a single CSV file for reporting tools."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanlake.operators.summary import gold_order
from loanlake.schema import EXPORT_COLUMNS, GOLD_SCHEMA
from loanlake.storage import files

# RFC 4180 quoting, preserving leading and trailing whitespace in values.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_gold_csv(gold_df: DataFrame, path: str) -> int:
    """Overwrite a directory with a single sorted CSV file and return its record count.

    A single write task is enough because gold has one row per segment regardless of loan volume.
    """
    sorted_df = (
        gold_df.repartition(1)
        .sortWithinPartitions(*gold_order())
        .select(*EXPORT_COLUMNS)
    )
    observation = Observation()
    observed_df = sorted_df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.options(maxRecordsPerFile=0, **_CSV_FORMAT).csv(
        str(path), mode="overwrite"
    )
    return observation.get["rows"]


def scan_gold_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export in file order, resolving columns by name and casting to the gold types."""
    files.require_exists(spark, path, "gold export")
    raw_df = spark.read.options(multiLine=True, mode="FAILFAST", **_CSV_FORMAT).csv(
        str(path)
    )
    missing_columns = [name for name in EXPORT_COLUMNS if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(
            f"gold export at {path} lacks the columns {', '.join(missing_columns)}"
        )
    return raw_df.select(
        *(F.col(name).cast(GOLD_SCHEMA[name].dataType) for name in EXPORT_COLUMNS)
    )


def with_row_numbers(export_df: DataFrame) -> DataFrame:
    """Add ``row_no``, the 1-based position of each record in the single export file."""
    return export_df.withColumn("row_no", F.monotonically_increasing_id() + 1)
