"""Read the lender's input tables: ``<name>.parquet`` files or directories in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlake.schema import (
    GUARANTORS_SCHEMA,
    LOANS_SCHEMA,
    ORIGINATORS_SCHEMA,
    UPDATES_SCHEMA,
)
from loanlake.sources.csv_files import CsvFiles, read_csv_files
from loanlake.storage import files


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan book extract. Rows with the same ``loan_id`` are exact duplicates."""
    return _read(spark, data_dir, "loans", LOANS_SCHEMA)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed. Rows with the same ``update_id`` are exact duplicates."""
    return _read(spark, data_dir, "loan_updates", UPDATES_SCHEMA)


def read_guarantors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan-to-guarantor mapping."""
    return _read(spark, data_dir, "loan_guarantors", GUARANTORS_SCHEMA)


def read_originators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan originators and their parent companies, one row per entity."""
    return _read(spark, data_dir, "originators", ORIGINATORS_SCHEMA)


def read_deliveries(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Read the loan CSV files as delivered."""
    return read_csv_files(spark, deliveries_path(data_dir))


def deliveries_path(data_dir: str) -> str:
    """Return the path of the table that stores the delivered CSV files, one row per line."""
    return files.join(data_dir, "loan_csv_lines.parquet")


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        files.join(data_dir, f"{table_name}.parquet")
    )
