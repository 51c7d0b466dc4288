"""Builders for small synthetic loan datasets used in tests."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlake import schema
from loanlake.sources.csv_files import CsvFiles

HEADER = ",".join(["loan_id", *schema.CORE_COLUMNS])

_SCHEMAS = {
    "loans": schema.LOANS_SCHEMA,
    "loan_updates": schema.UPDATES_SCHEMA,
    "loan_csv_lines": schema.LINES_SCHEMA,
    "loan_guarantors": schema.GUARANTORS_SCHEMA,
    "originators": schema.ORIGINATORS_SCHEMA,
}


def loan(loan_id: int, **changes: object) -> dict:
    """Build a valid, performing loan whose ``borrower_id`` defaults to its ``loan_id``."""
    return {
        "loan_id": loan_id,
        "borrower_id": loan_id,
        "originator_id": 1,
        "issue_date": date(2022, 1, 10),
        "reported_at": datetime(2022, 3, 1),
        "received_at": datetime(2022, 3, 2),
        "person_age": 30,
        "person_income": 50_000,
        "person_emp_length": 5.0,
        "loan_intent": "EDUCATION",
        "loan_grade": "A",
        "loan_amnt": 5_000,
        "loan_int_rate": 10.0,
        "loan_status": 0,
        "loan_percent_income": 0.1,
        "housing": "OWNER",
        "loan_note": None,
    } | changes


def update(update_id: int, loan_id: int, month: int, **changes: object) -> dict:
    """Build an upsert record reported and received on the first day of ``month`` in 2023."""
    timestamp = datetime(2023, month, 1)
    metadata = {"update_id": update_id, "change_type": "upsert"}
    return (
        loan(loan_id, reported_at=timestamp, received_at=timestamp) | metadata | changes
    )


def deletion(update_id: int, loan_id: int, month: int) -> dict:
    """Build a delete record with only ids and timestamps."""
    metadata_columns = ("update_id", "loan_id", "reported_at", "received_at")
    record = update(update_id, loan_id, month)
    return {name: record[name] for name in metadata_columns} | {"change_type": "delete"}


def csv_line(loan_id: int, **changes: object) -> str:
    """Format a loan as a CSV line matching ``HEADER``."""
    record = loan(loan_id, **changes)
    return ",".join(
        "" if record[n] is None else str(record[n]) for n in HEADER.split(",")
    )


def frame(spark: SparkSession, rows: Iterable, columns: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    spark_schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    return spark.createDataFrame(_to_arrow_table(rows, spark_schema), spark_schema)


def loans_frame(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the loans schema."""
    return frame(spark, rows, schema.LOANS_SCHEMA)


def updates_frame(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the change feed schema."""
    return frame(spark, rows, schema.UPDATES_SCHEMA)


def numbered_lines(contents: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Return a (file name, line number, line) tuple for each line of the given files."""
    return [
        (name, *line)
        for name, lines in contents.items()
        for line in enumerate(lines, 1)
    ]


def csv_files(spark: SparkSession, contents: Mapping[str, Sequence[str]]) -> CsvFiles:
    """Build ``CsvFiles`` from a mapping of file names to lines."""
    return CsvFiles(frame(spark, numbered_lines(contents), schema.LINES_SCHEMA))


def write_files(directory: Path, contents: Mapping[str, Sequence[str]]) -> str:
    """Write CSV files to a directory and return its path."""
    for name, lines in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def write_table(path: Path, table: str, rows: Iterable) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, _SCHEMAS[table]), path)


def write_tables(directory: Path, **tables: Iterable) -> str:
    """Write all input tables to a directory. Omitted tables are written empty."""
    for table in _SCHEMAS:
        write_table(directory / f"{table}.parquet", table, tables.get(table, []))
    return str(directory)


def file_states(directory: Path | str) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of every file under a directory."""
    paths = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path): (path.stat().st_size, path.stat().st_mtime_ns) for path in paths}


def _to_arrow_table(rows: Iterable, spark_schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
