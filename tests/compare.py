"""Assertion helpers for comparing results with each other and with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("loans", "loan_updates", "loan_csv_lines", "loan_guarantors", "originators")

# Published metrics use exact rounding, so they are compared without a tolerance.
_ROUNDED_COLUMNS = {"avg_loan_amount", "avg_person_income", "avg_loan_percent_income"}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{source}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the SQL result, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    for name in _ROUNDED_COLUMNS.intersection(actual.column_names):
        assert sorted(map(repr, actual[name].to_pylist())) == sorted(
            map(repr, expected[name].to_pylist())
        )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs hold the same multiset of rows, within floating-point tolerance."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        doubles = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
        return [
            "" if isinstance(value, float) else repr(value) for value in row
        ], doubles

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected_rows), key=sort_key)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
