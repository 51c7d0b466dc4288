"""Star schema of cleaned loans for drill-down from gold: one fact table and three dimensions.

Surrogate keys are derived deterministically from natural keys, so they are stable across loads
and the fact table gets its foreign keys without a join.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators.cleaning import clean_loans
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.scale.joins import lookup_join
from loanlake.scale.stored import Stored, store
from loanlake.schema import SEGMENT_KEYS
from loanlake.storage import files, scratch
from loanlake.storage.journal import Journal
from loanlake.storage.parquet import replace_table

log = logging.getLogger(__name__)

FACTS = "loan_facts"
DIMENSION_KEYS = {
    "segments": "segment_key",
    "originators": "originator_key",
    "dates": "date_key",
}

_NATURAL_KEYS = {
    "segments": SEGMENT_KEYS,
    "originators": ["originator_id"],
    "dates": ["issue_date"],
}
_DIMENSION_ATTRIBUTES = (
    *SEGMENT_KEYS,
    *("originator_id", "originator_name", "channel"),
    *("issue_date", "issue_quarter"),
)
_MEASURES = (
    "borrower_id",
    "loan_amnt",
    "loan_int_rate",
    "loan_status",
    "person_income",
    "loan_percent_income",
)


class ReferentialIntegrityError(RuntimeError):
    """Raised when a foreign key matches zero or multiple dimension rows. Nothing is published."""


@dataclass(frozen=True)
class ReportingStarSchema:
    """Star schema with blue-green loads. The journal records which of two copies is published."""

    spark: SparkSession
    root: str
    rules: Rules = DEFAULT_RULES

    def load(self, loans: DataFrame, originators: DataFrame) -> dict[str, int]:
        """Clean the loans, rebuild the fact table and add any new dimension members.

        Returns:
            The row count of each table.
        """
        entry = self._journal().latest()
        target_copy = "copy-b" if entry and entry["copy"] == "copy-a" else "copy-a"
        cleaned = clean_loans(loans, self.rules)
        with scratch.scope(self.spark):
            members = store(
                _build_dimension_members(cleaned, self.tables() if entry else {})
            ).frame
            tables = {
                FACTS: _build_fact_table(cleaned),
                "segments": _build_segment_dimension(members),
                "originators": _build_originator_dimension(members, originators),
                "dates": _build_date_dimension(members),
            }
            row_counts = {
                name: replace_table(table, files.join(self.root, target_copy, name))
                for name, table in tables.items()
            }
        _check_referential_integrity(self._tables(target_copy, row_counts))
        self._journal().append({"copy": target_copy, "rows": row_counts})
        log.info("published %s under %s", row_counts, self.root)
        return row_counts

    def tables(self) -> dict[str, Stored]:
        """Return the published fact and dimension tables, keyed by name."""
        entry = self._journal().latest()
        if entry is None:
            raise FileNotFoundError(f"no star has been published under {self.root}")
        return self._tables(**entry)

    def read(self) -> DataFrame:
        """Return the fact table joined to all three dimensions."""
        tables = self.tables()
        facts = tables[FACTS].frame
        for name, key in DIMENSION_KEYS.items():
            facts = lookup_join(facts, tables[name], [key])
        keys = DIMENSION_KEYS.values()
        return facts.select(
            "loan_id", *keys, *_DIMENSION_ATTRIBUTES, *_MEASURES, "source_rows"
        )

    def _tables(self, copy: str, rows: dict[str, int]) -> dict[str, Stored]:
        paths = {name: files.join(self.root, copy, name) for name in rows}
        read_parquet = self.spark.read.parquet
        return {
            name: Stored(read_parquet(path), rows[name], path)
            for name, path in paths.items()
        }

    def _journal(self) -> Journal:
        return Journal(self.spark, files.join(self.root, "_loads"))


def _segment_key() -> Column:
    # Hash JSON, which includes field names, so that nulls in different columns do not collide.
    return F.xxhash64(F.to_json(F.struct(*SEGMENT_KEYS), {"ignoreNullFields": "false"}))


def _originator_key() -> Column:
    return F.xxhash64(F.col("originator_id").cast("bigint"))


def _date_key() -> Column:
    date = F.col("issue_date")
    return F.zeroifnull(
        F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    )


def _build_fact_table(cleaned: DataFrame) -> DataFrame:
    keys = dict(
        zip(DIMENSION_KEYS.values(), (_segment_key(), _originator_key(), _date_key()))
    )
    keyed = cleaned.withColumns(keys)
    return keyed.groupBy("loan_id", *keys, *_MEASURES).agg(
        F.count("*").alias("source_rows")
    )


def _build_dimension_members(
    cleaned: DataFrame, published: dict[str, Stored]
) -> DataFrame:
    """Return distinct natural keys from the loans and published tables, tagged by ``dimension``."""
    dimension = F.coalesce(
        *(F.when(F.grouping(key[0]) == 0, n) for n, key in _NATURAL_KEYS.items())
    )
    key_columns = [column for key in _NATURAL_KEYS.values() for column in key]
    grouped = cleaned.groupingSets(list(_NATURAL_KEYS.values()), *key_columns)
    members = grouped.agg(dimension.alias("dimension"))
    for name in _NATURAL_KEYS.keys() & published.keys():
        current = published[name].frame.select(
            *_NATURAL_KEYS[name], F.lit(name).alias("dimension")
        )
        members = members.unionByName(current, allowMissingColumns=True)
    return members.distinct()


def _build_segment_dimension(members: DataFrame) -> DataFrame:
    segments = members.where(F.col("dimension") == "segments")
    return segments.select(_segment_key().alias("segment_key"), *SEGMENT_KEYS)


def _build_originator_dimension(
    members: DataFrame, originators: DataFrame
) -> DataFrame:
    member_ids = members.where(F.col("dimension") == "originators").select(
        "originator_id"
    )
    unmatched_ids = member_ids.join(originators, "originator_id", "anti")
    return originators.unionByName(unmatched_ids, allowMissingColumns=True).select(
        _originator_key().alias("originator_key"),
        "originator_id",
        "originator_name",
        "channel",
    )


def _build_date_dimension(members: DataFrame) -> DataFrame:
    date_range = F.sequence(F.min("issue_date"), F.max("issue_date"))
    with_null = F.array_append(
        F.coalesce(date_range, F.array()), F.lit(None).cast("date")
    )
    dates = members.agg(with_null.alias("days")).select(
        F.explode("days").alias("issue_date")
    )
    quarter = F.trunc("issue_date", "quarter").alias("issue_quarter")
    return dates.select(_date_key().alias("date_key"), "issue_date", quarter)


def _check_referential_integrity(tables: dict[str, Stored]) -> None:
    def find_violations(name: str, key: str) -> DataFrame:
        unique_keys = tables[name].frame.groupBy(key).count().where(F.col("count") == 1)
        unmatched = (
            tables[FACTS].frame.select(key).distinct().join(unique_keys, key, "anti")
        )
        return unmatched.select(F.lit(name), F.col(key).cast("bigint"))

    violation = reduce(
        DataFrame.union, (find_violations(*dim) for dim in DIMENSION_KEYS.items())
    ).first()
    if violation is not None:
        raise ReferentialIntegrityError(
            "the {} hold no single member with the key {}".format(*violation)
        )
