"""Apply the change data capture (CDC) feed to the loan book.

For each loan, any update takes precedence over the extract row, a later ``reported_at`` over an
earlier one, and ties go to the higher ``update_id``. Results do not depend on arrival order.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.loans import is_delete
from loanlake.functions.times import received_before
from loanlake.scale.ordered import OrderedGroups
from loanlake.schema import LOANS_SCHEMA

BOOK_VALUE_COLUMNS = tuple(name for name in LOANS_SCHEMA.names if name != "loan_id")

_TRACKED_COLUMNS = ("loan_grade", "loan_status", "loan_int_rate")


def records_from_extract(
    loans: DataFrame, columns: Sequence[str] = BOOK_VALUE_COLUMNS
) -> DataFrame:
    """Convert extract rows to the :func:`records_from_updates` schema, with null ``update_id``."""
    return loans.select(
        "loan_id",
        *columns,
        F.lit(None).cast("long").alias("update_id"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(False).alias("is_deleted"),
    )


def records_from_updates(
    updates: DataFrame, columns: Sequence[str] = BOOK_VALUE_COLUMNS
) -> DataFrame:
    """Select ``loan_id``, the given columns, ``update_id``, ``updated_at`` and ``is_deleted``."""
    return updates.select(
        "loan_id",
        *columns,
        "update_id",
        F.col("reported_at").alias("updated_at"),
        is_delete().alias("is_deleted"),
    )


def union_records(
    loans: DataFrame, updates: DataFrame, columns: Sequence[str] = BOOK_VALUE_COLUMNS
) -> DataFrame:
    """Union the extract and update records, keeping duplicates."""
    return records_from_extract(loans, columns).unionByName(
        records_from_updates(updates, columns)
    )


def precedence() -> Column:
    """Return the sort key for a loan's records. Extract rows have null fields and sort first."""
    return F.struct("updated_at", "update_id")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each loan, which may be a deletion.

    Uses an aggregation rather than a window, so a skewed ``loan_id`` is reduced to one row per
    task before the shuffle.
    """
    record = F.struct(*(name for name in records.columns if name != "loan_id"))
    latest_records = records.groupBy("loan_id").agg(
        F.max_by(record, precedence()).alias("winner")
    )
    return latest_records.select("loan_id", "winner.*")


def filter_superseding_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep incoming records that supersede the existing record, which is added as ``replaced``.

    Both inputs have at most one row per loan. Loans with no existing record are kept.
    """
    existing_lookup = existing.select(
        "loan_id",
        precedence().alias("to_beat"),
        F.struct(*existing.columns).alias("replaced"),
    )
    joined = incoming.join(existing_lookup, "loan_id", "left")
    return joined.where(F.isnull("to_beat") | (precedence() > F.col("to_beat"))).drop(
        "to_beat"
    )


def current_book(
    loans: DataFrame, updates: DataFrame, columns: Sequence[str] = BOOK_VALUE_COLUMNS
) -> DataFrame:
    """Apply all updates and return one row per remaining loan, with its ``last_update_id``."""
    return book_from_latest_records(
        get_latest_records(union_records(loans, updates, columns)), columns
    )


def book_from_latest_records(
    latest_records: DataFrame, columns: Sequence[str] = BOOK_VALUE_COLUMNS
) -> DataFrame:
    """Build the loan book from each loan's latest record, excluding deleted loans."""
    return latest_records.where(~F.col("is_deleted")).select(
        "loan_id", *columns, F.col("update_id").alias("last_update_id")
    )


def book_as_of(
    loans: DataFrame,
    updates: DataFrame,
    as_of: datetime,
    columns: Sequence[str] = BOOK_VALUE_COLUMNS,
) -> DataFrame:
    """Return a point-in-time snapshot of the loan book from records received before ``as_of``."""
    is_received = received_before(as_of)
    return current_book(loans.where(is_received), updates.where(is_received), columns)


def compute_batch_boundaries(df: DataFrame, num_batches: int) -> list[datetime]:
    """Return the ``received_at`` boundaries that split a backlog into batches of similar size."""
    if num_batches < 2:
        return []
    quantiles = [i / num_batches for i in range(1, num_batches)]
    return (
        df.agg(F.percentile_approx("received_at", quantiles, accuracy=100)).first()[0]
        or []
    )


def split_into_arrival_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog into consecutive batches by ``received_at``."""
    batches, remaining = [], df
    for boundary in compute_batch_boundaries(df, num_batches):
        batches.append(remaining.where(received_before(boundary)))
        remaining = df.where(~received_before(boundary))
    return [*batches, remaining]


def build_version_history(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each loan's grade, status and rate, with numbered versions.

    Consecutive records with equal values form one version. A deletion closes the current version
    without opening a new one.
    """
    records = union_records(
        loans, updates, ["reported_at", *_TRACKED_COLUMNS]
    ).distinct()
    is_deleted = F.col("is_deleted")
    state = F.struct(F.when(~is_deleted, F.struct(*_TRACKED_COLUMNS)).alias("values"))
    versions = (
        OrderedGroups.of(records, ["loan_id"], ["updated_at", "update_id"])
        .scan(previous={"state_before": state})
        .where(~F.col("state_before").eqNullSafe(state))
        .scan(
            running={"version_no": (~is_deleted).cast("int")},
            following={"successor": F.struct("reported_at")},
        )
    )
    return versions.frame.where(~is_deleted).select(
        "loan_id",
        F.col("version_no").cast("int"),
        *_TRACKED_COLUMNS,
        F.col("reported_at").alias("valid_from"),
        F.col("successor.reported_at").alias("valid_to"),
        F.col("successor").isNull().alias("is_current"),
    )
