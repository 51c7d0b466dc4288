"""Streaming jobs over the loan change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanlake.functions.loans import is_default, is_delete
from loanlake.functions.times import MICROS_PER_DAY, micros_between
from loanlake.operators.cleaning import kept_rows
from loanlake.rules import DEFAULT_RULES, Rules
from loanlake.scale.joins import join_on
from loanlake.scale.stored import store
from loanlake.schema import SEGMENT_KEYS
from loanlake.streaming.repeats import once_each, deduplicate_locally
from loanlake.streaming.upserts import UpsertTable

SALTS = 8

_STATE_VALUES = ("loan_grade", "loan_status", "loan_amnt", "loan_int_rate")


def upsert_latest_states(updates: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Build a writer that upserts each changed loan's latest state and first default time.

    Both are min/max aggregates, so duplicates and out-of-order updates do not affect them.
    """
    state = F.struct(
        F.col("update_id").alias("last_update_id"),
        F.col("reported_at").alias("last_reported_at"),
        is_delete().alias("is_deleted"),
        *(F.when(~is_delete(), F.col(name)).alias(name) for name in _STATE_VALUES),
    )
    latest = updates.groupBy("loan_id").agg(
        F.max_by(state, F.struct("reported_at", "update_id")).alias("state"),
        F.min(F.when(_reports_default(), F.col("reported_at"))).alias(
            "first_default_at"
        ),
    )
    return table.sink(
        latest.select("loan_id", "state.*", "first_default_at"), ["loan_id"]
    )


def watchlist_alerts(
    updates: DataFrame,
    watchlist: DataFrame,
    rules: Rules = DEFAULT_RULES,
    num_salts: int = SALTS,
) -> DataFrame:
    """Return a deduplicated stream of updates that report a default in a watchlist segment.

    Args:
        num_salts: Number of salt buckets per segment when the watchlist is not broadcast.
    """
    rate = F.col("default_rate_pct").alias("segment_default_rate_pct")
    stored_watchlist = store(watchlist.select(*SEGMENT_KEYS, rate))
    defaults = kept_rows(updates.where(_reports_default()), rules)
    candidates = defaults.select(
        "update_id", "loan_id", "reported_at", *SEGMENT_KEYS, "loan_amnt"
    )
    if stored_watchlist.fits_broadcast():
        segments = F.broadcast(stored_watchlist.frame)
        join_keys = SEGMENT_KEYS
    else:
        segments = _replicate_across_salts(stored_watchlist.frame, num_salts)
        join_keys = (*SEGMENT_KEYS, "salt")
    alerts = join_on(
        _with_salt(candidates, num_salts),
        segments,
        join_keys,
        "inner",
        match_nulls=True,
    )
    return once_each(alerts.drop("salt"), "update_id")


def early_defaults(
    loans: DataFrame, updates: DataFrame, within_days: int = 90, num_salts: int = SALTS
) -> DataFrame:
    """Return a stream of defaults reported soon after the loan was reported as performing.

    Either side may arrive first. A performing loan is buffered in the first join's state and is
    replicated to a salt bucket of the second join only when a default has that salt. Most loans
    never default and are never replicated.

    Args:
        num_salts: Number of salt buckets for each loan's updates. Must not change when resuming
            from a checkpoint.
    """
    performing_loans = loans.where(
        (F.col("loan_status") == 0) & F.isnotnull("reported_at")
    ).select(
        "loan_id", "originator_id", "loan_grade", F.col("reported_at").alias("sound_at")
    )
    defaults = updates.where(_reports_default()).select(
        "update_id", "loan_id", F.col("reported_at").alias("defaulted_at")
    )
    elapsed_micros = micros_between(F.col("sound_at"), F.col("defaulted_at"))
    elapsed_days = F.call_function("div", elapsed_micros, F.lit(MICROS_PER_DAY)).cast(
        "int"
    )
    active_salts = _with_salt(
        deduplicate_locally(defaults, "update_id"), num_salts
    ).select("loan_id", "salt")
    return (
        once_each(performing_loans, "loan_id")
        .join(active_salts.distinct(), "loan_id")
        .join(
            _with_salt(once_each(defaults, "update_id"), num_salts), ["loan_id", "salt"]
        )
        .where(elapsed_micros.between(0, within_days * MICROS_PER_DAY))
        .select(
            "update_id",
            "loan_id",
            "originator_id",
            "loan_grade",
            "defaulted_at",
            elapsed_days.alias("days_to_default"),
        )
    )


def append_to_table(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends a stream to a Parquet table with exactly-once semantics."""
    return stream.writeStream.format("parquet").option("path", str(path))


def _reports_default() -> Column:
    return is_default() & ~is_delete()


def _with_salt(updates: DataFrame, num_salts: int) -> DataFrame:
    return updates.withColumn("salt", F.pmod(F.hash("update_id"), F.lit(num_salts)))


def _replicate_across_salts(rows: DataFrame, num_salts: int) -> DataFrame:
    return rows.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
