import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanlake.plans import erasure
from loanlake.plans.erasure import TABLES, BookLake, RetainedCopyError
from loanlake.scale import settings
from loanlake.scale.id_sets import IdSet
from loanlake.schema import GUARANTORS_SCHEMA
from tests.books import (
    deletion,
    file_states,
    frame,
    loan,
    loans_frame,
    update,
    updates_frame,
    write_files,
)
from tests.compare import assert_same_rows
from tests.sessions import SimulatedCrash, configured, get_shuffle_write_bytes

LOANS = [loan(1, loan_int_rate=16.0)] * 2 + [
    loan(2),
    loan(3, loan_int_rate=None),
    loan(4),
]
UPDATES = [deletion(10, 1, 1), update(11, 2, 1, borrower_id=1), update(12, 4, 1)]
GUARANTORS = [(1, 3, None), (3, 1, None), (3, None, None), (4, 2, None)]


@pytest.fixture
def lake(spark, tmp_path) -> BookLake:
    book_lake = BookLake(spark, str(tmp_path))
    guarantors_df = frame(spark, GUARANTORS, GUARANTORS_SCHEMA)
    book_lake.fill(
        loans_frame(spark, LOANS), updates_frame(spark, UPDATES), guarantors_df
    )
    return book_lake


def erase(lake, *borrower_ids):
    return lake.erase(frame(lake.spark, zip(borrower_ids), "borrower_id long"))


def read_loan_ids_on_disk(directory) -> set[int]:
    tables = (pq.ParquetFile(path).read() for path in directory.rglob("*.parquet"))
    return {
        n
        for t in tables
        if "loan_id" in t.column_names
        for n in t["loan_id"].to_pylist()
    }


def test_erasure_removes_all_borrower_data_and_preserves_other_rows(lake, tmp_path):
    audit_rows = erase(lake, 1, 1, None).collect()
    assert_same_rows(
        [row for row in audit_rows if row.rows_after],
        [
            *(
                (table, loan_id, 1, 1)
                for table in ("loans", "processed")
                for loan_id in (3, 4)
            ),
            ("loan_updates", 4, 1, 1),
            ("loan_guarantors", 3, 2, 1),
            ("loan_guarantors", 4, 1, 1),
        ],
    )
    assert ("loans", 1, 2, 0) in audit_rows and read_loan_ids_on_disk(tmp_path) == {
        3,
        4,
    }
    assert_same_rows(
        lake.read("gold").select("total_loans", "avg_interest_rate"), [(2, 11.5)]
    )

    files_after_erasure = file_states(tmp_path)
    erase(lake, 1)
    assert file_states(tmp_path) == files_after_erasure
    erase(lake, 4)
    assert read_loan_ids_on_disk(tmp_path) == {3}

    write_files(tmp_path / "processed_swaps", {"replaced": ["kept by a compaction"]})
    with pytest.raises(RetainedCopyError):
        erase(lake, 3)


def test_erasure_recovers_from_crash_during_table_rewrite(lake, tmp_path, monkeypatch):
    def truncate_guarantors_and_crash(df, path):
        is_target = path == str(tmp_path / "loan_guarantors")
        original_replace_table(df.limit(0) if is_target else df, path)
        if is_target:
            raise SimulatedCrash

    original_replace_table = erasure.replace_table
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(erasure, "replace_table", truncate_guarantors_and_crash)
        erase(lake, 1)
    erase(lake, 1)
    assert [lake.read(table).count() for table in TABLES] == [2, 1, 2, 2]
    assert (
        read_loan_ids_on_disk(tmp_path) == {3, 4}
        and lake.read("gold").first().total_loans == 2
    )


@pytest.mark.parametrize("sizes", [{}, {settings.BROADCAST_ROWS: "20"}])
def test_erasure_does_not_shuffle_retained_rows(spark, tmp_path, sizes):
    note = F.concat(
        *(F.sha2(F.format_string(f"{n}-%d", "loan_id"), 512) for n in range(16))
    )
    loans_df = loans_frame(spark, map(loan, range(1000))).withColumn("loan_note", note)
    lake = BookLake(spark, str(tmp_path))
    lake.fill(loans_df, updates_frame(spark, []), frame(spark, [], GUARANTORS_SCHEMA))
    bytes_before = get_shuffle_write_bytes(spark)
    with configured(spark, sizes):
        erase(lake, *range(50))
    assert (
        get_shuffle_write_bytes(spark) - bytes_before
        < loans_df.agg(F.sum(F.length("loan_note"))).first()[0] / 4
    )
    assert read_loan_ids_on_disk(tmp_path) == set(range(50, 1000))
    assert_same_rows(lake.read("loans"), loans_df.where("loan_id >= 50"))
    assert_same_rows(
        lake.read("processed").select(*loans_df.columns), lake.read("loans")
    )


@pytest.mark.parametrize("broadcast_rows", ["-1", "2", "1000"])
def test_saturated_id_filter_preserves_unmatched_rows(spark, broadcast_rows):
    target_ids = range(-99, 99, 3)
    rows = [(n, key) for key in [None, *range(-100, 100)] for n in (1, 1, 2)]
    df = frame(spark, rows, "n int, key int")
    with configured(spark, {settings.BROADCAST_ROWS: broadcast_rows}):
        id_set = IdSet.of(frame(spark, zip([None, *target_ids] * 2), "id long"), "id")
        matched_df = id_set.matching(df, "key")
        unmatched_df = id_set.others(df, "key")
    assert_same_rows(
        matched_df.select("n", "key"), [row for row in rows if row[1] in target_ids]
    )
    assert_same_rows(
        unmatched_df.select("n", "key"),
        [row for row in rows if row[1] not in target_ids],
    )
