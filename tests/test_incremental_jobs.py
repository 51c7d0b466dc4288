import pyarrow.parquet as pq
import pytest

from loanlake import Rules, summarize_book
from loanlake.plans.file_store import FileStore
from loanlake.plans.incremental_gold import IncrementalGold
from loanlake.plans.stored_book import StoredBook
from loanlake.schema import GOLD_COLUMNS
from loanlake.sources.tables import read_loans
from loanlake.storage.journal import Journal
from tests.books import (
    HEADER,
    csv_line,
    deletion,
    file_states,
    loan,
    loans_frame,
    update,
    updates_frame,
    write_files,
)
from tests.compare import assert_same_rows
from tests.sessions import SimulatedCrash, get_scratch_tables, stop

EXTRACT = [
    loan(1, loan_grade="C"),
    loan(1, loan_grade="C"),
    loan(2),
    loan(3, loan_grade="B", loan_int_rate=None),
    loan(4, person_age=7),
]
FIRST_BATCH = [update(10, 1, 6, loan_grade="D", loan_int_rate=20.0), deletion(11, 2, 6)]
LATE_BATCH = [
    update(20, 1, 5, loan_grade="G"),
    update(21, 2, 5),
    update(22, 4, 5, loan_amnt=1),
    update(23, 4, 5, loan_amnt=2),
    deletion(24, 99, 5),
]
FINAL_BOOK = [FIRST_BATCH[0], EXTRACT[3], LATE_BATCH[3]]


def run_with_crash_before_commit(monkeypatch, job, *args) -> None:
    """Run a job, simulating a crash after the data write but before the journal commit."""
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Journal, "append", stop)
        job(*args)


def test_files_are_ingested_exactly_once_across_runs_and_crashes(
    spark, tmp_path, monkeypatch
):
    lines = [HEADER, csv_line(1), csv_line(1), csv_line(2, loan_amnt=None)]
    root = tmp_path / "store"
    source = write_files(tmp_path / "source", {"b.csv": lines})
    store = FileStore(spark, str(root))
    assert store.load(source) == 1
    first_run_files = file_states(root / "records")

    new_files = {"a.csv": lines, "c [1]+.csv": [HEADER, *reversed(lines[1:])]}
    write_files(
        tmp_path / "source",
        new_files | {"b.csv": ["seen before, and never read again"]},
    )
    run_with_crash_before_commit(monkeypatch, store.load, source)
    assert store.records().count() == 3
    assert store.load(source) == 2
    assert first_run_files.items() <= file_states(root / "records").items()
    assert_same_rows(
        store.report(),
        [
            ("a.csv", "skipped", "b.csv", 0, 0),
            ("b.csv", "loaded", None, 3, 10_000),
            ("c [1]+.csv", "loaded", None, 3, 10_000),
        ],
    )

    files_before = file_states(root)
    assert store.load(source) == 0
    assert file_states(root) == files_before


def test_merge_handles_late_updates_crashes_and_replays(spark, tmp_path, monkeypatch):
    def read_current_loans():
        return table.read().select("loan_id", "loan_grade", "last_update_id")

    table = StoredBook(spark, str(tmp_path))
    table.start_from(loans_frame(spark, EXTRACT))
    assert table.merge(updates_frame(spark, FIRST_BATCH)) == 2
    assert not any("loan_grade=C" in path for path in table.read().inputFiles())

    run_with_crash_before_commit(
        monkeypatch, table.merge, updates_frame(spark, LATE_BATCH)
    )
    assert_same_rows(
        read_current_loans(), [(1, "D", 10), (3, "B", None), (4, "A", None)]
    )
    table.merge(updates_frame(spark, LATE_BATCH))
    assert_same_rows(read_current_loans(), [(1, "D", 10), (3, "B", None), (4, "A", 23)])

    files_before = file_states(tmp_path)
    assert table.merge(updates_frame(spark, FIRST_BATCH + LATE_BATCH)) == 0
    assert file_states(tmp_path) == files_before


def test_gold_refresh_matches_full_rebuild_after_crashes_and_replays(
    spark, tmp_path, monkeypatch
):
    gold = IncrementalGold(spark, str(tmp_path))
    gold.start_from(loans_frame(spark, EXTRACT))
    run_with_crash_before_commit(
        monkeypatch, gold.refresh, updates_frame(spark, FIRST_BATCH)
    )
    for batch in (FIRST_BATCH, LATE_BATCH):
        gold.refresh(updates_frame(spark, batch))
    rebuilt = summarize_book(loans_frame(spark, FINAL_BOOK))
    assert_same_rows(gold.read().select(*GOLD_COLUMNS), rebuilt)
    assert gold.read().where("loan_grade = 'B'").first().avg_interest_rate == 15.0

    files_before = file_states(tmp_path)
    assert gold.refresh(updates_frame(spark, FIRST_BATCH + LATE_BATCH)) == 0
    assert file_states(tmp_path) == files_before

    with pytest.raises(ValueError, match="built with"):
        IncrementalGold(spark, str(tmp_path), Rules(min_age=21)).refresh(
            updates_frame(spark, [])
        )


def test_single_update_rewrites_only_one_partition(spark, medium_dir, tmp_path):
    table = StoredBook(spark, str(tmp_path))
    table.start_from(read_loans(spark, medium_dir))
    before = file_states(tmp_path)
    row_count = table.read().count()
    scratch_tables = get_scratch_tables(spark)
    assert (
        table.merge(updates_frame(spark, [update(1, table.read().first().loan_id, 1)]))
        == 1
    )
    after = file_states(tmp_path)
    assert (
        before.items() <= after.items() and get_scratch_tables(spark) == scratch_tables
    )
    new_files = (
        path for path in after.keys() - before.keys() if path.endswith(".parquet")
    )
    assert sum(pq.read_metadata(path).num_rows for path in new_files) < row_count / 10
    assert (table.read().count(), table.read().where("last_update_id = 1").count()) == (
        row_count,
        1,
    )


def test_single_update_reads_only_one_ledger_partition(spark, medium_dir, tmp_path):
    gold = IncrementalGold(spark, str(tmp_path))
    gold.start_from(read_loans(spark, medium_dir))
    target_partition, *other_partitions = tmp_path.glob("ledger/*/piece=*")
    assert len(other_partitions) >= 10
    for path in (
        path for partition in other_partitions for path in partition.glob("*.parquet")
    ):
        path.write_bytes(b"unreadable on purpose")
    loan_id = pq.read_table(target_partition)["loan_id"][0].as_py()
    assert gold.refresh(updates_frame(spark, [deletion(1, loan_id, 1)])) == 1


def test_ledger_compaction_does_not_affect_later_refreshes(spark, tmp_path):
    gold = IncrementalGold(spark, str(tmp_path), max_folders=2)
    gold.start_from(loans_frame(spark, EXTRACT))
    for batch in (FIRST_BATCH[:1], FIRST_BATCH[1:], LATE_BATCH):
        gold.refresh(updates_frame(spark, batch))
    rebuilt = summarize_book(loans_frame(spark, FINAL_BOOK))
    assert_same_rows(gold.read().select(*GOLD_COLUMNS), rebuilt)
    assert Journal(spark, str(tmp_path / "_refreshes")).latest()["ledger"][
        "batches"
    ] == [0, 3]
