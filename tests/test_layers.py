from itertools import count

import pytest

from loanlake import clean_loans, summarize_book
from loanlake.plans import maintenance, stages
from loanlake.plans.maintenance import CompactionError, compact_layer, rebuild_grade
from loanlake.schema import EXPORT_COLUMNS, GOLD_COLUMNS
from loanlake.sources.export import export_gold_csv
from loanlake.sources.layers import (
    IncompleteLayerError,
    grade_folders,
    refresh_gold,
    scan_layer,
    write_gold,
    write_layer,
    write_processed,
)
from loanlake.sources.tables import read_loans
from loanlake.storage import files
from tests.books import file_states, loan, loans_frame, write_files
from tests.compare import assert_same_rows
from tests.sessions import SimulatedCrash, configured


def make_cleaned_loans(spark, grades):
    return clean_loans(
        loans_frame(spark, [loan(n, loan_grade=g) for n, g in enumerate(grades)])
    )


def write_fragmented_layer(spark, path) -> list:
    write_layer(
        make_cleaned_loans(spark, ["A", "A", "A", None] * 12).repartition(4), str(path)
    )
    return scan_layer(spark, str(path)).collect()


def test_rerun_removes_stale_partitions_even_in_dynamic_overwrite_mode(spark, tmp_path):
    write_processed(make_cleaned_loans(spark, ["A", "B"]), str(tmp_path))
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert (
            write_processed(
                make_cleaned_loans(spark, ["B", "B ", "01", None]), str(tmp_path)
            )
            == 4
        )
    assert set(grade_folders(spark, str(tmp_path))) == {"B", "B ", "01", None}


def test_scan_prunes_partitions_by_grade(spark, tmp_path):
    write_processed(make_cleaned_loans(spark, ["A", "E", "e", None]), str(tmp_path))
    for pruned_file in tmp_path.glob("loan_grade=[!E]*/*.parquet"):
        pruned_file.write_bytes(b"unreadable on purpose")
    result = scan_layer(spark, str(tmp_path), grades=["E", "F"]).select(
        "loan_id", "loan_grade"
    )
    assert_same_rows(result, [(1, "E")])


def test_scan_rejects_partially_written_layer(spark, tmp_path):
    make_cleaned_loans(spark, ["A"]).drop("loan_grade").write.parquet(
        str(tmp_path / "loan_grade=A")
    )
    with pytest.raises(IncompleteLayerError):
        scan_layer(spark, str(tmp_path))


def test_scan_reads_layer_written_by_plain_spark(spark, tmp_path):
    make_cleaned_loans(spark, ["A", "B"]).write.parquet(
        str(tmp_path), "overwrite", "loan_grade"
    )
    assert scan_layer(spark, str(tmp_path), grades=["B"]).count() == 1


def test_export_writes_single_sorted_csv(spark, tmp_path, capsys):
    loans = [
        loan(1, loan_grade="B ", loan_intent='a,"b"'),
        loan(2, loan_grade=None, loan_status=None),
        loan(3, loan_intent=" É", loan_status=1),
    ]
    write_gold(summarize_book(loans_frame(spark, loans)), str(tmp_path / "gold"))
    row_counts = stages.export_gold(
        spark, str(tmp_path / "gold"), str(tmp_path / "export")
    )
    assert row_counts == {"gold": 3, "export": 3}
    assert "avg_loan_percent_income" in capsys.readouterr().out
    (csv_path,) = (tmp_path / "export").glob("*.csv")
    assert csv_path.read_text(encoding="utf-8").splitlines() == [
        ",".join(EXPORT_COLUMNS),
        "low, É,1,0,1,100.0,5000.0,5000,10.0,50000.0,0.1,true,A",
        'low,"a,""b""",1,1,0,0.0,5000.0,5000,10.0,50000.0,0.1,false,B ',
        "low,EDUCATION,1,,,,5000.0,5000,10.0,50000.0,0.1,false,",
    ]

    export_gold_csv(summarize_book(loans_frame(spark, [])), str(tmp_path / "export"))
    (csv_path,) = (tmp_path / "export").glob("*.csv")
    assert csv_path.read_text().splitlines() == [",".join(EXPORT_COLUMNS)]


def test_gold_values_round_trip_through_csv_export(spark, odd_dir, tmp_path):
    with_line_break = loans_frame(spark, [loan(0, loan_intent="two\nlines")])
    gold = summarize_book(read_loans(spark, odd_dir).union(with_line_break))
    export_gold_csv(gold, str(tmp_path))
    report = stages.load_report(spark, str(tmp_path))
    assert set(report.select(*GOLD_COLUMNS).collect()) == set(gold.collect())


def test_load_report_rejects_missing_export_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stages.load_report(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="loan_grade"):
        stages.load_report(
            spark, write_files(tmp_path, {"a.csv": [",".join(EXPORT_COLUMNS[:-1])]})
        )


def test_backfill_overwrites_one_partition_and_imputes_global_mean_rate(
    spark, tmp_path
):
    layer_path = str(tmp_path / "processed")
    write_processed(make_cleaned_loans(spark, ["A", "D", "D", "E"]), layer_path)
    grade_a_files = file_states(f"{layer_path}/loan_grade=A")
    loans = [
        loan(7, loan_int_rate=20.0),
        loan(8, loan_grade="D", loan_int_rate=None),
        loan(9, loan_grade="F/1", loan_int_rate=30.0),
    ]
    for grade, expected_count in (("D", 1), ("D", 1), ("E", 0), ("F/1", 1)):
        assert (
            rebuild_grade(loans_frame(spark, loans), layer_path, grade)
            == expected_count
        )
    result = scan_layer(spark, layer_path).select(
        "loan_id", "loan_grade", "loan_int_rate"
    )
    assert_same_rows(result, [(0, "A", 10.0), (8, "D", 25.0), (9, "F/1", 30.0)])
    assert file_states(f"{layer_path}/loan_grade=A") == grade_a_files


def test_compaction_rewrites_partitions_to_target_file_size(spark, tmp_path):
    layer_path = tmp_path / "processed"
    expected_rows = write_fragmented_layer(spark, layer_path)
    partition_bytes = sum(
        path.stat().st_size for path in layer_path.glob("loan_grade=A/*.parquet")
    )
    split_report = compact_layer(
        spark, str(layer_path), target_bytes=partition_bytes // 2 + 1
    )
    assert split_report.where("loan_grade = 'A'").first()[-2:] == (4, 2)
    report = compact_layer(spark, str(layer_path)).drop("files_before")
    assert_same_rows(report, [("A", 36, 180_000, 1), (None, 12, 60_000, 1)])
    assert_same_rows(scan_layer(spark, str(layer_path)), expected_rows)

    compacted_files = file_states(tmp_path)
    compact_layer(spark, str(layer_path))
    assert file_states(tmp_path) == compacted_files


def test_compaction_processes_all_partitions_in_batches(spark, tmp_path):
    layer_path = str(tmp_path / "processed")
    grades = [None, "A", "B", "C", "D"]
    write_layer(
        make_cleaned_loans(spark, grades * 16).repartition(2, "loan_id"), layer_path
    )
    report = compact_layer(spark, layer_path, grades_per_pass=2)
    assert_same_rows(report, [(grade, 16, 80_000, 2, 1) for grade in grades])


def test_gold_refresh_is_atomic(spark, tmp_path, monkeypatch):
    def read_totals() -> set:
        return {
            (row.loan_grade, row.total_loans)
            for row in scan_layer(spark, gold_path).collect()
        }

    def rename_and_snapshot(session, source, target):
        original_rename(session, source, target)
        snapshots.append(read_totals())

    gold_path = str(tmp_path / "gold")
    original_rename = files.rename
    snapshots = []
    refresh_gold(summarize_book(make_cleaned_loans(spark, "AB")), gold_path)
    monkeypatch.setattr(files, "rename", rename_and_snapshot)
    refresh_gold(summarize_book(make_cleaned_loans(spark, "BBC")), gold_path)
    assert snapshots == [{("A", 1), ("B", 1)}] + [{("B", 2), ("C", 1)}] * 7


def test_compaction_keeps_original_files_on_row_loss(spark, tmp_path, monkeypatch):
    layer_path = tmp_path / "processed"
    write_fragmented_layer(spark, layer_path)
    files_before = file_states(layer_path)
    monkeypatch.setattr(
        maintenance, "_task_per_file", lambda df, _: df.where("loan_id > 0")
    )
    with pytest.raises(CompactionError):
        compact_layer(spark, str(layer_path))
    assert file_states(layer_path) == files_before


def test_crash_during_partition_swap_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    layer_path = str(tmp_path / "processed")
    expected_rows = write_fragmented_layer(spark, layer_path)
    original_rename = files.rename

    def crash_after_partition_rename(session, source, target):
        original_rename(session, source, target)
        if "loan_grade=" in source:
            raise SimulatedCrash

    monkeypatch.setattr(files, "rename", crash_after_partition_rename)
    for crash_count in count():
        assert_same_rows(scan_layer(spark, layer_path), expected_rows)
        try:
            report = compact_layer(spark, layer_path)
        except SimulatedCrash:
            continue
        assert crash_count == 4
        break
    assert_same_rows(report.select("files_after"), [(1,), (1,)])
    assert_same_rows(scan_layer(spark, layer_path), expected_rows)
