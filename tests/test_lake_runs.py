from pathlib import Path

import pytest

from loanlake import Rules
from loanlake.plans import stages
from loanlake.plans.lake import Lake, ReconciliationError
from loanlake.plans.questions import answer_questions, union_answers
from loanlake.sources.export import scan_gold_csv
from loanlake.sources.layers import IncompleteLayerError, scan_layer, write_gold
from loanlake.storage.journal import Journal
from tests.books import HEADER, csv_line, file_states, frame, write_files
from tests.compare import assert_same_rows
from tests.sessions import SimulatedCrash

INPUT_FILES = {
    "a.csv": [
        HEADER,
        csv_line(1),
        csv_line(2, loan_grade="B"),
        csv_line(3, person_age=7),
    ],
    "b.csv": [f"{HEADER},Branch.Code", csv_line(4) + ",north"],
}
EXPECTED_SEGMENTS = [("A", 2), ("B", 1)]


def read_gold_export(lake: Lake):
    return scan_gold_csv(lake.spark, lake.path("export")).select(
        "loan_grade", "total_loans"
    )


@pytest.fixture
def source(tmp_path) -> str:
    return write_files(tmp_path / "source", INPUT_FILES)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def test_run_overwrites_all_layers_from_previous_run(spark, lake, source, tmp_path):
    lake.run(
        write_files(
            tmp_path / "earlier", {"z.csv": [HEADER, csv_line(9, loan_grade="G")]}
        )
    )
    assert lake.run(source).row_counts == {
        "raw": 4,
        "processed": 3,
        "gold": 2,
        "export": 2,
    }
    assert_same_rows(read_gold_export(lake), EXPECTED_SEGMENTS)
    branch_codes = lake.read("processed").selectExpr(
        "loan_id", "further_columns['Branch.Code'].text"
    )
    assert_same_rows(branch_codes, [(1, None), (2, None), (4, "north")])

    gold = scan_layer(spark, lake.path("gold"))
    write_gold(frame(spark, gold.take(1), gold.schema), lake.path("gold"))
    with pytest.raises(ReconciliationError):
        lake.reconcile()


def test_resume_starts_from_failed_stage(lake, source, monkeypatch):
    def crash_mid_write(_spark, _input, output, *_rules, **_options):
        write_files(Path(output), {"part-00000": ["half written"]})
        raise SimulatedCrash

    jobs = {"raw": "land_raw", "processed": "build_processed", "gold": "build_gold"}
    completed_layer_files: dict[str, dict] = {}
    failed_stage = "raw"
    for stage, job in (*jobs.items(), ("export", "export_gold")):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(stages, job, crash_mid_write)
            lake.resume(source)
        assert lake.last_run().first_stage == failed_stage
        failed_stage = stage
        for layer in lake.last_run().finished:
            completed_layer_files.setdefault(layer, file_states(lake.path(layer)))

    assert lake.resume(source).first_stage == "export"
    assert_same_rows(read_gold_export(lake), EXPECTED_SEGMENTS)
    assert completed_layer_files == {
        layer: file_states(lake.path(layer)) for layer in jobs
    }

    files_before = file_states(lake.root)
    lake.resume(source)
    assert file_states(lake.root) == files_before


def test_resume_reruns_invalidated_stages(spark, lake, source):
    lake.run(source)
    next(Path(lake.path("gold")).glob("*/*.parquet")).write_bytes(b"damaged on purpose")
    assert lake.resume(source).first_stage == "gold"

    write_files(Path(source), {"c.csv": [HEADER, csv_line(5, loan_grade="C")]})
    assert lake.resume(source).first_stage == "raw"
    assert_same_rows(read_gold_export(lake), [*EXPECTED_SEGMENTS, ("C", 1)])

    Lake(spark, lake.root, Rules(min_age=5)).resume(source)
    assert_same_rows(read_gold_export(lake), [("A", 3), ("B", 1), ("C", 1)])


def test_queries_are_read_only_and_require_only_queried_layers_to_be_complete(
    lake, source
):
    with pytest.raises(FileNotFoundError):
        answer_questions(lake)
    lake.run(source)
    for unused_file in (
        *Path(source).iterdir(),
        *Path(lake.path("raw")).glob("*/part-*"),
    ):
        unused_file.write_text("damaged on purpose")
    files_before = file_states(lake.root)
    answers = union_answers(answer_questions(lake))
    assert answers.where("question = 'top_segments'").count() == 2
    by_grade = answers.where("question = 'default_rate_by_grade'")
    assert_same_rows(by_grade.select("loan_grade", "total_loans"), EXPECTED_SEGMENTS)
    assert file_states(lake.root) == files_before

    for marker in Path(lake.path("processed")).glob("_*"):
        marker.unlink()
    assert list(answer_questions(lake, ["watchlist"])) == ["watchlist"]
    with pytest.raises(IncompleteLayerError):
        answer_questions(lake, ["income_vs_risk"])


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() is None
    for number in range(10):
        journal.append({"number": number, "text": "größe"})
        assert journal.latest() == {"number": number, "text": "größe"}
