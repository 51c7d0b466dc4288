import json

import pytest

from loanlake.cli import main
from loanlake.plans.questions import QUESTIONS
from loanlake.plans.stored_book import StoredBook
from loanlake.sources.layers import scan_layer
from loanlake.streaming.raw_files import read_streamed_layer
from loanlake.streaming.upserts import UpsertTable
from tests.books import HEADER, csv_line, loan, update, write_files, write_table

LOANS = [loan(n, loan_status=n % 2) for n in range(40)]
UPDATES = [
    update(7, 99, month=1),
    update(8, 0, month=1, loan_status=1, reported_at=LOANS[0]["received_at"]),
]


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a CLI runner that captures stdout. ``@name`` expands to a path under ``tmp_path``."""
    write_files(
        tmp_path / "source",
        {"a.csv": [HEADER, csv_line(1), csv_line(2, person_age=95)]},
    )
    write_table(tmp_path / "loans.parquet" / "0.parquet", "loans", LOANS)
    write_table(tmp_path / "updates" / "0.parquet", "loan_updates", UPDATES)

    def run(command_line: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()])
        return capsys.readouterr().out

    return run


def test_run_with_custom_rules_prints_counts_and_exports_report_data(command):
    counts = command('run @source @lake --rules {"max_age":90,"risk_edges":[0.05,0.5]}')
    assert json.loads(counts) == {"raw": 2, "processed": 1, "gold": 1, "export": 1}
    assert "Medium risk" in command("report @lake/export")
    assert "12.5" in command("report @lake/export --rate-edges 7.5 12.5")


def test_ask_answers_questions_after_run(spark, command, tmp_path):
    command("run @source @lake")
    stdout = command("ask @lake")
    assert (
        set(QUESTIONS) <= set(stdout.splitlines())
        and "avg_loan_percent_income" in stdout
    )
    command("ask @lake --questions income_vs_risk --out @answers")
    assert (
        spark.read.parquet(str(tmp_path / "answers" / "income_vs_risk"))
        .first()
        .total_loans
        == 2
    )


def test_publishes_star_schema_and_erases_borrowers(
    spark, command, small_dir, tmp_path
):
    counts = json.loads(
        command(f"star @loans.parquet {small_dir}/originators.parquet @star")
    )
    assert (counts["loan_facts"], counts["segments"], counts["dates"]) == (40, 1, 2)
    command(
        f"erase @book {small_dir}/loans.parquet --fill-from {small_dir} --out @account"
    )
    audit_df = spark.read.parquet(str(tmp_path / "account"))
    rows_before, rows_after = (
        audit_df.groupBy().sum("rows_before", "rows_after").first()
    )
    assert rows_after < rows_before / 10


def test_stage_and_maintenance_commands_run_individually(command):
    assert "a.csv" in command("land @source @lake")
    assert json.loads(command("clean @lake/raw @lake/processed"))["processed"] == 2
    assert json.loads(command("summarize @lake/processed @lake/gold"))["gold"] == 1
    assert '"export": 1' in command("export @lake/gold @lake/export")
    assert "gold_reread" in command("reconcile @lake")
    assert json.loads(command("rebuild-grade @loans.parquet @lake/processed A")) == {
        "rows": 40
    }
    assert "files_after" in command("compact @lake/processed --target-mb 1")


def test_ingests_new_files_and_updates(spark, command, tmp_path):
    assert json.loads(command("load-new @source @store")) == {"new files": 1}
    assert json.loads(command("quarantine @source @good @bad")) == {
        "accepted": 2,
        "rejected": 0,
    }
    for job in ("merge @updates @book", "refresh-gold @updates @gold"):
        assert json.loads(command(f"{job} --start-from @loans.parquet")) == {
            "changed loans": 2
        }
    assert StoredBook(spark, str(tmp_path / "book")).read().count() == 41


def test_streams_process_available_data_and_terminate(spark, command, tmp_path):
    def run_stream(job: str, output: str) -> str:
        command(f"stream-{job} @{output} --checkpoint @{output}-checkpoint")
        return str(tmp_path / output)

    assert (
        read_streamed_layer(spark, run_stream("clean @source", "processed")).count()
        == 2
    )
    assert (
        scan_layer(spark, run_stream("gold @loans.parquet", "gold")).first().total_loans
        == 40
    )
    assert (
        UpsertTable(spark, run_stream("intake @loans.parquet", "days")).read().count()
        == 1
    )
    assert (
        UpsertTable(spark, run_stream("flags @loans.parquet", "flags")).read().count()
        == 4
    )
    assert (
        UpsertTable(spark, run_stream("states @updates", "states")).read().count() == 2
    )
    for job in ("alerts @updates @gold", "early-defaults @loans.parquet @updates"):
        result_df = spark.read.parquet(run_stream(job, output=job.split()[0]))
        assert [row.update_id for row in result_df.collect()] == [8]


def test_query_accepts_parameters_as_options(spark, command, small_dir, tmp_path):
    command(f"query top_segments {small_dir} --n 4 --out @top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 4


def test_saved_model_scores_and_explains_loans(command):
    command(
        "query score_default_probability @ --train-before 2024-01-01 --model-path @model"
    )
    assert "default_probability" in command("score @model @loans.parquet")
    assert "reason_no" in command("score @model @loans.parquet --explain")


@pytest.mark.parametrize(
    "arguments", [[], ["query"], ["query", "gold_as_of"], ["compact"]]
)
def test_help_is_available_at_every_level(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*arguments, "--help"])
    assert "usage: loanlake" in capsys.readouterr().out
