from random import Random

from loanlake.llm import queries
from loanlake.llm.quality import QualityRules, apply_quality_rules
from tests.compare import assert_same_rows
from tests.llm.brute_force import text_statistics
from tests.llm.corpora import (
    read_column_by_doc_id,
    documents,
    edge_case_documents,
    check_edge_case_results,
    generate_prose,
)
from tests.sessions import get_physical_plan

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

LINE_CASES = {
    "Home | Products | About us | Contact": "navigation",
    "Start > Shoes > Boots": "navigation",
    "  Read more »": "navigation",
    "© 2021 Example Ltd. All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "Released under the MIT License.": "boilerplate",
    "best cheap offers today": "punctuation",
    "BUY!! NOW!! ONLY$$$ TODAY!!": "punctuation",
    "": None,
    "She asked whether a > b, and went home.": None,
    "“Is it so?”": None,
    "これは文です。": None,
    f"{generate_prose(1, 40)} The privacy policy came up too, as did": None,
}


def test_query_matches_reference_statistics_and_labels(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    assert not {"Python", "Exchange"} & set(get_physical_plan(verdicts_df).split())
    texts = read_column_by_doc_id(medium_dir)
    labels = read_column_by_doc_id(medium_dir, "quality", "labels")
    rows = verdicts_df.collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        doc_id: text_statistics(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept for row in rows if row.base_failed)
    labelled_rows = [row for row in rows if row.doc_id in labels and row.n_words >= 50]
    assert sum(row.kept == labels[row.doc_id] for row in labelled_rows) >= 0.99 * len(
        labelled_rows
    )


def test_statistics_match_reference_on_repetitive_text(spark):
    rng, alphabet = Random(0), [
        "a",
        "b",
        "A",
        "#",
        "😀",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
    ]
    texts = {n: "".join(rng.choices(alphabet, k=n)) for n in range(300)}
    result_df = apply_quality_rules(documents(spark, texts)).select(
        "doc_id", *STATISTICS
    )
    assert_same_rows(
        result_df, [(doc_id, *text_statistics(text)) for doc_id, text in texts.items()]
    )


def test_lines_are_flagged_by_expected_rule(spark):
    for row in apply_quality_rules(documents(spark, enumerate(LINE_CASES))).collect():
        failed_rules = [
            r
            for r in ("navigation", "boilerplate", "punctuation")
            if row[f"n_{r}_lines"]
        ]
        assert failed_rules == (
            [LINE_CASES[row.text]] if LINE_CASES[row.text] else []
        ), row.text
        assert row.clean_text == ("" if failed_rules else row.text)


def test_thresholds_are_inclusive(spark):
    def make_menu(n_entries: int) -> str:
        return " ".join(f"entry{n}|" for n in range(n_entries))

    texts = {
        1: generate_prose(1, 50),
        2: generate_prose(2, 49),
        3: f"{generate_prose(3, 70)}\n{make_menu(30)}",
        4: f"{generate_prose(4, 69)}\n{make_menu(31)}",
        5: f"{generate_prose(5, 25)} {generate_prose(6, 50)} {generate_prose(5, 25)}",
        6: f"{generate_prose(5, 25)} {generate_prose(6, 49)} {generate_prose(5, 25)}",
    }
    passed_df = (
        apply_quality_rules(documents(spark, texts))
        .where("kept")
        .select("doc_id", "clean_text")
    )
    assert_same_rows(
        passed_df, [(1, texts[1]), (3, generate_prose(3, 70)), (5, texts[5])]
    )
    lenient_rules = QualityRules(
        min_words=1, max_repeat_percent=60, max_lost_percent=40, boilerplate=()
    )
    assert (
        apply_quality_rules(documents(spark, texts), lenient_rules)
        .where("kept")
        .count()
        == 6
    )


def test_filtering_on_verdict_does_not_recompute_splits(spark, small_dir):
    passed_df = queries.quality_verdicts(spark, small_dir).where("kept")
    assert (
        get_physical_plan(passed_df).count("split(") == 2
    ), "once into lines and once into words"


def test_handles_edge_case_rows(spark):
    rows = check_edge_case_results(apply_quality_rules(edge_case_documents(spark)))
    for row in (row for group in rows.values() for row in group):
        assert tuple(row[name] for name in STATISTICS) == text_statistics(row.text)
        assert row.kept == (row.n_words >= 50)


def test_overwrites_existing_output_columns_on_empty_corpus(spark):
    result_df = apply_quality_rules(documents(spark, {}))
    assert apply_quality_rules(result_df).columns == result_df.columns
    assert result_df.collect() == []
