import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loanlake.llm.vocabulary import DEFAULT_FILE
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    edge_case_documents,
    generate_prose,
)

# Fake credential for testing only.
CREDENTIAL = "9f2c4e6a8b0d1f3e5a7c9b2d4f6e8a0c"

TEXTS = {n: generate_prose(n) for n in range(40)} | {
    40: "too short",
    41: " | ".join(generate_prose(41).split()),
    42: f"Home | News | Contact\n{generate_prose(42)}",
    43: generate_prose(43, 2000),
    44: f"{generate_prose(43, 2000)} Addendum.",
    45: f"{generate_prose(1)}\nAll rights reserved.",
    46: f'{generate_prose(46)} token = "{CREDENTIAL}" ends.',
}


def stage_results(spark, docs, output_dir: Path) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        stage(spark, docs, str(output_dir)).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        assert docs.dtypes == input_dtypes or stage is corpus_pipeline.encode
        results.append(docs.collect())
    return results


def test_stage_outputs_are_correct_and_match_end_to_end_run(spark, tmp_path):
    docs = documents(spark, TEXTS)
    *stage_outputs, encoded = stage_results(spark, docs, tmp_path)
    cleaned, deduplicated, redacted, mixed = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs
    )
    assert TEXTS.keys() - cleaned.keys() == {40, 41} and cleaned[42] == generate_prose(
        42
    )
    assert cleaned.keys() - deduplicated.keys() == {44, 45}
    assert redacted == deduplicated | {46: TEXTS[46].replace(CREDENTIAL, "[SECRET]")}
    assert mixed and mixed.items() < redacted.items()
    assert all(row.n_chars == len(row.text) for rows in stage_outputs for row in rows)

    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    assert {
        row.doc_id: reference_tokenizer.decode(row.token_ids) for row in encoded
    } == mixed
    assert all(row.round_trips for row in encoded)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), encoded)


@pytest.mark.filterwarnings("ignore:the targets conflict")
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    colliding_columns = (
        "kept",
        "clean_text",
        "secrets",
        "topic",
        "rate",
        "fingerprint",
    )
    docs = edge_case_documents(spark).where("doc_id IS DISTINCT FROM 6")
    docs = docs.withColumns({name: F.lit(name) for name in colliding_columns})
    results = [
        stage(spark, docs, str(tmp_path)).collect()
        for _, stage in corpus_pipeline.STAGES
    ]
    n_cleaned, n_deduplicated, n_redacted, n_mixed, n_encoded = map(len, results)
    assert (n_cleaned, n_deduplicated, n_redacted, n_encoded) == (
        6,
        9,
        13,
        13,
    ) and 0 < n_mixed <= 9
    for row in (row for rows in results[:-1] for row in rows):
        assert all(
            row[name] == name
            for name in (*colliding_columns, *CONFLICTING_COLUMN_NAMES)
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
