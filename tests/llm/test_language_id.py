import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlake.llm import queries
from loanlake.llm.character_models import count_ngrams, estimate
from loanlake.llm.corpus import read_documents
from loanlake.llm.language_id import fit_language_identifier, identify_languages
from tests.books import frame
from tests.compare import assert_same_rows
from tests.llm.brute_force import kneser_ney_bits
from tests.llm.corpora import (
    SYLLABLES,
    read_column_by_doc_id,
    documents,
    edge_case_documents,
    check_edge_case_results,
    generate_prose,
)

LANGUAGES = {
    "en": SYLLABLES,
    "de": ("sch", "ung", "ei", "ß", "ge", "keit", "ver", "de"),
}
TRAINING = {"x": ["abra cadabra", "bar bar barbara"], "y": ["語 größe", "grün"]}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_prose(n, 80, LANGUAGES[lang]), lang)
        for n in range(100)
        for lang in LANGUAGES
    ]
    return fit_language_identifier(
        documents(spark, [*rows, (0, None, "fr"), (0, "words", None)])
    )


def train_ngram_models(spark, order: int, max_ngrams: int):
    rows = [(lang, text) for lang, texts in TRAINING.items() for text in texts]
    counts = count_ngrams(frame(spark, rows, "lang string, text string"), order)
    return estimate(counts, order, max_ngrams)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, small_dir, tmp_path
):
    rows = queries.predicted_languages(spark, small_dir).collect()
    labels = read_column_by_doc_id(small_dir, "lang")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.95
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    relabelled_df = read_documents(spark, small_dir).withColumns(
        {
            "lang": F.when(is_held_out, "xx").otherwise(F.col("lang")),
            "source": F.lit("other"),
        }
    )
    relabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.predicted_languages(spark, str(tmp_path)), rows)


@pytest.mark.parametrize("order", [1, 4])
def test_cross_entropies_match_kneser_ney_reference(spark, order):
    texts = ["barbara cadabra", "größe 語語", "z", "unseen words"]
    expected = [
        [kneser_ney_bits(TRAINING[lang], text, order) for lang in "xy"]
        for text in texts
    ]
    np.testing.assert_allclose(
        train_ngram_models(spark, order, 10**6).cross_entropies(texts), expected
    )


def test_pruned_models_respect_max_ngrams_and_stay_normalized(spark):
    models = train_ngram_models(spark, 3, max_ngrams=24)
    assert 0 < sum(len(weights.keys) for weights in models.weights) <= 24
    ba_trigrams = np.array(
        [(ord("b"), ord("a"), code) for code in range(1, 2**16 + 1)], np.uint32
    )
    np.testing.assert_allclose(models.probabilities(ba_trigrams).sum(axis=1), 1)


def test_unused_ngram_budget_is_reallocated_across_languages(spark):
    def get_model_sizes(max_ngrams: int) -> list[int]:
        return [
            len(weights.keys)
            for weights in train_ngram_models(spark, 3, max_ngrams).weights
        ]

    larger, smaller = get_model_sizes(10**6)
    assert larger > smaller + 3
    assert get_model_sizes(larger + smaller) == [larger, smaller]
    assert get_model_sizes(larger + smaller - 3) == [larger - 3, smaller]


def test_identifies_known_languages_and_rejects_unknown_ones(spark, identifier):
    known = [
        (n, generate_prose(-n, n, LANGUAGES[lang]), lang)
        for n in range(5, 60)
        for lang in LANGUAGES
    ]
    unknown = [
        (0, generate_prose(0, 60, syllables), "und")
        for syllables in (("да", "нет"), ("yj", "zz", "hof"))
    ]
    predictions = identify_languages(
        documents(spark, known + unknown), identifier
    ).collect()
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.doc_id])
        >= 0.97
    )
    assert all(
        row.rejected and row.closest_lang in LANGUAGES
        for row in predictions
        if not row.doc_id
    )


def test_short_ambiguous_text_scores_lower_than_long_text(spark, identifier):
    predictions_df = identify_languages(
        documents(spark, {1: "dede", 2: generate_prose(2)}), identifier
    )
    short_doc, long_doc = predictions_df.orderBy("doc_id").collect()
    assert 0.5 <= short_doc.score < long_doc.score <= 1


def test_edge_case_rows_are_identified_or_undetermined(spark, identifier):
    rows = check_edge_case_results(
        identify_languages(edge_case_documents(spark), identifier)
    )
    assert {row.lang_pred for doc_id in (1, 2, 6, 7) for row in rows[doc_id]} == {"en"}
    for (row,) in (rows[no_letters_id] for no_letters_id in (3, 4, 5)):
        assert (row.closest_lang, row.score, row.cross_entropy) == ("und", 0, None)


def test_empty_training_set_predicts_undetermined(spark):
    empty_identifier = fit_language_identifier(documents(spark, {}))
    assert (
        identify_languages(documents(spark, {1: "words"}), empty_identifier)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, {}), empty_identifier).collect() == []
