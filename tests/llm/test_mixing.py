from collections import Counter
from random import Random

import pytest

from loanlake.llm import mixing, queries
from loanlake.llm.mixing import (
    RakingConfig,
    add_mixing_features,
    assign_sample_counts,
    fit_mixture,
)
from tests.books import frame
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    read_column_by_doc_id,
    documents,
    edge_case_documents,
    check_edge_case_results,
)
from tests.sessions import LARGE_INPUT_CONF, configured, get_physical_plan

COLUMNS = (
    "doc_id long, text string, source string, lang string, topic int, n_tokens long"
)
TARGETS = {
    "topic": {0: 1, 1: 1, 2: 2},
    "lang": {"en": 0.6, None: 0.4},
    "source": {"web": 0.5, "books": 0.3, "code": 0.2, "absent": 0.0},
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with correlated source, language, topic and token count."""
    rng = Random(0)

    def make_row(doc_id: int) -> tuple:
        (source,) = rng.choices(["web", "books", "code", "spam"], [6, 1, 2, 1])
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.5) else None
        (topic,) = rng.choices([0, 1, 2], [3, 2, 2] if lang else [1, 1, 1])
        return (
            doc_id,
            "",
            source,
            lang,
            topic,
            rng.randint(1, 300 if source == "books" else 100),
        )

    return frame(spark, map(make_row, range(20_000)), COLUMNS).coalesce(3)


def shares(rows, dimension: str, weight_col: str) -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[row[dimension]] += row.n_tokens * row[weight_col]
    return {
        level: count / token_counts.total()
        for level, count in token_counts.items()
        if count
    }


def test_rates_and_sample_match_target_marginals(corpus):
    mixture = fit_mixture(
        corpus, TARGETS, RakingConfig(token_share=0.55, tolerance=0.002)
    )
    rows = assign_sample_counts(corpus, mixture).collect()
    assert max(row.rate for row in rows) == 1 == max(row.copies for row in rows)
    eligible_tokens = sum(row.n_tokens for row in rows if row.source != "spam")
    assert sum(row.n_tokens * row.rate for row in rows) == pytest.approx(
        0.55 * eligible_tokens, rel=0.002
    )
    for dimension, target in TARGETS.items():
        expected = {
            level: value / sum(target.values())
            for level, value in target.items()
            if value
        }
        assert shares(rows, dimension, "rate") == pytest.approx(expected, abs=0.002)
        assert shares(rows, dimension, "copies") == pytest.approx(expected, abs=0.02)
    assert_same_rows(assign_sample_counts(corpus.repartition(5), mixture), rows)
    assert assign_sample_counts(corpus, mixture, seed=1).collect() != rows


def test_underrepresented_level_is_fully_sampled_or_upsampled(spark):
    rows = [(n, "", "web" if n >= 10 else "books", "en", 0, 1) for n in range(100)]
    corpus = frame(spark, rows, COLUMNS)
    uniform_targets = {"source": 0.0}
    with configured(spark, LARGE_INPUT_CONF):
        capped_rates_df = fit_mixture(corpus, uniform_targets).rates.frame
    assert_same_rows(
        capped_rates_df.select("cell.source", "rate"),
        [("books", 1.0), ("web", 40 / 90)],
    )
    upsampled_df = mixing.sample_mixture(
        corpus, fit_mixture(corpus, uniform_targets, RakingConfig(0.6, max_copies=4))
    )
    assert upsampled_df.where("source = 'books'").count() == 30


def test_conflicting_targets_warn_and_last_takes_precedence(spark):
    corpus = frame(
        spark, [(1, "", "a", "x", 0, 100), (2, "", "b", "y", 0, 100)], COLUMNS
    )
    with pytest.warns(UserWarning, match="conflict"):
        mixture = fit_mixture(
            corpus, {"lang": {"x": 4, "y": 1}, "source": {"a": 1, "b": 3}}
        )
    assert_same_rows(
        mixture.rates.frame.select("cell.source", "rate"), [("a", 0.25), ("b", 0.75)]
    )


def test_topic_is_determined_by_most_frequent_long_word(spark):
    texts = {
        1: "a a a galaxies or planets galaxies",
        2: "galaxies",
        3: "planets",
        4: "so it is",
    }
    feature_rows = sorted(
        add_mixing_features(documents(spark, texts), topics=1000).collect()
    )
    assert [row.n_tokens for row in feature_rows] == [7, 1, 1, 3]
    first, second, third, fourth = (row.topic for row in feature_rows)
    assert first == second != third and fourth is None


def test_query_samples_half_of_the_tokens(spark, medium_dir):
    result_df = queries.mixed_sample(spark, medium_dir)
    rows = result_df.collect()
    assert "Python" not in get_physical_plan(result_df)
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_doc_id(medium_dir)
    )
    expected_tokens = sum(row.n_tokens * row.probability for row in rows)
    assert expected_tokens == pytest.approx(
        sum(row.n_tokens for row in rows) / 2, rel=0.01
    )


def test_handles_edge_case_rows(spark):
    features_df = add_mixing_features(edge_case_documents(spark))
    proportional_mixture = fit_mixture(features_df, {"lang": 1.0, "source": 1.0})
    rows = check_edge_case_results(
        assign_sample_counts(features_df, proportional_mixture)
    )
    for row in (row for group in rows.values() for row in group):
        assert row.rate == pytest.approx(0.5 if row.n_tokens else 0)
    assert len({row.copies for row in rows[1]}) == 1
    empty_df = add_mixing_features(documents(spark, {}))
    assert (
        assign_sample_counts(
            empty_df, fit_mixture(empty_df, mixing.SMOOTHED_MIXTURE)
        ).collect()
        == []
    )
