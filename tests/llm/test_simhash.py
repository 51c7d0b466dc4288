from random import Random

import pytest
from pyspark.sql import functions as F

from loanlake.llm import queries, simhash
from tests.books import frame
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    read_column_by_doc_id,
    documents,
    edge_case_documents,
    check_edge_case_results,
    generate_prose,
)
from tests.sessions import (
    LARGE_INPUT_CONF,
    FORCE_SHUFFLE_CONF,
    configured,
    get_physical_plan,
)


def signed(value: int) -> int:
    return value - 2**64 * (value >= 2**63)


def flip_random_bits(rng: Random, value: int, n_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def find_connected_components(edges: list, nodes: set[int]) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def test_query_matches_all_pairs_reference(spark, small_dir):
    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in read_column_by_doc_id(small_dir).items()
    }
    components = brute_force.components(fingerprints, 4)
    assert len(set(components.values())) < len(components)
    assert_same_rows(
        queries.near_duplicate_groups(spark, small_dir),
        [
            (doc_id, f"{value:016x}", components[doc_id])
            for doc_id, value in fingerprints.items()
        ],
    )


@pytest.mark.parametrize("shingle_words", [1, 4])
def test_fingerprints_match_reference(spark, shingle_words):
    texts = [
        "",
        " ",
        "one",
        "A  b\tC",
        "a b c d",
        "É é x\x1fy\x0bz",
        "a b " * 9,
        generate_prose(1),
    ]
    result_df = frame(spark, zip(texts), "text string").select(
        "text", simhash.simhash(F.col("text"), shingle_words)
    )
    assert_same_rows(
        result_df, [(t, signed(brute_force.simhash(t, shingle_words))) for t in texts]
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(1, 512), (4, 512), (4, 3), (7, 5)]
)
def test_edges_yield_same_components_as_all_pairs_reference(
    spark, max_distance, tile_size
):
    rng, values = Random(max_distance), set()
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(
                value := flip_random_bits(
                    rng, value, max_distance + rng.choice([-1, 0, 0, 1])
                )
            )
    values |= {flip_random_bits(rng, 2**64 - 1, rng.randrange(6)) for _ in range(150)}
    nodes = set(map(signed, values))
    fingerprints_df = frame(spark, zip(nodes), "fingerprint long")
    edges_df = simhash.find_near_duplicate_edges(
        fingerprints_df, max_distance, tile_size
    )
    expected = brute_force.components({node: node for node in nodes}, max_distance)
    assert find_connected_components(edges_df.collect(), nodes) == expected


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    cluster = {signed((1 << a) | (1 << b)) for a in range(64) for b in range(64)}
    edges = simhash.find_near_duplicate_edges(
        frame(spark, zip(cluster), "fingerprint long")
    ).collect()
    assert len(set(find_connected_components(edges, cluster).values())) == 1
    assert len(edges) < 20 * len(cluster)


def test_handles_edge_case_rows(spark):
    with configured(spark, LARGE_INPUT_CONF):
        rows = check_edge_case_results(
            simhash.label_near_duplicates(edge_case_documents(spark))
        )
    assert [row.component_id for doc_id in (1, 2, 3, 4, 5) for row in rows[doc_id]] == [
        1,
        1,
        1,
        3,
        3,
        3,
    ]
    assert rows[6][0].fingerprint == signed(brute_force.simhash(rows[6][0].text))
    assert len({row.fingerprint for row in rows[7]}) == 2
    assert {(row.fingerprint, row.component_id) for row in rows[None]} == {(None, None)}


def test_keeps_one_document_per_component(spark):
    long_text = generate_prose(1, 3000)
    rows = [
        (5, long_text),
        *[(3, f"{long_text} Appendix.")] * 2,
        (4, generate_prose(2)),
        (None, long_text),
    ]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert_same_rows(deduplicated_df.select("doc_id"), [(3,), (4,), (None,)])


def test_deduplication_shuffles_text_only_once(spark):
    docs = documents(
        spark, {1: generate_prose(1), 2: generate_prose(1), 3: generate_prose(3)}
    )
    with configured(spark, FORCE_SHUFFLE_CONF):
        deduplicated_df = simhash.drop_near_duplicates(docs)
        # One shuffle is for the documents; the other is for the keys of the duplicates.
        assert (
            get_physical_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
        )
        assert_same_rows(deduplicated_df.select("doc_id"), [(1,), (3,)])


def test_empty_corpus_returns_no_rows(spark):
    assert simhash.label_near_duplicates(documents(spark, {})).collect() == []
