import math
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from loanlake.llm import queries, sql
from loanlake.llm.top_k import SCORE_LIMIT, quantize, top_k_search
from tests.books import frame
from tests.compare import assert_same_rows
from tests.llm import brute_force


def search(spark, query_rows, candidate_rows, k=10, **options):
    return top_k_search(
        frame(spark, query_rows, "query_id long, vector array<long>").withColumn(
            "low", F.lit("x")
        ),
        frame(spark, candidate_rows, "vec_id long, vector array<long>").withColumn(
            "tile", F.lit("x")
        ),
        k,
        **options,
    )


def test_query_matches_duckdb_reference(spark, small_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(sql.NEAREST_VECTORS).fetchall()
    result_df = queries.nearest_vectors(spark, small_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(("spread", "bins"), [(1, 2), (1000, 64)])
def test_search_matches_reference_with_multiple_tiles_passes_and_ties(
    spark, spread, bins
):
    rng = Random(spread)
    vectors = {n: [rng.randint(-spread, spread) for _ in range(3)] for n in range(200)}
    vectors |= dict.fromkeys(range(200, 300), [spread] * 3) | {300: [0, 0, 0]}
    query_vectors = {n: vectors[n] for n in range(0, 301, 6)}
    result_df = search(
        spark, query_vectors.items(), vectors.items(), block_rows=20, bins=bins
    )
    assert_same_rows(result_df, brute_force.top_k(query_vectors, vectors, 10))


def test_handles_edge_case_vectors(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [-1, -1, 5]}
    rows = [
        *valid_vectors.items(),
        (1, [1, 2]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    assert_same_rows(
        search(spark, rows, rows), brute_force.top_k(valid_vectors, valid_vectors, 10)
    )


def test_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(spark):
    candidate_rows = [
        (1, [2**30 + 1, 0]),
        (2, [2**30 + 1, 1]),
        (3, [2**62, 0]),
        (4, [-(2**62), 0]),
    ]
    result_df = search(spark, [(0, [2**30 + 1, 1])], candidate_rows, k=2, bins=2**16)
    assert_same_rows(
        result_df, [(0, 1, 3, SCORE_LIMIT), (0, 2, 2, (2**30 + 1) ** 2 + 1)]
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    cases = [([0.5, -0.0001], [512, -1]), ([], []), (None, None)]
    cases += [
        ([1.0, invalid], None) for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    df = frame(spark, cases, "embedding array<float>, expected array<long>")
    assert (
        df.where(~quantize(F.col("embedding")).eqNullSafe(F.col("expected"))).collect()
        == []
    )


@pytest.mark.parametrize(("asked", "offered"), [(0, 0), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidates(spark, asked, offered):
    assert search(spark, [(1, [1])] * asked, [(1, [1])] * offered).collect() == []
