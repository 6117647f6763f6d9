"""Tests for top-k search, compared with brute-force pairwise scoring."""

import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoreboard.llm import queries
from scoreboard.llm.search import quantize, top_k_inner_products
from tests.compare import assert_same_rows
from tests.helpers import make_df, tuples
from tests.llm.made_up import with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        ranked = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("parts", "spread"), [(2, 200), (3, 1)])
def test_results_are_exact_with_ties_and_negative_scores(spark, parts, spread):
    rng = random.Random(parts)
    vectors = {
        n: [rng.randint(-spread, spread) for _ in range(12)] for n in range(-50, 900)
    }
    vectors |= {n: [spread] * 12 for n in range(900, 1300)}
    vectors |= {0: [0] * 12, 10: [], 20: [1, -1], 30: [1] * 500}
    vectors |= {40: [2**30 + 1] * 2, 41: [2**29 + 1]}
    edge_cases = [(2000, None), (2010, [1, None]), (None, [9] * 12), (50, vectors[50])]
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, [*vectors.items(), *edge_cases])
    )
    result_df = top_k_inner_products(
        df.filter("vec_id % 10 = 0"), df, 3, parts, (60, 400)
    )
    assert tuples(result_df) == brute_force_top_k(
        vectors, [n for n in vectors if n % 10 == 0], 3
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors = {0: [1, 2], 1: [-3, -1], 2: [0, 1]}
    df = make_df(spark, SCHEMA, list(vectors.items()))
    assert tuples(top_k_inner_products(df, df, 5)) == brute_force_top_k(
        vectors, [0, 1, 2], 5
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        [0.5, -0.001, 0.0039],
        [float("nan")],
        [1.0, float("-inf")],
        [1.0, None],
        None,
    ]
    df = make_df(spark, "x array<float>", [(row,) for row in rows])
    actual = [vector for (vector,) in df.select(quantize(F.col("x"))).collect()]
    assert actual == [[128, -1, 0], None, None, None, None]


def test_nearest_vectors_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(queries.NEAREST_VECTORS_SQL).arrow())
    assert_same_rows(queries.nearest_vectors(spark, small_dir).toArrow(), expected)
