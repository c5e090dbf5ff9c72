import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimloom.llm import neighbours
from claimloom.llm.neighbours import find_nearest_neighbours
from claimloom.llm.queries import embedding_neighbours

SCHEMA = "vec_id long, embedding array<double>"


def reference_neighbours(rows, is_query, k):
    vectors = {}
    for vec_id, vector in rows:
        is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
        if vec_id is not None and is_finite and any(vector):
            vectors[vec_id] = min(vector, vectors.get(vec_id, vector))
    for query_id in filter(is_query, vectors):
        scored = (
            (
                -np.cumsum([x * y for x, y in zip(vectors[query_id], vector)])[-1],
                candidate_id,
            )
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        )
        for rank, (neg_score, candidate_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, candidate_id, -neg_score


@pytest.mark.parametrize("k, block_values", [(5, 600), (20, 10**6), (1000, 2000)])
def test_edge_case_vectors_match_brute_force(spark, k, block_values):
    rng = np.random.default_rng(3)
    scattered = rng.normal(size=(200, 12)) * 10.0 ** rng.integers(-3, 2, (200, 1))
    clustered = scattered[0] * 1e4 + rng.normal(size=(60, 12)) * 1e-6
    edge_cases = [
        None,
        [],
        [0.0] * 12,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [5.0],
        [1e-30] * 15,
    ]
    rows = list(
        enumerate(
            [
                *scattered.tolist(),
                *clustered.tolist(),
                *[[900.0] * 12] * 40,
                *edge_cases * 3,
            ]
        )
    )
    rows += [rows[3], (6, [-1e3] * 12), (None, [1e6] * 12)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS score", "2 AS block")
    actual = find_nearest_neighbours(
        df.filter("vec_id % 3 = 0"), df, k, block_values
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_neighbours(rows, lambda vec_id: vec_id % 3 == 0, k)
    )


def test_score_bound_prunes_most_candidate_pairs():
    vectors = np.random.default_rng(1).normal(size=(2000, 64))
    table = pa.table(
        {"block": [0] * 2000, "id": range(2000), "vector": vectors.tolist()}
    )
    block = neighbours._deserialize_block(
        neighbours._quantize_block(table).to_pylist()[0]
    )
    dot_products = block.codes.astype(np.float32) @ block.codes.T
    assert (
        neighbours._top_k_candidate_mask(dot_products, block, block, 20).mean() < 0.02
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(1, None)]])
def test_no_candidates(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert find_nearest_neighbours(df, df).collect() == []


def test_full_table_has_perfect_recall(spark, tiny_dir):
    columns = pq.read_table(f"{tiny_dir}/embeddings.parquet").to_pydict()
    rows = zip(columns["vec_id"], columns["embedding"])
    actual = embedding_neighbours(spark, tiny_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_neighbours(rows, lambda vec_id: vec_id % 20 == 0, 20)
    )
