"""Exact maximum inner product search using a block matrix join over 8-bit quantised vectors.

Each pair of a query block and a candidate block forms a tile. The product of their quantised codes,
combined with a bound on the quantisation error, prunes nearly all pairs in the tile. The remaining
pairs are scored in double precision, and a per-query heap merges the results across tiles. The
bound is rigorous, so no true neighbour is pruned. Total work scales with queries times candidates,
while memory per task stays constant.
"""

from collections.abc import Iterator
from heapq import nsmallest
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, pmod, size, xxhash64

from claimloom.llm.batches import expand_counts

BLOCK_VALUES = 1 << 19

_MAX_QUANTIZED_VALUE = 127
_PAIRS_PER_BATCH = 1 << 20
# Relative tolerance added to the error bound to cover double-precision rounding.
_ROUNDING_TOLERANCE = 1e-9
_BLOCK_SCHEMA = "block long, ids binary, vectors binary, codes binary, sizes binary"


class _QuantizedBlock(NamedTuple):
    """Vectors with their int8 codes and per-vector ``scale``, ``norm`` and ``error`` bound."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    norm: np.ndarray
    error: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id. Each
    block holds about ``block_values`` vector components.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Duplicate ids keep the lexicographically smallest vector. Shorter vectors
    are zero-padded. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        blocks = zip(
            map(_deserialize_block, left.to_pylist()),
            map(_deserialize_block, right.to_pylist()),
        )
        results = [top_k for pair in blocks for top_k in _tile_top_k(*pair, k)]
        id_fields = {"query_id": pa.int64(), "ids": pa.list_(pa.int64())}
        result_type = pa.struct({**id_fields, "scores": pa.list_(pa.float64())})
        return pa.Table.from_struct_array(pa.array(results, result_type))

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for query_id, tiles in groupby(rows, itemgetter("query_id")):
            pairs = (
                pair for tile in tiles for pair in zip(tile["ids"], tile["scores"])
            )
            ids, scores = zip(
                *nsmallest(k, pairs, key=lambda pair: (-pair[1], pair[0]))
            )
            ranks = np.arange(1, len(ids) + 1, dtype=np.int32)
            yield pa.record_batch(
                {
                    "query_id": [query_id] * len(ids),
                    "rank": ranks,
                    "vec_id": ids,
                    "score": scores,
                }
            )

    query_blocks, num_query_blocks = _build_blocks(queries, block_values)
    candidate_blocks, num_candidate_blocks = _build_blocks(candidates, block_values)
    left = _replicate_to_tiles(query_blocks, "row", "column", num_candidate_blocks)
    right = _replicate_to_tiles(candidate_blocks, "column", "row", num_query_blocks)
    tiles = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    results = tiles.applyInArrow(
        search_tile, "query_id long, ids array<long>, scores array<double>"
    )
    by_query = results.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        merge_top_k, "query_id long, rank int, vec_id long, score double"
    )


def _build_blocks(df: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Hash valid vectors into blocks. Return one row per non-empty block and the bucket count."""
    typed_df = df.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    valid_df = typed_df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    num_vectors, max_dim = valid_df.agg(count("*"), F.max(size("vector"))).first()
    num_blocks = ceil(num_vectors * max_dim / block_values) if num_vectors else 1
    deduped_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    bucketed_df = deduped_df.withColumn("block", pmod(xxhash64("id"), lit(num_blocks)))
    return (
        bucketed_df.groupBy("block").applyInArrow(_quantize_block, _BLOCK_SCHEMA),
        num_blocks,
    )


def _replicate_to_tiles(
    blocks: DataFrame, block_col: str, replica_col: str, num_replicas: int
) -> DataFrame:
    replica_index = explode(expr(f"sequence(0L, {num_replicas - 1})"))
    return blocks.withColumnRenamed("block", block_col).withColumn(
        replica_col, replica_index
    )


def _quantize_block(rows: pa.Table) -> pa.Table:
    dims = pc.list_value_length(rows["vector"]).to_numpy()
    vectors = np.zeros((len(dims), dims.max()))
    vectors[expand_counts(dims)] = pc.list_flatten(rows["vector"]).to_numpy()
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * _MAX_QUANTIZED_VALUE
    codes = np.rint(scaled)
    scale = max_abs / _MAX_QUANTIZED_VALUE
    norm = np.linalg.norm(scaled, axis=1) * scale
    error = np.linalg.norm(scaled - codes, axis=1) * scale + _ROUNDING_TOLERANCE * norm
    vectors_f32 = vectors.astype(np.float32)
    columns = {
        "ids": rows["id"].to_numpy(),
        "vectors": vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors,
        "codes": codes.astype(np.int8),
        "sizes": np.stack([scale, norm, error]),
    }
    serialized = {name: [values.tobytes()] for name, values in columns.items()}
    return pa.table({"block": rows["block"][:1], **serialized})


def _deserialize_block(row: dict) -> _QuantizedBlock:
    ids = np.frombuffer(row["ids"], np.int64)
    codes = np.frombuffer(row["codes"], np.int8).reshape(len(ids), -1)
    vectors = np.frombuffer(row["vectors"], f"f{len(row['vectors']) // codes.size}")
    vector_stats = np.frombuffer(row["sizes"]).reshape(-1, len(ids))
    return _QuantizedBlock(ids, vectors.reshape(codes.shape), codes, *vector_stats)


def _tile_top_k(
    queries: _QuantizedBlock, candidates: _QuantizedBlock, k: int
) -> Iterator[tuple]:
    """Yield the query id and the top ``k`` ids and scores for each query that has a candidate."""
    dim = min(queries.codes.shape[1], candidates.codes.shape[1])
    # Matrix multiplication is fastest on floats, which represent these integer sums exactly.
    exact_dtype = np.float32 if dim * _MAX_QUANTIZED_VALUE**2 <= 2**24 else np.float64
    candidate_codes = candidates.codes[:, :dim].T.astype(exact_dtype)
    batch_size = max(1, _PAIRS_PER_BATCH // len(candidates.ids))
    for start in range(0, len(queries.ids), batch_size):
        batch = _QuantizedBlock(
            *(column[start : start + batch_size] for column in queries)
        )
        products = batch.codes[:, :dim].astype(exact_dtype) @ candidate_codes
        masks = _top_k_candidate_mask(products, batch, candidates, k)
        for query_id, vector, mask in zip(batch.ids.tolist(), batch.vectors, masks):
            if mask.any():
                terms = candidates.vectors[mask, :dim] * vector[:dim].astype(np.float64)
                # Sum left to right so that identical vectors get the same score in every tile.
                ids = candidates.ids[mask]
                scores = np.cumsum(terms, axis=1)[:, -1]
                top_k = np.lexsort((ids, -scores))[:k]
                yield query_id, ids[top_k], scores[top_k]


def _top_k_candidate_mask(
    products: np.ndarray, queries: _QuantizedBlock, candidates: _QuantizedBlock, k: int
) -> np.ndarray:
    """Return a mask of the pairs that could be in the top ``k``, excluding self-matches.

    A pair is pruned if its upper bound is below the lower bounds of ``k`` others. The estimate
    x'y' of xy has error (x - x')y' + x(y - y'), which is bounded using Cauchy-Schwarz.
    """
    estimate = products * np.outer(queries.scale, candidates.scale)
    error_bound = np.outer(queries.error, candidates.norm + candidates.error)
    error_bound += np.outer(queries.norm, candidates.error)
    is_self_match = queries.ids[:, None] == candidates.ids
    lower_bound = np.where(is_self_match, -np.inf, estimate - error_bound)
    kth = -min(k, len(candidates.ids))
    threshold = np.partition(lower_bound, kth, axis=1)[:, kth, None]
    return ~(is_self_match | (estimate + error_bound < threshold))
