"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into b blocks, two fingerprints within Hamming distance d match in at least b - d blocks.
Each combination of b - d blocks is therefore a join key, and every close pair shares at least one
(Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", WWW 2007).

Only distinct fingerprints are joined, so exact duplicates add no cost. Large buckets are compared in
tiles of bounded size, each emitting just enough edges to preserve connectivity. A linear pass first
finds most edges within large near-duplicate clusters, so tiles inside such a cluster can be skipped.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, expr, struct
from xxhash import xxh64_intdigest

from claimloom.llm.batches import iter_text_blocks
from claimloom.llm.documents import DOC_KEY, with_document_key, deduplicate_documents
from claimloom.operators.graphs import connected_components
from claimloom.operators.joins import lookup_join, skew_join
from claimloom.scratch import spill_to_parquet

FINGERPRINT_BITS = 64
SEED = 42

# Buckets up to this size are self-joined; larger ones are compared in tiles.
_SMALL_BUCKET_SIZE = 64
_TILE_SIDE = 1024
_HASHES_PER_BATCH = 2**16 - 1


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest document id in the connected component.

    Null and blank texts have fingerprint 0 and are clustered normally. Duplicate rows are all
    returned. Rows with a null id are clustered but never supply the component id. Other columns are
    ignored, and empty input gives an empty result.
    """
    fingerprints = spill_to_parquet(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    min_ids = spill_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    members = spill_to_parquet(
        _with_component(min_ids, find_near_duplicate_edges(min_ids, max_distance))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = skew_join(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return skew_join(fingerprints, assignments, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster: the one with the smallest id.

    All columns are preserved. A row with a null id is kept only if all ids in its cluster are null.
    """
    keyed_docs = with_document_key(docs)
    fingerprints = keyed_docs.select(
        struct(*DOC_KEY).alias("key"),
        fingerprint("row.text", shingle_words).alias("fingerprint"),
    )
    min_keys = spill_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    clusters = _with_component(
        min_keys, find_near_duplicate_edges(min_keys, max_distance)
    ).groupBy("component")
    representatives = clusters.agg(F.min("key").alias("key")).select("key.*")
    return (
        deduplicate_documents(keyed_docs)
        .join(representatives, list(DOC_KEY), "semi")
        .select("row.*")
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    the XXH64 hash of more than half of the shingles. A text shorter than a shingle counts as one.
    """

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches):
            yield pa.array(
                [_simhash(value, shingle_words) for value in texts.to_pylist()],
                pa.int64(),
            )

    return simhash(text)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, blocks: int | None = None
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints, with the same connectivity as all close pairs.

    ``blocks`` affects only performance; by default it is chosen from the number of fingerprints.
    """
    masks = _build_key_masks(
        blocks or _choose_block_count(fingerprints.count(), max_distance), max_distance
    )
    join_keys = ", ".join(f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks)
    entries = fingerprints.selectExpr(
        "fingerprint", f"explode(array({join_keys})) AS bucket"
    )
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    candidates = spill_to_parquet(skew_join(entries, bucket_sizes, ["bucket"]))
    edges = _find_close_pairs(
        candidates.filter(f"size <= {_SMALL_BUCKET_SIZE}"), max_distance
    )
    large_buckets = candidates.filter(f"size > {_SMALL_BUCKET_SIZE}")
    oversized_buckets = large_buckets.filter(f"size > {_TILE_SIDE}")
    if oversized_buckets.isEmpty():
        large_buckets = large_buckets.selectExpr(
            "*", "0 AS core_size", "false AS in_core"
        )
    else:
        edges = spill_to_parquet(
            edges.union(
                _sorted_neighbourhood_edges(oversized_buckets, max_distance)
            ).distinct()
        )
        large_buckets = _mark_bucket_cores(large_buckets, edges)
    return edges.union(_find_edges_by_tile(large_buckets, max_distance)).distinct()


def _with_component(fingerprints: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).selectExpr(
        "node AS fingerprint", "component"
    )
    labelled = lookup_join(fingerprints, components, ["fingerprint"])
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def _find_close_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        entries.selectExpr("bucket", f"fingerprint AS {alias}") for alias in "ab"
    )
    is_close = f"a < b AND bit_count(a ^ b) <= {max_distance}"
    return left.join(right, "bucket").filter(is_close).select("a", "b")


def _sorted_neighbourhood_edges(entries: DataFrame, max_distance: int) -> DataFrame:
    """Find edges by sorting each bucket and comparing fingerprints within fixed-size windows."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints in (batch["fingerprint"].to_numpy() for batch in batches):
            for start in range(0, len(fingerprints), _TILE_SIDE):
                yield _build_star_edges(
                    fingerprints[start : start + _TILE_SIDE], max_distance
                )

    sort_cols = ("bucket", "fingerprint")
    sorted_entries = entries.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_entries.select("fingerprint").mapInArrow(find_edges, "a long, b long")


def _mark_bucket_cores(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """Flag each bucket's core: the largest group of its members already connected by ``edges``."""
    labelled = spill_to_parquet(_with_component(entries, edges))
    component_sizes = labelled.groupBy("bucket", "component").count()
    cores = component_sizes.groupBy("bucket").agg(
        expr("max(struct(count, component)) AS core")
    )
    return skew_join(labelled, cores, ["bucket"]).selectExpr(
        *entries.columns,
        "core.count AS core_size",
        "component = core.component AS in_core",
    )


def _find_edges_by_tile(entries: DataFrame, max_distance: int) -> DataFrame:
    """Hash-partition each bucket and compare every pair of partitions, unless both are in its core."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return pa.table(_build_star_edges(tile["fingerprint"].to_numpy(), max_distance))

    num_non_core_parts = f"ceil((size - core_size) / {_TILE_SIDE})"
    num_core_parts = f"ceil(core_size / {_TILE_SIDE})"
    hash_expr = "xxhash64(fingerprint)"
    partitioned = entries.filter("core_size < size").selectExpr(
        "bucket",
        "fingerprint",
        f"IF(in_core, {num_non_core_parts} + pmod({hash_expr}, {num_core_parts}), pmod({hash_expr}, {num_non_core_parts})) AS own",
        f"explode(sequence(0, {num_non_core_parts} + IF(in_core, 0, {num_core_parts}) - 1)) AS other",
    )
    tiles = partitioned.selectExpr(
        "bucket",
        "least(own, other) AS low",
        "greatest(own, other) AS high",
        "fingerprint",
    )
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        find_edges, "a long, b long"
    )


def _build_star_edges(fingerprints: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Return an edge from the smallest fingerprint of each connected component to every other member."""
    unvisited = np.unique(fingerprints)
    roots = []
    members = []
    while len(unvisited):
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier):
            distances = np.bitwise_count(
                (frontier[:, None] ^ unvisited).view(np.uint64)
            )
            is_close = (distances <= max_distance).any(axis=0)
            frontier = unvisited[is_close]
            unvisited = unvisited[~is_close]
            roots += [root] * len(frontier)
            members += frontier.tolist()
    return pa.record_batch(
        {"a": np.array(roots, np.int64), "b": np.array(members, np.int64)}
    )


def _choose_block_count(count: int, max_distance: int) -> int:
    """Choose the cheapest block count: more blocks mean more keys, but longer keys collide less."""

    def rows_per_fingerprint(blocks: int) -> float:
        key_bits = FINGERPRINT_BITS * (blocks - max_distance) / blocks
        return comb(blocks, max_distance) * (1 + count / 2**key_bits)

    return min(
        range(max_distance + 1, FINGERPRINT_BITS + 1),
        key=rows_per_fingerprint,
        default=0,
    )


def _build_key_masks(blocks: int, max_distance: int) -> list[int]:
    if not 0 <= max_distance < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"cannot find a distance of {max_distance} bits with {blocks} blocks"
        )
    block_masks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, blocks))
        for start in range(blocks)
    ]
    key_masks = [
        sum(subset) for subset in combinations(block_masks, blocks - max_distance)
    ]
    return np.array(key_masks, np.uint64).view(np.int64).tolist()


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
