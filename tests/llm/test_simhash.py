import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from claimloom.llm import simhash
from claimloom.llm.queries import simhash_classes
from claimloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.samples import (
    documents,
    edge_case_documents,
    generate_text,
    read_corpus_documents,
)

CONFLICTING_COLUMNS = ("fingerprint", "component", "row", "doc", "copy")


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_duplicate_groups(fingerprints, distance=4):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    )
    return reference_components(fingerprints, edges)


def reference_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = near_duplicate_groups({value for _, value in fingerprints})
    non_null_docs = sorted(
        ((i, value) for i, value in fingerprints if i is not None), reverse=True
    )
    min_doc_ids = {groups[value]: doc_id for doc_id, value in non_null_docs}
    return [
        (doc_id, value, min_doc_ids.get(groups[value]))
        for doc_id, value in fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (200 + n, generate_text(9, 900) + generate_text(n, n)) for n in range(12)
    ]
    return [
        *edge_case_documents(long_words=70_000),
        *near_duplicates,
        (300, generate_text(9, 900).replace(" ", "\t ")),
    ]


def test_clusters_match_brute_force(spark, rows, as_on_a_cluster):
    actual = cluster_near_duplicates(
        documents(spark, rows, *CONFLICTING_COLUMNS)
    ).collect()
    expected = reference_clusters(rows)
    assert Counter(
        (i, value % 2**64, cluster_id) for i, value, cluster_id in actual
    ) == Counter(expected)
    assert len({value for _, value, cluster_id in expected if cluster_id == 200}) > 2


def test_deduplication_keeps_one_row_per_cluster(spark, rows):
    docs = documents(spark, rows, *CONFLICTING_COLUMNS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = reference_clusters(rows)
    groups = near_duplicate_groups({value for _, value, _ in expected})
    cluster_ids = {groups[value]: cluster_id for _, value, cluster_id in expected}
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        cluster_ids.values()
    )


@pytest.mark.parametrize("distance, blocks", [(4, 5), (4, 7), (2, None)])
def test_skewed_buckets_preserve_connectivity(spark, monkeypatch, distance, blocks):
    monkeypatch.setattr(simhash, "_TILE_SIDE", 50)
    rng = random.Random(5)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(2, 6)) for _ in range(600))
    values = list(
        {base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    fingerprints = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance, blocks).collect()
    assert reference_components(fingerprints, edges) == near_duplicate_groups(
        fingerprints, distance
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_full_corpus_matches_reference(spark, tiny_dir):
    clusters = reference_clusters(read_corpus_documents(tiny_dir))
    expected = {
        (doc_id, f"{value:016x}", cluster_id) for doc_id, value, cluster_id in clusters
    }
    assert set(map(tuple, simhash_classes(spark, tiny_dir).collect())) == expected
