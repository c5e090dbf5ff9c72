import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimloom.llm import packing
from claimloom.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_packing_patterns,
)
from claimloom.llm.queries import packed_pieces
from claimloom.scratch import spill_to_parquet
from tests.llm.samples import (
    documents,
    reference_encoding,
    edge_case_documents,
    read_corpus_documents,
)


def reference_chunks(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = np.array([*reference_encoding(tokenizer, text).ids, 1], "<u4")
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity].tobytes()


def contiguous_pack_sizes(packed_chunks, capacity):
    pack_sizes = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == pack_sizes[chunk.sequence_id]
        pack_sizes[chunk.sequence_id] += chunk.length
    assert (
        sorted(pack_sizes) == list(range(len(pack_sizes)))
        and max(pack_sizes.values()) <= capacity
    )
    return list(pack_sizes.values())


@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_matches_worst_fit_decreasing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 20:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    patterns = [
        pattern
        for pattern in plan_packing_patterns(Counter(lengths), 20)
        for _ in range(pattern.sequences)
    ]
    assert sorted(pattern.filled for pattern in patterns) == sorted(pack_sizes)
    packed_lengths = [
        length
        for pattern in patterns
        for length, count in pattern.runs
        for _ in range(count)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 2049)}
    assert len(plan_packing_patterns(histogram, 2048)) < 3 * 2048


def test_sequences_contain_every_token_exactly_once(
    spark, byte_tokenizer, as_on_a_cluster
):
    rows = edge_case_documents(long_words=3000)
    docs = documents(spark, rows, "length", "offset", "ids", "start")
    packed_df = pack_chunks(chunk_documents(docs, byte_tokenizer, 1, 100), 100)
    contiguous_pack_sizes(packed_df.collect(), 100)
    actual = Counter()
    for sequence in assemble_sequences(packed_df, 7, 100).collect():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        ids = np.frombuffer(sequence.ids, "<u4")
        assert ids[sequence.n_tokens :].tolist() == [7] * padding
        for offset, length, doc_id, start in sequence.pieces:
            actual[doc_id, start, ids[offset : offset + length].tobytes()] += 1
    expected = reference_chunks(rows, byte_tokenizer, 100)
    assert actual == Counter((doc_id, start, ids) for doc_id, start, _, ids in expected)


def test_equal_length_chunks_fill_sequences_regardless_of_row_order(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS rank", "10 AS length", "id AS offset", "1 AS piece"
    )
    packed_chunks = pack_chunks(chunks_df, 64).collect()
    assert contiguous_pack_sizes(packed_chunks, 64) == [60] * 500
    assert sorted(pack_chunks(chunks_df.repartition(5), 64).collect()) == sorted(
        packed_chunks
    )


def test_skewed_duplicate_chunks_are_split_without_changing_placement(
    spark, monkeypatch, as_on_a_cluster
):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS doc_id"
    chunks_df = spark.range(3000).selectExpr(doc_id_expr, "10 AS length")
    monkeypatch.setattr(packing, "_COPIES_PER_PART", 500)
    coarse_split = pack_chunks(chunks_df, 64).collect()
    assert Counter(chunk[:2] for chunk in coarse_split) == Counter(
        map(tuple, chunks_df.collect())
    )

    monkeypatch.setattr(packing, "_COPIES_PER_PART", 50)
    groups = packing._assign_hash_groups(
        spill_to_parquet(packing._with_content_hash(chunks_df)), {10: 3000}
    ).groupBy("group")
    assert max(size for _, size in groups.count().collect()) < 100
    fine_split = pack_chunks(chunks_df.repartition(5), 64).collect()
    assert contiguous_pack_sizes(fine_split, 64) == [60] * 500 and Counter(
        fine_split
    ) == Counter(coarse_split)


@pytest.mark.parametrize("length", ["0", "65", "int(NULL)"])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        pack_chunks(spark.range(1).selectExpr(f"{length} AS length"), 64)


def test_empty_input(spark, byte_tokenizer):
    packed_df = pack_chunks(chunk_documents(documents(spark, []), byte_tokenizer, 1))
    assert packed_df.count() == assemble_sequences(packed_df, 0).count() == 0


def test_full_corpus_packs_with_minimal_padding(spark, small_dir, byte_tokenizer):
    packed_chunks = packed_pieces(spark, small_dir).collect()
    chunks = reference_chunks(read_corpus_documents(small_dir), byte_tokenizer, 2048)
    expected = sorted((*metadata, zlib.crc32(ids)) for *metadata, ids in chunks)
    assert (
        sorted(
            (row.doc_id, row.start, row.doc_tokens, row.ids_crc32)
            for row in packed_chunks
        )
        == expected
    )
    assert np.mean(contiguous_pack_sizes(packed_chunks, 2048)) > 0.99 * 2048
