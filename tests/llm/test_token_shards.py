import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from claimloom.llm import token_shards
from claimloom.llm.queries import wavelet_shard_contents
from claimloom.llm.token_shards import (
    TokenShards,
    load_wavelet_matrix,
    write_token_shards,
)
from claimloom.llm.wavelet import WaveletMatrix
from tests.llm.samples import (
    documents,
    reference_encoding,
    edge_case_documents,
    generate_text,
    read_corpus_documents,
)

ROWS = [*edge_case_documents(), *((200 + n, generate_text(n, 150)) for n in range(40))]


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 40_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 256, 257, 100_000])
def test_wavelet_matrix_queries_match_numpy(size, vocabulary):
    ids = np.random.default_rng(size).integers(0, vocabulary, size).astype("<u4")
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.all_ids().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in [*ids[:3].tolist(), vocabulary, -1]:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.frequency(token) == np.sum(ids == token)
        assert matrix.frequency(token, 100, 512) == np.sum(ids[100:512] == token)


@pytest.fixture(scope="module")
def folder(spark, word_tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens")
    docs = documents(spark, ROWS, "shard", "start", "ids")
    write_token_shards(docs, str(path), word_tokenizer, 1, shard_text_bytes=5000)
    return path


@pytest.fixture(scope="module")
def stored(spark, folder):
    return TokenShards(spark, str(folder)).documents().orderBy("start").collect()


def test_documents_round_trip_in_order(stored, word_tokenizer):
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored
    )
    assert actual == Counter(
        (i, *reference_encoding(word_tokenizer, text).ids, 1) for i, text in ROWS
    )
    non_null_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in stored] == [*non_null_ids, None, None]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored])[:-1],
    ]


def test_search_across_shards(spark, folder, stored):
    shards = TokenShards(spark, str(folder))
    ids = np.frombuffer(b"".join(row.ids for row in stored), "<u4")
    tokens = [1, int(np.bincount(ids).argmax()), 10**6]
    assert dict(shards.counts(tokens).collect()) == {
        t: np.sum(ids == t) for t in tokens
    }
    range_counts = {t: np.sum(ids[900:-2000] == t) for t in tokens}
    assert dict(shards.counts(tokens, 900, len(ids) - 2000).collect()) == range_counts
    eos_occurrences = {
        (row.start + row.n_tokens - 1, row.doc_id, row.n_tokens - 1) for row in stored
    }
    assert set(map(tuple, shards.occurrences(1).collect())) == eos_occurrences
    positions_df = spark.range(-97, len(ids) + 500, 97).toDF("position")
    expected = {position: ids[position] for position in range(0, len(ids), 97)}
    assert dict(shards.tokens_at(positions_df).collect()) == expected


def test_each_file_is_one_self_contained_shard(folder, stored):
    rows_per_file = [
        pq.read_table(path).to_pylist()
        for path in (folder / "shards").glob("*.parquet")
    ]
    assert len(rows_per_file) > 8 and all(len(rows) == 1 for rows in rows_per_file)
    assert sum(
        load_wavelet_matrix(row).frequency(1) for (row,) in rows_per_file
    ) == len(stored)


def test_empty_table(spark, word_tokenizer, tmp_path):
    shards = write_token_shards(documents(spark, []), str(tmp_path), word_tokenizer, 1)
    assert shards.documents().count() == shards.occurrences(1).count() == 0


def test_full_corpus_matches_reference(spark, tiny_dir, word_tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(read_corpus_documents(tiny_dir)):
        ids = np.array([*reference_encoding(word_tokenizer, text).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, wavelet_shard_contents(spark, tiny_dir).collect()))
        == expected
    )


def test_duplicate_rows_are_spread_across_partitions(
    spark, word_tokenizer, tmp_path, as_on_a_cluster
):
    docs = spark.range(0, 4000, 1, 8).selectExpr("bigint(NULL) AS doc_id", "'' AS text")
    partition_ids_df = token_shards._sort_documents(docs).select(spark_partition_id())
    assert max(Counter(partition_ids_df.collect()).values()) <= 1000
    written_df = write_token_shards(
        docs, f"{tmp_path}/tokens", word_tokenizer, 1
    ).documents()
    assert sorted(row.start for row in written_df.collect()) == list(range(4000))
