import hashlib
import random
from collections import Counter
from itertools import product

import pytest

from claimloom.llm.bpe import AutomatonCodec, TokenAutomaton
from claimloom.llm.queries import bpe_round_trip
from tests.llm.samples import (
    documents,
    reference_encoding,
    library,
    edge_case_documents,
    read_corpus_documents,
)

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def reference_bpe_merge(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        pos = 0
        while pos < len(tokens):
            if tuple(tokens[pos : pos + 2]) == pair:
                tokens[pos : pos + 2] = [b"".join(pair)]
            pos += 1
    return tokens


@pytest.fixture(scope="module")
def codec(byte_tokenizer):
    return AutomatonCodec(byte_tokenizer)


@pytest.mark.parametrize("seed", range(40))
def test_automaton_matches_reference_bpe(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = [*BYTE_TOKENS, *tokens[2:]]
    automaton = TokenAutomaton(
        merges, {token: token_id for token_id, token in enumerate(vocabulary)}
    )
    for word in (
        bytes(letters) for size in range(9) for letters in product(b"ab", repeat=size)
    ):
        assert [
            vocabulary[token_id] for token_id in automaton.encode(word)
        ] == reference_bpe_merge(word, merges)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="earlier ones"):
        TokenAutomaton([(b"ab", b"c"), (b"a", b"b")], {})


def test_rejects_non_byte_level_tokenizer(word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        AutomatonCodec(word_tokenizer)


def test_encode_matches_reference_and_round_trips(spark, codec, byte_tokenizer):
    shuffled_ids = random.Random(1).sample(range(50_257), 50_257)
    rows = [
        *edge_case_documents(),
        (500, library(byte_tokenizer).decode(shuffled_ids, False)),
    ]
    encoded_df = documents(spark, rows, "ids").withColumn("ids", codec.encode("text"))
    actual = encoded_df.select("doc_id", codec.decode("ids"), "ids").collect()
    expected = Counter(
        (doc_id, text or "", *reference_encoding(byte_tokenizer, text).ids)
        for doc_id, text in rows
    )
    assert Counter((doc_id, text, *ids) for doc_id, text, ids in actual) == expected


def test_decode_matches_reference_for_arbitrary_ids(spark, codec, byte_tokenizer):
    id_lists = [random.Random(seed).choices(range(300), k=20) for seed in range(200)]
    rows = [(ids,) for ids in [*id_lists, None, [], [None, -1, 64, 10**6]]]
    actual = (
        spark.createDataFrame(rows, "ids array<int>")
        .select(codec.decode("ids"))
        .collect()
    )
    expected = [*library(byte_tokenizer).decode_batch(id_lists, False), "", "", "a"]
    assert [text for (text,) in actual] == expected


def test_empty_input(spark, codec):
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )


def test_full_corpus_matches_reference(spark, tiny_dir, byte_tokenizer):
    expected = set()
    for doc_id, text in read_corpus_documents(tiny_dir):
        ids = reference_encoding(byte_tokenizer, text).ids
        ids_csv = ",".join(map(str, ids))
        digests = (
            hashlib.sha256(value.encode()).hexdigest() for value in (ids_csv, text)
        )
        expected.add((doc_id, len(ids), *digests))
    assert set(map(tuple, bpe_round_trip(spark, tiny_dir).collect())) == expected
