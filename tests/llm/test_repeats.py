import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from claimloom.llm.batches import flatten_bytes
from claimloom.llm.prefix_free import PrefixFreeParser, rank_substrings
from claimloom.llm.queries import repeated_passages
from claimloom.llm.repeats import find_repeats, remove_repeats
from tests.llm.samples import (
    documents,
    edge_case_documents,
    generate_text,
    read_corpus_documents,
)


def corpus_order(row):
    doc_id, text = row
    digest = xxhash.xxh64_digest((text or "").encode(), 42)
    return doc_id is None, doc_id or 0, int.from_bytes(digest, signed=True)


def reference_repeats(rows, length):
    seen, results = set(), {}
    for row in sorted(set(rows), key=corpus_order):
        data = (row[1] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results[row] = (
            len(data),
            spans,
            bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
        )
    return [(row[0], *results[row]) for row in rows]


def generate_overlapping_texts(seed, length):
    """Generate texts from slices of a few sources, so repeats of all lengths adjoin and overlap."""
    rng = random.Random(seed)
    sources = [
        generate_text(1, 150),
        generate_text(2, 150),
        "ab" * 300,
        "\0" * 400,
        "aab" * 99 + "é" * 200,
    ]

    def sample_substring():
        start = rng.randrange(300)
        return rng.choice(sources)[start : start + rng.randrange(2 * length)]

    return [
        (1000 + i, "".join(sample_substring() for _ in range(rng.randrange(8))))
        for i in range(120)
    ]


@given(st.lists(st.text("\0a\x7f", max_size=14).map(str.encode), max_size=30))
def test_substring_rank_equals_count_of_smaller_strings(strings):
    data, offsets = flatten_bytes(pa.array(strings, pa.large_binary()))
    expected = [sum(other < value for other in strings) for value in strings]
    assert rank_substrings(data, offsets[:-1], offsets[1:]).tolist() == expected


@pytest.mark.parametrize("depth", [3, 4, 7, 13, 24, 51, 100])
def test_prefix_free_parsing_sorts_all_suffixes(depth):
    text = "".join(
        doc_text for _, doc_text in generate_overlapping_texts(depth, depth)
    ).encode()
    parser = PrefixFreeParser(depth)
    last_start = len(text) - depth
    _, starts, triggers = parser.phrases(
        np.frombuffer(text, np.uint8), np.array([0, len(text)])
    )
    contexts = [
        text[start : trigger + depth - 1]
        for start, trigger in zip(starts, triggers)
        if start <= last_start
    ]
    order = parser.sort_suffixes(pa.array(contexts, pa.large_binary()))
    actual = [
        contexts[idx][offset : offset + depth]
        for idx, offset in zip(order.context, order.offset)
    ]
    assert actual == sorted(
        text[start : start + depth] for start in range(last_start + 1)
    )
    assert order.tied.tolist() == [a == b for a, b in zip(actual, [None, *actual])]


@pytest.mark.parametrize(
    "length, contexts_per_sort", [(100, 16_384), (100, 20), (17, 60)]
)
def test_edge_case_corpus_matches_brute_force(
    spark, as_on_a_cluster, length, contexts_per_sort
):
    shared_passage_texts = (
        generate_text(i, 8)
        + generate_text(7, 40)[: 90 + i % 20]
        + generate_text(i + 100, 8)
        for i in range(90)
    )
    rows = [
        *edge_case_documents(),
        *generate_overlapping_texts(length, length),
        *enumerate(shared_passage_texts, start=2000),
    ]
    rows.append((3000, generate_text(1, 20_000)[40_000:] + "tick tock " * 9000))
    docs = documents(spark, rows, "row", "doc", "span", "cut", "kept")
    result_rows = find_repeats(docs, length, contexts_per_sort).collect()
    actual = (
        (doc_id, size, tuple(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained in result_rows
    )
    assert Counter(actual) == Counter(reference_repeats(rows, length))


def test_repeat_requires_min_length_within_single_document(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=100))
    texts = [passage[:60], passage[60:], passage, f"x{passage[:99]}x", f"y{passage}y"]
    actual = remove_repeats(documents(spark, list(enumerate(texts)))).collect()
    assert [text for _, text in sorted(actual)] == [*texts[:4], "yy"]


def test_preserves_valid_utf8_and_other_columns(spark):
    passage = generate_text(5, 60)
    rows = [(1, f"¤{passage}é"), (2, f"Xä{passage}èY"), (3, None), (4, "")]
    docs = documents(spark, rows, "row", "cut")
    result_df = remove_repeats(docs)
    assert result_df.columns == docs.columns
    expected = [rows[0], (2, "XY"), *rows[2:]]
    assert sorted(map(tuple, result_df.collect())) == [
        (*row, "extra", "extra") for row in expected
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_empty_or_short_input_is_unchanged(spark, rows):
    assert sorted(remove_repeats(documents(spark, rows)).collect()) == rows


def test_full_corpus_matches_reference(spark, tiny_dir):
    expected = {
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_repeats(
            read_corpus_documents(tiny_dir), 100
        )
    }
    assert set(map(tuple, repeated_passages(spark, tiny_dir).collect())) == expected
