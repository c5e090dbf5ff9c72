import random
from collections import Counter

import pytest

from claimloom.llm.queries import section_tokens
from claimloom.llm.token_counts import (
    SECTIONS_TYPE,
    concat_fields_with_sections,
    split_lead_and_paragraphs,
    count_section_tokens,
)
from tests.llm.samples import (
    documents,
    reference_encoding,
    edge_case_documents,
    read_corpus_documents,
)


def random_sections(seed, text):
    rng = random.Random(seed)
    boundaries = [
        None,
        -3,
        10**12,
        *(rng.randint(0, len(text or "")) for _ in range(12)),
    ]
    return [
        (f"part {n}", rng.choice(boundaries), rng.choice(boundaries)) for n in range(25)
    ]


def reference_counts(spans, length, start, stop, rule):
    section = range(start or 0, length if stop is None else stop)
    n_tokens = n_crossing = 0
    for char_offsets in (range(*span) for span in spans):
        anchor_index = {"first": 0, "middle": len(char_offsets) // 2, "last": -1}[rule]
        n_tokens += char_offsets[anchor_index] in section
        n_crossing += len({offset in section for offset in char_offsets}) == 2
    return n_tokens, n_crossing


@pytest.mark.parametrize(
    "name, rule",
    [
        ("byte_tokenizer", "first"),
        ("byte_tokenizer", "middle"),
        ("word_tokenizer", "last"),
    ],
)
def test_random_sections_match_brute_force(spark, request, name, rule):
    tokenizer = request.getfixturevalue(name)
    rows = [
        (i, text, random_sections(i or 0, text), 0)
        for i, text in edge_case_documents(3000)
    ]
    rows += [
        (600, "no sections", [], 0),
        (601, "none either", None, 0),
        (602, "null", [None], 0),
    ]
    docs = spark.createDataFrame(
        rows, f"doc_id long, text string, own {SECTIONS_TYPE}, counts int"
    )
    expected = Counter()
    for doc_id, text, sections, _ in rows:
        spans = reference_encoding(tokenizer, text).offsets
        for section_index, section in enumerate(sections or []):
            section = section or (None, None, None)
            counts = reference_counts(spans, len(text or ""), *section[1:], rule)
            expected[doc_id, section_index, *section, *counts, len(spans)] += 1
        if not sections:
            expected[doc_id, *[None] * 6, len(spans)] += 1
    actual = count_section_tokens(docs, "own", tokenizer, rule).collect()
    assert Counter(map(tuple, actual)) == expected


@pytest.mark.parametrize("rule, counts", [("first", [4, 3, 1]), ("middle", [3, 4, 1])])
def test_rule_assigns_boundary_crossing_token_to_section(
    spark, byte_tokenizer, rule, counts
):
    docs = documents(spark, [(1, "Hello there. Good day.\nEnd")])
    actual = count_section_tokens(
        docs, split_lead_and_paragraphs("text"), byte_tokenizer, rule
    ).collect()
    assert [(row.name, row.start, row.n_crossing) for row in actual] == [
        ("lead", 0, 1),
        ("paragraph", 13, 1),
        ("paragraph", 23, 0),
    ]
    assert [row.n_tokens for row in actual] == counts


def test_paragraphs_cover_edge_case_texts_without_gaps(spark):
    rows = [
        *edge_case_documents(),
        (700, "\n\nab\n" * 50_000),
        (701, "Stop.\u2003 go\n \ton"),
    ]
    sections_df = documents(spark, rows).select(
        "text", split_lead_and_paragraphs("text")
    )
    for text, sections in sections_df.collect():
        parts = [text[start:stop] for _, start, stop in sections or []]
        assert "".join(parts) == (text or "") and all(parts)
        assert not any("\n" in part.rstrip() for part in parts)


def test_counts_tokens_per_field_in_concatenated_text(spark, byte_tokenizer):
    schema = "doc_id long, title string, lead string, body string"
    text, sections = concat_fields_with_sections("title", "lead", "body", separator=" ")
    docs = spark.createDataFrame([(1, "A title", None, "The body text")], schema)
    counts_df = count_section_tokens(
        docs.withColumn("text", text), sections, byte_tokenizer
    )
    assert dict(counts_df.select("name", "n_tokens").collect()) == {
        "title": 3,
        "lead": 0,
        "body": 3,
    }


def test_empty_table(spark, byte_tokenizer):
    docs = documents(spark, [])
    assert (
        count_section_tokens(
            docs, split_lead_and_paragraphs("text"), byte_tokenizer
        ).collect()
        == []
    )


def test_full_corpus_section_counts_sum_to_document_totals(
    spark, tiny_dir, byte_tokenizer
):
    totals_df = section_tokens(spark, tiny_dir).groupBy("doc_id").sum("n_tokens")
    expected = {
        i: len(reference_encoding(byte_tokenizer, text))
        for i, text in read_corpus_documents(tiny_dir)
    }
    assert dict(totals_df.collect()) == expected
