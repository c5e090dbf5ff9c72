"""Per-section token counts computed from a single tokenisation of each document.

Tokens can cross section boundaries, so encoding each section separately would not count the tokens
a model sees. Instead, the character spans of the document's tokens are joined to the sections.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from claimloom.llm.batches import (
    as_bytes,
    iter_block_slices,
    flatten_bytes,
    lengths_to_offsets,
)
from claimloom.llm.memo import cache_per_worker
from claimloom.llm.tokenizing import TokenizerFile, character_offsets

SECTIONS_TYPE = "array<struct<name: string, start: long, stop: long>>"

# Each rule picks a token's anchor character. The token is attributed to sections containing it.
ATTRIBUTION_RULES = {
    "first": lambda start, stop: start,
    "middle": lambda start, stop: (start + stop) // 2,
    "last": lambda start, stop: stop - 1,
}

_LEAD_PATTERN = r"(?sU)^.*?(?:[.!?]\s+|\n\s*|\z)"
_PARAGRAPH_PATTERN = r"(?U)[^\n]+\s*"
_LENGTHS_PER_RUN = 256
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def count_section_tokens(
    docs: DataFrame,
    sections: Column | str,
    tokenizer: TokenizerFile,
    rule: str = "middle",
) -> DataFrame:
    """Return one row per document section with its token counts.

    ``sections`` is an array of (name, start, stop) with zero-based, half-open character ranges.
    Sections may overlap or leave gaps. A token counts towards ``n_tokens`` of every section that
    contains its 'first', 'middle' (the later one on a tie) or 'last' character, depending on
    ``rule``. Counts for sections that cover the text exactly once therefore sum to ``doc_tokens``.
    ``n_crossing`` counts the tokens that straddle a section's boundary, regardless of attribution.

    Null text is treated as empty. Null bounds default to the start or end of the text, out-of-range
    bounds are clipped, and a section with ``stop < start`` is empty. A document without sections
    yields one row with null section columns. Rows are processed independently, even if they share
    an id. Other columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    get_encoder = cache_per_worker(tokenizer.span_encoder)

    @arrow_udf(
        "struct<doc_tokens: long, n_tokens: array<long>, n_crossing: array<long>>"
    )
    def count_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encode = get_encoder()
        for texts, section_lists in batches:
            texts = as_bytes(texts)
            for block in iter_block_slices(flatten_bytes(texts)[1]):
                yield _assign_tokens_to_sections(
                    texts[block], encode(texts[block]), section_lists[block], rule
                )

    sections = col(sections) if isinstance(sections, str) else sections
    sections_df = docs.select(
        "doc_id", "text", sections.cast(SECTIONS_TYPE).alias("section")
    )
    counts_df = sections_df.withColumn("counts", count_tokens("text", "section"))
    return (
        counts_df.select("doc_id", "section", "counts.*")
        .selectExpr(
            "doc_id",
            "doc_tokens",
            "posexplode_outer(arrays_zip(section, n_tokens, n_crossing)) AS (section_no, one)",
        )
        .select(
            "doc_id",
            "section_no",
            "one.section.*",
            "one.n_tokens",
            "one.n_crossing",
            "doc_tokens",
        )
    )


def split_lead_and_paragraphs(text: Column | str) -> Column:
    """Split a text into a 'lead' section (its first sentence) followed by 'paragraph' sections.

    A paragraph ends at a newline. Each section includes its trailing whitespace, so the sections
    cover the whole text.
    """
    lead_length = F.length(regexp_extract(text, _LEAD_PATTERN, 0))
    paragraphs = regexp_extract_all(
        substr(text, lead_length + 1), lit(_PARAGRAPH_PATTERN), 0
    )
    lengths = array_prepend(transform(paragraphs, F.length), lead_length)

    def to_section(span: Column) -> Column:
        name = when(span["start"] == 0, "lead").otherwise("paragraph")
        return struct(name, span["start"], span["stop"])

    return when(lead_length > 0, transform(_lengths_to_spans(lengths), to_section))


def concat_fields_with_sections(
    *fields: str, separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate columns and return the text along with one section named after each column.

    Nulls are treated as empty strings. Every section but the last includes its trailing separator.
    """
    *leading, last = (coalesce(col(name).cast("string"), lit("")) for name in fields)
    parts = [*(concat(value, lit(separator)) for value in leading), last]
    bounds = pairwise(accumulate(map(F.length, parts), initial=lit(0)))
    sections = (
        struct(lit(name).alias("name"), start.alias("start"), stop.alias("stop"))
        for name, (start, stop) in zip(fields, bounds)
    )
    return concat(*parts), array(*sections)


def _lengths_to_spans(lengths: Column) -> Column:
    """Convert an array of lengths to consecutive (``start``, ``stop``) spans.

    Appending to an array copies it, so the spans are built in small chunks.
    """

    def build_spans(chunk: Column, start: Column) -> Column:
        def append_span(spans: Column, length: Column) -> Column:
            offset = coalesce(try_element_at(spans, lit(-1))["stop"], start, lit(0))
            span = struct(offset.alias("start"), (offset + length).alias("stop"))
            return array_append(spans, span)

        return aggregate(chunk, array().cast(_SPANS_TYPE), append_span)

    def build_chunks(values: Column) -> Column:
        def append_chunk(chunks: Column, index: Column) -> Column:
            offset = element_at(try_element_at(chunks, lit(-1)), -1)["stop"]
            return array_append(
                chunks, build_spans(F.slice(values, index, _LENGTHS_PER_RUN), offset)
            )

        chunk_starts = sequence(lit(1), size(values), lit(_LENGTHS_PER_RUN))
        return aggregate(
            chunk_starts, array().cast(f"array<{_SPANS_TYPE}>"), append_chunk
        )

    # Bind the lengths to a lambda argument so that they are evaluated once, not once per chunk.
    return flatten(transform(array(lengths), build_chunks)[0])


def _assign_tokens_to_sections(
    texts: pa.LargeBinaryArray, spans: pa.ListArray, sections: pa.ListArray, rule: str
) -> pa.StructArray:
    """Count the tokens in each section with an interval join.

    Tokens are sorted by both start and stop, so each section matches a contiguous range of them.
    """
    n_sections = pc.list_value_length(sections).fill_null(0).to_numpy()
    text_offsets = character_offsets(texts)
    text_start = np.repeat(text_offsets[:-1], n_sections)
    text_length = np.repeat(np.diff(text_offsets), n_sections)
    _, raw_starts, raw_stops = sections.flatten().flatten()
    start = np.clip(raw_starts.fill_null(0).to_numpy(), 0, text_length)
    stop = (
        np.clip(raw_stops.fill_null(text_offsets[-1]).to_numpy(), start, text_length)
        + text_start
    )
    start += text_start

    token_start, token_stop = (
        field.to_numpy().astype(np.int64) for field in spans.values.flatten()
    )
    # Tokenizers that trim offsets can emit zero-width tokens; map these to the preceding character.
    doc_tokens = np.diff(spans.offsets).astype(np.int64)
    token_stop = np.maximum(token_stop, np.repeat(text_offsets[:-1] + 1, doc_tokens))
    token_start = np.minimum(token_start, token_stop - 1)

    anchors = ATTRIBUTION_RULES[rule](token_start, token_stop)
    n_tokens = np.searchsorted(anchors, stop) - np.searchsorted(anchors, start)
    n_overlapping = np.searchsorted(token_start, stop) - np.searchsorted(
        token_stop, start, "right"
    )
    n_contained = np.searchsorted(token_stop, stop, "right") - np.searchsorted(
        token_start, start
    )
    n_crossing = np.where(start < stop, n_overlapping - np.maximum(n_contained, 0), 0)
    count_lists = (
        pa.ListArray.from_arrays(lengths_to_offsets(n_sections), counts)
        for counts in (n_tokens, n_crossing)
    )
    return pc.make_struct(
        doc_tokens, *count_lists, field_names=["doc_tokens", "n_tokens", "n_crossing"]
    )
