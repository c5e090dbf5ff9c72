"""Exact substring deduplication across a corpus, using suffix sorting over a prefix-free parse.

See ``prefix_free`` for terminology. The job has three stages, each producing a shared table:

1. Parse all texts and group the phrases by trigger. Suffixes before a unique trigger cannot have
   duplicates. Only the earliest of identical contexts enters the dictionary, so repetitive text
   shrinks before any suffix is generated. Only hashes and positions are shuffled.
2. Fetch the bytes of the remaining contexts, partition them by trigger and sort their suffixes. In
   each run of equal suffixes, the earliest is a first occurrence.
3. From each text, remove the substring at every candidate suffix that is not a first occurrence.

As in the original method, identical phrases are detected by hash: here, 64 bits each for the
trigger and the context. All other comparisons use the raw bytes.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    collect_set,
    count,
    expr,
    lag,
    lead,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from claimloom.llm.batches import (
    as_bytes,
    iter_block_slices,
    flatten_bytes,
    expand_counts,
    run_start_mask,
)
from claimloom.llm.documents import DOC_KEY, with_document_key, deduplicate_documents
from claimloom.llm.prefix_free import PrefixFreeParser
from claimloom.operators.joins import lookup_join
from claimloom.scratch import spill_to_parquet

MIN_BYTES = 100
CONTEXTS_PER_SORT = 16_384

# Phrase status within a block: unique trigger, repeated trigger, or duplicate of an earlier context.
_ALONE, _SHARED, _COPY = range(3)
_PARSE_BLOCK_BYTES = 2 << 20
_SEGMENT_BYTES = 1 << 16
# A span packs a range of positions into one integer: start * _SPAN_MULTIPLIER + size.
_SPAN_MULTIPLIER = 1 << 32
_SPAN_SCHEMA = "doc long, variant long, span long"
_DEDUP_RESULT_TYPE = "struct<n_bytes: long, removed: array<struct<start: long, stop: long>>, kept: binary>"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    contexts_per_sort: int = CONTEXTS_PER_SORT,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` ranges and the ``kept`` bytes for each row.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also starts earlier,
    either in a document with a smaller id or in the same document. Substrings are matched against
    the original input, may overlap, and never cross documents. Ranges are maximal and half-open:
    [``start``, ``stop``). ``contexts_per_sort`` bounds task memory and does not affect the result.

    Null text is treated as empty. Null ids sort last, and duplicate ids are ordered by text hash.
    Rows with the same id and text count as one document and all get the same result. Other columns
    are ignored, and empty input gives an empty result.
    """
    deduped = _deduplicate_substrings(
        docs.select("doc_id", "text"),
        min_bytes,
        contexts_per_sort,
        whole_characters=False,
    )
    return deduped.select("row.doc_id", "cut.*")


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    contexts_per_sort: int = CONTEXTS_PER_SORT,
) -> DataFrame:
    """Remove the ranges found by ``find_repeats`` from ``text``, preserving all rows and columns.

    Ranges are extended to character boundaries so texts stay valid UTF-8. Null text stays null.
    """
    deduped = _deduplicate_substrings(
        docs, min_bytes, contexts_per_sort, whole_characters=True
    )
    text = when(F.col("row.text").isNotNull(), F.col("cut.kept").cast("string"))
    return deduped.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _deduplicate_substrings(
    docs: DataFrame, depth: int, contexts_per_sort: int, whole_characters: bool
) -> DataFrame:
    @arrow_udf(_DEDUP_RESULT_TYPE)
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        ranges_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
        result_type = pa.struct(
            {"n_bytes": pa.int64(), "removed": ranges_type, "kept": pa.binary()}
        )
        for texts, *span_cols in batches:
            texts = as_bytes(texts)
            for rows in iter_block_slices(flatten_bytes(texts)[1]):
                span_lists = (
                    col[rows].fill_null([]).to_numpy(zero_copy_only=False)
                    for col in span_cols
                )
                records = zip(texts[rows].to_pylist(), *span_lists)
                yield pa.array(
                    [
                        _remove_duplicate_spans(*record, depth, whole_characters)
                        for record in records
                    ],
                    result_type,
                )

    parser = PrefixFreeParser(depth)
    texts = with_document_key(docs.select("doc_id", "text"))
    phrases = spill_to_parquet(_find_candidate_phrases(texts, parser))
    contexts = spill_to_parquet(
        _build_contexts(texts, phrases.filter("NOT copy"), depth, contexts_per_sort)
    )
    num_buckets = ceil(contexts.count() / contexts_per_sort)
    first_occurrences = spill_to_parquet(
        _first_occurrences_by_sort(
            contexts.filter("NOT crowded"), parser, max(num_buckets, 1)
        ).union(_first_occurrences_by_group(contexts.filter("crowded"), depth))
    )
    spans_by_doc = (
        phrases.selectExpr(*DOC_KEY, "span AS suspect")
        .unionByName(
            first_occurrences.withColumnRenamed("span", "first"),
            allowMissingColumns=True,
        )
        .groupBy(*DOC_KEY)
        .agg(
            collect_set("suspect").alias("suspects"),
            collect_list("first").alias("firsts"),
        )
    )
    docs_with_spans = lookup_join(with_document_key(docs), spans_by_doc, DOC_KEY)
    # Mark the UDF nondeterministic so a downstream filter on its output does not evaluate it twice.
    remove_spans_once = remove_spans.asNondeterministic()
    return docs_with_spans.select(
        "row", remove_spans_once("row.text", "suspects", "firsts").alias("cut")
    )


def _find_candidate_phrases(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return the ``span`` of each phrase with a repeated ``trigger``, and whether it is a ``copy``.

    To limit skew, each block sends only one phrase per trigger to that trigger's group, so no group
    has more rows than there are blocks. Any duplicate missed as a result is handled by the sort.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _parse_block(block, parser)
            for block in _iter_segment_blocks(batches, parser.depth)
        )

    # Sort so that the first occurrence in a block is its earliest, and task retries form the same blocks.
    sorted_texts = texts.select(*DOC_KEY, "row.text").sortWithinPartitions(*DOC_KEY)
    schema = f"{_SPAN_SCHEMA}, trigger long, group long, context long, known byte"
    window = Window.partitionBy("group").orderBy("context", *DOC_KEY, "span")
    prev_context = lag("context").over(window)
    next_context = lead("context").over(window)
    flagged = sorted_texts.mapInArrow(parse, schema).withColumns(
        {
            "copy": (F.col("known") == _COPY)
            | prev_context.eqNullSafe(F.col("context")),
            "alone": (F.col("known") == _ALONE)
            & prev_context.isNull()
            & next_context.isNull(),
        }
    )
    trigger = when(~F.col("copy"), F.col("trigger")).alias("trigger")
    return flagged.filter("NOT alone").select(*DOC_KEY, "span", "copy", trigger)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets = flatten_bytes(as_bytes(batch["text"]))
        yield from (
            batch[rows] for rows in iter_block_slices(offsets, _PARSE_BLOCK_BYTES)
        )


def _iter_segment_blocks(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded blocks, splitting long texts into overlapping segments at offset ``base``.

    Each ``depth``-byte substring lies in exactly one segment, so segments can be parsed separately.
    """
    for block in _iter_blocks(batches):
        data, offsets = flatten_bytes(as_bytes(block["text"]))
        text_idx, segment_idx = expand_counts(-(-np.diff(offsets) // _SEGMENT_BYTES))
        start = offsets[text_idx] + segment_idx * _SEGMENT_BYTES
        stop = np.minimum(start + _SEGMENT_BYTES + depth - 1, offsets[text_idx + 1])
        for rows in iter_block_slices(np.append(start, len(data)), _PARSE_BLOCK_BYTES):
            yield pa.record_batch(
                {
                    **{name: block[name].take(text_idx[rows]) for name in DOC_KEY},
                    "base": segment_idx[rows] * _SEGMENT_BYTES,
                    "text": pa.array(
                        _iter_substrings(data, start[rows], stop[rows]),
                        pa.large_binary(),
                    ),
                }
            )


def _parse_block(block: pa.RecordBatch, parser: PrefixFreeParser) -> pa.RecordBatch:
    data, offsets = flatten_bytes(as_bytes(block["text"]))
    text_idx, start, trigger_start = parser.phrases(data, offsets)
    stop = np.minimum(trigger_start, offsets[text_idx + 1] - parser.depth + 1)
    nonempty = start < stop
    text_idx, start, stop, trigger_start = (
        text_idx[nonempty],
        start[nonempty],
        stop[nonempty],
        trigger_start[nonempty],
    )
    trigger_hash = _hash_substrings(data, trigger_start, trigger_start + parser.width)
    context_hash = _hash_substrings(data, start, stop + parser.depth - 1)

    order = np.lexsort((context_hash, trigger_hash))
    is_new_trigger = run_start_mask(trigger_hash[order])
    is_new_context = run_start_mask(trigger_hash[order], context_hash[order])
    is_unique_trigger = is_new_trigger & np.append(is_new_trigger[1:], True)
    status = np.empty(len(order), np.int8)
    group_key = trigger_hash ^ context_hash
    status[order] = np.select(
        [is_unique_trigger, is_new_context], [_ALONE, _SHARED], _COPY
    )
    group_key[order[is_new_trigger]] = trigger_hash[order[is_new_trigger]]
    group_key[order[~is_new_context]] += order[~is_new_context]

    # Known duplicates need no further checks, so each run is shuffled as one row with its own group key.
    run_starts = np.flatnonzero(run_start_mask(text_idx, status) | (status != _COPY))
    size = np.add.reduceat(stop - start, run_starts)
    position = start - offsets[text_idx] + block["base"].to_numpy()[text_idx]
    return pa.record_batch(
        {
            **{name: block[name].take(text_idx[run_starts]) for name in DOC_KEY},
            "span": position[run_starts] * _SPAN_MULTIPLIER + size,
            "trigger": trigger_hash[run_starts],
            "group": group_key[run_starts],
            "context": context_hash[run_starts],
            "known": status[run_starts],
        }
    )


def _hash_substrings(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    hashes = map(xxh3_64_intdigest, _iter_substrings(data, starts, stops))
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def _iter_substrings(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    """Yield substrings as copies, because Arrow never releases a memoryview it has converted."""
    base = starts.min(initial=len(data))
    buffer = data[base : stops.max(initial=0)].tobytes()
    return (
        buffer[start:stop]
        for start, stop in zip((starts - base).data, (stops - base).data)
    )


def _build_contexts(
    texts: DataFrame, phrases: DataFrame, depth: int, skew_threshold: int
) -> DataFrame:
    """Return each phrase's ``context``, flagged ``crowded`` if its trigger count exceeds ``skew_threshold``."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_block_contexts(block, depth) for block in _iter_blocks(batches)
        )

    skew_flags = phrases.groupBy("trigger").agg(
        (count("*") > skew_threshold).alias("crowded")
    )
    flagged = lookup_join(
        phrases,
        spill_to_parquet(skew_flags.filter("crowded").hint("rebalance")),
        ["trigger"],
    )
    phrases_by_doc = flagged.groupBy(*DOC_KEY).agg(
        collect_list(struct("span", "trigger", "crowded")).alias("phrases")
    )
    joined = (
        deduplicate_documents(texts)
        .join(phrases_by_doc, list(DOC_KEY))
        .select(*DOC_KEY, "row.text", "phrases")
    )
    schema = "doc long, variant long, start long, trigger long, crowded boolean, context binary"
    return joined.mapInArrow(extract_contexts, schema)


def _extract_block_contexts(block: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(as_bytes(block["text"]))
    text_idx = np.repeat(np.arange(len(block)), block["phrases"].value_lengths())
    span, trigger, is_skewed = block["phrases"].flatten().flatten()
    start, size = np.divmod(span.to_numpy(), _SPAN_MULTIPLIER)
    buffer_start = offsets[text_idx] + start
    contexts = _iter_substrings(data, buffer_start, buffer_start + size + depth - 1)
    return pa.record_batch(
        {
            **{name: block[name].take(text_idx) for name in DOC_KEY},
            "start": start,
            "trigger": trigger,
            "crowded": is_skewed.fill_null(False),
            "context": pa.array(contexts, pa.binary()),
        }
    )


def _first_occurrences_by_sort(
    contexts: DataFrame, parser: PrefixFreeParser, num_buckets: int
) -> DataFrame:
    """Find the spans of first occurrences by sorting the suffixes in each bucket of triggers."""

    def find_first_occurrences(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
        context_idx, offset, is_tied = parser.sort_suffixes(
            as_bytes(table["context"].combine_chunks())
        )
        earliest = np.minimum.reduceat(
            context_idx * _SPAN_MULTIPLIER + offset, np.flatnonzero(~is_tied)
        )
        earliest.sort()
        run_starts = np.flatnonzero(run_start_mask(earliest - np.arange(len(earliest))))
        context_idx, offset = np.divmod(earliest[run_starts], _SPAN_MULTIPLIER)
        start = table["start"].to_numpy()[context_idx] + offset
        spans = start * _SPAN_MULTIPLIER + np.diff(run_starts, append=len(earliest))
        return (
            table.select(DOC_KEY)
            .take(context_idx)
            .append_column("span", pa.array(spans))
        )

    bucketed = contexts.selectExpr(
        f"pmod(trigger, {num_buckets}) AS sort", *DOC_KEY, "start", "context"
    )
    return bucketed.groupBy("sort").applyInArrow(find_first_occurrences, _SPAN_SCHEMA)


def _first_occurrences_by_group(contexts: DataFrame, depth: int) -> DataFrame:
    """Find first occurrences for triggers too skewed for one task, by grouping on each suffix's bytes."""
    suffixes = contexts.selectExpr(
        "*", f"explode(sequence(0, length(context) - {depth})) AS skip"
    )
    span = ((F.col("start") + F.col("skip")) * _SPAN_MULTIPLIER + 1).alias("span")
    by_substring = suffixes.groupBy(expr(f"substring(context, skip + 1, {depth})"))
    return by_substring.agg(F.min(struct(*DOC_KEY, span)).alias("first")).select(
        "first.*"
    )


def _remove_duplicate_spans(
    text: bytes,
    candidates: np.ndarray,
    first_occurrences: np.ndarray,
    depth: int,
    whole_characters: bool,
) -> tuple[int, list[tuple[int, int]], bytes]:
    if not len(candidates):
        return len(text), [], text
    data = np.frombuffer(text, np.uint8)
    is_repeat = _coverage_mask(*_unpack_spans(candidates), len(data)) & ~_coverage_mask(
        *_unpack_spans(first_occurrences), len(data)
    )
    starts, stops = _find_runs(is_repeat)
    stops += depth - 1
    if whole_characters:
        char_boundaries = np.flatnonzero(
            np.concatenate([[True], data[1:] & 0xC0 != 0x80, [True]])
        )
        starts = char_boundaries[
            np.searchsorted(char_boundaries, starts, side="right") - 1
        ]
        stops = char_boundaries[np.searchsorted(char_boundaries, stops)]
    is_removed = _coverage_mask(starts, stops, len(data))
    return (
        len(text),
        list(zip(*_find_runs(is_removed).tolist())),
        data[~is_removed].tobytes(),
    )


def _unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, sizes = np.divmod(spans, _SPAN_MULTIPLIER)
    return starts, starts + sizes


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _find_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and stop indices of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).T
