"""Pack documents into training sequences using shortest-pack-first histogram packing.

The packing plan is computed from the length histogram alone, so its size depends on the sequence
length rather than the corpus size (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). Chunks are then assigned to slots in the plan by their rank among
chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
    xxhash64,
)

from claimloom.functions.sql import quoted
from claimloom.llm.batches import (
    as_bytes,
    to_binary_array,
    iter_block_slices,
    flatten_bytes,
    expand_counts,
    lengths_to_offsets,
)
from claimloom.llm.memo import cache_per_worker
from claimloom.llm.tokenizing import ID_TYPE, TokenizerFile, append_end_id
from claimloom.operators.joins import lookup_join
from claimloom.scratch import spill_to_parquet

SEQUENCE_LENGTH = 2048

# Chunks with more duplicates than this are salted into several groups for ranking.
_COPIES_PER_PART = 100_000


class Pattern(NamedTuple):
    """A layout shared by ``sequences`` packs: ``filled`` tokens in ``runs`` of (length, copies)."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, copies: int, sequences: int) -> "Pattern":
        """Return a pattern for ``sequences`` packs, appending ``copies`` chunks of ``length``."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + copies
        return Pattern(self.filled + length * copies, tuple(runs.items()), sequences)


def chunk_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of up to ``capacity`` ids.

    Each chunk has ``doc_id``, its ``start`` within the document, ``length``, ``doc_tokens`` and
    ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields only the end id.
    Every row is treated as a separate document, even if its id is null or duplicated. Other columns
    are ignored.
    """
    get_encoder = cache_per_worker(tokenizer.id_encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_encoder()
        for batch in batches:
            texts = as_bytes(batch["text"])
            for rows in iter_block_slices(flatten_bytes(texts)[1]):
                ids, offsets = append_end_id(encode(texts[rows]), end_id)
                yield _build_chunk_batch(
                    batch["doc_id"][rows], ids, np.diff(offsets), capacity
                )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        chunk_batches, schema
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in it, both 0-based and without gaps.

    ``chunks`` needs a ``length`` between 1 and ``capacity``. Existing ``sequence_id`` and
    ``offset`` columns are replaced. All other columns are preserved and break ties between chunks
    of equal length, so the result does not depend on row order. Duplicate chunks each get their own
    slot, and empty input produces no sequences.
    """
    spark = chunks.sparkSession
    hashed = spill_to_parquet(_with_content_hash(chunks.drop("sequence_id", "offset")))
    histogram = _length_histogram(hashed, capacity)
    slots = _build_slot_table(spark, plan_packing_patterns(histogram, capacity))
    joined = _rank_within_length(_assign_hash_groups(hashed, histogram)).join(
        broadcast(slots), "length"
    )
    return joined.filter(
        "rank >= first_rank AND rank < first_rank + sequences * copies"
    ).selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Aggregate chunks into one row per ``sequence_id`` with ``ids``, ``n_tokens`` and ``pieces``.

    ``pieces`` lists each chunk's ``offset``, ``length``, ``doc_id`` and ``start`` for building
    attention masks. The ids are padded to ``capacity`` unless the token count is a power of two,
    since those sequences can be batched as they are.
    """
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr(
            "sort_array(collect_list(struct(offset, length, doc_id, start))) AS pieces"
        ),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    pad_length = expr(f"IF(bit_count(n_tokens) = 1, 0, {capacity} - int(n_tokens))")
    padding = lit(np.full(capacity, pad_id, ID_TYPE).tobytes())
    padded = concat("ids", substring(padding, lit(1), pad_length * ID_TYPE.itemsize))
    return sequences.withColumn("ids", padded)


def plan_packing_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths in descending order, each to the shortest packs that can fit it.

    Each length splits at most one pattern and creates at most two new ones, so the plan has fewer
    than 3 * ``capacity`` patterns.
    """
    heap: list[Pattern] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and heap and heap[0].filled + length <= capacity:
            shortest = heappop(heap)
            assigned = min(remaining, shortest.sequences)
            heappush(heap, shortest.extended(length, 1, assigned))
            if assigned < shortest.sequences:
                heappush(
                    heap, shortest._replace(sequences=shortest.sequences - assigned)
                )
            remaining -= assigned
        # No existing pack fits this length, so fill each new pack before opening the next.
        while remaining:
            copies = min(remaining, capacity // length)
            sequences, remaining = divmod(remaining, copies)
            heappush(heap, Pattern(length * copies, ((length, copies),), sequences))
    return sorted(heap, reverse=True)


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_index, chunk_index = expand_counts(-(-sizes // capacity))
    lengths = np.minimum(sizes[doc_index] - chunk_index * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "start": chunk_index * capacity,
            "length": lengths,
            "doc_tokens": sizes[doc_index],
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)).cast(pa.binary()),
        }
    )


def _length_histogram(chunks: DataFrame, capacity: int) -> dict[int, int]:
    length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _build_slot_table(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Build a lookup table with the range of chunk ranks that fills each run of each pattern.

    The table stays small because a pattern has few distinct lengths.
    """
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for _, runs, sequences in patterns:
        offset = 0
        for length, copies in runs:
            slots.append(
                (length, copies, sequences, next_rank[length], first_sequence, offset)
            )
            next_rank[length] += sequences * copies
            offset += length * copies
        first_sequence += sequences
    names = [
        "length",
        "copies",
        "sequences",
        "first_rank",
        "first_sequence",
        "first_offset",
    ]
    return _create_integer_df(spark, slots, names)


def _with_content_hash(chunks: DataFrame) -> DataFrame:
    """Return each chunk's ``length``, struct ``piece``, content hash ``lot`` and id ``serial``."""
    hashable_cols = [
        quoted(name) for name, dtype in chunks.dtypes if "map<" not in dtype
    ]
    return chunks.select(
        "length",
        struct("*").alias("piece"),
        xxhash64(*hashable_cols).alias("lot"),
        monotonically_increasing_id().alias("serial"),
    )


def _assign_hash_groups(hashed: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Bucket the n chunks of each length into about sqrt(n) ``group`` values by content hash.

    Identical chunks share a hash, so hot keys are salted by ``serial`` into dedicated groups. These
    groups sort consecutively, so the duplicates get the same ranks however they are split.
    """
    group_counts = [(length, isqrt(count)) for length, count in histogram.items()]
    group_counts_df = _create_integer_df(
        hashed.sparkSession, group_counts, ["length", "groups"]
    )
    salt_counts = hashed.groupBy("lot").agg(
        ceil(F.count("*") / _COPIES_PER_PART).alias("parts")
    )
    joined = lookup_join(
        hashed, spill_to_parquet(salt_counts.filter("parts > 1")), ["lot"]
    )
    group = """struct(
        pmod(lot, groups) AS drawn,
        nvl2(parts, lot, 0) AS crowd,
        nvl2(parts, pmod(xxhash64(serial), parts), -1) AS part
    ) AS group"""
    return joined.join(broadcast(group_counts_df), "length").selectExpr(
        "length", group, "lot", "piece"
    )


def _rank_within_length(bucketed: DataFrame) -> DataFrame:
    """Return each ``piece`` with its ``length`` and 0-based ``rank`` among chunks of that length.

    One window numbers the chunks within a group and another computes a running total of the group
    sizes, so no window partition holds all chunks of a length.
    """
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    offsets = (
        bucketed.groupBy("length", "group")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("lot")
    )
    joined = bucketed.withColumn("number", row_number).join(
        offsets, ["length", "group"]
    )
    return joined.selectExpr("piece", "length", "before + number - 1 AS rank")


def _create_integer_df(
    spark: SparkSession, rows: list[tuple[int, ...]], names: list[str]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))
