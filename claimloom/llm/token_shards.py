"""Store a tokenised corpus as searchable shard files.

Each shard is a single-row, Zstandard-compressed Parquet file containing the wavelet matrix and
document offsets for a range of consecutive documents. Spark writes the files, so any storage it
supports can be used and an executor failure leaves no partial shard. A small index, written last,
records the global token offset of each shard.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, xxhash64

from claimloom.llm.batches import (
    as_bytes,
    to_binary_array,
    iter_block_slices,
    flatten_bytes,
)
from claimloom.llm.memo import CACHE_BYTES, cache_per_worker
from claimloom.llm.tokenizing import ID_TYPE, TokenizerFile, append_end_id
from claimloom.llm.wavelet import BitPlane, WaveletMatrix
from claimloom.operators.running import with_running_totals

SHARD_TEXT_BYTES = 4 << 20
SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_offsets array<long>, "
    "alphabet binary, planes array<binary>, ranks array<binary>"
)
# Bucket size for the range join of positions to shards, which uses the bucket as its join key.
_TOKENS_PER_SLICE = 1 << 20


def load_wavelet_matrix(shard: Mapping) -> WaveletMatrix:
    """Deserialise the wavelet matrix from a shard row loaded by any Parquet reader."""
    planes = list(map(BitPlane.from_bytes, shard["planes"], shard["ranks"]))
    return WaveletMatrix(
        shard["n_tokens"], np.frombuffer(shard["alphabet"], ID_TYPE), planes
    )


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer: TokenizerFile,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    cache_bytes: int = 2 * CACHE_BYTES,
) -> "TokenShards":
    """Tokenise documents and write them to a new ``output_dir`` in ascending ``doc_id`` order.

    Each document is terminated by ``end_id``. A shard contains whole documents totalling up to
    about ``shard_text_bytes`` of text, although a very long document can exceed that limit. Each
    worker caches up to ``cache_bytes`` of encoded words.

    Null or empty text is encoded as just ``end_id``. Null ids sort last. Rows with duplicate ids
    are all written, ordered by text hash. Other columns are ignored, and empty input produces no
    shards.
    """
    get_encoder = cache_per_worker(lambda: tokenizer.id_encoder(cache_bytes))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_encoder()
        shard_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            texts = as_bytes(batch["text"])
            for block in iter_block_slices(flatten_bytes(texts)[1], shard_text_bytes):
                token_ids, offsets = append_end_id(encode(texts[block]), end_id)
                yield _build_shard_row(
                    next(shard_ids), batch["doc_id"][block], token_ids, offsets
                )

    spark = docs.sparkSession
    writer = (
        _sort_documents(docs)
        .mapInArrow(build_shards, SHARD_SCHEMA)
        .write.option("maxRecordsPerFile", 1)
    )
    writer.parquet(f"{output_dir}/shards", compression="zstd")

    sizes_df = (
        spark.read.schema(SHARD_SCHEMA)
        .parquet(f"{output_dir}/shards")
        .select("shard", "n_tokens")
    )
    totals_df = with_running_totals(
        sizes_df.withColumn("corpus", lit(0)),
        ["corpus"],
        ["shard"],
        {"stop": "n_tokens"},
    )
    totals_df.selectExpr("shard", "stop - n_tokens AS start", "stop").write.parquet(
        f"{output_dir}/index"
    )
    return TokenShards(spark, output_dir)


class TokenShards:
    """Reader for the shards under ``path``. Positions are zero-based, corpus-wide token offsets."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
        self._index = spark.read.parquet(f"{path}/index")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with ``start``, ``n_tokens`` and little-endian 32-bit ``ids``."""

        def decode_documents(shard: dict, matrix: WaveletMatrix) -> dict:
            offsets = np.array(shard["doc_offsets"])
            return {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(matrix.all_ids(), offsets).cast(pa.binary()),
            }

        return self._ask(
            self._index,
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def counts(
        self, tokens: Sequence[int], start: int = 0, stop: int = 2**63 - 1
    ) -> DataFrame:
        """Return the ``count`` of each distinct ``token`` in positions ``[start, stop)``."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_in_shard(shard: dict, matrix: WaveletMatrix) -> dict:
            local_bounds = (start - shard["start"], stop - shard["start"])
            counts = [matrix.frequency(token, *local_bounds) for token in unique_tokens]
            return {"token": unique_tokens, "count": np.array(counts, np.int64)}

        shard_counts_df = self._ask(
            self._index, count_in_shard, "token long, count long"
        )
        return shard_counts_df.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: dict, matrix: WaveletMatrix) -> dict:
            positions = matrix.occurrences(token)
            offsets = np.array(shard["doc_offsets"])
            doc_indices = np.searchsorted(offsets, positions, side="right") - 1
            return {
                "position": shard["start"] + positions,
                "doc_id": pa.array(shard["doc_ids"], pa.int64()).take(doc_indices),
                "offset": positions - offsets[doc_indices],
            }

        return self._ask(
            self._index, find_occurrences, "position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token`` at each distinct ``position``, skipping out-of-range positions."""

        def lookup_tokens(shard: dict, matrix: WaveletMatrix) -> dict:
            requested_positions = np.array(shard["wanted"], np.int64)
            tokens = matrix.access(requested_positions - shard["start"]).astype(
                np.int64
            )
            return {"position": requested_positions, "token": tokens}

        buckets_expr = f"sequence(start DIV {_TOKENS_PER_SLICE}, (stop - 1) DIV {_TOKENS_PER_SLICE})"
        requests_df = (
            positions.selectExpr(
                "position", f"position DIV {_TOKENS_PER_SLICE} AS stretch"
            )
            .distinct()
            .join(
                self._index.selectExpr("*", f"explode({buckets_expr}) AS stretch"),
                "stretch",
            )
            .filter("position >= start AND position < stop")
            .groupBy("shard", "start")
            .agg(collect_list("position").alias("wanted"))
        )
        return self._ask(requests_df, lookup_tokens, "position long, token long")

    def _ask(
        self,
        requests_df: DataFrame,
        query_fn: Callable[[dict, WaveletMatrix], dict],
        schema: str,
    ) -> DataFrame:
        """Apply ``query_fn`` to each shard in ``requests_df`` and return the resulting columns."""

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    shard = row.as_py()
                    yield pa.record_batch(query_fn(shard, load_wavelet_matrix(shard)))

        return self._shards.join(requests_df, "shard").mapInArrow(query_shards, schema)


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Range-partition and sort documents by id and text hash.

    The source partition id breaks ties, so duplicate rows can be split across range partitions.
    """
    sort_keys = (col("doc_id").asc_nulls_last(), xxhash64("text"), "origin")
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "spark_partition_id() AS origin"
    )
    return (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )


def _build_shard_row(
    shard_id: int, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(token_ids)
    long_list_type = pa.list_(pa.int64())
    binary_list_type = pa.list_(pa.binary())
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [len(token_ids)],
            "doc_ids": pa.array([doc_ids.to_pylist()], long_list_type),
            "doc_offsets": pa.array([offsets], long_list_type),
            "alphabet": [matrix.alphabet.tobytes()],
            "planes": pa.array(
                [[plane.blocks.tobytes() for plane in matrix.planes]], binary_list_type
            ),
            "ranks": pa.array(
                [[plane.ones_before.tobytes() for plane in matrix.planes]],
                binary_list_type,
            ),
        }
    )
