"""Queries that run each operator on a full table of a corpus directory with production settings.

Large outputs such as token ids and texts are reported as digests, so runs are easy to compare.
"""

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm.batches import limit_arrow_batch_size
from claimloom.llm.bpe import AutomatonCodec
from claimloom.llm.neighbours import find_nearest_neighbours
from claimloom.llm.packing import chunk_documents, pack_chunks
from claimloom.llm.quality import evaluate_quality
from claimloom.llm.repeats import find_repeats
from claimloom.llm.simhash import cluster_near_duplicates
from claimloom.llm.token_counts import split_lead_and_paragraphs, count_section_tokens
from claimloom.llm.token_shards import write_token_shards
from claimloom.llm.tokenizing import TokenizerFile
from claimloom.llm.toxicity import THRESHOLD, train_toxicity_model
from claimloom.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# Hold out 20% of the documents' labels to evaluate the toxicity model.
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<corpus_dir>/<name>.parquet``, limiting the session's Arrow batch size for long texts."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def simhash_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    return cluster_near_duplicates(
        read_table(spark, corpus_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token training sequences."""
    tokenizer = TokenizerFile.named(BYTE_TOKENIZER, tokenizer_dir)
    chunks = chunk_documents(
        read_table(spark, corpus_dir, "documents"), tokenizer, END_ID
    )
    return pack_chunks(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def wavelet_shard_contents(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read them back and summarise each document."""
    tokenizer = TokenizerFile.named(WORD_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, corpus_dir, "documents")
    shards = write_token_shards(
        docs, create_scratch_folder(spark, "tokens"), tokenizer, END_ID
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the tokenization automaton, and decode it again."""
    codec = AutomatonCodec(TokenizerFile.named(BYTE_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, corpus_dir, "documents")
    return docs.select("doc_id", codec.round_trip("text").alias("trip")).selectExpr(
        "doc_id",
        "bigint(size(trip.ids)) AS n_tokens",
        "sha2(array_join(CAST(trip.ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def section_tokens(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's first sentence and in each of its paragraphs."""
    tokenizer = TokenizerFile.named(BYTE_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, corpus_dir, "documents")
    return count_section_tokens(docs, split_lead_and_paragraphs("text"), tokenizer)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train the toxicity model on 80% of the labels and score every document."""
    docs = read_table(spark, corpus_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, corpus_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    )
    return docs.select("doc_id", model.score("text").alias("score")).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
    )


def quality_rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes its language's calibrated cutoffs."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(docs, labels).select(
        *leading_cols, "base_failed", "kept", "severity"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarise the duplicate substrings of 100 bytes or more removed from each document."""
    return find_repeats(read_table(spark, corpus_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors)
