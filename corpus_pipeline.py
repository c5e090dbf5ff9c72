"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from claimloom.cli import main
from claimloom.llm.packing import chunk_documents, pack_chunks
from claimloom.llm.quality import drop_low_quality
from claimloom.llm.queries import BYTE_TOKENIZER, END_ID, IS_HELD_OUT, read_table
from claimloom.llm.repeats import remove_repeats
from claimloom.llm.simhash import drop_near_duplicates
from claimloom.llm.tokenizing import TokenizerFile
from claimloom.llm.toxicity import drop_toxic, train_toxicity_model
from claimloom.scratch import run_step_and_spill
from claimloom.sources.store import Store


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags."""
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return drop_toxic(docs, train_toxicity_model(docs, labels))


def without_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or their language's calibrated cutoffs."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus and drop documents left empty."""
    deduped_df = remove_repeats(docs).filter("text <> ''")
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and its position in a training sequence."""
    return pack_chunks(
        chunk_documents(docs, TokenizerFile.named(BYTE_TOKENIZER), END_ID)
    )


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", without_low_quality),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, spilling each to Parquet in shared storage.

    The quality rules drop null, empty and short texts; near-deduplication drops duplicate rows.
    Extra columns pass through until the packing stage. An empty corpus produces no chunks.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_step_and_spill(stage, spark, docs, sf_dir)
    return docs


def store_stages(
    spark: SparkSession, corpus_dir: str, store_dir: str, run_id: str | None = None
) -> DataFrame:
    """Run all stages, write each output to a table named after the stage, and return counts.

    Rerunning with the same ``run_id`` resumes after the last completed stage.
    The result has one row per ``stage``, with its ``row_count`` and distinct ``documents`` count.
    """
    docs = read_table(spark, corpus_dir, "documents")
    store = Store(spark, store_dir)
    counts = []
    for name, stage in STAGES:
        if not store[name].written_by(run_id):
            store[name].replace(stage(spark, docs, corpus_dir), run_id)
        docs = store[name].read()
        count_exprs = ("count(*) AS row_count", "count(DISTINCT doc_id) AS documents")
        counts.append(docs.selectExpr(f"'{name}' AS stage", *count_exprs))
    return reduce(DataFrame.union, counts)


if __name__ == "__main__":
    main(jobs=[store_stages])
