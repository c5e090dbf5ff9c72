"""Shared helpers for document operators. A document is a row with ``doc_id`` and ``text``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

# Composite key that identifies a document and defines a total order over documents.
DOC_KEY = ("doc", "variant")

_MAX_DOC_ID = 2**63 - 1


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the ``DOC_KEY`` columns, with the input in a ``row`` struct to avoid name collisions.

    Null ids sort last. Rows with the same id are distinguished and ordered by a hash of their
    text. Rows with the same id and text are treated as the same document.
    """
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc"),
        xxhash64("text").alias("variant"),
        struct("*").alias("row"),
    )


def deduplicate_documents(keyed_docs: DataFrame) -> DataFrame:
    """Keep one row per ``DOC_KEY`` in the output of ``with_document_key``.

    Each task drops its local duplicates before the shuffle.
    """
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(tiebreaker))
    return keyed_docs.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def prepare_labels(labels: DataFrame, label_col: str, docs: DataFrame) -> DataFrame:
    """Cast ``label_col`` to boolean and ``doc_id`` to its type in ``docs``, dropping nulls."""
    doc_id = col("doc_id").cast(docs.select("doc_id").schema[0].dataType)
    return labels.select(doc_id, col(label_col).cast("boolean")).dropna()
