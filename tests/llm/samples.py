"""Sample corpora and test helpers. All text is synthetic."""

import random
from contextlib import redirect_stdout
from functools import cache
from io import StringIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

SYLLABLES = (
    "ba be ca de en er fa gi ha in ka le mu na on pe ra sa te ul va wo yé zü".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "it's they'LL  isn't 12,345.67 a.b,c ... x\n\n\ny \n z",
    "no break   em  space　 next\u0085 line  end\x1c \x1f x",
    "ÉCOLE é ́x Straße İstanbul ΟΔΟΣ. 漢字かな 👩‍👩‍👧 \x00\x00 �",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|>\n<|endoftext|><|endoftext| <|ENDOFTEXT|>",
    "a" * 3001,
    "ab" * 700 + " " * 300 + "=" * 500,
]


def generate_text(seed, num_words):
    """Generate ``num_words`` random words, split into sentences and lines."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(num_words)
    )


def edge_case_documents(long_words=20_000):
    """Return (id, text) rows with edge-case and long texts, duplicate rows and IDs, and nulls."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, long_words)], start=-2))
    duplicate = (100, generate_text(2, 80))
    return [
        *rows,
        duplicate,
        duplicate,
        (100, generate_text(3, 60)),
        (None, generate_text(4, 70)),
        (None, None),
    ]


def documents(spark, rows, *extra_columns):
    """Create a multi-partition DataFrame from (id, text) rows, with constant extra columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extras = {name: lit("extra") for name in extra_columns}
    return spark.createDataFrame(table).repartition(3).withColumns(extras)


def read_corpus_documents(corpus_dir):
    """Read the (id, text) rows from a corpus directory."""
    columns = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return list(zip(columns["doc_id"], columns["text"]))


@cache
def library(tokenizer):
    """Load the reference tokenizer with the Hugging Face ``tokenizers`` library."""
    return Tokenizer.from_str(tokenizer.content)


def reference_encoding(tokenizer, text):
    """Encode the full text in a single call to the reference tokenizer."""
    return library(tokenizer).encode(text or "", add_special_tokens=False)


def has_python_operator(df):
    """Return whether the DataFrame's physical plan contains a Python operator."""
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return any(
        operator in plan.getvalue() for operator in ("Python", "Pandas", "InArrow")
    )
