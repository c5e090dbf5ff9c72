"""Pipeline tests on a synthetic corpus with targeted rows for each stage, plus edge cases."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from claimloom.cli import main
from claimloom.llm.__main__ import JOBS
from claimloom.scratch import spill_to_parquet
from claimloom.sources.store import Store
from tests.llm.samples import documents, library, edge_case_documents, generate_text

COLUMNS = (
    "lang",
    "source",
    "n_chars",
    "row",
    "score",
    "kept",
    "fingerprint",
    "length",
    "cut",
)
CLEAN_DOC_IDS = range(1000, 1500)
TOXIC, JUNK = range(2000, 2060), range(3000, 3060)
COPY = 4000
NEAR_COPY = 4001
QUOTING = 4002
ONLY_QUOTES = 4003


def make_corpus(spark, rows):
    overrides = {"lang": expr("string(NULL)"), "n_chars": expr("bigint(length(text))")}
    return documents(spark, rows, *COLUMNS).withColumns(overrides)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rows = [
        *edge_case_documents(),
        *((doc_id, generate_text(doc_id, 150)) for doc_id in CLEAN_DOC_IDS),
        *(
            (
                doc_id,
                f"{generate_text(doc_id, 70)} nitwit {generate_text(doc_id + 100, 70)}",
            )
            for doc_id in TOXIC
        ),
        *((doc_id, generate_text(doc_id, 150).replace(" ", "$$$ ")) for doc_id in JUNK),
        (COPY, generate_text(1000, 150)),
        (NEAR_COPY, generate_text(1001, 150).replace(" ", "  ") + "more"),
        (QUOTING, f"{generate_text(5000, 100)}({generate_text(1002, 60)})"),
        (ONLY_QUOTES, generate_text(1003, 50) + generate_text(1004, 50)),
    ]
    labels = [
        (i, int(i not in JUNK), int(i in TOXIC))
        for i in (*CLEAN_DOC_IDS, *TOXIC, *JUNK)
        if i % 4
    ]
    labels += [(None, 0, 1), (1000, None, None), labels[0]]
    output_dir = tmp_path_factory.mktemp("corpus")
    make_corpus(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir):
    dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(spill_to_parquet(stage(spark, dfs[-1], corpus_dir)))
    return dfs


def test_each_stage_drops_expected_documents_and_preserves_schema(outputs):
    ids = [
        {row.doc_id for row in df.filter("doc_id >= 1000").collect()} for df in outputs
    ]
    dropped = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped == [set(TOXIC), set(JUNK), {COPY, NEAR_COPY}, {ONLY_QUOTES}, set()]
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])


def test_removes_only_the_duplicated_passage(outputs):
    texts = {row.doc_id: (row.text, row.n_chars) for row in outputs[-2].collect()}
    assert texts[QUOTING] == (
        f"{generate_text(5000, 100)}()",
        len(generate_text(5000, 100)) + 2,
    )
    assert all(
        texts[doc_id][0] == generate_text(doc_id, 150) for doc_id in CLEAN_DOC_IDS
    )


def test_packed_chunks_decode_to_retained_texts(outputs, byte_tokenizer):
    chunks_by_doc = outputs[-1].groupBy("doc_id", "doc_tokens")
    concatenated = chunks_by_doc.agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY start)")
    ).collect()
    decode = library(byte_tokenizer).decode
    decoded = (
        (doc_id, decode(np.frombuffer(ids, "<u4")[:-1].tolist()))
        for doc_id, _, ids in concatenated
    )
    assert Counter(decoded) == Counter(
        map(tuple, outputs[-2].select("doc_id", "text").collect())
    )


def test_run_applies_all_stages(spark, corpus_dir, outputs):
    assert corpus_pipeline.run(spark, corpus_dir).exceptAll(outputs[-1]).count() == 0


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, outputs, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise OSError("connection lost")

    stages = corpus_pipeline.STAGES
    store = Store(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(
            corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
        )
        corpus_pipeline.store_stages(spark, corpus_dir, tmp_path, "nightly")
    counts_df = corpus_pipeline.store_stages(spark, corpus_dir, tmp_path, "nightly")

    assert [store[name].version() for name, _ in stages] == [1] * len(stages)
    expected = {name: df.count() for (name, _), df in zip(stages, outputs[1:])}
    assert dict(counts_df.select("stage", "row_count").collect()) == expected
    assert store["packing"].read().exceptAll(outputs[-1]).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    assert stage(spark, make_corpus(spark, []), corpus_dir).collect() == []
    output_rows = stage(
        spark, make_corpus(spark, edge_case_documents()), corpus_dir
    ).collect()
    assert {None, 100} <= {row.doc_id for row in output_rows}


def test_cli_writes_job_output(spark, corpus_dir, tmp_path):
    main(
        ["simhash_classes", "--corpus-dir", corpus_dir, "--output", f"{tmp_path}/out"],
        JOBS,
    )
    components_df = spark.read.parquet(f"{tmp_path}/out").filter(f"doc_id = {COPY}")
    assert components_df.first().component_id == 1000
