import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import expr

from claimloom.llm.quality import (
    binomial_tail,
    calibrate_cutoffs,
    drop_low_quality,
    compute_quality_metrics,
    evaluate_quality,
)
from claimloom.llm.queries import quality_rule_verdicts
from tests.llm.samples import (
    documents,
    edge_case_documents,
    generate_text,
    has_python_operator,
    read_corpus_documents,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id long, quality int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_counts_match_reference_and_no_cutoffs_without_labels(spark):
    extra_texts = ["a a a", "a a a a", "x\n \nx\n \nx\r\ny #<>"]
    extra_texts += [
        generate_text(1, 30) * 2,
        generate_text(2, 90) + generate_text(2, 9),
    ]
    rows = [*edge_case_documents(100_000), *enumerate(extra_texts, start=300)]
    docs = documents(spark, rows, "lang", "n_words", "words", "kept", "row", "i")
    result_df = evaluate_quality(docs, spark.createDataFrame([], LABEL_SCHEMA))
    expected = Counter((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert (
        Counter(map(tuple, result_df.select("doc_id", *COUNT_COLUMNS).collect()))
        == expected
    )
    assert result_df.filter("kept = base_failed OR kept IS NULL").count() == 0
    assert not has_python_operator(
        compute_quality_metrics(docs, "lang")
    ) and not has_python_operator(result_df)


def test_binomial_tail_is_exact(spark):
    cases = [
        (0, 0),
        (0, 1),
        (0, 59),
        (1, 20),
        (1, 21),
        (3, 200),
        (25, 600),
        (330, 8000),
        (9, 10),
    ]
    df = spark.createDataFrame(cases, "k long, n long")
    for k, n, tail in df.withColumn("tail", binomial_tail(df.k, df.n, 0.05)).collect():
        exact = Fraction(
            sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n
        )
        assert tail == pytest.approx(float(exact) if 20 * k <= n else 1, rel=1e-9)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where symbols signal low quality, though good 'code' texts also have them.

    Half of the IDs serve as the labelled set.
    """
    rng, rows = random.Random(4), []
    for doc_id in range(4000):
        lang = rng.choices([None, "code", "rare"], [50, 50, 1])[0]
        is_good = rng.random() < 0.7
        n_symbols = rng.gauss((15 if lang == "code" else 0) + (0 if is_good else 12), 2)
        rows.append(
            (
                doc_id,
                lang,
                int(is_good),
                generate_text(doc_id, 80) + "#" * round(n_symbols),
            )
        )
    return spark.createDataFrame(
        rows, "doc_id long, lang string, quality int, text string"
    )


def test_calibrates_cutoffs_per_stratum(corpus):
    cutoffs_df = calibrate_cutoffs(
        compute_quality_metrics(corpus, "lang"),
        corpus.filter("doc_id % 2 = 0"),
        0.05,
        0.05,
    )
    by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    assert set(by_stratum) == {None, "code"}
    assert (
        by_stratum["code"].cutoffs.symbols_per_word
        > 2 * by_stratum[None].cutoffs.symbols_per_word
    )
    assert all(row.p_value <= 0.05 / 3 for row in by_stratum.values())


def test_cutoffs_generalize_to_unlabelled_documents(corpus, as_on_a_cluster):
    labels = corpus.filter("doc_id % 2 = 0").select("doc_id", "quality")
    dirty_labels = labels.union(labels).union(labels.selectExpr("doc_id + 1", "NULL"))
    filtered_df = drop_low_quality(corpus, dirty_labels)
    assert filtered_df.columns == corpus.columns
    before, after = (
        Counter(
            (row.lang, row.quality) for row in df.filter("doc_id % 2 = 1").collect()
        )
        for df in (corpus, filtered_df)
    )
    for lang in (None, "code"):
        assert (
            after[lang, 1] >= 0.95 * before[lang, 1]
            and after[lang, 0] <= 0.2 * before[lang, 0]
        )
    assert after["rare", 0] == before["rare", 0] > 0


def test_respects_max_false_rejection_even_if_stricter_cutoffs_are_more_accurate(
    corpus,
):
    noisy_df = corpus.withColumn("quality", expr("int(doc_id % 4 = 0)"))
    filtered_df = drop_low_quality(
        noisy_df, noisy_df.filter("doc_id < 3000"), max_false_rejection=0.1
    )
    assert filtered_df.filter("doc_id >= 3000 AND quality = 1").count() >= 0.9 * 250


def test_empty_input(spark):
    docs = documents(spark, [], "lang")
    labels = spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    assert (
        evaluate_quality(docs, labels).count()
        == drop_low_quality(docs, labels).count()
        == 0
    )


def test_full_corpus_matches_reference(spark, small_dir):
    result_df = quality_rule_verdicts(spark, small_dir)
    expected = {
        (doc_id, *reference_counts(text))
        for doc_id, text in read_corpus_documents(small_dir)
    }
    assert (
        set(map(tuple, result_df.select("doc_id", *COUNT_COLUMNS).collect()))
        == expected
    )
    assert result_df.filter("kept AND base_failed").count() == 0
    assert result_df.filter("NOT kept AND NOT base_failed").count() > 0
