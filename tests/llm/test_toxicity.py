"""Toxicity classifier tests. The insults and their obfuscated variants are synthetic test data."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from claimloom.llm.batches import as_bytes
from claimloom.llm.queries import read_table, toxicity_scores
from claimloom.llm.sentences import decode_words, split_sentences
from claimloom.llm.string_kernel import GAP_DECAY, MAX_GAPS, Landmarks, fit_svm
from claimloom.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity_model
from tests.llm.samples import documents, edge_case_documents, generate_text

INSULTS = ["blockhead", "nitwit", "dimwitted", "scoundrel"]
LABEL_SCHEMA = "doc_id long, toxic int"


def reference_kernel(left, right):
    def extract_features(word):
        weights = Counter()
        for indices in combinations(range(len(word) + 2), 3):
            if (gaps := indices[2] - indices[0] - 2) <= MAX_GAPS:
                weights["".join(f" {word} "[index] for index in indices)] += (
                    GAP_DECAY**gaps
                )
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    a = extract_features(left)
    b = extract_features(right)
    return sum(a[key] * b[key] for key in a.keys() & b.keys()) ** 3


def test_kernel_and_whitened_features_match_reference():
    landmarks = Landmarks([*INSULTS, "a", "zürich", "aaaaaa"])
    words = ["nitwit", "nitxwit", "", "a", "aaa", "zurich", "漢字", "head"]
    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks.words]
        for word in words
    ]
    np.testing.assert_allclose(landmarks.kernel(words), expected, atol=1e-12)
    whitening = landmarks.whitening()
    landmark_features, word_features = (
        landmarks.kernel(batch) @ whitening for batch in (landmarks.words, words)
    )
    np.testing.assert_allclose(word_features @ landmark_features.T, expected, atol=1e-9)


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 5))
    labels = np.sign(features[:, 0] + rng.normal(size=300) / 2 + 0.5)
    weights, bias = fit_svm(features, labels, cost=2.0)
    dual_coefs = (
        2 * 2.0 * labels * np.maximum(0, 1 - labels * (features @ weights + bias))
    )
    np.testing.assert_allclose(weights, dual_coefs @ features, atol=0.05)


def test_split_sentences_normalizes_obfuscation_and_keeps_all_words():
    texts = [
        "N.i.t-W*it! Go,now\nso n i t w Ï t",
        None,
        "x",
        "y ...",
        "z" * 100 + " ab" * 30,
    ]
    words, sentences, offsets = split_sentences(as_bytes(pa.array(texts)))
    expected = [
        "nitwit",
        "go",
        "now",
        "so",
        "nitwït",
        "x",
        "y",
        "z" * 48,
        "z" * 48,
        "zzzz",
    ]
    assert decode_words(words.to_pylist()) == expected + ["ab"] * 30
    assert sentences.tolist() == [0, 1, 3, 5, 6, 7, 31, 40]
    assert offsets.tolist() == [0, 5, 5, 6, 7, 40]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data with edge-case rows and labels and a large cluster of toxic near-duplicates."""
    rows = edge_case_documents()
    labels = [(None, 1), (100, None), (0, 0), (0, 0), (-2, 1), (9999, 1)]
    for n in range(1000, 1700):
        insult = random.Random(n).choice(INSULTS) if n % 3 == 0 else ""
        prefix = (
            generate_text(0, 60)
            if insult == "nitwit" and n % 2
            else generate_text(n, 60)
        )
        rows.append(
            (
                n,
                f"{prefix}{generate_text(n + 1000, 9)}{insult} {generate_text(n + 2000, 40)}",
            )
        )
        labels.append((n, int(bool(insult))))
    docs = documents(spark, rows, "toxic", "words")
    labels_df = spark.createDataFrame(labels, "doc_id int, toxic int")
    return train_toxicity_model(
        docs, labels_df.selectExpr("*", "1 AS _other_doc_id"), landmarks=64
    )


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    insults = ["NITWIT", "b.l.o.c.k.h.e.a.d", "n i t w i t"]
    insults += ["scou*ndrel", "blocxkhead", "dimmwitted"]
    rows = [
        (n, f"{generate_text(n, 30_000 if n == 0 else 50)} {insult} end")
        for n, insult in enumerate(insults)
    ]
    assert drop_toxic(documents(spark, rows), model).select("doc_id").collect() == []


def test_preserves_non_toxic_and_edge_case_rows(spark, model):
    docs = documents(
        spark,
        [*edge_case_documents(), *((n, generate_text(n, 300)) for n in range(200))],
        "score",
    )
    assert Counter(drop_toxic(docs, model).collect()) == Counter(docs.collect())
    scores = dict(docs.select("text", model.score("text")).collect())
    assert scores[None] == scores[""] == 0 and all(
        0 <= score < 0.5 for score in scores.values()
    )


def test_model_round_trip_preserves_scores(spark, model, tmp_path):
    model.write(spark, f"{tmp_path}/model")
    loaded_model = ToxicityModel.read(spark, f"{tmp_path}/model")
    docs = documents(spark, [*edge_case_documents(long_words=100), (50, "you nitwit")])
    original_scores, loaded_scores = zip(
        *docs.select(model.score("text"), loaded_model.score("text")).collect()
    )
    assert original_scores == pytest.approx(loaded_scores) and max(loaded_scores) > 0.5


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, 1)]])
def test_drops_nothing_when_training_labels_lack_a_class(spark, labels):
    docs = documents(spark, [(1, "you nitwit"), (2, "what a nitwit")])
    degenerate_model = train_toxicity_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert drop_toxic(docs, degenerate_model).count() == 2


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        drop_toxic(
            docs, train_toxicity_model(docs, spark.createDataFrame([], LABEL_SCHEMA))
        ).count()
        == 0
    )


def test_held_out_recall_and_specificity(spark, large_dir):
    # 5% of the texts labelled toxic contain no insult, so perfect recall is not achievable.
    scores_df = toxicity_scores(spark, large_dir)
    labels_df = read_table(spark, large_dir, "labels").join(scores_df, "doc_id")
    confusion = Counter(
        labels_df.filter("held_out").select("toxic", "predicted").collect()
    )
    assert (
        confusion[1, 1] >= 6 * confusion[1, 0]
        and confusion[0, 0] >= 200 * confusion[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    scores_df = toxicity_scores(spark, small_dir)
    labels_df = read_table(spark, small_dir, "labels").join(scores_df, "doc_id")
    flipped_df = labels_df.select(
        "doc_id", expr("IF(held_out, 1 - toxic, toxic) AS toxic")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )
