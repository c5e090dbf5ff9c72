"""Toxicity scoring with a sentence-level string-kernel SVM.

A text gets the score of its most toxic sentence. Sentence labels are derived from text labels by
multiple-instance learning (Andrews, Tsochantaridis and Hofmann, NIPS 2002): every sentence of a
clean text is clean, and the highest-scoring sentence of a toxic text is toxic. Training alternates
between finding each sampled text's highest-scoring sentence in Spark and fitting the SVM to those
sentences. A table of labelled sentences can be passed directly, with each sentence as its own text.
"""

import random
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    log,
    size,
    tanh,
    when,
    xxhash64,
)

from claimloom.llm.batches import expand_counts, run_start_mask, iter_text_blocks
from claimloom.llm.documents import prepare_labels
from claimloom.llm.memo import WordCache, cache_per_worker
from claimloom.llm.sentences import decode_words, split_sentences
from claimloom.llm.string_kernel import Landmarks, fit_svm
from claimloom.operators.joins import semi_join
from claimloom.scratch import spill_to_parquet

THRESHOLD = 0.5
MAX_LANDMARKS = 4096

_CANDIDATES_PER_CUE = 8
# Minimum marginal gain for a cue word, in additional toxic texts covered. Lower gains are noise.
_MIN_GAIN = 0.2
_SENTENCES_PER_BATCH = 256
_MODEL_SCHEMA = "landmarks array<string>, weights array<double>, bias double"


class ToxicityModel(NamedTuple):
    """Kernel SVM whose sentence margin is ``kernel(sentence, landmarks) @ weights + bias``."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model that ``write`` saved to ``path``."""
        words, weights, bias = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(Landmarks(words), np.array(weights), bias)

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new ``path`` as a single Parquet row, for scoring other corpora."""
        row = (self.landmarks.words, self.weights.tolist(), self.bias)
        spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(path)

    def score(self, text: Column | str) -> Column:
        """Return a score in [0, 1]: a sigmoid of the highest sentence margin, or 0 if no words.

        Each text is scored in full, independently of other rows and columns.
        """
        return (1 + tanh(self.worst_sentence(text)["margin"])) / 2

    def worst_sentence(self, text: Column | str) -> Column:
        """Return the ``margin`` and normalised ``words`` of the highest-margin sentence."""
        landmarks, weights, bias = self

        def compute_word_margins(words: list[bytes]) -> pa.Array:
            return pa.array(landmarks.weighted_kernel(decode_words(words), weights))

        get_cache = cache_per_worker(lambda: WordCache(compute_word_margins))

        @arrow_udf("struct<margin: double, words: binary>")
        def find_worst(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                _find_most_toxic_sentences(texts, get_cache(), bias)
                for texts in iter_text_blocks(batches)
            )

        return find_worst(text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 10_000,
    sentences_per_class: int = 1500,
    landmarks: int = 512,
    cost: float = 3.0,
    n_iter: int = 3,
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    Up to ``texts_per_class`` texts per class are sampled by hash. Each iteration collects up to
    ``sentences_per_class`` of their highest-margin sentences per class: toxic ones by hash, and
    clean ones by hard negative mining. Up to half of the ``landmarks`` are words typical of toxic
    texts; the rest are the most similar clean words. Each sentence is augmented with a copy that
    has a letter inserted into its longer words, making the model robust to such misspellings.

    Null labels and ids are ignored. An id or text with multiple labels is toxic if any of them is.
    If either class is missing, the returned model classifies every text as clean.
    """
    if not 2 <= landmarks <= MAX_LANDMARKS:
        raise ValueError(f"there must be between 2 and {MAX_LANDMARKS} landmarks")
    sample_df = _sample_labelled_texts(
        docs, prepare_labels(labels, "toxic", docs), texts_per_class
    )
    cues = _select_cue_words(sample_df, landmarks // 2)
    model = ToxicityModel(Landmarks(list(cues)), np.array(list(cues.values())), 0.0)
    clean: set[bytes] = set()
    for _ in range(n_iter):
        training_rows = _select_training_sentences(
            sample_df, model, sentences_per_class
        ).collect()
        clean |= {
            bytes(words) for is_toxic, words in training_rows if words and not is_toxic
        }
        toxic = {
            bytes(words) for is_toxic, words in training_rows if words and is_toxic
        } - clean
        if not (cues and toxic and clean):
            return ToxicityModel(Landmarks([]), np.empty(0), -1.0)
        model = _fit_model(
            _to_word_lists(toxic), _to_word_lists(clean), list(cues), landmarks, cost
        )
    return model


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, texts_per_class: int
) -> DataFrame:
    """Sample distinct labelled texts. Ids are sampled first to avoid shuffling the corpus."""

    def sample_per_class(df: DataFrame, key: str) -> DataFrame:
        deduplicated_df = df.groupBy(key).agg(F.max("toxic").alias("toxic"))
        return _take_per_class(deduplicated_df, texts_per_class, xxhash64(key))

    ids_df = sample_per_class(semi_join(labels, docs, ["doc_id"]), "doc_id")
    sampled_docs = docs.select("doc_id", "text").join(broadcast(ids_df), "doc_id")
    texts_df = sample_per_class(sampled_docs, "text")
    return spill_to_parquet(
        texts_df.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )


def _select_training_sentences(
    sample_df: DataFrame, model: ToxicityModel, per_class: int
) -> DataFrame:
    scored_df = sample_df.select("toxic", model.worst_sentence("text").alias("worst"))
    deduplicated_df = scored_df.groupBy("toxic", "worst.words").agg(
        F.max("worst.margin").alias("margin")
    )
    hard_negatives_first = expr("IF(toxic, 0, -round(margin, 6))")
    selected_df = _take_per_class(
        deduplicated_df, per_class, hard_negatives_first, xxhash64("words")
    )
    return selected_df.select("toxic", "words")


def _take_per_class(df: DataFrame, limit: int, *sort_keys: Column) -> DataFrame:
    toxic_df, clean_df = (
        df.filter(cond).orderBy(*sort_keys).limit(limit)
        for cond in ("toxic", "NOT toxic")
    )
    return toxic_df.union(clean_df)


def _select_cue_words(sample_df: DataFrame, max_cues: int) -> dict[str, float]:
    """Select words that occur in many toxic texts and few clean ones, mapped to their weights.

    Selection is greedy, and a text's weight is halved for each selected cue it contains. This
    prevents a large cluster of near-duplicates from dominating the selection.
    """

    @arrow_udf("array<binary>")
    def extract_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words, _, text_offsets in map(split_sentences, iter_text_blocks(batches)):
            yield pa.ListArray.from_arrays(text_offsets, words.cast(pa.binary()))

    # Mark the UDF nondeterministic so Spark does not rerun it in a second worker for an inferred filter.
    words = extract_words.asNondeterministic()("text")
    words_df = sample_df.withColumns({"id": xxhash64("text"), "words": words})
    candidates = (
        words_df.select("toxic", "id", explode("words").alias("word"))
        .distinct()
        .groupBy("word")
        .agg(
            collect_list(when(col("toxic"), col("id"))).alias("ids"),
            F.pow(count_if("toxic") / (count("*") + 1), 8).alias("purity"),
        )
        .filter("size(ids) > 1")
        .orderBy(desc(col("purity") * log(size("ids"))), "word")
        .limit(max_cues * _CANDIDATES_PER_CUE)
        .toArrow()
    )
    words, purity = (
        decode_words(candidates["word"].to_pylist()),
        candidates["purity"].to_numpy().copy(),
    )
    word_indices = np.array(pc.list_parent_indices(candidates["ids"].combine_chunks()))
    text_ids, text_indices = np.unique(
        np.array(pc.list_flatten(candidates["ids"])), return_inverse=True
    )
    cues, text_weights = {}, np.ones(len(text_ids))
    for _ in range(min(max_cues, len(words))):
        gains = purity * np.bincount(word_indices, text_weights[text_indices])
        best = gains.argmax()
        if cues and gains[best] < _MIN_GAIN:
            break
        cues[words[best]], purity[best] = purity[best], 0
        text_weights[text_indices[word_indices == best]] /= 2
    return cues


def _fit_model(
    toxic: list[list[str]],
    clean: list[list[str]],
    cues: list[str],
    n_landmarks: int,
    cost: float,
) -> ToxicityModel:
    landmarks = Landmarks(
        [*cues, *_find_hard_negative_words(cues, clean)][:n_landmarks]
    )
    whitening = landmarks.whitening().astype(np.float32)
    sentences = [
        *toxic,
        *map(_augment_with_typos, toxic),
        *clean,
        *map(_augment_with_typos, clean),
    ]
    features = np.concatenate(
        [
            _compute_kernel_features(batch, landmarks) @ whitening
            for batch in batched(sentences, _SENTENCES_PER_BATCH)
        ]
    )
    labels = np.repeat(np.float32([1, -1]), [2 * len(toxic), 2 * len(clean)])
    weights, bias = fit_svm(features, labels, cost)
    return ToxicityModel(landmarks, whitening @ weights, bias)


def _find_hard_negative_words(cues: list[str], clean: list[list[str]]) -> list[str]:
    """Rank the non-cue words of clean sentences by frequency-weighted similarity to the cues."""
    word_counts = Counter(chain.from_iterable(clean))
    words = sorted(word_counts.keys() - set(cues))
    similarity = Landmarks(cues).weighted_kernel(words, np.ones(len(cues)))
    frequency = np.array([word_counts[word] for word in words])
    return [
        words[i] for i in np.argsort(-similarity * np.sqrt(frequency), kind="stable")
    ]


def _compute_kernel_features(
    sentences: Sequence[list[str]], landmarks: Landmarks
) -> np.ndarray:
    words, word_indices = np.unique(
        list(chain.from_iterable(sentences)), return_inverse=True
    )
    sentence_indices, _ = expand_counts(
        np.array([len(sentence) for sentence in sentences])
    )
    counts = np.zeros((len(sentences), len(words)), np.float32)
    np.add.at(counts, (sentence_indices, word_indices), 1)
    return counts @ landmarks.kernel(words.tolist()).astype(np.float32)


def _augment_with_typos(words: list[str]) -> list[str]:
    """Insert a random letter from the sentence into each word longer than three characters."""
    letters = "".join(words)
    rng = random.Random(letters)

    def insert_letter(word: str) -> str:
        position = rng.randrange(1, len(word))
        return word[:position] + rng.choice(letters) + word[position:]

    return [insert_letter(word) if len(word) > 3 else word for word in words]


def _to_word_lists(sentences: set[bytes]) -> list[list[str]]:
    return [decode_words(words.split(b" ")) for words in sorted(sentences)]


def _find_most_toxic_sentences(
    texts: pa.LargeBinaryArray, cache: WordCache, bias: float
) -> pa.StructArray:
    words, sentence_offsets, text_offsets = split_sentences(texts)
    encoded = words.dictionary_encode()
    # Deduplicate words within each sentence so that repeating a harmless word does not add up.
    pair_keys = np.sort(
        expand_counts(np.diff(sentence_offsets))[0] << 32 | encoded.indices.to_numpy()
    )
    sentence_indices, word_indices = np.divmod(
        pair_keys[run_start_mask(pair_keys)], 1 << 32
    )
    margins = (
        np.bincount(
            sentence_indices, cache(encoded.dictionary).to_numpy()[word_indices]
        )
        + bias
    )
    text_bounds = np.searchsorted(sentence_offsets, text_offsets).tolist()

    def select_top_sentence(start: int, stop: int) -> tuple[float, bytes]:
        if start == stop:
            return -np.inf, b""
        top_index = start + margins[start:stop].argmax()
        sentence_words = words[
            sentence_offsets[top_index] : sentence_offsets[top_index + 1]
        ]
        return margins[top_index], b" ".join(dict.fromkeys(sentence_words.to_pylist()))

    result_type = pa.struct({"margin": pa.float64(), "words": pa.binary()})
    return pa.array(map(select_top_sentence, text_bounds, text_bounds[1:]), result_type)
