import json
import random

import pyarrow as pa
import pytest

from claimloom.llm.batches import as_bytes, iter_text_blocks
from claimloom.llm.memo import WordCache
from claimloom.llm.tokenizing import TokenizerFile
from tests.llm.samples import EDGE_CASE_TEXTS, reference_encoding, generate_text

TEXT_FRAGMENTS = [*" \n\t.,'asZ1é́  \u0085　ßΣ|", "<|endoftext|>", "'ll", "  "]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 2000),
    *(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=30))
        for seed in range(2000)
    ),
]


@pytest.fixture
def prefixing_tokenizer(byte_tokenizer, tmp_path):
    config = json.loads(byte_tokenizer.content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(config))
    return TokenizerFile.named("prefixing.json", tmp_path)


@pytest.mark.parametrize(
    "name", ["byte_tokenizer", "word_tokenizer", "prefixing_tokenizer"]
)
def test_ids_and_spans_match_full_text_encoding(request, name):
    tokenizer = request.getfixturevalue(name)
    assert tokenizer.breaks_at_word_ends == (name != "prefixing_tokenizer")
    texts = as_bytes(pa.array(["skipped", *TEXTS]))[1:]
    ids = tokenizer.id_encoder()(texts)
    spans = tokenizer.span_encoder()(texts)
    offset = 0
    for text, text_ids, text_spans in zip(
        TEXTS, ids.to_pylist(), spans.to_pylist(), strict=True
    ):
        expected = reference_encoding(tokenizer, text)
        assert text_ids == expected.ids
        assert [
            (s["start"] - offset, s["stop"] - offset) for s in text_spans
        ] == expected.offsets
        offset += len(text or "")


def test_null_and_empty_texts_have_no_tokens(byte_tokenizer):
    assert byte_tokenizer.id_encoder()(as_bytes(pa.array([None, ""]))).to_pylist() == [
        [],
        [],
    ]


def test_blocks_preserve_text_boundaries_and_order():
    texts = ["abc", None, "d" * 50, "", "efgh", "ijkl", "m"]
    blocks = list(
        iter_text_blocks([pa.array(texts), pa.array([], pa.string())], size=8)
    )
    assert len(blocks) > 1
    assert pa.concat_arrays(blocks).to_pylist() == [
        (text or "").encode() for text in texts
    ]


@pytest.mark.parametrize("max_bytes, computed", [(10**6, 3), (1, 4)])
def test_word_cache_recomputes_only_after_eviction(max_bytes, computed):
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, max_bytes)
    assert cache(as_bytes(pa.array(["a", "bb", "a"]))).to_pylist() == [1, 2, 1]
    assert cache(as_bytes(pa.array(["ccc", "bb"]))).to_pylist() == [3, 2]
    assert len(cache_misses) == computed
