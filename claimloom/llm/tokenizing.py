"""Encode texts using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats. If a tokenizer is guaranteed not to look past word boundaries,
texts are split into words and each distinct word is encoded only once. Other tokenizers receive
whole texts. In both cases, the ids and offsets match those from encoding each text in one call.
"""

import json
import os
import string
from collections.abc import Callable
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimloom.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets
from claimloom.llm.memo import CACHE_BYTES, WordCache

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

Encoder = Callable[[pa.LargeBinaryArray], pa.ListArray]

_WORDS_PER_CALL = 1024
_SPLIT_BEFORE_CHARS = " \n.,"

# (normaliser, pre-tokeniser) configurations that are known to split at every word boundary.
BYTE_LEVEL_STEPS = (
    None,
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
)
_LOWER_CASE_WORD_STEPS = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**BYTE_LEVEL_STEPS[1], "use_regex": False},
        ],
    },
)


class TokenizerFile:
    """The contents of a tokenizer JSON file, read once and serialised with each task."""

    def __init__(self, path: str | Path) -> None:
        self.content = Path(path).read_text(encoding="utf-8")
        self.breaks_at_word_ends = _supports_word_splitting(json.loads(self.content))

    @classmethod
    def named(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Load the file ``name`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(Path(directory or os.environ["TOKENIZER_DIR"]) / name)

    def id_encoder(self, cache_bytes: int = CACHE_BYTES) -> Encoder:
        """Build a worker-side encoder that maps texts to lists of token ids."""
        cache = WordCache(
            partial(_encode_words, self._load(), with_spans=False), cache_bytes
        )
        return partial(encode_by_words, cache, cut=self.breaks_at_word_ends)

    def span_encoder(self) -> Encoder:
        """Build a worker-side encoder that maps texts to (``start``, ``stop``) token spans.

        Both are character offsets from the start of the first text in the batch.
        """
        cache = WordCache(partial(_encode_words, self._load(), with_spans=True))
        return partial(_compute_token_spans, cache, cut=self.breaks_at_word_ends)

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def encode_by_words(
    memo: WordCache, texts: pa.LargeBinaryArray, cut: bool
) -> pa.ListArray:
    """Encode each text by concatenating the token lists that ``memo`` returns for its words."""
    words, text_offsets = _split_words(texts, cut)
    tokens = memo(words)
    return pa.ListArray.from_arrays(tokens.offsets.take(text_offsets), tokens.values)


def append_end_id(tokens: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text and return the flattened token ids and per-text offsets."""
    offsets = tokens.offsets.to_numpy()
    token_ids = np.insert(tokens.values.to_numpy().astype(ID_TYPE), offsets[1:], end_id)
    return token_ids, offsets + np.arange(len(offsets))


def character_offsets(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Return the starting character offset of each text, followed by the total character count."""
    data, offsets = flatten_bytes(texts)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    return offsets - np.searchsorted(continuation_bytes, offsets)


def _compute_token_spans(
    memo: WordCache, texts: pa.LargeBinaryArray, cut: bool
) -> pa.ListArray:
    words, text_offsets = _split_words(texts, cut)
    tokens = memo(words)
    word_starts = np.repeat(
        character_offsets(words)[:-1].astype(np.int32), np.diff(tokens.offsets)
    )
    bounds = [field.to_numpy() + word_starts for field in tokens.values.flatten()]
    spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
    return pa.ListArray.from_arrays(tokens.offsets.take(text_offsets), spans)


def _encode_words(
    tokenizer: Tokenizer, words: list[bytes], with_spans: bool
) -> pa.ListArray:
    n_cols = 2 if with_spans else 1
    counts = [np.empty(0, np.int64)]
    values = [np.empty((0, n_cols), np.int32)]
    for batch in batched(words, _WORDS_PER_CALL):
        texts = [word.decode(errors="replace") for word in batch]
        encoding = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
        batch_values = encoding.offsets if with_spans else encoding.ids
        values.append(np.array(batch_values, np.int32).reshape(-1, n_cols))
    columns = [pa.array(column) for column in np.concatenate(values).T]
    tokens = (
        pa.StructArray.from_arrays(columns, ["start", "stop"])
        if with_spans
        else columns[0]
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(np.concatenate(counts)), tokens)


def _split_words(
    texts: pa.LargeBinaryArray, cut: bool
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts into independently encodable parts and return them with per-text offsets."""
    if not cut:
        return texts, np.arange(len(texts) + 1)
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[_find_word_boundaries(data)] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Find spaces and newlines that follow non-whitespace, and '.' and ',' that follow a-z."""
    shifted = data[2:]
    spaces = np.flatnonzero((shifted == ord(" ")) | (shifted == ord("\n")))
    spaces = spaces[~_WHITESPACE_END_TABLE[data[spaces], data[spaces + 1]]]
    punct = np.flatnonzero((shifted == ord(".")) | (shifted == ord(",")))
    punct = punct[(data[punct + 1] >= ord("a")) & (data[punct + 1] <= ord("z"))]
    return np.concatenate([spaces, punct]) + 2


def _build_whitespace_end_table() -> np.ndarray:
    """Build a lookup table of byte pairs whose second byte can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1))):
        *prefix, last_byte = space.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


def _supports_word_splitting(config: dict) -> bool:
    steps = (config["normalizer"], config["pre_tokenizer"])
    safe_chars = set(string.ascii_letters + string.digits + string.punctuation) - set(
        _SPLIT_BEFORE_CHARS
    )
    added_tokens_are_safe = all(
        set(token["content"]) <= safe_chars
        and not (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or token["normalized"]
        )
        for token in config["added_tokens"]
    )
    return (
        steps in (BYTE_LEVEL_STEPS, _LOWER_CASE_WORD_STEPS)
        and added_tokens_are_safe
        and not config["post_processor"]
        and not config["model"].get("dropout")
    )


_WHITESPACE_END_TABLE = _build_whitespace_end_table()
