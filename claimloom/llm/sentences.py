"""Sentence splitting and word normalisation that reverses common word obfuscations."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimloom.llm.batches import to_binary_array, flatten_bytes, expand_counts

# Longer words and sentences are split rather than truncated.
MAX_WORD_BYTES = 48
MAX_SENTENCE_WORDS = 24


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_SEPARATOR = _build_byte_mask(string.whitespace + ',;:/"()[]')
_IS_SENTENCE_END = _build_byte_mask(".!?")
_IS_WORD_BYTE = _build_byte_mask(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_UTF8_CHAR_LENGTHS = 1 + np.searchsorted(
    [0xC0, 0xE0, 0xF0], np.arange(256), side="right"
)


class Sentences(NamedTuple):
    """The flattened ``words`` of a batch of texts, with the word offsets of each sentence and text."""

    words: pa.LargeBinaryArray
    sentence_offsets: np.ndarray
    text_offsets: np.ndarray


def split_sentences(texts: pa.LargeBinaryArray) -> Sentences:
    """Split texts into sentences, stripping in-word punctuation and merging runs of single letters."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = _IS_WORD_BYTE[data]
    word_bytes = _LOWERCASE_TABLE[data[is_word_byte]]
    dropped_pos = np.flatnonzero(~is_word_byte)
    separator_idx = np.flatnonzero(_IS_SEPARATOR[data[dropped_pos]])
    separator_pos = dropped_pos[separator_idx]
    word_ends = dropped_pos[separator_idx] - separator_idx
    sentence_ends = word_ends[
        (data[separator_pos] == ord("\n")) | _IS_SENTENCE_END[data[separator_pos - 1]]
    ]
    text_ends = offsets - np.searchsorted(dropped_pos, offsets)

    is_boundary = np.zeros(len(word_bytes) + 1, bool)
    is_boundary[word_ends] = is_boundary[text_ends] = True
    word_offsets = np.flatnonzero(is_boundary)
    is_single_char = (
        np.diff(word_offsets) == _UTF8_CHAR_LENGTHS[word_bytes[word_offsets[:-1]]]
    )
    is_boundary[word_offsets[1:-1][is_single_char[:-1] & is_single_char[1:]]] = False
    is_boundary[text_ends] = True
    word_offsets = _split_long_spans(np.flatnonzero(is_boundary), MAX_WORD_BYTES)

    text_offsets = np.searchsorted(word_offsets, text_ends)
    sentence_offsets = np.union1d(
        np.searchsorted(word_offsets, sentence_ends), text_offsets
    )
    return Sentences(
        to_binary_array(word_bytes, word_offsets),
        _split_long_spans(sentence_offsets, MAX_SENTENCE_WORDS),
        text_offsets,
    )


def decode_words(words: list[bytes]) -> list[str]:
    """Decode words from ``Sentences`` to lowercase strings."""
    return [word.decode(errors="ignore").lower() for word in words]


def _split_long_spans(offsets: np.ndarray, max_length: int) -> np.ndarray:
    span_idx, chunk_idx = expand_counts(-(-np.diff(offsets) // max_length))
    return np.append(offsets[span_idx] + chunk_idx * max_length, offsets[-1])
