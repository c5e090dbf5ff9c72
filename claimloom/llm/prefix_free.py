"""Prefix-free parsing, and suffix sorting based on the resulting dictionary and parse.

A *trigger* is a fixed-width substring selected by a rolling hash of its content alone. A *phrase*
runs from the start of one trigger to the end of the next. Every position before that second trigger
belongs to the phrase, and the text suffix at that position begins with a suffix of the phrase.
These phrase suffixes form a prefix-free set. Text suffixes can therefore be sorted first by phrase
suffix, using the dictionary's suffix array, and then by the subsequent phrases, using the parse's
suffix array (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).

Finding repeats only requires sorting to a fixed depth. A phrase's *context* is the text from its
start to that depth beyond its last position. Triggers are selected so that a complete trigger
occurs within the depth of every position. Tied suffixes therefore share the trigger that ends their
phrase, so the contexts of different triggers can be sorted in separate tasks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimloom.llm.batches import (
    flatten_bytes,
    expand_counts,
    lengths_to_offsets,
    run_start_mask,
)

_HASH_BASE = 0x9E3779B1
_BYTES_PER_BATCH = 1 << 16
# A sort key packs the current rank, the next _KEY_BYTES bytes, and the count of non-padding bytes.
_KEY_BYTES, _LENGTH_BITS = 4, 3


class Phrases(NamedTuple):
    """Each phrase's ``text`` index, ``start`` offset, and the offset of its closing ``trigger``."""

    text: np.ndarray
    start: np.ndarray
    trigger: np.ndarray


class SuffixOrder(NamedTuple):
    """Sorted suffixes: ``context`` index, ``offset`` in it, and whether ``tied`` with the previous."""

    context: np.ndarray
    offset: np.ndarray
    tied: np.ndarray


class PrefixFreeParser:
    """Prefix-free parser for comparing suffixes on their first ``depth`` bytes."""

    def __init__(self, depth: int) -> None:
        if depth < 3:
            raise ValueError("repeats must be at least 3 bytes long")
        self.depth = depth
        self._gram = min(8, 1 << (depth // 3).bit_length() - 1)
        self.width = (depth + self._gram) // 2

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Return all phrases ending in a trigger, in order, for texts delimited by ``offsets``."""
        triggers = self._triggers(data)
        text_ids = np.searchsorted(offsets, triggers, side="right") - 1
        in_bounds = (triggers > offsets[text_ids]) & (
            triggers + self.width <= offsets[text_ids + 1]
        )
        text_ids = text_ids[in_bounds]
        triggers = triggers[in_bounds]
        return Phrases(
            text_ids,
            np.maximum(offsets[text_ids], np.append(0, triggers)[:-1]),
            triggers,
        )

    def sort_suffixes(self, contexts: pa.LargeBinaryArray) -> SuffixOrder:
        """Lexicographically sort the suffixes of ``contexts`` that have at least ``depth`` bytes."""
        data, offsets = flatten_bytes(contexts)
        phrases = self.phrases(data, offsets)
        # Each context ends with a truncated phrase that starts at its last trigger.
        tail_idx = lengths_to_offsets(np.bincount(phrases.text))[1:]
        starts = np.insert(phrases.start, tail_idx, phrases.trigger[tail_idx - 1])
        stops = np.insert(phrases.trigger + self.width, tail_idx, offsets[1:])
        parse = rank_substrings(data, starts, stops)
        parse_offsets = np.append(0, tail_idx) + np.arange(len(offsets))
        first_phrase = parse_offsets[:-1]
        next_phrase = parse_offsets[:-1] + 1

        symbols = parse.astype(">u4").view(np.uint8)
        parse_order = np.argsort(
            rank_substrings(symbols, 4 * next_phrase, 4 * parse_offsets[1:])
        )
        parse_rank = np.argsort(parse_order)
        lcp = _common_prefix_lengths(
            data, starts[next_phrase][parse_order], offsets[1:][parse_order]
        )

        trigger_offset = starts[next_phrase] - starts[first_phrase]
        _, unique_idx, inverse = np.unique(
            parse[first_phrase], return_index=True, return_inverse=True
        )
        phrase, phrase_offset = expand_counts(trigger_offset[unique_idx])
        phrase = first_phrase[unique_idx][phrase]
        dictionary_rank = rank_substrings(
            data, starts[phrase] + phrase_offset, stops[phrase]
        )

        context, offset = expand_counts(np.diff(offsets) - self.depth + 1)
        suffix_rank = dictionary_rank[
            lengths_to_offsets(trigger_offset[unique_idx])[inverse][context] + offset
        ]
        order = np.argsort(suffix_rank * len(contexts) + parse_rank[context])
        context = context[order]
        offset = offset[order]
        tied = ~run_start_mask(suffix_rank[order])
        tied_idx = np.flatnonzero(tied)
        tail_lcp = _range_minima(
            lcp, parse_rank[context[tied_idx - 1]], parse_rank[context[tied_idx]]
        )
        tied[tied_idx] = (
            trigger_offset[context[tied_idx]] - offset[tied_idx] + tail_lcp
            >= self.depth
        )
        return SuffixOrder(context, offset, tied)

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets of closed syncmers: windows whose first or last n-gram hashes lowest.

        Unlike selection by hash modulus, this bounds the gap between triggers for any input
        (Edgar, "Syncmers are more sensitive than minimizers", 2021).
        """
        num_grams = self.width - self._gram + 1
        positions = [np.empty(0, np.int64)]
        for start in range(0, len(data) - self.width + 1, _BYTES_PER_BATCH):
            batch = data[start : start + _BYTES_PER_BATCH + self.width - 1]
            hashes = _rolling_hashes(batch, self._gram)
            minima = _sliding_minima(hashes, num_grams)
            is_trigger = (hashes[: len(minima)] == minima) | (
                hashes[num_grams - 1 :] == minima
            )
            positions.append(np.flatnonzero(is_trigger) + start)
        return np.concatenate(positions)


def rank_substrings(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return each substring's rank, defined as the number of lexicographically smaller substrings.

    Uses an MSD radix sort. Each pass reads the next few bytes of the substrings that are still tied.
    """
    padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
    digits = np.ndarray(len(data) + 1, f">u{_KEY_BYTES}", padded, strides=(1,))
    ranks = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    positions = starts
    remaining = stops - starts
    while len(active):
        valid_bytes = np.minimum(remaining, _KEY_BYTES)
        padding_bits = 8 * (_KEY_BYTES - valid_bytes)
        digit = digits[positions].astype(np.int64) >> padding_bits << padding_bits
        keys = (ranks[active] << 8 * _KEY_BYTES | digit) << _LENGTH_BITS | valid_bytes
        order = np.argsort(keys)
        keys, active = keys[order], active[order]
        is_run_start = run_start_mask(keys)
        prev_ranks = keys >> 8 * _KEY_BYTES + _LENGTH_BITS
        ranks[active] = (
            prev_ranks
            + _run_start_indices(is_run_start)
            - _run_start_indices(run_start_mask(prev_ranks))
        )
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        unresolved = np.flatnonzero(
            ~is_unique & (keys & (1 << _LENGTH_BITS) - 1 == _KEY_BYTES)
        )
        active = active[unresolved]
        order = order[unresolved]
        positions = positions[order] + _KEY_BYTES
        remaining = remaining[order] - _KEY_BYTES
    return ranks


def _run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def _rolling_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every n-gram by doubling. ``gram_size`` must be a power of two."""
    hashes = (data + np.uint32(1)) * np.uint32(_HASH_BASE)
    span = 1
    while span < gram_size:
        hashes = (
            hashes[:-span] * np.uint32(pow(_HASH_BASE, span, 2**32)) + hashes[span:]
        )
        span *= 2
    return hashes


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length in bytes of each substring and the next."""
    lengths = stops - starts
    max_lcp = np.minimum(lengths[:-1], lengths[1:])
    lcp = np.zeros(len(max_lcp), np.int64)
    active = np.flatnonzero(max_lcp)
    while len(active):
        left_bytes, right_bytes = (
            data[starts[idx] + lcp[active]] for idx in (active, active + 1)
        )
        active = active[left_bytes == right_bytes]
        lcp[active] += 1
        active = active[lcp[active] < max_lcp[active]]
    return lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range, using two overlapping power-of-two ranges."""
    minima = np.zeros(len(starts), np.int64)
    sizes = stops - starts
    span = 1
    while span <= sizes.max(initial=0):
        at_level = np.flatnonzero(sizes // span == 1)
        minima[at_level] = np.minimum(
            values[starts[at_level]], values[stops[at_level] - span]
        )
        values = np.minimum(values[:-span], values[span:])
        span = 2 * span
    return minima
