"""Byte-level BPE encoding and decoding with a tokenization automaton.

The automaton's transitions are labelled with tokens, and it accepts exactly the token sequences
that BPE can produce (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA",
2024). Each word therefore has a unique path. Encoding follows that path, and decoding concatenates
its labels. No merges are applied at run time.
"""

import json
import re
from array import array
from bisect import bisect
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from claimloom.llm.batches import iter_block_slices, iter_text_blocks
from claimloom.llm.memo import WordCache, cache_per_worker
from claimloom.llm.tokenizing import BYTE_LEVEL_STEPS, TokenizerFile, encode_by_words

# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
_UNSUPPORTED_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_IDS_PER_BATCH = 1 << 20

Merges = Sequence[tuple[bytes, bytes]]


class TokenAutomaton:
    """Tokenization DFA built from BPE ``merges`` and the token-to-id mapping ``ids``.

    All transitions with the same label lead to the same state, and nearly every label is allowed
    in every state. The transition table therefore stores one target per label, and a state is
    represented by the sorted boundaries of its forbidden label ranges.
    """

    def __init__(self, merges: Merges, ids: Mapping[bytes, int]) -> None:
        labels, forbidden_ranges = _assign_label_ids(merges)
        tokens = sorted(labels, key=labels.get)
        self._ids = [ids[token] for token in tokens]
        self._lengths = [len(token) for token in tokens]
        self._start = array("H" if len(tokens) < 2**16 else "I")
        self._targets = [self._start if len(token) == 1 else None for token in tokens]
        for (left, right), forbidden in zip(merges, forbidden_ranges):
            self._add_gadget(
                labels[left], labels[right], labels[left + right], forbidden
            )
        live = {
            token: label
            for token, label in labels.items()
            if self._targets[label] is not None
        }
        self._steps, self._fallbacks, self._longest, self._shorter = (
            _build_aho_corasick(live)
        )

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids on the unique path for ``word``, in time linear in its length.

        Each prefix of the word also has a unique path. Its last transition is the label that ends
        with the prefix and is allowed in the state reached at that label's start position.
        """
        transitions = self._steps
        lengths = self._lengths
        output_links = self._shorter
        node, states, last_labels = 0, [self._start], []
        for byte in word:
            while (next_node := transitions.get(node << 8 | byte)) is None:
                node = self._fallbacks[node]
            node, label = next_node, self._longest[next_node]
            while bisect(states[-lengths[label]], label) & 1:
                label = output_links[label]
            states.append(self._targets[label])
            last_labels.append(label)
        ids, end = [], len(word)
        while end:
            ids.append(self._ids[last_labels[end - 1]])
            end -= lengths[last_labels[end - 1]]
        return ids[::-1]

    def _add_gadget(
        self, left: int, right: int, merged: int, forbidden: tuple[int, int]
    ) -> None:
        """Replace every path ``left``, ``right`` with a single ``merged`` transition.

        ``left`` then leads to a copy of its target state in which ``right`` is forbidden.
        """
        middle = self._targets[left]
        end = self._targets[right]
        if middle is None or end is None or (index := bisect(middle, right)) & 1:
            return
        self._targets[merged] = end
        self._targets[left] = (
            middle[:index] + array(middle.typecode, forbidden) + middle[index:]
        )


class AutomatonCodec:
    """Encode and decode columns exactly as the ``tokenizers`` library does for a tokenizer file.

    Both operations are row-wise, so duplicate rows, extra columns and empty tables need no special
    handling.
    """

    def __init__(self, tokenizer: TokenizerFile) -> None:
        config = json.loads(tokenizer.content)
        model = config["model"]
        if (
            model["type"] != "BPE"
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or (config["normalizer"], config["pre_tokenizer"]) != BYTE_LEVEL_STEPS
            or not tokenizer.breaks_at_word_ends
        ):
            raise ValueError(
                "only plain byte-level BPE can be compiled to an automaton"
            )
        token_bytes = _vocabulary_to_bytes(model["vocab"])
        ids = {
            token_bytes[token]: token_id for token, token_id in model["vocab"].items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._automaton = TokenAutomaton(
            [(token_bytes[a], token_bytes[b]) for a, b in pairs], ids
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        labels = {token_id: token for token, token_id in ids.items()}
        labels |= {token_id: token.encode() for token, token_id in self._added.items()}
        self._labels = pa.array(
            [labels.get(token_id, b"") for token_id in range(max(labels) + 1)]
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation. Null or empty text gives an empty array.

        Added tokens in the text map to their own ids. No special tokens are prepended or appended.
        """
        cache = self._worker_memo()

        @arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                encode_by_words(cache(), texts, cut=True)
                for texts in iter_text_blocks(batches)
            )

        return encode_texts(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array gives an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        labels = self._labels

        @arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for rows in iter_block_slices(
                    id_lists.offsets.to_numpy(), _IDS_PER_BATCH
                ):
                    yield _decode_labels(labels, id_lists[rows].fill_null([]))

        return decode_ids(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        cache, labels = self._worker_memo(), self._labels

        @arrow_udf("struct<ids: array<int>, decoded: string>")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_blocks(batches):
                ids = encode_by_words(cache(), texts, cut=True)
                yield pc.make_struct(
                    ids, _decode_labels(labels, ids), field_names=["ids", "decoded"]
                )

        return encode_and_decode(text)

    def _worker_memo(self) -> Callable[[], WordCache]:
        encode_parts = partial(_encode_parts, self._automaton, self._added)
        return cache_per_worker(partial(WordCache, encode_parts))


def _encode_parts(
    automaton: TokenAutomaton, added: Mapping[str, int], parts: list[bytes]
) -> pa.ListArray:
    # Use the library's pre-tokenizer so that letter and digit classes match its Unicode version.
    split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
    longest_first = sorted(added, key=len, reverse=True)
    split_added = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    ).split

    def encode_part(part: bytes) -> list[int]:
        ids = []
        for text in split_added(part.decode(errors="replace")):
            if text in added:
                ids.append(added[text])
                continue
            for _, (start, stop) in split_words(text):
                ids += automaton.encode(text[start:stop].encode())
        return ids

    return pa.array(map(encode_part, parts), pa.list_(pa.int32()))


def _decode_labels(labels: pa.BinaryArray, id_lists: pa.ListArray) -> pa.StringArray:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(labels)))
    token_bytes = labels.take(pc.if_else(in_range, ids, None)).fill_null(b"")
    offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
    texts = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _assign_label_ids(merges: Merges) -> tuple[dict[bytes, int], list[tuple[int, int]]]:
    """Return the label id of each token and the range of label ids that each merge forbids.

    A merge that forbids its right token also forbids every token that later merges build by
    appending to it. Numbering tokens in preorder, with the latest extension first, makes these a
    contiguous range.
    """
    subtree_sizes = dict.fromkeys(_SINGLE_BYTES, 1)
    for left, right in merges:
        if (
            left not in subtree_sizes
            or right not in subtree_sizes
            or left + right in subtree_sizes
        ):
            raise ValueError(
                f"merge {left} + {right} must make a new token of two earlier ones"
            )
        subtree_sizes[left + right] = 1
    parent_offsets, forbidden_sizes = {}, {}
    for left, right in reversed(merges):
        parent_offsets[left + right] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[left + right]
        forbidden_sizes[left + right] = subtree_sizes[right]
    labels, next_label = {}, 0
    for token in _SINGLE_BYTES:
        labels[token], next_label = next_label, next_label + subtree_sizes[token]
    for left, right in merges:
        labels[left + right] = labels[left] + parent_offsets[left + right]
    return labels, [(labels[b], labels[b] + forbidden_sizes[a + b]) for a, b in merges]


def _build_aho_corasick(labels: Mapping[bytes, int]) -> tuple[dict, list, list, dict]:
    """Build the Aho-Corasick tables used to find the labels ending at each byte of a word.

    Returns the transitions keyed by node and byte, each node's failure link, each node's longest
    matching label, and each label's output link (the longest label that is a proper suffix of it).
    """
    prefixes = {token[:end] for token in labels for end in range(1, len(token) + 1)}
    nodes = {b"": 0}
    transitions = {}
    failure_links = [0]
    longest_match = [None]
    output_links = {}
    for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
        failure_link = next(
            nodes[prefix[skip:]] for skip in count(1) if prefix[skip:] in nodes
        )
        nodes[prefix] = transitions[nodes[prefix[:-1]] << 8 | prefix[-1]] = len(nodes)
        failure_links.append(failure_link)
        longest_match.append(labels.get(prefix, longest_match[failure_link]))
        if prefix in labels:
            output_links[labels[prefix]] = longest_match[failure_link]
    return transitions, failure_links, longest_match, output_links


def _vocabulary_to_bytes(vocabulary: Mapping[str, int]) -> dict[str, bytes]:
    unprintable = sorted(set(range(256)) - _PRINTABLE_BYTES)
    unicode_to_byte = dict(enumerate(unprintable, start=256))
    return {
        token: token.translate(unicode_to_byte).encode("latin-1")
        for token in vocabulary
    }
