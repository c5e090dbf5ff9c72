"""A wavelet matrix over the token ids of one shard.

Each bit plane stores one bit of every token's code, most significant bit first. Between planes,
tokens are stably sorted by the bit just stored, so a position can be mapped down with rank and up
with select (Claude, Navarro and Ordonez, "The wavelet matrix", Information Systems, 2015).

Codes are assigned to the shard's distinct tokens in descending frequency order. This needs fewer
planes than the full vocabulary would and makes the upper planes sparse, so they compress well.
"""

from typing import NamedTuple

import numpy as np

from claimloom.llm.batches import lengths_to_offsets
from claimloom.llm.tokenizing import ID_TYPE

_BLOCK_BITS = 512
_SELECTS_PER_BATCH = 8192
# Row n is the bitmask for the first n bits of a block.
_PREFIX_MASKS = np.packbits(np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1).view(
    np.uint64
)


class BitPlane(NamedTuple):
    """A bit vector in 512-bit ``blocks`` with a per-block rank index (6% space overhead)."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Build a bit plane from a boolean array."""
        packed = np.packbits(bits)
        blocks = np.zeros((len(bits) // _BLOCK_BITS + 1, _BLOCK_BITS // 8), np.uint8)
        blocks.ravel()[: len(packed)] = packed
        popcounts = np.bitwise_count(blocks.view(np.uint64)).sum(axis=1, dtype=np.int64)
        return cls(blocks, lengths_to_offsets(popcounts).astype("<u4"))

    @classmethod
    def from_bytes(cls, blocks: bytes, ones_before: bytes) -> "BitPlane":
        """Deserialise a bit plane from the raw bytes of its two arrays."""
        block_array = np.frombuffer(blocks, np.uint8).reshape(-1, _BLOCK_BITS // 8)
        return cls(block_array, np.frombuffer(ones_before, "<u4"))

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.blocks.ravel()[positions >> 3] >> (7 - (positions & 7))) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_ids, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefixes = self.blocks.view(np.uint64)[block_ids] & _PREFIX_MASKS[bit_offsets]
        return self.ones_before[block_ids] + np.bitwise_count(prefixes).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        block_ids = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_ids, inverse = np.unique(block_ids, return_inverse=True)
        matches = np.flatnonzero(np.unpackbits(self.blocks[unique_ids]) == bit)
        first_match = lengths_to_offsets(
            block_ranks[unique_ids + 1] - block_ranks[unique_ids]
        )[inverse]
        return (
            block_ids * _BLOCK_BITS
            + matches[first_match + ranks - block_ranks[block_ids]] % _BLOCK_BITS
        )


class WaveletMatrix(NamedTuple):
    """A sequence of ``size`` token ids. ``alphabet`` maps each code to its token id."""

    size: int
    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, token_ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from an array of token ids."""
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[token_ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            is_set = codes & (1 << shift) != 0
            planes.append(BitPlane.of(is_set))
            codes = np.concatenate([codes.compress(~is_set), codes.compress(is_set)])
        return cls(len(token_ids), alphabet.astype(ID_TYPE), planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits(positions)
            codes = codes << 1 | bits
            positions = self._below(plane, positions, bits)
        return self.alphabet[codes]

    def frequency(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in positions ``[start, stop)``."""
        return len(
            self._bottom_range(token, start, self.size if stop is None else stop)
        )

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        bottom_range = self._bottom_range(token, 0, self.size)
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for batch_start in range(0, len(positions), _SELECTS_PER_BATCH):
            batch = positions[batch_start : batch_start + _SELECTS_PER_BATCH]
            for plane, bit in reversed(self._path(token)):
                batch[:] = plane.select(bit, batch - bit * self._zeros(plane))
        return positions

    def all_ids(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort; much faster than ``access``."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            is_set = np.unpackbits(plane.blocks, count=self.size).view(bool)
            parent_codes = np.empty_like(codes)
            n_zeros = self._zeros(plane)
            parent_codes[np.flatnonzero(~is_set)] = codes[:n_zeros]
            parent_codes[np.flatnonzero(is_set)] = codes[n_zeros:] | (1 << shift)
            codes = parent_codes
        return self.alphabet[codes]

    def _bottom_range(self, token: int, start: int, stop: int) -> range:
        """Map ``[start, stop)`` to the token's bottom-level range, where equal tokens are adjacent."""
        if token not in self.alphabet:
            return range(0)
        bounds = np.clip([start, stop], 0, self.size)
        for plane, bit in self._path(token):
            bounds = self._below(plane, bounds, bit)
        return range(*bounds)

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        code = int(np.argmax(self.alphabet == token))
        shifts = reversed(range(len(self.planes)))
        return [(plane, code >> shift & 1) for plane, shift in zip(self.planes, shifts)]

    def _below(
        self, plane: BitPlane, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ranks, positions - ranks)

    def _zeros(self, plane: BitPlane) -> int:
        return self.size - int(plane.ones_before[-1])
