"""A subsequence string kernel and an SVM trained on its Nystroem features.

Word similarity is based on shared three-character subsequences, with each occurrence down-weighted
for every skipped character (Lodhi et al., "Text classification using string kernels", JMLR 2002).
An inserted or substituted letter therefore only partly reduces the similarity. The kernel between
two sentences is the sum of the cubed similarities of all their word pairs.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, combinations

import numpy as np

from claimloom.llm.batches import expand_counts, run_start_mask

GAP_DECAY = 0.7
MAX_GAPS = 3

_WORDS_PER_BATCH = 96
_GAP_BITS, _CHARACTER_BITS = 2, 16
_CODE_BITS = 3 * _CHARACTER_BITS


class Landmarks:
    """Landmark ``words`` that span the feature space, with an inverted index of subsequences."""

    def __init__(self, words: Sequence[str]) -> None:
        self.words = list(words)
        word_indices, codes, weights = _subsequence_features(self.words)
        order = np.argsort(codes, kind="stable")
        self._owners = word_indices[order]
        self._weights = weights[order]
        # Append a sentinel larger than any code so that lookups need no bounds check.
        codes = np.append(codes[order], 1 << _CODE_BITS)
        self._codes, self._firsts, self._sizes = np.unique(
            codes, return_index=True, return_counts=True
        )

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between ``words`` (rows) and the landmarks (columns)."""
        return np.concatenate(
            [np.empty((0, len(self.words))), *self._kernel_rows(words)]
        )

    def weighted_kernel(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ weights`` without materialising the full kernel matrix."""
        return np.concatenate(
            [[], *(rows @ weights for rows in self._kernel_rows(words))]
        )

    def whitening(self) -> np.ndarray:
        """Return the inverse square root of the landmark kernel, for the Nystroem feature map."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words))
        is_positive = eigenvalues > 1e-8
        return eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])

    def _kernel_rows(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        n_cols = len(self.words)
        for batch in batched(words, _WORDS_PER_BATCH):
            word_indices, codes, weights = _subsequence_features(batch)
            slots = np.searchsorted(self._codes, codes)
            matched = np.flatnonzero(self._codes[slots] == codes)
            match_indices, posting_offsets = expand_counts(self._sizes[slots[matched]])
            postings = self._firsts[slots[matched]][match_indices] + posting_offsets
            cells = (word_indices[matched] * n_cols)[match_indices] + self._owners[
                postings
            ]
            products = weights[matched][match_indices] * self._weights[postings]
            similarity = np.bincount(cells, products, len(batch) * n_cols).reshape(
                len(batch), n_cols
            )
            yield similarity * similarity * similarity


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, max_iter: int = 50
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising |weights|^2 / 2 + ``cost`` * total squared hinge loss.

    ``labels`` are +1 or -1. Uses Newton's method, which converges in few iterations (Chapelle,
    "Training a support vector machine in the primal", 2007).
    """
    design_matrix = np.column_stack([features, np.ones(len(labels), features.dtype)])
    design_matrix *= labels[:, None]
    penalty = np.append(np.ones(features.shape[1]), 1e-3)

    def objective(coef: np.ndarray) -> float:
        losses = np.maximum(0, 1 - design_matrix @ coef.astype(design_matrix.dtype))
        return penalty @ coef**2 / 2 + cost * float(losses @ losses)

    coef = np.zeros(len(penalty))
    for _ in range(max_iter):
        support_vectors = design_matrix[
            design_matrix @ coef.astype(design_matrix.dtype) < 1
        ]
        hessian = np.diag(penalty / (2 * cost)) + support_vectors.T @ support_vectors
        step = (
            np.linalg.solve(hessian, support_vectors.sum(axis=0, dtype=np.float64))
            - coef
        )
        best_coef = min(
            (coef + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(best_coef) > objective(coef) * (1 - 1e-6):
            break
        coef = best_coef
    return coef[:-1], float(coef[-1])


def _subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse L2-normalised features as (word indices, subsequence codes, weights).

    Requires fewer than 8,192 words.
    """
    padded = [f" {word} ".encode("utf-16-le") for word in words]
    characters = np.frombuffer(b"".join(padded), "<u2").astype(np.int64)
    char_to_word = np.repeat(
        np.arange(len(words)), np.array([len(w) // 2 for w in padded], np.int64)
    )
    packed_keys = []
    for second_offset, third_offset in combinations(range(1, 3 + MAX_GAPS), 2):
        starts = np.flatnonzero(
            char_to_word[:-third_offset] == char_to_word[third_offset:]
        )
        keys = char_to_word[starts]
        for positions in (starts, starts + second_offset, starts + third_offset):
            keys = keys << _CHARACTER_BITS | characters[positions]
        packed_keys.append(keys << _GAP_BITS | third_offset - 2)
    sorted_keys = np.sort(np.concatenate(packed_keys))
    keys = sorted_keys >> _GAP_BITS
    gaps = sorted_keys & (1 << _GAP_BITS) - 1
    run_starts = np.flatnonzero(run_start_mask(keys))
    weights = np.add.reduceat((GAP_DECAY ** np.arange(MAX_GAPS + 1))[gaps], run_starts)
    word_indices = keys[run_starts] >> _CODE_BITS
    codes = keys[run_starts] & (1 << _CODE_BITS) - 1
    return (
        word_indices,
        codes,
        weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
    )
