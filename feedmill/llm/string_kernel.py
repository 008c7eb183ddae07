"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words or phrases and a small set of landmarks.

A word's features are all its three-character subsequences, including the start and end markers.
Each weight decays with the number of skipped characters, so similarity is robust to insertions,
deletions and transpositions. The normalised kernel k is used as k^2 + k^16: the first term
tolerates such edits, and the second separates a word from unrelated words with a similar spelling.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations

import numpy as np

from feedmill.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
    split_keys,
)

GAP_DECAY = 0.7
# A word of n characters has about n^3 / 6 subsequences.
MAX_CHARACTERS = 63
FEATURES_PER_BATCH = 1 << 16
WORDS_PER_BATCH = 512
# For subsequences shared by at least this many landmarks, a dense matrix product is cheaper than posting lists.
COMMON_LANDMARKS = 6
BUCKETS_PER_KEY = 16


@cache
def _subsequence_positions(size: int) -> np.ndarray:
    """Return the three positions of every subsequence in a word of ``size`` characters, including boundary markers."""
    if size > MAX_CHARACTERS + 2:
        raise ValueError(
            f"cut strings into parts of at most {MAX_CHARACTERS} characters"
        )
    return np.array(list(combinations(range(size), 3))).T.copy()


def _batch_by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and code points of ``words`` in batches of equal word length.

    Words must be non-empty. Each word is one column of code points, padded with boundary markers.
    """
    words = np.asarray(words, object)
    lengths = np.fromiter(map(len, words), np.int64)
    for length in np.unique(lengths):
        word_indices = np.flatnonzero(lengths == length)
        batch_size = min(
            WORDS_PER_BATCH,
            FEATURES_PER_BATCH // _subsequence_positions(length + 2).shape[1] + 1,
        )
        padded = np.full((length + 2, len(word_indices)), ord(" "), np.uint32)
        padded[1:-1] = (
            words[word_indices]
            .astype(f"U{length}")
            .view(np.uint32)
            .reshape(-1, length)
            .T
        )
        for start in range(0, len(word_indices), batch_size):
            yield word_indices[start : start + batch_size], padded[
                :, start : start + batch_size
            ].copy()


def _subsequences(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of subsequence keys and a gap weight for each triple of positions.

    A key packs three code points and multiplies them by an odd constant, so its high bits serve as a
    hash while the full key is collision-free.
    """
    a, b, c = _subsequence_positions(len(code_points))
    hashed = code_points * HASH_MULTIPLIER
    return (hashed << 42)[a] + (hashed << 21)[b] + hashed[c], GAP_DECAY ** (c - a - 2)


def _feature_norms(code_points: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each word's feature vector without enumerating its features.

    Equal subsequences share their middle character, so each pair of equal characters contributes the
    total weight of the matches before it times the total weight of the matches after it.
    """
    matches = (code_points[:, None] == code_points).astype(np.float32)
    positions = np.arange(len(code_points))
    gap_weights = np.triu(GAP_DECAY ** (positions - positions[:, None] - 1), 1).astype(
        np.float32
    )
    before, after = (
        decay @ (decay @ matches.reshape(len(positions), -1)).reshape(matches.shape)
        for decay in (gap_weights.T, gap_weights)
    )
    return np.sqrt(np.einsum("abw,abw,abw->w", matches, before, after))


class LandmarkIndex:
    """Inverted index from subsequences to landmark words. Requires at least one landmark."""

    def __init__(self, words: Sequence[str]):
        self.words, feature_batches = list(words), []
        for word_indices, code_points in _batch_by_length(words):
            keys, weights = _subsequences(code_points)
            feature_batches.append(
                (
                    np.tile(word_indices, len(keys)),
                    keys.ravel(),
                    np.outer(weights, 1 / _feature_norms(code_points)).ravel(),
                )
            )
        landmark_ids, keys, weights = map(np.concatenate, zip(*feature_batches))
        order = np.lexsort([landmark_ids, keys])
        group_starts = np.flatnonzero(run_starts(keys[order], landmark_ids[order]))
        self.owners = landmark_ids[order[group_starts]]
        self.weights = np.add.reduceat(weights[order], group_starts)
        keys, posting_counts = np.unique(keys[order[group_starts]], return_counts=True)
        self.keys = np.append(keys, np.iinfo(np.uint64).max)
        self.offsets = lengths_to_offsets(posting_counts)

        self.shift = 64 - (len(keys) * BUCKETS_PER_KEY).bit_length()
        bucket_sizes = np.bincount(
            (keys >> self.shift).view(np.int64), minlength=1 << 64 - self.shift
        )
        self.is_used = bucket_sizes > 0
        self.first_slot = lengths_to_offsets(bucket_sizes).astype(np.int32)

        common_slots = np.flatnonzero(posting_counts >= COMMON_LANDMARKS)
        self.row_of = np.full(len(posting_counts), -1)
        self.row_of[common_slots] = np.arange(len(common_slots))
        self.common = np.zeros((len(common_slots), len(self.words)), np.float32)
        postings = concat_ranges(
            self.offsets[common_slots], posting_counts[common_slots]
        )
        self.common[
            lengths_to_run_ids(posting_counts[common_slots]), self.owners[postings]
        ] = self.weights[postings]

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and slots of the ``keys`` found in the index. Most keys hit an empty bucket."""
        buckets = (keys >> self.shift).view(np.int64)
        positions = np.flatnonzero(self.is_used.take(buckets))
        keys = keys[positions]
        slots = self.first_slot.take(buckets[positions]).astype(np.int64)
        pending = np.flatnonzero(self.keys[slots] < keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self.keys[slots[pending]] < keys[pending]]
        found = np.flatnonzero(self.keys[slots] == keys)
        return positions[found], slots[found]

    def _products(self, code_points: np.ndarray) -> np.ndarray:
        """Compute the inner product of each word's normalised feature vector with each landmark's."""
        n_words, (n_common, n_landmarks) = code_points.shape[1], self.common.shape
        keys, weights = _subsequences(code_points)
        positions, slots = self._look_up(keys.ravel())
        triples, rows = split_keys(positions, n_words)
        weights = weights[triples]
        columns = self.row_of[slots]
        common = np.flatnonzero(columns >= 0)
        rare = np.flatnonzero(columns < 0)
        dense = np.bincount(
            rows[common] * n_common + columns[common],
            weights[common],
            n_words * n_common,
        )

        posting_starts = self.offsets[slots[rare]]
        posting_counts = self.offsets[slots[rare] + 1] - posting_starts
        postings = concat_ranges(posting_starts, posting_counts)
        flat_indices = (
            np.repeat(rows[rare] * n_landmarks, posting_counts) + self.owners[postings]
        )
        products = np.bincount(
            flat_indices,
            np.repeat(weights[rare], posting_counts) * self.weights[postings],
            n_words * n_landmarks,
        )
        products = products.astype(np.float32).reshape(n_words, n_landmarks)
        products += dense.astype(np.float32).reshape(n_words, n_common) @ self.common
        return products / _feature_norms(code_points)[:, None]

    def kernel(
        self, words: Sequence[str], coefficients: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each word's row of k^2 then k^16 against all landmarks, or its dot product with ``coefficients``."""
        n_landmarks = len(self.words)
        result = np.zeros(
            (len(words), 2 * n_landmarks) if coefficients is None else len(words),
            np.float32,
        )
        for word_indices, code_points in _batch_by_length(words):
            k_squared = np.square(self._products(code_points))
            values = np.hstack(
                [
                    k_squared,
                    np.square(np.square(np.square(k_squared * (k_squared > 0.1)))),
                ]
            )
            result[word_indices] = (
                values if coefficients is None else values @ coefficients
            )
        return result

    def whitening(self) -> np.ndarray:
        """Return the Nystroem map, which projects kernel rows to features whose inner products approximate the kernel."""
        n_landmarks = len(self.words)
        kernel_rows = self.kernel(self.words).astype(np.float64)
        gram = np.zeros((2 * n_landmarks, 2 * n_landmarks))
        gram[:n_landmarks, :n_landmarks], gram[n_landmarks:, n_landmarks:] = np.hsplit(
            kernel_rows, 2
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
            eigenvalues[eigenvalues > 1e-5]
        )
