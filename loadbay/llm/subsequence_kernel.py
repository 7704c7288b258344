"""Gap-weighted subsequence kernel for words (Lodhi et al., JMLR 2002).

Each word is wrapped in boundary markers and represented by its three-character subsequences. A
subsequence may have gaps of up to two characters, and each skipped character multiplies its
weight by a decay factor. This makes the representation robust to character insertions.
The kernel is the cosine similarity of two such weight vectors.

Bounding the gaps limits a word to nine subsequences per character. These are enumerated and
feature-hashed, so the cost is linear in word length.
"""

from collections.abc import Iterator
from itertools import accumulate, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.llm.batches import chunk_slices, flatten_code_points, expand_ranges

DECAY = 0.8
SUBSEQUENCE_LENGTH = 3
MAX_GAP = 2

# For each gap pattern, the offsets of the remaining characters relative to the first.
_OFFSET_PATTERNS = [
    tuple(accumulate(steps))
    for steps in product(range(1, MAX_GAP + 2), repeat=SUBSEQUENCE_LENGTH - 1)
]
_FEATURE_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 32_768


class _SparseVectors(NamedTuple):
    """Word feature vectors in coordinate (COO) format: word index, feature index and value."""

    words: np.ndarray
    features: np.ndarray
    values: np.ndarray


def kernel_matrix(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the kernel matrix, with one row per word and one column per landmark."""
    landmark_vectors = _unit_vectors(landmarks)
    order = np.argsort(landmark_vectors.features)
    landmark_vectors = _SparseVectors(*(column[order] for column in landmark_vectors))
    blocks = []
    for chunk in chunk_slices(words, size=2048):
        word_vectors = _unit_vectors(words[chunk])
        starts = np.searchsorted(landmark_vectors.features, word_vectors.features)
        counts = (
            np.searchsorted(
                landmark_vectors.features, word_vectors.features, side="right"
            )
            - starts
        )
        matches = expand_ranges(starts, counts)
        flat_indices = (
            np.repeat(word_vectors.words * len(landmarks), counts)
            + landmark_vectors.words[matches]
        )
        products = (
            np.repeat(word_vectors.values, counts) * landmark_vectors.values[matches]
        )
        blocks.append(
            np.bincount(flat_indices, products, len(words[chunk]) * len(landmarks))
        )
    return np.concatenate(blocks).reshape(len(words), len(landmarks))


def compute_primal_weights(landmarks: pa.Array, coefficients: np.ndarray) -> np.ndarray:
    """Convert per-landmark kernel coefficients into one primal weight per subsequence feature."""
    word_indices, features, values = _unit_vectors(landmarks)
    weights = np.bincount(
        features, values * coefficients[word_indices], 1 << _FEATURE_BITS
    )
    return weights.astype(np.float32)


def kernel_sums(words: pa.Array, weights: np.ndarray, floor: float) -> np.ndarray:
    """Compute each word's kernel sum from primal ``weights``, clipped to a positive ``floor``."""
    sums = np.full(len(words), floor)
    for chunk in chunk_slices(words, size=_CHUNK_BYTES):
        code_points, offsets = _encode_with_boundary_markers(words[chunk])
        position_scores = sum(
            decay * weights.take(features)
            for decay, features in _iter_subsequence_features(code_points, offsets)
        )
        dot_products = np.add.reduceat(position_scores, offsets[:-1])
        # Exact norms require a sort, so prune first: a lower bound on the norm rules out most words.
        candidates = np.flatnonzero(
            dot_products > floor * _norm_lower_bounds(np.diff(offsets))
        )
        norms = _norms(_vectorize(words[chunk].take(candidates)), len(candidates))
        sums[chunk][candidates] = np.maximum(dot_products[candidates] / norms, floor)
    return sums


def _encode_with_boundary_markers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flatten_code_points(
        pc.binary_join_element_wise("^", words.cast(pa.string()), "$", "")
    )


def _iter_subsequence_features(
    code_points: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield each gap pattern's weight and feature per position (0 where it overruns the word)."""
    remaining_chars = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(code_points))
    ).astype(np.int32)
    padded = np.append(code_points, np.zeros(max(_OFFSET_PATTERNS)[-1], np.uint32))
    for pattern in _OFFSET_PATTERNS:
        hashes = code_points * _HASH_MULTIPLIER
        for distance in pattern:
            hashes = (
                hashes + padded[distance : distance + len(code_points)]
            ) * _HASH_MULTIPLIER
        yield _decay_weight(pattern), (hashes >> (32 - _FEATURE_BITS)) * (
            remaining_chars > pattern[-1]
        )


def _decay_weight(pattern: tuple[int, ...]) -> float:
    return DECAY ** (pattern[-1] - len(pattern))


def _norm_lower_bounds(lengths: np.ndarray) -> np.ndarray:
    """Lower-bound the norms by assuming no subsequence repeats. Lengths include the markers."""
    return np.sqrt(
        sum(
            _decay_weight(p) ** 2 * np.maximum(lengths - p[-1], 0)
            for p in _OFFSET_PATTERNS
        )
    )


def _vectorize(words: pa.Array) -> _SparseVectors:
    code_points, offsets = _encode_with_boundary_markers(words)
    key_prefixes = np.repeat(np.arange(len(words)) << _FEATURE_BITS, np.diff(offsets))
    decays, features_by_pattern = zip(
        *_iter_subsequence_features(code_points, offsets), strict=True
    )
    keys = [(key_prefixes | features)[features > 0] for features in features_by_pattern]
    unique_keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    values = np.bincount(key_indices, np.repeat(decays, list(map(len, keys))))
    return _SparseVectors(*np.divmod(unique_keys, 1 << _FEATURE_BITS), values)


def _norms(vectors: _SparseVectors, num_words: int) -> np.ndarray:
    return np.sqrt(np.bincount(vectors.words, vectors.values**2, num_words))


def _unit_vectors(words: pa.Array) -> _SparseVectors:
    vectors = _vectorize(words)
    return vectors._replace(
        values=vectors.values / _norms(vectors, len(words))[vectors.words]
    )
