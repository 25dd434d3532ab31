"""Word shingling and min-max hash signatures (Ji et al., 2013)."""

import math
from fractions import Fraction

import numpy as np
import xxhash

from blotter.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Permute shingles in batches so that the working set for a long text fits in the CPU cache.
_SHINGLES_PER_BATCH = 512

# Probability that the sketch filter rejects a pair exactly at the similarity threshold.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-8


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine the columns into one order-sensitive 64-bit hash per row."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes ^= column
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes


class MinMaxHash:
    """Similarity criterion and locality-sensitive hashing (LSH) scheme for near duplicates.

    Texts match if the Jaccard similarity of their sets of ``shingle_words`` consecutive words is
    at least ``similarity``. Words are split on ASCII whitespace and only A to Z are lowercased. A
    text with fewer words forms a single shingle.

    Each of the ``permutations`` yields a minimum and a maximum, each of which collides between two
    texts with probability equal to their similarity. The two go to different bands, so the
    ``band_size`` values in a band are independent. With the defaults, the probability that a pair
    shares no band is 4e-6 at the threshold and 4e-9 at a similarity of 0.8.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        similarity: float = 0.75,
        permutations: int = 192,
        band_size: int = 6,
        seed: int = 0,
    ):
        if not 0 < similarity <= 1 or shingle_words < 1:
            raise ValueError(
                "similarity must be in (0, 1] and a shingle needs at least one word"
            )
        if permutations % band_size:
            raise ValueError("permutations must be a multiple of band_values")
        self.shingle_words = shingle_words
        self.band_values = band_size
        self.threshold = Fraction(similarity).limit_denominator(10_000)
        coefficients = np.random.default_rng(seed).integers(
            0, 2**32, (2, permutations, 1), np.uint32
        )
        self.factors = coefficients[0] | 1
        self.shifts = coefficients[1]
        self.sketch_words = math.ceil(2 * permutations / 64)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's set of unhashed word shingles."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def alike(self, text: bytes, other_text: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two texts meets the threshold."""
        left = self.shingles(text)
        right = self.shingles(other_text)
        overlap = len(left & right)
        return overlap > 0 and overlap >= self.threshold * (
            len(left) + len(right) - overlap
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of the text's shingles in ascending order."""
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return hashes
        n_shingles = max(len(words) - self.shingle_words + 1, 1)
        hashes = _combine_hashes(
            [
                hashes[start : start + n_shingles]
                for start in range(len(words) - n_shingles + 1)
            ]
        )
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima of a non-empty set, followed by the maxima."""
        values = hashes.astype(np.uint32)
        min_hashes = np.full(len(self.factors), 2**32 - 1, np.uint32)
        max_hashes = np.zeros(len(self.factors), np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = self.factors * values[start : start + _SHINGLES_PER_BATCH]
            permuted += self.shifts
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return np.concatenate([min_hashes, max_hashes])

    def summary(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one LSH bucket per band and a sketch with one bit per signature value.

        Both are arrays of 64-bit words, and both are empty for an empty set.
        """
        if not len(hashes):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        signature = self.signature(hashes)
        bands = signature.reshape(-1, self.band_values)
        buckets = _combine_hashes(
            [np.arange(1, len(bands) + 1, dtype=np.uint64), *bands.T]
        )
        bits = np.zeros(64 * self.sketch_words, bool)
        bits[: len(signature)] = (signature * _ODD_MULTIPLIER) >> 63
        return buckets.view(np.int64), np.packbits(bits).view(np.int64)

    def most_differing_bits(self) -> int:
        """Return a high-probability upper bound on the sketch Hamming distance of matching texts."""
        n_bits = 2 * len(self.factors)
        p_mismatch = (1 - self.threshold) / 2
        distance, p_tail = n_bits + 1, 0
        while p_tail <= _SKETCH_FALSE_NEGATIVE_RATE:
            distance -= 1
            p_tail += (
                math.comb(n_bits, distance)
                * p_mismatch**distance
                * (1 - p_mismatch) ** (n_bits - distance)
            )
        return distance
