"""Binary quantisation of vectors with learned rotations, and exact Hamming distance search.

The rotations come from iterative quantisation (Gong and Lazebnik, 2011) and the search uses
multi-index hashing (Norouzi, Punjani and Fleet, 2012).
"""

import math
from dataclasses import dataclass

import numpy as np

from blotter.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Rotation fitting stops when an iteration improves the objective by no more than this fraction.
_TOLERANCE = 1e-3


def _fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a randomly initialised rotation to minimise the points' binary quantisation error."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    prev_score = 0.0
    while (score := np.abs(rotated := points @ rotation).sum()) > prev_score * (
        1 + _TOLERANCE
    ):
        u, _, vt = np.linalg.svd(points.T @ np.sign(rotated))
        rotation, prev_score = u @ vt, score
    return rotation


@dataclass(frozen=True)
class Coder:
    """A binary quantiser. Each bit encodes a vector's side of a hyperplane through ``centre``."""

    centre: np.ndarray
    normals: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, seed: int) -> "Coder":
        """Fit a rotation of the principal axes, or several if there are fewer axes than bits."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -bits:]
        projected = centred @ axes
        rng = np.random.default_rng(seed)
        rotations = [
            _fit_rotation(projected, rng)
            for _ in range(math.ceil(bits / axes.shape[1]))
        ]
        return cls(centre, axes @ np.hstack(rotations)[:, :bits])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of booleans."""
        return (vectors - self.centre) @ self.normals > 0


def pack_codes(codes: np.ndarray) -> np.ndarray:
    """Pack boolean codes into rows of 64-bit words."""
    return np.packbits(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 64))), axis=1).view(
        np.uint64
    )


def hamming_distance(packed_codes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the number of bits that differ between each packed code and ``other``."""
    return np.bitwise_count(packed_codes ^ other).sum(axis=1, dtype=np.int64)


class MultiIndex:
    """An index with one hash table per code substring, each with about one bucket per code.

    With ``m`` substrings, a code that differs from the query in fewer than ``m * (f + 1)`` bits has
    a substring that differs in at most ``f``, so probing those buckets has no false negatives.
    """

    def __init__(self, codes: np.ndarray):
        self.words = pack_codes(codes)
        self.width = int(np.clip(math.log2(max(len(codes), 1)), 4, 16))
        self.n_tables = math.ceil(codes.shape[1] / self.width)
        buckets = self._slots(codes).ravel()
        self.rows = np.argsort(buckets, kind="stable") // self.n_tables
        self.sizes = np.bincount(buckets, minlength=self.n_tables << self.width)
        self.ends = np.cumsum(self.sizes)
        masks = np.arange(1 << self.width)
        self.flips = [
            masks[np.bitwise_count(masks) == radius] for radius in range(self.width + 1)
        ]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Compute bucket ids. Bit ``i`` goes to substring ``i mod m`` to balance their lengths."""
        padded = np.pad(
            codes, ((0, 0), (0, self.n_tables * self.width - codes.shape[1]))
        )
        bits = padded.reshape(len(codes), self.width, self.n_tables)
        values = (1 << np.arange(self.width, dtype=np.uint16)) @ bits
        return values + (np.arange(self.n_tables) << self.width)

    def _rows_in(self, buckets: np.ndarray) -> np.ndarray:
        sizes = self.sizes[buckets]
        offsets = np.repeat(self.ends[buckets] - np.cumsum(sizes), sizes)
        return self.rows[offsets + np.arange(len(offsets))]

    def nearest(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return row indices of the ``k`` nearest codes, including ties, or all rows if fewer."""
        [query_buckets], [packed_query] = self._slots(query[None]), pack_codes(
            query[None]
        )
        k = min(k, len(self.words))
        visited = np.zeros(len(self.words), bool)
        distances = np.full(len(self.words), np.iinfo(np.int64).max)
        for radius, masks in enumerate(self.flips):
            prev_visited = visited.copy()
            visited[self._rows_in((query_buckets[:, None] ^ masks).ravel())] = True
            candidates = np.flatnonzero(visited & ~prev_visited)
            distances[candidates] = hamming_distance(
                self.words[candidates], packed_query
            )
            if (
                np.count_nonzero(distances < self.n_tables * (radius + 1)) >= k
                or visited.all()
            ):
                break
        return np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
