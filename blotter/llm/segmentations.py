"""Vectorized forward-backward algorithm over all subword segmentations of a batch of words."""

import base64
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from blotter.llm.text_batches import MAX_WORD_BYTES, to_byte_buffer, wrap_pieces
from blotter.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Probabilities are scaled by exp(_LOG_GAIN) per byte to avoid underflow without working in log
# space. If every piece has probability at least e^-20, even the longest word fits in a double.
_LOG_GAIN = 10.0


class Vocabulary:
    """Trie of subword pieces. Includes all 256 single bytes so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        valid_pieces = (
            piece for piece in pieces if 0 < len(piece) <= MAX_WORD_BYTES + 1
        )
        self.pieces = sorted({*valid_pieces, *(bytes([byte]) for byte in range(256))})
        self.gain = np.exp([_LOG_GAIN * len(piece) for piece in self.pieces])
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self.edges = pd.Index(list(transitions))
        self.piece_at = np.full(len(transitions) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a tiktoken rank file, which has one Base64-encoded piece and its rank per line."""
        with open(path, "rb") as lines:
            return cls(
                base64.b64decode(line.split()[0]) for line in lines if line.strip()
            )

    def __len__(self) -> int:
        return len(self.pieces)

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child trie node for each node and byte, or 0 if there is no transition."""
        return self.edges.get_indexer(nodes * 256 + next_bytes) + 1


class _Arcs(NamedTuple):
    """Lattice arcs that share a start and end byte offset, so at most one per word."""

    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray


class Lattice:
    """Segmentation lattice of all piece matches in a batch of words, each prefixed with a space.

    Each state is a byte boundary within a word. Arcs are ordered by start offset.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = to_byte_buffer(wrap_pieces(words, before=b" "))
        self.vocabulary = vocabulary
        self.lengths = np.diff(offsets)
        self.first = offsets[:-1] + np.arange(len(words))
        self.last = self.first + self.lengths
        self.n_states = len(data) + len(words)
        self.arcs = list(self._find_arcs(data, offsets))

    def _find_arcs(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[_Arcs]:
        for start in range(self.lengths.max(initial=0)):
            word_ids = np.flatnonzero(self.lengths > start)
            nodes = np.zeros(len(word_ids), np.int64)
            end = start
            while len(word_ids):
                nodes = self.vocabulary.step(nodes, data[offsets[word_ids] + end])
                end += 1
                piece_ids = self.vocabulary.piece_at[nodes]
                matched = np.flatnonzero(piece_ids >= 0)
                first_states = self.first[word_ids[matched]]
                yield _Arcs(
                    word_ids[matched],
                    first_states + start,
                    first_states + end,
                    piece_ids[matched],
                )
                active = np.flatnonzero((nodes > 0) & (self.lengths[word_ids] > end))
                word_ids, nodes = word_ids[active], nodes[active]

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        alpha = np.zeros(self.n_states)
        alpha[self.first] = 1.0
        for _, sources, targets, piece_ids in self.arcs:
            alpha[targets] += alpha[sources] * weights[piece_ids]
        return alpha

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's unigram log-likelihood, marginalized over all segmentations."""
        alpha = self._forward(probabilities * self.vocabulary.gain)
        return np.log(alpha[self.last]) - _LOG_GAIN * self.lengths

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by posterior probability."""
        weights = probabilities * self.vocabulary.gain
        alpha = self._forward(weights)
        marginals = alpha[self.last]
        beta = np.zeros(self.n_states)
        beta[self.last] = 1.0
        counts = np.zeros(len(weights))
        for word_ids, sources, targets, piece_ids in reversed(self.arcs):
            arc_beta = weights[piece_ids] * beta[targets]
            beta[sources] += arc_beta
            posterior = alpha[sources] * arc_beta / marginals[word_ids]
            np.add.at(counts, piece_ids, posterior * word_counts[word_ids])
        return counts
