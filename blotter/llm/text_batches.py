"""Tokenize Arrow text batches with NumPy, dictionary-encoding pieces so each is processed once."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate amount of text a task processes at a time. A single longer text is not split.
SLICE_BYTES = 8 * 2**20

# Longer runs of letters are split into multiple words.
MAX_WORD_BYTES = 64


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded pieces: text ``i`` is ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.LargeBinaryArray
    index: np.ndarray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        """The number of pieces in each text."""
        return np.diff(self.bounds)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per piece occurrence, within each text."""
        non_empty = self.per_text > 0
        sums = np.zeros(len(non_empty))
        sums[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=float
        )
        return sums

    def preceding(self, values: np.ndarray, at_start: int) -> np.ndarray:
        """Lag ``values`` by one within each text, filling the first position with ``at_start``."""
        lagged = np.roll(values, 1)
        lagged[self.bounds[:-1][self.per_text > 0]] = at_start
        return lagged


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and boundary offsets, treating nulls as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slices(texts: pa.Array) -> Iterator[slice]:
    """Yield one or more consecutive slices, each covering about ``SLICE_BYTES`` of text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def slices_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.Array]]:
    """Group each batch by ``label`` and yield each label with slices of its ``text`` column."""
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for row_slice in slices(texts):
                yield label, texts[row_slice]


def split_at_offsets(
    data: np.ndarray, starts: np.ndarray, text_offsets: np.ndarray
) -> TokenizedTexts:
    """Split ``data`` into pieces at ``starts``, which must include every text's start offset."""
    offsets = np.append(starts, len(data)).astype(np.int64, copy=False)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def wrap_pieces(
    pieces: pa.Array, before: bytes = b"", after: bytes = b""
) -> pa.LargeBinaryArray:
    """Add the prefix ``before`` and the suffix ``after`` to each piece."""
    before, after, separator = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    return pc.binary_join_element_wise(
        before, pieces.cast(pa.large_binary()), after, separator
    )


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words, defined as runs of letters in any script."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\p{L}\p{M}]", " "
    )
    data, offsets = to_byte_buffer(wrap_pieces(normalized, after=b" "))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    boundaries = np.flatnonzero(np.diff(is_letter, prepend=False))
    run_lengths = boundaries[1::2] - boundaries[::2]
    run_offsets = np.concatenate([[0], np.cumsum(run_lengths)])
    starts = run_offsets[:-1]
    if len(long_runs := np.flatnonzero(run_lengths > MAX_WORD_BYTES)):
        split_points = [
            np.arange(run_offsets[run], run_offsets[run + 1], MAX_WORD_BYTES)[1:]
            for run in long_runs
        ]
        starts = np.sort(np.concatenate([starts, *split_points]), kind="stable")
    return split_at_offsets(
        data[is_letter], starts, run_offsets[np.searchsorted(boundaries[::2], offsets)]
    )
