"""Task-local search for ``set_matching``: recursively split buckets that fit in memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Sets with longer suffixes are not split, since each token could double the number of sub-buckets.
MAX_SUFFIX_TOKENS = 16

_BATCH_TOKENS = 2**16

# Prevents floating-point error from excluding a set size that is exactly on a bound.
_TOLERANCE = 1e-6


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges into parallel arrays of range indices and values."""
    range_index = np.repeat(np.arange(len(counts)), counts)
    return (
        range_index,
        np.arange(len(range_index))
        + (starts + counts - np.cumsum(counts))[range_index],
    )


def _iter_batch_slices(cost_offsets: np.ndarray) -> Iterator[slice]:
    """Return slices that each cost about ``_BATCH_TOKENS``, keeping equal offsets together."""
    starts = np.flatnonzero(np.diff(cost_offsets // _BATCH_TOKENS, prepend=-1))
    return map(slice, starts, [*starts[1:], None])


class _SetMatcher:
    """Track the best match for each probe among sets sorted by side, size and ID.

    A bucket member is a set's ``row`` index and its ``suffix_len``, the number of remaining tokens.
    """

    def __init__(self, table: pa.Table, min_shared: int, min_similarity: float):
        self.is_probe = table["is_probe"].to_numpy()
        self.size = table["size"].to_numpy()
        self.rank = table["rank"].to_numpy()
        suffixes = table["ahead"].combine_chunks()
        self.tokens = pc.dictionary_encode(suffixes.flatten()).indices.to_numpy()
        self.length = suffixes.value_lengths().to_numpy().astype(np.int64)
        self.end, self.largest = np.cumsum(self.length), self.size.max()
        self.min_shared = min_shared
        self.similarity = np.full(len(table), float(min_similarity))
        self.match = np.full(len(table), len(table))
        self.shared = np.zeros(len(table), np.int32)

    def offer(self, probe: np.ndarray, target: np.ndarray, shared: np.ndarray) -> None:
        """Update each probe's best match by Jaccard similarity, breaking ties by lowest ID."""
        similarity = shared / (self.size[probe] + self.size[target] - shared)
        eligible = np.flatnonzero(
            (shared >= self.min_shared) & (similarity >= self.similarity[probe])
        )
        probe = probe[eligible]
        target_rank = self.rank[target[eligible]]
        shared = shared[eligible]
        similarity = similarity[eligible]
        self.match[probe[similarity > self.similarity[probe]]] = len(self.match)
        np.maximum.at(self.similarity, probe, similarity)
        is_best = similarity == self.similarity[probe]
        np.minimum.at(self.match, probe[is_best], target_rank[is_best])
        is_best &= target_rank == self.match[probe]
        self.shared[probe[is_best]] = shared[is_best]

    def partners(
        self, bucket, row, suffix_len, members, shared: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's (start, count) of opposite-side candidates that pass the size filter."""
        size = self.size[row[members]]
        max_shared = shared + suffix_len[members]
        threshold = np.maximum(self.similarity[row[members]], 1e-18)
        min_size = np.ceil(size * threshold - _TOLERANCE).astype(np.int64)
        max_size = np.clip(
            max_shared / threshold + max_shared - size + _TOLERANCE, 0, self.largest
        ).astype(np.int64)
        side = 2 * bucket + self.is_probe[row]
        stride = self.largest + 1
        sort_keys = side * stride + self.size[row]
        opposite_offset = (side[members] ^ 1) * stride
        first = np.searchsorted(sort_keys, opposite_offset + min_size)
        return first, np.maximum(
            np.searchsorted(sort_keys, opposite_offset + max_size, "right") - first, 0
        )

    def meet(self, row, suffix_len, members, first, count, shared: int) -> None:
        """Compute the exact overlap of ``members`` with each candidate and update the best matches."""
        start = self.end[row] - suffix_len
        offsets = np.append(0, np.cumsum(suffix_len))
        stride = len(self.tokens)
        cost = offsets[first + count] - offsets[first] + count
        for batch in _iter_batch_slices(np.cumsum(cost) - cost):
            member, token_index = _expand_ranges(
                start[members[batch]], suffix_len[members[batch]]
            )
            member_keys = np.sort(member * stride + self.tokens[token_index])
            member, candidate = _expand_ranges(first[batch], count[batch])
            pair, token_index = _expand_ranges(start[candidate], suffix_len[candidate])
            lookup_keys = (member * stride)[pair] + self.tokens[token_index]
            is_shared = (
                member_keys.take(np.searchsorted(member_keys, lookup_keys), mode="clip")
                == lookup_keys
            )
            total_shared = shared + np.bincount(
                pair[is_shared], minlength=len(candidate)
            )
            pair_rows = row[members[batch]][member], row[candidate]
            self.offer(np.maximum(*pair_rows), np.minimum(*pair_rows), total_shared)

    def search(
        self, key: np.ndarray, row: np.ndarray, suffix_len: np.ndarray, shared: int
    ) -> None:
        """Search the buckets defined by ``key``, then recurse into their sub-buckets in batches."""
        order = np.argsort(key, kind="stable")
        bucket, row, suffix_len = (
            np.cumsum(np.diff(key[order], prepend=0) != 0),
            row[order],
            suffix_len[order],
        )
        # Remove finished probes before processing the targets, so no pair is compared twice.
        for is_probe in (True, False):
            members = np.flatnonzero(self.is_probe[row] == is_probe)
            first, count = self.partners(bucket, row, suffix_len, members, shared)
            selected = count > 0
            if is_probe:
                self.offer(
                    row[members[selected]],
                    row[first[selected]],
                    np.full(selected.sum(), shared),
                )
            stop_splitting = (4 * count <= suffix_len[members] ** 2) | (
                suffix_len[members] > MAX_SUFFIX_TOKENS
            )
            selected &= stop_splitting
            self.meet(
                row,
                suffix_len,
                members[selected],
                first[selected],
                count[selected],
                shared,
            )
            bucket, row, suffix_len = (
                np.delete(values, members[stop_splitting])
                for values in (bucket, row, suffix_len)
            )

        required_shared = np.ceil(self.size[row] * self.similarity[row] - _TOLERANCE)
        required_shared = np.maximum(required_shared, self.min_shared).astype(np.int64)
        fanout = np.clip(shared + suffix_len - required_shared + 1, 0, suffix_len)
        for batch in _iter_batch_slices(
            (np.cumsum(fanout) - fanout)[np.searchsorted(bucket, bucket)]
        ):
            member, token_index = _expand_ranges(
                self.end[row[batch]] - suffix_len[batch], fanout[batch]
            )
            key = bucket[batch][member] * len(self.tokens) + self.tokens[token_index]
            member_row = row[batch][member]
            self.search(
                key, member_row, self.end[member_row] - token_index - 1, shared + 1
            )


def find_best_bucket_matches(
    table: pa.Table, shared: int, min_shared: int, min_similarity: float
) -> pa.Table:
    """Return each probe's best match within its ``bucket``.

    A pair's overlap is the ``shared`` tokens already matched plus the common tokens in ``ahead``.
    """
    sorted_by_id = table.sort_by("id").append_column(
        "rank", pa.array(np.arange(len(table)))
    )
    table = sorted_by_id.sort_by(
        [(name, "ascending") for name in ("is_probe", "size", "rank")]
    )
    matcher = _SetMatcher(table, min_shared, min_similarity)
    matcher.search(
        table["bucket"].to_numpy(), np.arange(len(table)), matcher.length, shared
    )
    matched_rows = np.flatnonzero(matcher.shared)
    return pa.table(
        {
            "id": table["id"].take(matched_rows),
            "match_id": sorted_by_id["id"].take(matcher.match[matched_rows]),
            "shared": matcher.shared[matched_rows],
            "similarity": matcher.similarity[matched_rows],
        }
    )
