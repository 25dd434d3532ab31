"""Fixed-width bit packing of unsigned integers, least significant bit first.

A group of eight n-bit values occupies exactly n bytes. Every group therefore has the same layout,
and each of the eight positions can be processed with a few vectorised NumPy operations.
"""

from collections.abc import Iterator

import numpy as np

from blotter.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

GROUP_SIZE = 8


def required_bit_width(cardinality: int) -> int:
    """Return the minimum bit width for ``cardinality`` distinct values, at least 1."""
    return max((cardinality - 1).bit_length(), 1)


def packed_size_bytes(count: int, bits: int) -> int:
    """Return the packed size of ``count`` values in bytes, including padding in the last group."""
    return -(-count // GROUP_SIZE) * bits


def _iter_byte_overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (value index, byte index, byte's bit offset in the value) per overlap in a group."""
    for value_idx in range(GROUP_SIZE):
        for byte_idx in range(
            value_idx * bits // 8, (value_idx * bits + bits + 7) // 8
        ):
            yield value_idx, byte_idx, 8 * byte_idx - value_idx * bits


def pack(values: np.ndarray, bits: int) -> np.ndarray:
    """Pack values into a byte array. Each must fit in ``bits`` bits, at most 32."""
    if len(values) and not 0 <= values.min() <= values.max() < 2**bits:
        raise ValueError(f"a value does not fit in {bits} bits")
    groups = np.pad(values.astype(np.uint32), (0, -len(values) % GROUP_SIZE)).reshape(
        -1, GROUP_SIZE
    )
    packed = np.zeros((len(groups), bits), np.uint8)
    for value_idx, byte_idx, shift in _iter_byte_overlaps(bits):
        col = groups[:, value_idx]
        packed[:, byte_idx] |= (col >> shift if shift >= 0 else col << -shift).astype(
            np.uint8
        )
    return packed.ravel()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Unpack complete groups of packed bytes into unsigned 32-bit integers."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    groups = np.zeros((len(packed), GROUP_SIZE), "<u4")
    for value_idx, byte_idx, shift in _iter_byte_overlaps(bits):
        col = packed[:, byte_idx].astype(np.uint32)
        groups[:, value_idx] |= col << shift if shift >= 0 else col >> -shift
    groups &= np.uint32(2**bits - 1)
    return groups.ravel()
