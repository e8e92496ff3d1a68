"""NumPy helpers for segmented arrays and hashing."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index: sizes 2, 0, 3 give 0 0 2 2 2."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_segment(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment: sizes 2, 0, 3 give 0 1 0 1 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, int]:
    """Dictionary-encode `values`, returning zero-based codes and the number of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. `offsets` must span all of `values`."""
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size `length` marking positions in any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of one segment of `values` per row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array, dtype: str) -> np.ndarray:
    """Concatenate all rows of a binary column into a flat array of `dtype`."""
    (concatenated,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(column)], column), b""
    )
    return np.frombuffer(concatenated.as_py(), dtype)


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers below 2**35 as 7-bit varints, returning the bytes and per-value offsets.

    The least significant bits come first, and the high bit marks the first byte of each value.
    """
    sizes = 1 + sum(values >> bits > 0 for bits in (7, 14, 21, 28))
    offsets = sizes_to_offsets(sizes)
    encoded = (
        np.repeat(values, sizes) >> 7 * positions_in_segment(sizes) & 127
    ).astype(np.uint8)
    encoded[offsets[:-1]] |= 128
    return encoded, offsets


def decode_varints(encoded: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(encoded >= 128)
    sizes = np.diff(starts, append=len(encoded))
    values = (encoded[starts] & 127).astype(np.int64)
    for byte_idx in range(1, sizes.max(initial=1)):
        remaining = np.flatnonzero(sizes > byte_idx)
        values[remaining] |= (
            encoded[starts[remaining] + byte_idx].astype(np.int64) << 7 * byte_idx
        )
    return values
