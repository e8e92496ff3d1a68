"""Elias-Fano encoding of non-decreasing sequences, with random access."""

from typing import NamedTuple

import numpy as np

SAMPLE_INTERVAL = 256


class EliasFano(NamedTuple):
    """Stores n values up to u in at most 2 + ceil(log2(u / n)) bits each, plus 1/8 bit for `select`.

    `lows` packs the lowest `low_width` bits of each value. The upper bits are unary-coded: value i
    sets bit `(value >> low_width) + i` of `highs`. `samples` holds the position of every 256th set
    bit as an unsigned 32-bit integer. Bits and bytes are in little-endian order.
    """

    length: int
    low_width: int
    lows: bytes
    highs: bytes
    samples: bytes

    SCHEMA = "struct<length: int, low_width: int, lows: binary, highs: binary, samples: binary>"

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        if (np.diff(values, prepend=0) < 0).any():
            raise ValueError("the values must neither be negative nor decrease")
        mean_gap = int(values.max(initial=0)) // max(len(values), 1)
        low_width = max(mean_gap.bit_length() - 1, 0)
        lows = (values[:, None] >> np.arange(low_width)) & 1
        set_bit_positions = (values >> low_width) + np.arange(len(values))
        highs = np.zeros(set_bit_positions.max(initial=0) + 1, bool)
        highs[set_bit_positions] = True
        samples = set_bit_positions[::SAMPLE_INTERVAL].astype("<u4").tobytes()
        return cls(len(values), low_width, _packed(lows), _packed(highs), samples)

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at positions [start, stop), reading only between the nearest samples."""
        if not 0 <= start < stop <= self.length:
            raise IndexError(f"no positions {start} to {stop} among {self.length}")
        samples = np.frombuffer(self.samples, "<u4")
        start_sample, offset = divmod(start, SAMPLE_INTERVAL)
        end_sample = (stop - 1) // SAMPLE_INTERVAL + 1
        start_bit = int(samples[start_sample])
        end_bit = (
            int(samples[end_sample])
            if end_sample < len(samples)
            else 8 * len(self.highs)
        )
        set_bit_positions = start_bit + np.flatnonzero(
            _bits(self.highs, start_bit, end_bit)
        )
        highs = set_bit_positions[offset : offset + stop - start] - np.arange(
            start, stop
        )
        lows = _bits(self.lows, start * self.low_width, stop * self.low_width)
        lows = lows.reshape(stop - start, self.low_width) @ (
            1 << np.arange(self.low_width)
        )
        return highs << self.low_width | lows


def _packed(bits: np.ndarray) -> bytes:
    return np.packbits(bits, bitorder="little").tobytes()


def _bits(packed: bytes, start: int, stop: int) -> np.ndarray:
    byte_slice = np.frombuffer(packed, np.uint8)[start // 8 : (stop + 7) // 8]
    return np.unpackbits(byte_slice, bitorder="little")[start % 8 :][: stop - start]
