"""Vectorized word tokenization and hashing for batches of texts."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from shiftledger.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    factorize,
    positions_in_segment,
    to_binary,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# Bytes past the end of a word are masked to 0. XOR with spaces swaps space and NUL, so no byte
# inside a word can be mistaken for that padding.
_SPACES = int.from_bytes(b" " * 8)
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range in `data`. Empty ranges hash to 0.

    Ranges are read in 8-byte blocks, so `data` must extend eight bytes past the last range.
    """
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    block_indices = positions_in_segment(block_counts)
    byte_offsets = np.repeat(starts, block_counts) + 8 * block_indices
    values = blocks[byte_offsets] ^ _SPACES
    values &= _PREFIX_BYTE_MASKS[
        np.minimum(np.repeat(ends, block_counts) - byte_offsets, 8)
    ]
    values += (block_indices + 1).view(np.uint64) * GOLDEN_GAMMA
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix64(values), out=prefix_sums[1:])
    return np.diff(prefix_sums[sizes_to_offsets(block_counts)])


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, which are indexed consecutively across the batch.

    Text i contains the words in the half-open range `[bounds[i], bounds[i + 1])`.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE):
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    @property
    def sizes(self) -> np.ndarray:
        """Each word's length in bytes."""
        return self._ends - self._starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_ranges(self._data, self._starts, self._ends)

    def window_counts(self, n: int, keep_short: bool = False) -> np.ndarray:
        """Count the n-grams per text. With `keep_short`, every non-empty text has at least one."""
        return np.maximum(self.counts - n + 1, np.minimum(self.counts, int(keep_short)))

    def windows(
        self, n: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every word n-gram within each text.

        With `keep_short`, a text of k < n words hashes the same as the k-gram of those words.
        """
        padding = n * np.arange(len(self.counts))
        padded = np.zeros(len(self) + n * (len(self.counts) + 1), np.uint64)
        padded[np.arange(len(self)) + np.repeat(padding, self.counts)] = self.hashes
        sums = np.zeros(len(padded) - n, np.uint64)
        for offset in reversed(range(n)):
            sums *= GOLDEN_GAMMA
            sums += padded[offset : offset + len(sums)]
        counts = self.window_counts(n, keep_short)
        start_indices = np.repeat(self.bounds[:-1], counts) + positions_in_segment(
            counts
        )
        return start_indices, mix64(sums[start_indices + np.repeat(padding, counts)])

    def window_numbers(self, n: int) -> np.ndarray:
        """Assign each n-gram, including short ones, an ID shared only by identical n-grams."""
        data = np.frombuffer(self._data, np.uint8)
        word_ids, vocab_size = factorize(
            to_binary(data[data != ord(" ")], sizes_to_offsets(self.sizes))
        )
        padding = n * np.arange(len(self.counts))
        padded = np.zeros(len(self) + n * len(self.counts), np.int64)
        padded[np.arange(len(self)) + np.repeat(padding, self.counts)] = word_ids + 1
        counts = self.window_counts(n, keep_short=True)
        start_indices = np.repeat(
            self.bounds[:-1] + padding, counts
        ) + positions_in_segment(counts)
        codes = np.zeros(len(start_indices), np.int64)
        upper_bound = 1
        base = vocab_size + 1
        for offset in range(n):
            if upper_bound * base >= 2**63:
                codes, upper_bound = factorize(codes)
            codes = codes * base + padded[start_indices + offset]
            upper_bound = upper_bound * base
        return factorize(codes)[0]

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def phrase(self, start_index: int, count: int) -> bytes:
        """Return `count` consecutive words from `start_index`, joined by single spaces."""
        return b" ".join(
            self._data[
                self._starts[start_index] : self._ends[start_index + count - 1]
            ].split()
        )

    def phrases(self, start_indices: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
        """Yield the `phrase` for each word range, slicing directly if already single-spaced."""
        last_indices = start_indices + counts - 1
        cumulative_sizes = sizes_to_offsets(self.sizes)
        starts = self._starts[start_indices]
        ends = self._ends[last_indices]
        single_spaced_mask = (
            ends - starts
            == cumulative_sizes[last_indices + 1]
            - cumulative_sizes[start_indices]
            + counts
            - 1
        )
        for start, end, is_single_spaced in zip(
            starts.tolist(), ends.tolist(), single_spaced_mask.tolist(), strict=True
        ):
            yield (
                self._data[start:end]
                if is_single_spaced
                else b" ".join(self._data[start:end].split())
            )

    def cut(
        self, texts: Sequence[bytes], removal_mask: np.ndarray
    ) -> tuple[list[bytes], list[list]]:
        """Remove each span of words flagged in `removal_mask` from `texts`.

        `texts` may differ in case from the tokenized texts. Returns the cleaned texts and each
        text's removed spans, as half-open ranges of word indices within that text.
        """
        cleaned_texts = list(texts)
        spans = [[] for _ in texts]
        for text_index in np.unique(self.texts_of(np.flatnonzero(removal_mask))):
            word_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
            boundaries = np.flatnonzero(
                np.diff(removal_mask[word_slice], prepend=False, append=False)
            )
            starts, stops = boundaries[::2], boundaries[1::2]
            spans[text_index] = list(zip(starts.tolist(), stops.tolist(), strict=True))
            span_byte_ends = (
                self._ends[word_slice][stops - 1] - self._text_starts[text_index]
            )
            span_byte_starts = (
                self._starts[word_slice][starts] - self._text_starts[text_index]
            )
            retained_ranges = zip(
                [0, *span_byte_ends], [*span_byte_starts, None], strict=True
            )
            cleaned_texts[text_index] = b"".join(
                texts[text_index][start:stop] for start, stop in retained_ranges
            )
        return cleaned_texts, spans
