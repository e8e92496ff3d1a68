"""Language-agnostic document statistics: length, character classes, words and repetition."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftledger.llm.arrays import find_equal_runs, segment_ids, segment_sums
from shiftledger.llm.characters import CharClass, classify_characters
from shiftledger.llm.tasks import (
    to_python_strings,
    to_utf8_bytes,
    with_computed_columns,
)
from shiftledger.llm.words import TokenizedTexts

SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
REPETITION_NGRAM_SIZES = (1, 2, 5)

STATISTICS = (
    "log_words",
    "log_word_bytes",
    "log_words_per_line",
    *(f"{char_class.name.lower()}_share" for char_class in CharClass),
    "short_word_share",
    "long_word_share",
    "repeated_line_share",
    *(
        f"{metric}_{n}gram_share"
        for n in REPETITION_NGRAM_SIZES
        for metric in ("repeated", "top")
    ),
)


def with_statistics(docs_df: DataFrame) -> DataFrame:
    """Add a `statistics` array column in `STATISTICS` order. Empty texts get all zeros."""

    def compute_batch(batch: pa.RecordBatch) -> list:
        values = compute_text_statistics(batch["text"]).ravel()
        return [pa.FixedSizeListArray.from_arrays(values, len(STATISTICS))]

    return with_computed_columns(docs_df, compute_batch, "statistics array<float>")


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in `STATISTICS`."""
    encoded = to_utf8_bytes(texts)
    words = TokenizedTexts(encoded)
    lines_per_text = [
        list(filter(None, map(bytes.strip, text.splitlines()))) for text in encoded
    ]
    n_lines = np.array([len(lines) for lines in lines_per_text])
    n_distinct_lines = np.array([len(set(lines)) for lines in lines_per_text])

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds) / words.counts.clip(1)

    columns = [
        np.log1p(words.counts),
        np.log1p(average_over_words(words.sizes)),
        np.log1p(words.counts / n_lines.clip(1)),
        _char_class_ratios(to_python_strings(texts)),
        average_over_words(words.sizes <= SHORT_WORD_BYTES),
        average_over_words(words.sizes >= LONG_WORD_BYTES),
        (n_lines - n_distinct_lines) / n_lines.clip(1),
        *(_ngram_repetition_ratios(words, n) for n in REPETITION_NGRAM_SIZES),
    ]
    return np.column_stack(columns).astype(np.float32)


def _char_class_ratios(texts: list[str]) -> np.ndarray:
    _, char_classes, offsets = classify_characters(texts)
    lengths = np.diff(offsets)
    counts = np.bincount(
        segment_ids(lengths) * len(CharClass) + char_classes,
        minlength=len(texts) * len(CharClass),
    )
    return counts.reshape(len(texts), len(CharClass)) / lengths.clip(1)[:, None]


def _ngram_repetition_ratios(words: TokenizedTexts, n: int) -> np.ndarray:
    """Return two word n-gram repetition ratios for each text.

    These are the fraction of n-grams that repeat any earlier n-gram, and the fraction that repeat
    the most frequent one. First occurrences are not counted as repeats.
    """
    ngram_counts = words.window_counts(n)
    _, hashes = words.windows(n)
    keys = np.sort(segment_ids(ngram_counts).view(np.uint64) << 44 | hashes >> 20)
    run_starts, run_lengths = find_equal_runs(keys)
    text_indices = (keys[run_starts] >> 44).view(np.int64)
    total_repeats, max_repeats = np.zeros((2, len(ngram_counts)), np.int64)
    np.add.at(total_repeats, text_indices, run_lengths - 1)
    np.maximum.at(max_repeats, text_indices, run_lengths - 1)
    return np.column_stack([total_repeats, max_repeats]) / ngram_counts.clip(1)[:, None]
