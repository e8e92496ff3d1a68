"""Detect and remove benchmark contamination in a corpus.

The benchmark's word n-grams are broadcast as a hash set. Each task hashes every n-gram in its own
documents and verifies each hash match against the benchmark's words. The corpus is never shuffled.

Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. A
benchmark item with at least one but fewer than n words is indexed as a single shorter n-gram.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.arrays import segment_sums
from shiftledger.llm.tables import text_or_empty
from shiftledger.llm.tasks import (
    ROW_BYTES,
    from_utf8_bytes,
    drop_where,
    to_utf8_bytes,
    with_computed_columns,
)
from shiftledger.llm.words import ASCII_NON_ALPHANUMERIC, SPANS_SCHEMA, TokenizedTexts
from shiftledger.operators.ranking import with_running_total
from shiftledger.sources.workspace import stage_as_parquet

NGRAM_SIZE = 13
MIN_OVERLAP_RATIO = Fraction(1, 20)
MAX_BROADCAST_BYTES = 16 << 20

_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, hits {SPANS_SCHEMA}, clean_text string"


def with_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = NGRAM_SIZE,
    min_overlap_ratio: Fraction = MIN_OVERLAP_RATIO,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with `benchmark_df` (`item_id`, `text`).

    `n_hit` counts how many of its `n_words` are covered by a benchmark n-gram, `hits` lists them as
    half-open ranges of word indices, and `clean_text` is the text without them. `item_ids` lists the
    matched items as sorted strings. A document is `contaminated` if it has a match and at least
    `min_overlap_ratio` of its words are matched.

    Empty text has no words and is never contaminated. Items that share an id count as one, and
    items with a null id are matched but not listed. A benchmark larger than `broadcast_bytes` is
    split into chunks of that size, which takes one corpus pass per chunk and gives the same result.
    """
    result_df = docs_df.withColumns(
        {
            "item_ids": F.array().cast("array<string>"),
            "hits": F.array().cast(SPANS_SCHEMA),
        }
    )
    for chunk_idx, items in enumerate(_chunk_benchmark(benchmark_df, broadcast_bytes)):
        broadcast_index = docs_df.sparkSession.sparkContext.broadcast(
            _NgramIndex(items, window)
        )
        result_df = with_computed_columns(
            stage_as_parquet(result_df) if chunk_idx else result_df,
            partial(_scan, broadcast_index),
            _CONTAMINATION_SCHEMA,
        )
    meets_threshold = (
        F.col("n_hit") * min_overlap_ratio.denominator
        >= F.col("n_words") * min_overlap_ratio.numerator
    )
    return result_df.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = NGRAM_SIZE,
    min_overlap_ratio: Fraction = MIN_OVERLAP_RATIO,
) -> DataFrame:
    """Drop the rows that `with_contamination` flags as contaminated."""
    return drop_where(
        docs_df,
        lambda df: with_contamination(df, benchmark_df, window, min_overlap_ratio),
        F.col("contaminated"),
    )


class _NgramIndex:
    """Benchmark n-grams sorted by hash, with a hash-prefix filter that rejects most non-matches."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].to_pylist()
        self.words = _normalize_and_tokenize(to_utf8_bytes(items["text"]))
        self.item_widths = np.minimum(self.words.counts, window)
        self.widths = sorted(set(self.item_widths.tolist()) - {0})
        starts, hashes = self.words.windows(window, keep_short=True)
        order = np.argsort(hashes)
        self.firsts = starts[order]
        self.hashes = hashes[order]
        self.shift = 64 - (len(hashes).bit_length() + 3)
        self.occupied = np.zeros(1 << (64 - self.shift), bool)
        self.occupied[self.hashes >> self.shift] = True

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, frozenset]]:
        """Yield the starting word index, width and item ids of each verified n-gram match."""
        get_matching_items = cache(self._items_spelling)
        for width in self.widths:
            starts, hashes = words.windows(width)
            is_candidate = self.occupied[hashes >> self.shift]
            starts = starts[is_candidate]
            hashes = hashes[is_candidate]
            lows = np.searchsorted(self.hashes, hashes, side="left")
            highs = np.searchsorted(self.hashes, hashes, side="right")
            for start, low, high in np.column_stack([starts, lows, highs])[
                lows < highs
            ].tolist():
                if item_ids := get_matching_items(
                    words.phrase(start, width), low, high
                ):
                    yield start, width, item_ids

    def _items_spelling(self, phrase: bytes, low: int, high: int) -> frozenset:
        starts = self.firsts[low:high]
        return frozenset(
            self.item_ids[item_idx]
            for start, item_idx in zip(starts, self.words.texts_of(starts), strict=True)
            if self.words.phrase(start, self.item_widths[item_idx]) == phrase
        )


def _scan(windows: Broadcast, batch: pa.RecordBatch) -> tuple:
    """Match a batch against one benchmark chunk and merge in the matches from previous chunks."""
    texts = to_utf8_bytes(batch["text"])
    words = _normalize_and_tokenize(texts)
    item_ids = [set(previous_ids) for previous_ids in batch["item_ids"].to_pylist()]
    hit_mask = np.zeros(len(words), bool)
    for start, spans in zip(words.bounds, batch["hits"].to_pylist(), strict=False):
        for span in spans:
            hit_mask[start + span["start"] : start + span["end"]] = True
    for start, width, matched_ids in windows.value.occurrences(words):
        hit_mask[start : start + width] = True
        item_ids[words.texts_of(start)] |= matched_ids
    clean_texts, spans = words.cut(texts, hit_mask)
    n_hit = segment_sums(hit_mask, words.bounds).astype(np.int64)
    sorted_item_ids = [sorted(ids - {None}) for ids in item_ids]
    return words.counts, n_hit, sorted_item_ids, spans, from_utf8_bytes(clean_texts)


def _normalize_and_tokenize(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts([text.lower() for text in texts], ASCII_NON_ALPHANUMERIC)


def _chunk_benchmark(benchmark_df: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct benchmark items in chunks that exceed `chunk_bytes` by at most one item."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    items_df = items_df.withColumn("size", F.octet_length("text") + ROW_BYTES)
    total_bytes = items_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= chunk_bytes:
        yield items_df.toArrow()
        return
    items_df = with_running_total(items_df, ["item_id", "text"], "size", "reached")
    for start in range(0, total_bytes, chunk_bytes):
        yield items_df.filter(
            F.col("reached").between(start + 1, start + chunk_bytes)
        ).toArrow()
