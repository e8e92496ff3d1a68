"""Substring deduplication by compacting a De Bruijn graph of word k-mers.

1. Partition documents into blocks. Each k-mer is an edge, hash-partitioned into a bucket along with
   its source coordinate. Each bucket keeps only the repeated edges.
2. An edge's `anchor` is its minimum coordinate, and its `colour` is a hash of its occurrences'
   offsets from the anchor. A path continues without branching if and only if the next edge has the
   same colour and the next anchor, so edges are grouped by anchor block and compacted into paths.
3. Use the first edge of each path to look up the coordinates at which the whole path occurs.
4. Read the words at those coordinates and treat occurrences as duplicates only if their content
   matches. A fingerprint collision can therefore only split a path.
5. Remove every duplicate outside the document with the smallest id.

Salting prevents frequent k-mers from skewing a bucket. A k-mer's occurrences within a block form a
private (block-local) edge, salted by the block id. Only the occurrences in the block's first
document containing the k-mer contribute to the shared (cross-block) edge.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shiftledger.llm.arrays import (
    sizes_to_offsets,
    ranges_to_mask,
    find_equal_runs,
    from_binary,
    mix64,
    positions_in_segment,
    segment_sums,
    to_binary,
)
from shiftledger.llm.kmer_packets import (
    BLOCK_SPAN,
    PACKET_SCHEMA,
    encode_packets,
    decode_packets,
)
from shiftledger.llm.tables import text_or_empty
from shiftledger.llm.tasks import (
    BATCH_BYTES,
    from_utf8_bytes,
    to_utf8_bytes,
    with_computed_columns,
)
from shiftledger.llm.words import TokenizedTexts
from shiftledger.sources.shipping import ship_package

KMER_SIZE = 13
BLOCK_BYTES = 6 << 20

# Each (bucket, block) pair is shuffled as a single row, with its arrays packed as raw bytes.
_EDGE_SCHEMA = (
    "block int, fingerprints binary, colours binary, anchors binary, bucket int"
)
_OCCURRENCE_SCHEMA = "block int, starts binary, lengths binary"
_PATH_SCHEMA = "bucket int, fingerprint int, n_words int"
_SPAN_DIGEST_SCHEMA = (
    "block int, n_words int, starts array<int>, spelling binary, doc_id long"
)
_STARTS_PER_ROW = 256
# The lowest bit of a fingerprint flags its edge as private to a block.
_PRIVATE = 1


def remove_repeated_spans(
    docs: DataFrame, window: int = KMER_SIZE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalisation. Returns `doc_id`,
    `n_words`, `n_removed` and the remaining `text` for each row. Windows are matched against the
    original input, before any removal.

    Repeats within a document, or between rows that share an id, are kept. Rows with a null id are
    excluded from matching. `block_bytes` bounds task memory and does not affect the result.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    ship_package(docs.sparkSession)
    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    n_blocks = (
        texts_df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    ) // block_bytes + 1
    blocks = _partition_into_blocks(texts_df, n_blocks)

    packets = blocks.applyInArrow(
        lambda rows: _emit_kmer_packets(rows, window, n_blocks), PACKET_SCHEMA
    )
    buckets = packets.groupBy("bucket")
    edges = buckets.applyInArrow(_find_repeated_edges, _EDGE_SCHEMA).groupBy("block")
    paths = edges.applyInArrow(
        lambda block_edges: _compact_paths(block_edges, window), _PATH_SCHEMA
    )
    occurrences_df = buckets.cogroup(paths.groupBy("bucket")).applyInArrow(
        _find_path_occurrences, _OCCURRENCE_SCHEMA
    )
    digests_df = blocks.cogroup(occurrences_df.groupBy("block")).applyInArrow(
        _group_occurrences_by_digest, _SPAN_DIGEST_SCHEMA
    )
    deduplicated_df = blocks.cogroup(
        _find_duplicate_spans(digests_df).groupBy("block")
    ).applyInArrow(
        _remove_spans,
        "doc_id long, n_words long, n_removed long, text string, count long",
    )
    return deduplicated_df.withColumn(
        "count", F.explode(F.sequence(F.lit(1), "count"))
    ).drop("count")


def _partition_into_blocks(texts_df: DataFrame, n_blocks: int) -> GroupedData:
    """Hash-partition texts into blocks, collapsing identical rows into one row with a count.

    This is the only shuffle of the texts; all three passes reuse it. Texts are compressed with
    Zstandard, which has a much better ratio on prose than the shuffle codec.
    """

    def compress(batch: pa.RecordBatch) -> tuple:
        codec = pa.Codec("zstd")
        raw_texts = to_utf8_bytes(batch["text"])
        return list(map(len, raw_texts)), [
            codec.compress(text, asbytes=True) for text in raw_texts
        ]

    keyed_df = texts_df.withColumn(
        "block", F.pmod(F.hash("doc_id", "text"), F.lit(n_blocks))
    )
    compressed_df = with_computed_columns(
        keyed_df, compress, "size int, packed binary"
    ).drop("text")
    return (
        compressed_df.repartition("block")
        .groupBy(compressed_df.columns)
        .count()
        .groupBy("block")
    )


def _compact_paths(edges: pa.Table, window: int) -> pa.Table:
    """Return the first edge and `n_words` of each maximal non-branching path anchored in a block.

    A word anchors at most one shared and one private edge, so the block size bounds the edge count.
    """
    colours = _decode_binary_column(edges, "colours", "<u8")
    anchors = _decode_binary_column(edges, "anchors")
    order = np.lexsort([anchors, colours])
    colours, anchors = colours[order], anchors[order]
    continues_path = (colours[1:] == colours[:-1]) & (anchors[1:] == anchors[:-1] + 1)
    path_starts = np.flatnonzero(np.concatenate([[True], ~continues_path]))
    sizes = pc.binary_length(edges["anchors"]).to_numpy() // anchors.itemsize
    return pa.table(
        {
            "bucket": np.repeat(edges["bucket"].to_numpy(), sizes)[order[path_starts]],
            "fingerprint": _decode_binary_column(edges, "fingerprints")[
                order[path_starts]
            ],
            "n_words": (np.diff(path_starts, append=len(order)) + window - 1).astype(
                np.int32
            ),
        }
    )


def _pack_by_block(block_ids: np.ndarray, **arrays: np.ndarray) -> pa.Table:
    """Return one row per distinct block id, with its values from each array packed as bytes."""
    order = np.argsort(block_ids)
    starts, sizes = find_equal_runs(block_ids[order])
    packed = {
        name: to_binary(values[order], sizes_to_offsets(sizes))
        for name, values in arrays.items()
    }
    return pa.table({"block": block_ids[order[starts]].astype(np.int32), **packed})


def _decode_binary_column(rows: pa.Table, name: str, dtype: str = "<i4") -> np.ndarray:
    return from_binary(rows[name].combine_chunks(), dtype)


def _find_duplicate_spans(digests_df: DataFrame) -> DataFrame:
    """Return the `starts` of the spans to remove. Each digest has at most one row per block."""
    is_known_duplicate = F.col("doc_id").isNull()
    digest_window = Window.partitionBy(
        "spelling", F.when(is_known_duplicate, F.hash("block", "starts"))
    )
    is_duplicate = is_known_duplicate | (
        F.col("doc_id") > F.min("doc_id").over(digest_window)
    )
    return digests_df.select(
        "block", "n_words", "starts", is_duplicate.alias("later")
    ).filter("later")


class _DocumentBlock:
    """A block's documents, sorted so that word positions are stable across passes and retries."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("packed", "ascending")])
        self.number = rows["block"][0].as_py()
        decompress = partial(pa.Codec("zstd").decompress, asbytes=True)
        compressed = self.rows["packed"].to_pylist()
        sizes = self.rows["size"].to_pylist()
        self.texts = list(map(decompress, compressed, sizes))

    @cached_property
    def slices(self) -> list[slice]:
        """Slices that split the texts into batches whose working arrays fit in the CPU cache."""
        starts, sizes = find_equal_runs(
            sizes_to_offsets(self.rows["size"].to_numpy())[:-1] // BATCH_BYTES
        )
        return list(map(slice, starts.tolist(), (starts + sizes).tolist()))

    def pieces(self) -> Iterator[tuple[slice, int, TokenizedTexts]]:
        """Yield each batch's slice, its word offset within the block, and its words."""
        word_offset = 0
        for batch_slice in self.slices:
            words = TokenizedTexts(self.texts[batch_slice])
            yield batch_slice, word_offset, words
            word_offset += len(words)


def _emit_kmer_packets(rows: pa.Table, window: int, buckets: int) -> pa.Table:
    block = _DocumentBlock(rows)
    non_null_ids = block.rows["doc_id"].drop_null().to_numpy()
    kmer_batches = []
    for _, word_offset, words in block.pieces():
        starts, hashes = words.windows(window)
        kmer_batches.append((words.window_counts(window), starts + word_offset, hashes))
    counts, positions, hashes = map(np.concatenate, zip(*kmer_batches, strict=True))
    doc_ids = np.repeat(non_null_ids, counts[: len(non_null_ids)])
    positions = positions[: len(doc_ids)]
    hashes = hashes[: len(doc_ids)]

    candidates = _find_repeat_candidates(hashes)
    candidates = candidates[np.argsort(hashes[candidates])]
    starts, sizes = find_equal_runs(hashes[candidates])
    doc_ids = doc_ids[candidates]
    in_first_doc = doc_ids == np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
    multi_doc_indices = candidates[
        ~np.repeat(np.logical_and.reduceat(in_first_doc, starts), sizes)
    ]
    is_shared = np.ones(len(hashes), bool)
    is_shared[candidates] = in_first_doc

    shared_hashes = (hashes[is_shared] | _PRIVATE) ^ _PRIVATE
    private_hashes = mix64(hashes[multi_doc_indices] + block.number) | _PRIVATE
    edge_positions = np.concatenate(
        [positions[is_shared], positions[multi_doc_indices]]
    )
    return encode_packets(
        block.number,
        np.concatenate([shared_hashes, private_hashes]),
        edge_positions,
        buckets,
    )


def _find_repeat_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes whose high 32 bits are not unique.

    Indices are packed into the sort keys because a direct sort is faster than an argsort.
    """
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    matches_next = np.zeros(len(keys), bool)
    matches_next[:-1] = keys[1:] ^ keys[:-1] < 1 << 32
    return (keys[matches_next | np.roll(matches_next, 1)] & 0xFFFFFFFF).view(np.int64)


def _find_repeated_edges(packets: pa.Table) -> pa.Table:
    fingerprints, coordinates = decode_packets(packets)
    starts, sizes = find_equal_runs(fingerprints)
    starts = starts[sizes > 1]
    sizes = sizes[sizes > 1]
    first_block, last_block = coordinates[[starts, starts + sizes - 1]] // BLOCK_SPAN
    is_repeated = (first_block < last_block) | (fingerprints[starts] & _PRIVATE > 0)
    starts = starts[is_repeated]
    sizes = sizes[is_repeated]

    anchors = coordinates[starts]
    offsets = coordinates[
        np.repeat(starts, sizes) + positions_in_segment(sizes)
    ] - np.repeat(anchors, sizes)
    edges = _pack_by_block(
        anchors // BLOCK_SPAN,
        fingerprints=fingerprints[starts].astype("<i4"),
        colours=np.add.reduceat(mix64(offsets), sizes_to_offsets(sizes)[:-1]).astype(
            "<u8"
        ),
        anchors=(anchors % BLOCK_SPAN).astype("<i4"),
    )
    return edges.append_column("bucket", pa.repeat(packets["bucket"][0], len(edges)))


def _find_path_occurrences(packets: pa.Table, paths: pa.Table) -> pa.Table:
    """Return every occurrence of the paths whose first edge is in this bucket."""
    fingerprints, coordinates = decode_packets(packets)
    path_fingerprints = paths["fingerprint"].to_numpy()
    starts = np.searchsorted(fingerprints, path_fingerprints, side="left")
    sizes = np.searchsorted(fingerprints, path_fingerprints, side="right") - starts
    block_ids, positions = np.divmod(
        coordinates[np.repeat(starts, sizes) + positions_in_segment(sizes)], BLOCK_SPAN
    )
    lengths = np.repeat(paths["n_words"].to_numpy(), sizes)
    return _pack_by_block(
        block_ids, starts=positions.astype("<i4"), lengths=lengths.astype("<i4")
    )


def _group_occurrences_by_digest(rows: pa.Table, visits: pa.Table) -> pa.Table:
    """Group a block's path occurrences (`visits`) by a digest of their words (`spelling`).

    Only the `starts` in a digest's first document still need to be compared with other blocks. The
    rest are known duplicates and are returned in rows with a null `doc_id`.
    """
    block = _DocumentBlock(rows)
    starts, lengths = _decode_binary_column(visits, "starts"), _decode_binary_column(
        visits, "lengths"
    )
    order = np.argsort(starts)
    starts, lengths = starts[order], lengths[order]
    digests, doc_indices = [], []
    for batch_slice, word_offset, words in block.pieces():
        span_slice = slice(
            *np.searchsorted(starts, [word_offset, word_offset + len(words)])
        )
        phrases = words.phrases(starts[span_slice] - word_offset, lengths[span_slice])
        digests += [blake2b(phrase, digest_size=16).digest() for phrase in phrases]
        doc_indices.append(
            words.texts_of(starts[span_slice] - word_offset) + batch_slice.start
        )
    encoded_digests = pa.array(digests, pa.binary()).dictionary_encode()

    order = np.lexsort([starts, encoded_digests.indices.to_numpy()])
    group_starts, sizes = find_equal_runs(encoded_digests.indices.to_numpy()[order])
    starts, lengths = starts[order], lengths[order]
    doc_ids = block.rows["doc_id"].take(np.concatenate(doc_indices)[order]).to_numpy()
    in_first_doc = doc_ids == np.repeat(doc_ids[group_starts], sizes)

    def build_span_table(
        indices: np.ndarray, offsets: np.ndarray, **extra_columns
    ) -> pa.Table:
        span_columns = {
            "block": np.full(len(offsets) - 1, block.number, np.int32),
            "n_words": lengths[indices[offsets[:-1]]],
            "starts": pa.ListArray.from_arrays(offsets, starts[indices]),
        }
        return pa.table(span_columns | extra_columns)

    offsets = sizes_to_offsets(in_first_doc)[sizes_to_offsets(sizes)]
    first_doc_spans = build_span_table(
        np.flatnonzero(in_first_doc),
        offsets,
        spelling=encoded_digests.dictionary,
        doc_id=doc_ids[group_starts],
    )
    duplicates_by_length = np.flatnonzero(~in_first_doc)[
        np.argsort(lengths[~in_first_doc])
    ]
    offsets = sizes_to_offsets(find_equal_runs(lengths[duplicates_by_length])[1])
    duplicate_spans = build_span_table(
        duplicates_by_length,
        np.union1d(offsets, np.arange(0, offsets[-1], _STARTS_PER_ROW)),
    )
    return pa.concat_tables(
        [first_doc_spans, duplicate_spans], promote_options="default"
    )


def _remove_spans(rows: pa.Table, copies: pa.Table) -> pa.Table:
    block = _DocumentBlock(rows)
    start_lists = copies["starts"].combine_chunks()
    starts = start_lists.flatten().to_numpy()
    lengths = np.repeat(
        copies["n_words"].to_numpy(), start_lists.value_lengths().to_numpy()
    )
    order = np.argsort(starts)
    starts, stops = starts[order], (starts + lengths)[order]
    remaining_texts, n_words, n_removed = [], [], []
    for batch_slice, word_offset, words in block.pieces():
        span_slice = slice(
            *np.searchsorted(starts, [word_offset, word_offset + len(words)])
        )
        removal_mask = ranges_to_mask(
            starts[span_slice] - word_offset,
            stops[span_slice] - word_offset,
            len(words),
        )
        remaining_texts += words.cut(block.texts[batch_slice], removal_mask)[0]
        n_words.append(words.counts)
        n_removed.append(segment_sums(removal_mask, words.bounds))
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_words": np.concatenate(n_words),
            "n_removed": np.concatenate(n_removed).astype(np.int64),
            "text": from_utf8_bytes(remaining_texts),
            "count": block.rows["count"],
        }
    )
