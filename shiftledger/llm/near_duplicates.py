"""Near-duplicate detection with HyperMinHash.

Each text is ASCII-lowercased and represented as a set of word shingles; a text with too few words
forms a single shingle. Two texts match if the Jaccard similarity of their sets meets the threshold,
and duplicate groups are the connected components of those matches.

1. Sketch each distinct text. Texts that agree on a band of registers share an LSH bucket.
2. Compare each bucket's members with only two pivots, keeping the work linear in bucket size.
3. Most buckets now form a single component. Run the remaining buckets' texts through an exact
   prefix filter, which generates only cross-component pairs that could still match.

Candidate pairs are filtered by the collision-corrected estimate, then verified on the full sets.
There are no false positives, and the false negative rate is at most about `miss_probability`.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.llm import hyperminhash
from shiftledger.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    from_binary,
    segment_ids,
    to_binary,
)
from shiftledger.llm.groups import (
    connected_components,
    salted_left_join,
    with_group_aggregates,
)
from shiftledger.llm.prefix_filter import find_cross_component_candidates
from shiftledger.llm.tables import pack_row, unpack_rows, text_or_empty
from shiftledger.llm.tasks import (
    BATCH_BYTES,
    Batches,
    map_partitions,
    decompress_texts,
    to_utf8_bytes,
    with_computed_columns,
    with_compressed_text,
)
from shiftledger.llm.words import TokenizedTexts
from shiftledger.operators.ranking import top_rows_per_group
from shiftledger.operators.sieves import BloomFilter
from shiftledger.sources.workspace import stage_as_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and the target false negative rate for pairs at the threshold."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    miss_probability: float = 1e-7
    band_size: int = 5

    @property
    def registers(self) -> int:
        """Register count at which a pair at the threshold shares a band with the target probability."""
        band_miss_probability = max(
            1 - self.threshold**self.band_size, self.miss_probability
        )
        return self.band_size * math.ceil(
            math.log(self.miss_probability, band_miss_probability)
        )

    @property
    def least_estimate(self) -> float:
        """Hoeffding lower bound on the Jaccard estimate for a pair at the threshold."""
        return self.threshold - math.sqrt(
            -math.log(self.miss_probability) / (2 * self.registers)
        )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()

_SKETCH_SCHEMA = "n_shingles long, registers binary"


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its group's smallest ID) and `kept`.

    Texts without words never match. Matching is by text, not ID, so rows that share an ID are
    evaluated separately. A null ID is the smallest only if its group has no non-null ID.
    """
    grouped = _with_duplicate_groups(docs, similarity)
    return grouped.select(
        "doc_id", "n_shingles", "component_id", _has_canonical_id().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep exactly one row per duplicate group, even if several rows share its smallest ID.

    Rows whose ID is both unique and the smallest in their group bypass the final deduplication
    shuffle. Only the remaining rows' texts are shuffled.
    """
    grouped = stage_as_parquet(_with_duplicate_groups(docs, similarity))
    ids = grouped.groupBy("doc_id").agg(
        ((F.count("*") == 1) & F.every(_has_canonical_id())).alias("stays")
    )
    dedup_filter = BloomFilter(ids.filter(~F.col("stays")), ["doc_id"])

    canonical_rows = dedup_filter.caught(grouped).filter(_has_canonical_id())
    row_key = _row_key(F.col("digest"))
    singleton_key = F.when(F.col("component").isNull(), row_key)
    canonical_keys = (
        canonical_rows.groupBy("component", singleton_key)
        .agg(F.min(row_key).alias("key"))
        .select("key")
    )
    packed_rows = docs.select("doc_id", _row_key(_text_digest()), pack_row())
    matched_rows = dedup_filter.caught(packed_rows).join(
        canonical_keys, "key", "left_semi"
    )
    deduplicated = top_rows_per_group(matched_rows, ["doc_id"], 1, "place", ["key"])
    return unpack_rows(
        dedup_filter.missed(packed_rows).select("row").union(deduplicated.select("row"))
    )


def _with_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `digest`, `n_shingles`, `component_id` and `component` (null if no words)."""
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), _text_digest().alias("digest")
    )
    sketched = with_computed_columns(
        texts,
        lambda batch: _sketch_texts(to_utf8_bytes(batch["text"]), similarity),
        _SKETCH_SCHEMA,
    )
    sketches = stage_as_parquet(sketched.drop("text"))
    nodes = _build_text_nodes(sketches)
    members = _assign_lsh_buckets(nodes, similarity)
    candidate_nodes = stage_as_parquet(
        nodes.drop("registers").join(members.select("node").distinct(), "node")
    )
    candidates = _with_texts(candidate_nodes, texts, similarity)

    components = connected_components(
        _filter_similar_pairs(_generate_pivot_pairs(members), candidates, similarity)
    )
    unresolved = stage_as_parquet(
        candidates.join(_find_unresolved_nodes(members, components), "node")
    )
    pairs = find_cross_component_candidates(
        _explode_shingles(unresolved, similarity),
        unresolved.select("node", "component", F.col("n_shingles").alias("size")),
        similarity.threshold,
    )
    components = connected_components(
        components.toDF("src", "dst").union(
            _filter_similar_pairs(pairs, unresolved, similarity)
        )
    )
    return _with_component_ids(sketches, _with_components(nodes, components))


def _build_text_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a `node` ID to each distinct text that has words. Staging keeps the IDs stable."""
    distinct_texts = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return stage_as_parquet(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )


def _assign_lsh_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `node`, `n_shingles`, `bucket` and bucket `size` for buckets with multiple texts."""

    def hash_bands(batch: pa.RecordBatch) -> list:
        keys = hyperminhash.compute_band_keys(
            _decode_registers(batch["registers"]), similarity.band_size
        )
        return [pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1])]

    sketches = nodes.select("node", "n_shingles", "registers")
    banded = with_computed_columns(sketches, hash_bands, "keys array<long>")
    bands = banded.select("node", "n_shingles", F.explode("keys").alias("bucket"))
    size = F.count("*").alias("size")
    is_shared = F.col("size") > 1
    bucket_filter = BloomFilter(
        bands.groupBy("bucket").agg(size).filter(is_shared), ["bucket"]
    )
    return stage_as_parquet(
        with_group_aggregates(
            bucket_filter.caught(bands), "bucket", "node", size, having=is_shared
        )
    )


def _with_texts(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join each node to the compressed text (`packed`) of its row with the smallest ID.

    The join key includes the ID to avoid skew from exact duplicates. Sketches are recomputed for
    these texts to avoid shuffling all the other sketches again. Other texts are filtered out
    before the shuffle.
    """

    def sketch_batch(batch: pa.RecordBatch) -> tuple:
        return _sketch_texts(decompress_texts(batch["packed"]), similarity)

    join_key = _row_key(F.col("digest"))
    candidate_texts = (
        BloomFilter(nodes, ["doc_id"])
        .caught(texts)
        .select(_row_key(_text_digest()), "text")
    )
    joined = with_compressed_text(candidate_texts).join(
        nodes.select(join_key, "node"), "key"
    )
    return stage_as_parquet(
        with_computed_columns(
            joined.dropDuplicates(["key"]).drop("key"), sketch_batch, _SKETCH_SCHEMA
        )
    )


def _generate_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with two pivots: its bucket's most central text and its shortest text.

    Edited copies are most similar to their original, which shares the most buckets. Texts with the
    same boilerplate are most similar to the one with the least additional content.
    """

    def select_pivot(rank: Column) -> Column:
        return F.min_by("node", rank + F.hash("node") / 2**33)

    ranked = members.withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("node"))
    )
    pivots = F.array(
        select_pivot(-F.col("centrality")), select_pivot(F.col("n_shingles"))
    ).alias("pivots")
    pairs = with_group_aggregates(ranked, "bucket", "node", pivots).select(
        F.col("node").alias("src"), F.explode("pivots").alias("dst")
    )
    undirected_pairs = pairs.filter("src != dst").groupBy(
        F.least("src", "dst"), F.greatest("src", "dst")
    )
    return undirected_pairs.agg(
        F.min("src").alias("src"), F.max("dst").alias("dst")
    ).select("src", "dst")


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return nodes in buckets that span multiple components and may contain uncompared pairs."""
    grouped = _with_components(members.filter(F.col("size") > 2), components)
    spans_components = (F.min("component") < F.max("component")).alias("mixed")
    buckets = with_group_aggregates(
        grouped, "bucket", "node", spans_components, having=F.col("mixed")
    )
    return buckets.select("node", "component").distinct()


def _explode_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def explode_partition(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            hashes, sizes = _hash_shingles(
                decompress_texts(batch["packed"]), similarity
            )
            yield np.repeat(batch["node"].to_numpy(), sizes), hashes.view(np.int64)

    return map_partitions(
        texts.select("node", "packed"), explode_partition, "node long, element long"
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the (`src`, `dst`) pairs that meet the threshold. `dst` may be heavily skewed."""

    def select_endpoint(node_col: str, prefix: str) -> DataFrame:
        columns = (
            F.col(name).alias(prefix + name)
            for name in ("n_shingles", "registers", "packed")
        )
        return texts.select(F.col("node").alias(node_col), *columns)

    enriched_pairs = salted_left_join(
        stage_as_parquet(pairs), select_endpoint("dst", "dst_"), "dst", "src"
    ).join(select_endpoint("src", ""), "src")
    return map_partitions(
        enriched_pairs,
        partial(_verify_candidate_pairs, similarity),
        "src long, dst long",
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _with_component_ids(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    min_doc_id = F.min("doc_id").alias("component_id")
    labels = with_group_aggregates(nodes, "component", "node", min_doc_id)
    labels = labels.select("digest", "component", "component_id")
    labelled = salted_left_join(sketches.drop("registers"), labels, "digest", "doc_id")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _text_digest() -> Column:
    return F.unhex(F.left(F.sha2(text_or_empty(), 256), F.lit(32)))


def _row_key(digest: Column) -> Column:
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.concat(digest, doc_id.cast("binary")).alias("key")


def _has_canonical_id() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("component_id"))


def _hash_shingles(
    texts: Iterable[bytes], similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    tokenized = TokenizedTexts([text.lower() for text in texts])
    counts = tokenized.window_counts(similarity.shingle_words, keep_short=True)
    _, hashes = tokenized.windows(similarity.shingle_words, keep_short=True)
    for start, stop in pairwise(sizes_to_offsets(counts)):
        hashes[start:stop].sort()
    text_ids = segment_ids(counts)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    return hashes[is_first], np.bincount(text_ids[is_first], minlength=len(counts))


def _sketch_texts(texts: Iterable[bytes], similarity: SimilarityConfig) -> tuple:
    hashes, sizes = _hash_shingles(texts, similarity)
    registers = hyperminhash.compute_sketches(hashes, sizes, similarity.registers)
    return sizes, to_binary(registers, np.arange(len(sizes) + 1) * similarity.registers)


def _decode_registers(column: pa.Array) -> np.ndarray:
    return from_binary(column, hyperminhash.REGISTER_DTYPE).reshape(len(column), -1)


def _verify_candidate_pairs(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[tuple]:
    for batch in batches:
        estimates = hyperminhash.estimate_jaccard(
            _decode_registers(batch["registers"]),
            _decode_registers(batch["dst_registers"]),
            batch["n_shingles"].to_numpy(),
            batch["dst_n_shingles"].to_numpy(),
        )
        candidates = batch.filter(estimates >= similarity.least_estimate)
        text_columns = candidates["packed"], candidates["dst_packed"]
        sizes = sum(
            column.field("size").to_numpy().astype(np.int64) for column in text_columns
        )
        for start, count in zip(
            *find_equal_runs(sizes_to_offsets(sizes)[:-1] // BATCH_BYTES), strict=True
        ):
            left, right = (
                list(decompress_texts(column.slice(start, count)))
                for column in text_columns
            )
            is_similar = _are_similar(left, right, similarity)
            yield candidates.slice(start, count).select(["src", "dst"]).filter(
                is_similar
            ).columns


def _are_similar(
    left: list[bytes], right: list[bytes], similarity: SimilarityConfig
) -> list[bool]:
    """Check each pair against the Jaccard threshold, using exact shingle IDs rather than hashes."""
    tokenized = TokenizedTexts([text.lower() for text in left + right])
    shingle_size = similarity.shingle_words
    sides, pair_ids = np.divmod(
        segment_ids(tokenized.window_counts(shingle_size, keep_short=True)), len(left)
    )
    sorted_keys = np.sort(
        pair_ids << 33 | tokenized.window_numbers(shingle_size) << 1 | sides
    )
    distinct_by_side = sorted_keys[find_equal_runs(sorted_keys)[0]] >> 1
    distinct_by_pair = distinct_by_side[find_equal_runs(distinct_by_side)[0]]
    total_sizes, union_sizes = (
        np.bincount(keys >> 32, minlength=len(left))
        for keys in (distinct_by_side, distinct_by_pair)
    )
    sizes = zip((total_sizes - union_sizes).tolist(), union_sizes.tolist(), strict=True)
    return [
        intersection >= similarity.threshold * union for intersection, union in sizes
    ]
