import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftledger.llm.arrays import decode_varints, segment_sums, encode_varints
from shiftledger.llm.groups import (
    connected_components,
    salted_left_join,
    with_group_aggregates,
)
from shiftledger.llm.tasks import (
    BATCH_BYTES,
    split_batches,
    decompress_texts,
    with_compressed_text,
)
from shiftledger.llm.words import TokenizedTexts
from tests.support import simulate_cluster, create_df, collect_tuples

texts = st.lists(st.text("ab \t\n\x00é", max_size=40).map(str.encode), max_size=5)


@given(texts, st.integers(1, 4), st.booleans())
@settings(deadline=None)
def test_ngram_hashes_match_iff_words_match(texts, width, keep_short):
    expected = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", text)
        starts = range(max(len(words) - width + 1, keep_short and bool(words)))
        expected += [b" ".join(words[start : start + width]) for start in starts]
    tokenized = TokenizedTexts(texts)
    ngram_starts, hashes = tokenized.windows(width, keep_short)
    widths = np.minimum(tokenized.counts[tokenized.texts_of(ngram_starts)], width)
    assert list(map(tokenized.phrase, ngram_starts, widths)) == expected
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@given(texts, st.sampled_from([1, 2, 4, 70]))
@settings(deadline=None)
def test_ngram_ids_match_iff_words_match(texts, width):
    expected = [
        tuple(words[start : start + width])
        for words in map(bytes.split, texts)
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    ngram_ids = TokenizedTexts(texts).window_numbers(width)
    assert (
        len(set(zip(expected, ngram_ids, strict=True)))
        == len(set(expected))
        == len(set(ngram_ids))
    )


def test_long_word_hashes_depend_on_chunk_order():
    assert (
        len(set(TokenizedTexts([b"aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa aaaaaaaa"]).hashes))
        == 3
    )


def test_cut_preserves_text_around_masked_words():
    texts = [b"One  two\nthree four", b"five six"]
    mask = np.array([False, True, True, False, True, False])
    assert TokenizedTexts(texts).cut(texts, mask) == (
        [b"One   four", b" six"],
        [[(1, 3)], [(0, 1)]],
    )


@given(st.lists(st.integers(0, 2**35 - 1)))
def test_varints_round_trip(values):
    encoded, _ = encode_varints(np.array(values, np.int64))
    assert decode_varints(encoded).tolist() == values


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_splits_batches_by_byte_size_without_losing_rows():
    half_batch_texts = ["x" * (BATCH_BYTES // 2)] * 4
    batch = pa.record_batch({"text": [*half_batch_texts, None, "y" * 3 * BATCH_BYTES]})
    assert [len(chunk) for chunk in split_batches([batch, batch.slice(0, 0)])] == [
        2,
        2,
        2,
    ]


def test_compressed_texts_round_trip_in_batches_split_by_uncompressed_size(spark):
    originals = [*["x" * BATCH_BYTES] * 3, None, "", "梦\x00"]
    df = create_df(spark, [(text,) for text in originals], "text string")
    compressed = with_compressed_text(df).toArrow().combine_chunks()
    assert compressed.nbytes < 1000
    batches = [
        list(decompress_texts(batch["packed"]))
        for batch in split_batches(compressed.to_batches())
    ]
    assert list(map(len, batches)) == [1, 1, 1, 3]
    assert sum(batches, []) == [(text or "").encode() for text in originals]


def test_hot_key_is_distributed_across_partitions(spark):
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    df = spark.range(20_000).withColumn("key", key)
    group_sizes = df.groupBy("key").agg(F.count("*").alias("size"))
    with simulate_cluster(spark):
        for joined in (
            with_group_aggregates(df, "key", "id", F.count("*").alias("size")),
            salted_left_join(df, group_sizes, "key", "id"),
        ):
            partition_counts = collect_tuples(
                joined.groupBy(F.spark_partition_id(), "size").count()
            )
            assert (
                sum(count for _, size, count in partition_counts if size == 10_000)
                == 10_000
            )
            assert (
                sum(count for _, size, count in partition_counts if size == 1) == 10_000
            )
            assert max(count for *_, count in partition_counts) < 3000


def test_connected_components_merge_across_batches(spark):
    edges = [(node, node + 3) for node in range(2100)]
    random.Random(1).shuffle(edges)
    result = collect_tuples(
        connected_components(
            create_df(spark, edges, "src long, dst long").coalesce(1), 2048
        )
    )
    assert len(result) == 2103
    assert len({(node % 3, component) for node, component in result}) == 3
    assert len({component for _, component in result}) == 3
