import math
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shiftledger.llm import queries
from shiftledger.llm.elias_fano import EliasFano
from shiftledger.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from shiftledger.llm.tables import DOCUMENTS
from shiftledger.llm.token_files import read_token_files, write_token_files
from shiftledger.llm.word_memo import WordEncodingCache
from tests.llm.corpus import make_docs_df, edge_case_rows, with_conflicting_columns
from tests.support import simulate_cluster, assert_same_rows, collect_tuples

TEXTS = ["It's 12 o'clock, ΟΔΟΣ İ", "é ́ a<|endoftext|>b <|startoftext|>", "a b\x85c"]


def encode_to_bytes(tokenizer, text, end_id):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], "<u4").tobytes()


@given(
    st.lists(st.integers(0, 2**40), min_size=1, max_size=40),
    st.integers(1, 30),
    st.data(),
)
@settings(deadline=None)
def test_elias_fano_select_returns_requested_slice(gaps, repeats, data):
    values = np.cumsum(gaps * repeats)
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    assert (
        EliasFano.encode(values).select(start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 10_000))
    encoded = EliasFano.encode(values)
    bits_per_value = (
        8 * len(encoded.lows + encoded.highs + encoded.samples) / len(values)
    )
    assert bits_per_value < math.log2(values[-1] / len(values)) + 2.2
    assert encoded.select(0, len(values)).tolist() == values.tolist()


def test_full_cache_returns_correct_ids():
    cache = WordEncodingCache(
        lambda words: [word.upper() for word in words], capacity=2
    )
    for _ in range(2):
        assert cache.packed_ids(pa.array([["a", "b", "a"], [], ["c", "d"]])) == [
            b"ABA",
            b"",
            b"CD",
        ]


@given(
    st.lists(
        st.lists(
            st.lists(st.text("a\0 é", max_size=3) | st.text(min_size=30)), max_size=4
        )
    ),
    st.integers(0, 40),
)
@settings(max_examples=300, deadline=None)
def test_cache_returns_correct_ids_after_collisions_and_evictions(batches, capacity):
    cache = WordEncodingCache(
        lambda words: [word[::-1] * (len(word) % 3) for word in words], capacity
    )
    for texts in batches * 2:
        words = [[word.encode() for word in text] for text in texts]
        expected = [
            b"".join(word[::-1] * (len(word) % 3) for word in text) for text in words
        ]
        assert cache.packed_ids(pa.array(words, pa.list_(pa.binary()))) == expected


def test_rare_words_do_not_evict_early_cache_entries():
    cache_misses = []
    cache = WordEncodingCache(
        lambda words: cache_misses.extend(words) or words, capacity=50
    )
    cache.packed_ids(pa.array([["common"]]))
    for batch in range(20):
        cache.packed_ids(
            pa.array([["common", *(f"rare-{batch}-{i}" for i in range(30))]])
        )
    assert cache_misses.count(b"common") == 1


def test_only_short_words_are_cached():
    cache_misses = []
    cache = WordEncodingCache(lambda words: cache_misses.extend(words) or words)
    for _ in range(2):
        cache.packed_ids(pa.array([["short", "long" * 10]]))
    assert cache_misses == [b"short", b"long" * 10, b"long" * 10]


@pytest.mark.parametrize(
    ("name", "end_id", "by_word"),
    [(WORD_TOKENIZER, 1, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_token_files_contain_all_rows_in_doc_id_order(
    spark, tmp_path, name, end_id, by_word
):
    rows = [
        *edge_case_rows(10),
        *enumerate(TEXTS, -2),
        *((i, f"text {i}") for i in range(99, 20, -1)),
    ]
    output_dir = str(tmp_path / "tokens")
    tokenizer_path = resolve_tokenizer_path(name)
    with simulate_cluster(spark):
        docs_df = with_conflicting_columns(make_docs_df(spark, rows))
        write_token_files(docs_df, output_dir, tokenizer_path, end_id, by_word)
    tokens_df = read_token_files(spark, output_dir)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, encode_to_bytes(tokenizer, text, end_id)) for doc_id, text in rows
    ]
    assert_same_rows(tokens_df.select("doc_id", "ids"), expected)

    sorted_rows = sorted(tokens_df.collect(), key=lambda row: row.start)
    token_counts = [len(row.ids) // 4 for row in sorted_rows]
    assert [row.n_tokens for row in sorted_rows] == token_counts
    assert [row.start for row in sorted_rows] == list(
        accumulate(token_counts, initial=0)
    )[:-1]
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in sorted_rows] == [*non_null_ids, None, None]
    assert_same_rows(
        read_token_files(spark, output_dir, 15),
        [r for r in sorted_rows if r.doc_id == 15],
    )


@pytest.mark.parametrize("heeds_case", [False, True])
def test_by_word_encoding_matches_reference_tokenizer_on_case_and_punctuation(
    spark, tmp_path, heeds_case
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    tokenizer_path = str(tmp_path / "t.json")
    if heeds_case:
        tokenizer.normalizer = None
    tokenizer.save(tokenizer_path)
    fragments = [
        *"  ..,,JWISaesä'!3@[\n\u030c\u030a\u0307",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
        for doc_id in range(4000)
    ]
    write_token_files(
        make_docs_df(spark, rows), str(tmp_path), tokenizer_path, 1, by_word=True
    )
    tokens_df = read_token_files(spark, str(tmp_path)).select("doc_id", "ids")
    assert_same_rows(
        tokens_df,
        [(doc_id, encode_to_bytes(tokenizer, text, 1)) for doc_id, text in rows],
    )


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            make_docs_df(spark, []), str(tmp_path), tokenizer_path, 1, by_word=True
        )


def test_empty_table(spark, tmp_path):
    write_token_files(
        make_docs_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
    )
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == []


def test_query_matches_reference_tokenizer(spark, medium_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected, offset = [], 0
    for doc_id, text, *_ in sorted(DOCUMENTS.read(spark, medium_dir).collect()):
        packed_ids = encode_to_bytes(tokenizer, text, 1)
        expected.append((doc_id, offset, len(packed_ids) // 4, zlib.crc32(packed_ids)))
        offset += len(packed_ids) // 4
    assert_same_rows(queries.token_offsets(spark, medium_dir), expected)
