import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shiftledger.llm import queries, repeated_spans, sql
from shiftledger.llm.kmer_packets import decode_packets
from shiftledger.llm.repeated_spans import remove_repeated_spans
from shiftledger.llm.words import TokenizedTexts
from tests.llm.corpus import (
    make_docs_df,
    edge_case_rows,
    get_physical_plan,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, shuffles, collect_tuples


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_repeated_spans_brute_force(rows, window):
    def enumerate_ngrams(words):
        return enumerate(
            zip(*(words[offset:] for offset in range(window)), strict=False)
        )

    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(split_words(text)):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate_ngrams(words)
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            position for start in starts for position in range(start, start + window)
        }
        yield doc_id, len(words), len(removed_positions), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


def assert_equals_brute_force(spark, rows, window, **options):
    result_df = remove_repeated_spans(
        with_conflicting_columns(make_docs_df(spark, rows)), window, **options
    )
    actual = [
        (*fields, split_words(text)) for *fields, text in collect_tuples(result_df)
    ]
    assert sorted(actual, key=repr) == sorted(
        remove_repeated_spans_brute_force(rows, window), key=repr
    )


@pytest.mark.parametrize("block_bytes", [20_000, 1 << 30])
def test_matches_brute_force_on_shared_passages_duplicates_cycles_and_edge_cases(
    spark, block_bytes
):
    rng = random.Random(5)
    passage = random_words("passage", 60)
    texts = [
        random_words(i, i % 20)
        + passage[rng.randrange(20) : rng.randrange(25, 61)]
        + random_words(-i, 15)
        for i in range(150)
    ]
    texts += [random_words("copied", 40)] * 30 + [
        ["la"] * count for count in (12, 13, 14, 50)
    ]
    texts += [random_words("chorus", 15) * repeats for repeats in (1, 2, 3)]
    rng.shuffle(texts)
    rows = [*enumerate(map(" ".join, texts), -20), *edge_case_rows(1000)]
    assert_equals_brute_force(spark, rows, 13, block_bytes=block_bytes)


def test_matches_brute_force_on_highly_branching_graph(spark):
    rows = [
        (i // 2, " ".join(random_words(i, i % 40, vocabulary=4))) for i in range(200)
    ]
    assert_equals_brute_force(spark, rows, 6, block_bytes=1500)


def test_fingerprint_collisions_do_not_affect_removed_words(spark):
    tokenized = TokenizedTexts([" ".join(f"u{i}" for i in range(300_000)).encode()])
    fingerprints = tokenized.windows(2)[1].astype(np.uint32)
    order = np.argsort(fingerprints)
    collision_idx = np.flatnonzero(np.diff(fingerprints[order]) == 0)[0]
    phrase_a, phrase_b = (
        tokenized.phrase(start, 2).decode()
        for start in order[collision_idx : collision_idx + 2]
    )
    rows = [
        (1, phrase_a),
        *((doc_id, f"before {phrase_b} after") for doc_id in range(2, 6)),
    ]
    assert_equals_brute_force(spark, rows, 2, block_bytes=150)


def test_preserves_text_around_removed_span(spark):
    rows = [(2, "Keep\tthis  a b c,\nand  A b c,"), (1, "a\nb c, x a b c,")]
    expected = [(1, 7, 0, "a\nb c, x a b c,"), (2, 9, 3, "Keep\tthis  \nand  A b c,")]
    assert_same_rows(
        remove_repeated_spans(make_docs_df(spark, rows), window=3), expected
    )


def test_passage_in_every_document_emits_shared_edge_once_per_block():
    text_fields = {"size": 5, "packed": pa.compress(b"a b c", "zstd", asbytes=True)}
    block_table = pa.Table.from_pylist(
        [{"block": 7, "doc_id": doc_id, **text_fields} for doc_id in range(500)]
    )
    fingerprints, _ = decode_packets(
        repeated_spans._emit_kmer_packets(block_table, window=3, buckets=1)
    )
    assert sorted(np.unique(fingerprints, return_counts=True)[1]) == [1, 500]


def test_long_duplicates_shuffle_far_fewer_rows_than_words(spark):
    rows = [
        (i, (" \n" if i % 2 else " ").join(random_words(i % 3, 50_000)))
        for i in range(6)
    ]
    with shuffles(spark) as shuffle_metrics:
        assert_equals_brute_force(spark, rows, 13, block_bytes=1 << 20)
    assert shuffle_metrics.rows < 5000


def test_empty_table(spark):
    assert collect_tuples(remove_repeated_spans(make_docs_df(spark, []))) == []


def test_query_matches_reference_sql_and_shuffles_texts_once(spark, medium_dir):
    result_df = queries.repeated_passages(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, sql.REPEATED_PASSAGES)
    result_df.collect()
    shuffle_plan_ids = re.findall(
        r"REPARTITION_BY_COL, \[plan_id=(\d+)\]", get_physical_plan(result_df)
    )
    assert len(set(shuffle_plan_ids)) == 1
