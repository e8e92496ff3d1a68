import re

import numpy as np
import pyarrow as pa
import pytest

from shiftledger.llm import decontamination, queries, sql
from shiftledger.llm.decontamination import drop_contaminated, with_contamination
from shiftledger.llm.words import TokenizedTexts
from tests.llm.corpus import (
    ascii_lower,
    assert_columns_untouched,
    make_docs_df,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_tuples,
)

QUESTION = random_words("question", 20)
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:] + random_words("rest", 9))),
    (3, "Só short, an item!"),
    (None, "without any id"),
    (4, None),
    (5, "?!"),
]
TEXTS = [
    "Start: " + ", ".join(QUESTION).upper() + ". End",
    " ".join(QUESTION[:12]),
    " ".join(QUESTION[:13] + random_words(1, 247)),
    " ".join(QUESTION[:13] + random_words(1, 248)),
    "só_SHORT\x7fan\nitem but SÓ short an item; without any id",
]
ROWS = [*enumerate(TEXTS), *edge_case_rows(100)]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, items, "item_id long, text string")


def brute_force():
    def split_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngrams = [
        (item_id, item_words[start : start + 13])
        for item_id, text in BENCHMARK_ITEMS
        if (item_words := split_words(text))
        for start in range(max(len(item_words) - 12, 1))
    ]
    for doc_id, text in ROWS:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for item_id, ngram in ngrams:
            for start in (i for i, word in enumerate(words) if word == ngram[0]):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
        item_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(hit_positions), item_ids, 20 * len(
            hit_positions
        ) >= len(words) > 0


@pytest.mark.parametrize("broadcast_bytes", [700, 1 << 20])
def test_matches_brute_force_regardless_of_benchmark_partitioning(
    spark, broadcast_bytes
):
    docs = with_conflicting_columns(make_docs_df(spark, ROWS))
    result = with_contamination(
        docs, make_benchmark_df(spark), broadcast_bytes=broadcast_bytes
    )
    metrics = result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert_same_rows(metrics, brute_force())
    first_doc = result.filter("doc_id = 0").select("item_ids", "hits", "clean_text")
    assert collect_tuples(first_doc) == [(["10", "2"], [(1, 21)], "Start: . End")]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = with_conflicting_columns(make_docs_df(spark, ROWS[:7]))
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark))
    assert_same_rows(
        clean_docs.select("doc_id", "text"), [ROWS[i] for i in (1, 3, 5, 6)]
    )
    assert_columns_untouched(clean_docs, docs)


def test_ignores_hash_collisions():
    index = decontamination._NgramIndex(
        pa.table({"item_id": ["1"], "text": ["a b"]}), 13
    )
    colliding_tokens = TokenizedTexts([b"a b c d"])
    colliding_tokens.hashes = np.tile(index.words.hashes, 2)
    assert list(index.occurrences(colliding_tokens)) == [(0, 2, {"1"})]


def test_empty_tables(spark):
    assert (
        collect_tuples(
            with_contamination(make_docs_df(spark, []), make_benchmark_df(spark))
        )
        == []
    )
    assert (
        drop_contaminated(
            make_docs_df(spark, ROWS[:5]), make_benchmark_df(spark, [])
        ).count()
        == 5
    )


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.benchmark_overlap(spark, medium_dir)
    assert_matches_sql(result, medium_dir, sql.BENCHMARK_OVERLAP)
