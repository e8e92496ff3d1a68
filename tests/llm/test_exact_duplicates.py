from collections import defaultdict

import pytest

from shiftledger.llm import queries, sql
from shiftledger.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    select_hot_key_survivors,
    text_digest,
)
from tests.llm.corpus import (
    ascii_lower,
    assert_columns_untouched,
    assert_no_python_udfs,
    make_docs_df,
    edge_case_rows,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples

ROWS = [
    *(
        (i, f"text {i // 2}" if i % 3 else ("Hot É", "hOT É")[i % 2])
        for i in range(300)
    ),
    (297, "hOT É"),
    (None, "hot É"),
    (300, "hot é"),
    (None, "nameless"),
    *edge_case_rows(1000),
]


def brute_force():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[ascii_lower(text)].append(doc_id)
    for text, group in ids_by_text.items():
        survivor_id = max(set(group) - {None}, default=None)
        yield from (
            (member_id, survivor_id, len(group), member_id == survivor_id, sha256(text))
            for member_id in group
        )


@pytest.mark.parametrize("counters", [4, 2000])
def test_groups_match_brute_force_with_any_number_of_counters(spark, counters):
    result = find_exact_duplicate_groups(
        with_conflicting_columns(make_docs_df(spark, ROWS)), counters
    )
    assert_same_rows(result, brute_force())
    assert_no_python_udfs(result)


def test_hot_key_survivors_are_bounded_and_include_frequent_text(spark):
    digests = make_docs_df(spark, ROWS).select(
        "doc_id", text_digest().alias("text_sha256")
    )
    survivors = collect_tuples(select_hot_key_survivors(digests, counters=4))
    assert len(survivors) <= 4
    assert (sha256("hot É"), 297, 102) in survivors


def test_keeps_exactly_one_row_per_text(spark):
    docs = with_conflicting_columns(make_docs_df(spark, ROWS))
    deduplicated = drop_exact_duplicates(docs, counters=4)
    survivors = {digest: survivor_id for _, survivor_id, *_, digest in brute_force()}
    assert_same_rows(deduplicated.select(text_digest(), "doc_id"), survivors.items())
    assert_columns_untouched(deduplicated, docs)
    assert_no_python_udfs(deduplicated)


def test_empty_table(spark):
    assert collect_tuples(find_exact_duplicate_groups(make_docs_df(spark, []))) == []


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.exact_duplicates(spark, medium_dir)
    assert_matches_sql(result, medium_dir, sql.EXACT_DUPLICATES)
