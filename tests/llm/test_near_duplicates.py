import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shiftledger.llm import hyperminhash, queries, sql
from shiftledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shiftledger.llm.prefix_filter import find_cross_component_candidates
from tests.llm.corpus import (
    ascii_lower,
    assert_columns_untouched,
    make_docs_df,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import (
    simulate_cluster,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    shuffles,
)


def shingles(text, shingle_size):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force(rows, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            old_label, new_label = labels[b], labels[a]
            labels = [new_label if label == old_label else label for label in labels]
    ids_by_label = defaultdict(list)
    for label, (doc_id, _) in zip(labels, rows, strict=True):
        ids_by_label[label] += [doc_id] * (doc_id is not None)
    component_ids = [min(ids_by_label[label], default=None) for label in labels]
    return [
        (doc_id, len(shingle_set), component_id, doc_id == component_id)
        for (doc_id, _), shingle_set, component_id in zip(
            rows, shingle_sets, component_ids, strict=True
        )
    ]


def edge_case_texts():
    rng = random.Random(3)
    chain_words = random_words(1, 400)
    original = random_words(2, 150)
    boilerplate = random_words(3, 60)
    chain = [
        chain_words[start : start + 103] for start in (*range(0, 150, 11), 155, 166)
    ]
    variants = [
        [f"edit{i}" if rng.random() < 0.02 else word for word in original]
        for i in range(90)
    ]
    with_boilerplate = [
        boilerplate + random_words(f"own{i}", 3 + i % 25) for i in range(100)
    ]
    near_threshold = [
        random_words(f"line{i}", 8)[:length] for i in range(20) for length in (6, 7, 8)
    ]
    short = [["Tiny", "text"], ["tiny", "TEXT"], ["tiny"], ["É"], ["é"]]
    texts = [
        " ".join(words)
        for words in chain + variants + with_boilerplate + near_threshold + short
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_on_chains_variants_boilerplate_and_edge_cases(spark):
    rows = [*enumerate(edge_case_texts()), *edge_case_rows(1000)]
    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, rows), SimilarityConfig(shingle_words=4)
    )
    assert_same_rows(groups_df, brute_force(rows, 4))


def test_keeps_one_row_per_group(spark):
    words = random_words(4, 200)
    text = " ".join(words)
    edited = " ".join([*words, "more"])
    rows = [
        (5, text),
        (5, text),
        (5, edited),
        (7, edited),
        (None, text),
        (8, None),
        (9, ""),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*rows, (9, ""), (None, "alone"), (6, "other")])
    )
    deduplicated_df = drop_near_duplicates(docs_df).cache()
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        5: 1,
        6: 1,
        8: 1,
        9: 1,
        None: 1,
    }
    assert_columns_untouched(deduplicated_df, docs_df)


def unrelated_texts_with_near_duplicate():
    texts = [" ".join(random_words(i, 4000)) for i in range(60)]
    return list(enumerate([*texts, texts[0] + " more"])), sum(map(len, texts))


def test_deduplication_adds_little_shuffle_overhead_to_grouping(spark):
    rows, corpus_size = unrelated_texts_with_near_duplicate()
    with shuffles(spark) as grouping_metrics:
        find_near_duplicate_groups(make_docs_df(spark, rows)).collect()
    with shuffles(spark) as dedup_metrics:
        assert_same_rows(drop_near_duplicates(make_docs_df(spark, rows)), rows[:-1])
    assert dedup_metrics.bytes - grouping_metrics.bytes < corpus_size / 10


def test_texts_without_candidate_pairs_are_not_shuffled(spark):
    rows, corpus_size = unrelated_texts_with_near_duplicate()
    with simulate_cluster(spark), shuffles(spark) as shuffle_metrics:
        duplicates_df = find_near_duplicate_groups(make_docs_df(spark, rows)).filter(
            "NOT kept"
        )
        assert_same_rows(duplicates_df.select("doc_id", "component_id"), [(60, 0)])
    assert shuffle_metrics.bytes < corpus_size / 3


def test_empty_table(spark):
    assert find_near_duplicate_groups(
        with_conflicting_columns(make_docs_df(spark, []))
    ).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.near_duplicates(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, sql.NEAR_DUPLICATES)


def test_candidates_exclude_boilerplate_and_same_component_pairs(spark):
    with_boilerplate = {
        node: [*range(70), *range(1000 * node, 1000 * node + 12)]
        for node in range(1, 300)
    }
    near_duplicates = {node: [*range(-100, 0), 1000 * node] for node in range(300, 600)}
    set_rows = [
        (node, len(members), node) for node, members in with_boilerplate.items()
    ]
    set_rows += [
        (node, len(members), 599 if node == 599 else 300)
        for node, members in near_duplicates.items()
    ]
    element_rows = [
        (node, element)
        for node, members in (with_boilerplate | near_duplicates).items()
        for element in members
    ]
    pairs_df = find_cross_component_candidates(
        create_df(spark, element_rows, "node long, element long"),
        create_df(spark, set_rows, "node long, size long, component long"),
        Fraction(4, 5),
    )
    assert_same_rows(pairs_df, [(node, 599) for node in range(300, 599)])


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_jaccard_estimates_are_unbiased_and_lsh_finds_pairs_at_threshold(union):
    config = SimilarityConfig()
    num_pairs = 200
    overlap = union * 4 // 5
    hashes = np.random.default_rng(union).integers(
        0, 2**64, (num_pairs, union), np.uint64
    )
    sizes = np.full(num_pairs, union), np.full(num_pairs, overlap)
    left = hyperminhash.compute_sketches(hashes.ravel(), sizes[0], config.registers)
    right = hyperminhash.compute_sketches(
        hashes[:, :overlap].ravel(), sizes[1], config.registers
    )
    estimates = hyperminhash.estimate_jaccard(left, right, *sizes)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.min() > config.least_estimate
    band_matches = hyperminhash.compute_band_keys(
        left, 5
    ) == hyperminhash.compute_band_keys(right, 5)
    assert band_matches.any(axis=1).all()
    assert band_matches.mean() == pytest.approx(0.8**5, abs=0.03)


def test_estimated_collision_rate_matches_observed_rate_for_unrelated_sets():
    hashes = np.random.default_rng(0).integers(0, 2**64, (2, 10_000 * 400), np.uint64)
    sizes = np.full(10_000, 400)
    left, right = (
        hyperminhash.compute_sketches(side_hashes, sizes, 200) for side_hashes in hashes
    )
    expected = hyperminhash.estimate_collision_rates(sizes, sizes).mean()
    assert (left == right).mean() == pytest.approx(expected, rel=0.2)
