"""Compare distributed row numbers, quantiles and groupings with brute-force results."""

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shiftledger.operators import kpis, ranking
from shiftledger.operators.components import connected_components
from shiftledger.operators.spellings import resolve_workers
from shiftledger.operators.staffing import find_staffing_groups
from tests.support import (
    simulate_cluster,
    assert_same_rows,
    create_df,
    create_master_df,
    collect_tuples,
)


@pytest.fixture(scope="module")
def skewed():
    """Return distinct (team, score) rows, heavily skewed toward one team."""
    rng = random.Random(5)
    teams = rng.choices(["hot", "a", "b", None], [20, 2, 1, 2], k=400)
    return list(zip(teams, rng.sample(range(-500, 500), 400), strict=True))


def group_scores_by_team(rows):
    teams = defaultdict(list)
    for team, score in rows:
        teams[team].append(score)
    return {team: sorted(scores) for team, scores in teams.items()}


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_row_numbers_across_partitions(spark, skewed):
    df = create_df(spark, skewed, "team string, score bigint")
    with simulate_cluster(spark):
        assert_same_rows(
            ranking.with_row_number(df, [F.desc("score")], "place"),
            [
                (*row, i)
                for i, row in enumerate(sorted(skewed, key=lambda row: -row[1]), 1)
            ],
        )
        assert_same_rows(
            ranking.with_row_number(df, ["score"], "place", within=["team"]),
            [
                (team, score, i)
                for team, scores in group_scores_by_team(skewed).items()
                for i, score in enumerate(scores, 1)
            ],
        )


def test_running_totals_across_partitions(spark, skewed):
    df = create_df(spark, skewed, "team string, score bigint")
    expected = [
        (team, score, running_total, sum(scores))
        for team, scores in group_scores_by_team(skewed).items()
        for score, running_total in zip(
            scores, itertools.accumulate(scores), strict=True
        )
    ]
    with simulate_cluster(spark):
        assert_same_rows(
            ranking.with_running_total(df, ["score"], "score", "so_far", ["team"]),
            expected,
        )


def test_exact_quantiles_across_partitions(spark, skewed):
    tied_rows = [(team, score // 20) for team, score in skewed]
    quantiles = {"low": Fraction(1, 4), "high": Fraction(95, 100), "top": Fraction(1)}
    frequencies_df = (
        create_df(spark, tied_rows, "team string, score bigint")
        .groupBy("team", "score")
        .count()
    )
    expected = [
        (team, *(scores[math.ceil(q * len(scores)) - 1] for q in quantiles.values()))
        for team, scores in group_scores_by_team(tied_rows).items()
    ]
    with simulate_cluster(spark):
        assert_same_rows(
            ranking.exact_quantiles(frequencies_df, "score", quantiles, ["team"]),
            expected,
        )


def test_kpis_break_ties_by_name_and_return_null_share_for_zero_totals(spark):
    rows = [
        (None, None, 0, machine, worker, "Enero")
        for machine in "ba"
        for worker in ("ana", "Zoe")
    ]
    master_df = create_master_df(spark, rows)
    assert_same_rows(
        kpis.machine_kpis(master_df),
        [("a", 1, 0, 2, 0.0, 0, None, None), ("b", 2, 0, 2, 0.0, 0, None, None)],
    )
    assert collect_tuples(kpis.top_worker_profile(master_df)) == [
        ("Zoe", 0, 2, 0.0, "a", 0)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(1_500)]
    edges += [(2_000, leaf) for leaf in range(2_001, 2_600)]
    edges += [tuple(rng.sample(range(3_000, 3_400), 2)) for _ in range(200)]

    actual = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, edges, "src int, dst int")
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == find_connected_components(
        set(itertools.chain(*edges)), edges
    )


def test_resolve_workers_matches_pairwise_comparison(spark):
    def is_within_one_edit(a, b):
        a, b = sorted((a, b), key=len)
        deletion_variants = [b[:i] + b[i + 1 :] for i in range(len(b))]
        return a in deletion_variants or any(
            a[:i] + a[i + 1 :] == variant for i, variant in enumerate(deletion_variants)
        )

    rng = random.Random(4)
    alphabet = "aábAn\N{GRINNING FACE} "
    names = ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(250)]
    names += [" ", "x" * 300 + "a", "x" * 300 + "b", "x" * 300 + "ccc"]
    master_df = create_master_df(
        spark,
        [(None, None, i, None, name, "Enero") for i, name in enumerate([None, *names])],
    )

    normalized = {
        name: " ".join(name.lower().replace("á", "a").split())
        for name in names
        if name.strip()
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(normalized, 2)
        if is_within_one_edit(normalized[a], normalized[b])
    ]
    counts, expected = Counter(names), []
    for group in find_connected_components(normalized, edges):
        canonical_name = min(group, key=lambda name: (-counts[name], name))
        total_quantity = sum(i for i, name in enumerate(names, 1) if name in group)
        expected += [
            (name, canonical_name, counts[name], len(group), total_quantity)
            for name in group
        ]
    assert_same_rows(resolve_workers(master_df), expected)


def test_staffing_groups_link_machines_transitively_through_regular_workers(spark):
    shift_counts = {
        ("a", "Ana"): 5,
        ("b", "Ana"): 20,
        ("b", "Beto"): 5,
        ("c", "Beto"): 5,
        ("c", "Ciro"): 21,
        ("d", "Ciro"): 5,
        ("e", "a"): 4,
    }
    rows = [
        (None, None, i, *pair, "Enero")
        for pair, count in shift_counts.items()
        for i in range(count)
    ]
    expected = [
        ("a", "a", 3, 3),
        ("b", "a", 3, 3),
        ("c", "a", 3, 3),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
    ]
    assert_same_rows(find_staffing_groups(create_master_df(spark, rows)), expected)
