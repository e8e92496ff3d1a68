"""Check that estimates and samples stay within their documented error bounds."""

import math
import random
from collections import Counter

import numpy as np

from shiftledger.operators import sampling, sketches
from shiftledger.plans import estimates, inputs
from tests.support import (
    simulate_cluster,
    assert_same_rows,
    create_df,
    create_master_df,
    run_sql,
    collect_tuples,
)

DISTINCT_COUNTS_SQL = """
    SELECT origen, count(*), count(DISTINCT producto), count(DISTINCT maquina),
           count(DISTINCT operador), count(DISTINCT master_history)
    FROM master_history GROUP BY ROLLUP (origen)
"""
QUANTITIES_SQL = """
    SELECT maquina, list(cantidad) FROM master_history WHERE maquina IS NOT NULL GROUP BY maquina
"""


def test_distinct_counts_are_within_five_percent(
    spark, medium_dir, awkward_dir, empty_dir
):
    for data_dir in (medium_dir, awkward_dir, empty_dir):
        estimated = {
            row[0]: row[1:]
            for row in estimates.approx_distinct_counts(spark, data_dir).collect()
        }
        exact = {row[0]: row[1:] for row in run_sql(data_dir, DISTINCT_COUNTS_SQL)[1]}
        assert estimated.keys() == exact.keys()
        for source, (rows_read, *counts) in exact.items():
            assert estimated[source][0] == rows_read
            np.testing.assert_allclose(estimated[source][1:], counts, rtol=0.05)


def test_records_differing_only_in_null_position_are_distinct(spark):
    rows = [
        ("x", None, 1, None, None, "Mayo"),
        (None, "x", 1, None, None, "Mayo"),
        (None, "", 1, None, None, "Mayo"),
    ]
    counts_df = sketches.estimate_distinct(
        sketches.build_hll_sketches(create_master_df(spark, rows))
    )
    assert_same_rows(counts_df, [("Mayo", 3, 2, 0, 0, 3), (None, 3, 2, 0, 0, 3)])


def test_quantile_rank_error_is_within_half_a_percent(spark, medium_dir):
    quantities = {
        machine: np.array(values)
        for machine, values in run_sql(medium_dir, QUANTITIES_SQL)[1]
    }
    actual = estimates.approx_quantity_quantiles(spark, medium_dir).collect()
    assert sorted(row.maquina for row in actual) == sorted(quantities)
    for row in actual:
        values = quantities[row.maquina]
        assert row.rows_read == len(values)
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.005) * len(values) - 1


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({"hot": 50_000, "": 2_000, "just enough": 760, "just short": 590})
    counts.update(f"rare {i}" for i in range(150_000 - counts.total()))
    values = [*counts.elements(), *[None] * 9_000]
    random.Random(6).shuffle(values)

    products_df = create_df(spark, zip(values), "producto string")
    actual = sketches.find_frequent_values(products_df, "producto").collect()
    assert {row.producto for row in actual} == {"hot", "", "just enough"}
    for product, estimate, rows_read in actual:
        assert rows_read == 150_000 and abs(estimate - counts[product]) <= 150


def test_frequent_products_are_exact_for_small_or_empty_input(
    spark, awkward_dir, empty_dir
):
    counts = Counter(
        row.producto
        for row in inputs.records(spark, awkward_dir)
        .dropna(subset="producto")
        .collect()
    )
    assert_same_rows(
        estimates.approx_frequent_products(spark, awkward_dir),
        [
            (product, count, counts.total())
            for product, count in counts.items()
            if 200 * count >= counts.total()
        ],
    )
    assert estimates.approx_frequent_products(spark, empty_dir).isEmpty()


def test_audit_sample_has_exact_size_and_is_unbiased_and_deterministic(
    spark, medium_dir
):
    history_df = inputs.history(spark, medium_dir)
    sample_df = estimates.audit_sample(spark, medium_dir)
    history_pdf = history_df.toPandas()
    sample_pdf = sample_df.toPandas()

    assert sample_df.select(*history_df.columns).exceptAll(history_df).isEmpty()
    for source, source_pdf in history_pdf.groupby("origen"):
        source_sample_pdf, sample_size = sample_pdf[
            sample_pdf.origen == source
        ], math.ceil(len(source_pdf) / 50)
        assert sorted(source_sample_pdf.pick_no) == list(range(1, sample_size + 1))
        assert set(source_sample_pdf.source_rows) == {len(source_pdf)}
        for column in ("cantidad", "fecha"):
            population, sample = (
                np.sort(pdf[column].dropna()) for pdf in (source_pdf, source_sample_pdf)
            )
            ecdfs = [
                np.searchsorted(values, population, "right") / len(values)
                for values in (population, sample)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 3 / math.sqrt(sample_size)
    with simulate_cluster(spark):
        assert_same_rows(
            sampling.audit_sample(history_df.repartition(5)), collect_tuples(sample_df)
        )


def test_audit_sample_includes_at_least_one_row_per_source(spark):
    rows = [
        (None, None, i, None, None, source)
        for source, row_count in {"a": 1, "b": 50, "c": 51}.items()
        for i in range(row_count)
    ]
    sample_df = sampling.audit_sample(create_master_df(spark, rows))
    assert_same_rows(
        sample_df.select("origen", "pick_no"), [("a", 1), ("b", 1), ("c", 1), ("c", 2)]
    )
