"""Check that jobs do not shuffle more data than necessary."""

import pytest
from pyspark.sql import functions as F

from shiftledger.jobs.incremental import master_table
from shiftledger.operators import sieves
from shiftledger.operators.conform import deduplicate
from shiftledger.operators.dashboard import build_output_cube
from shiftledger.operators.ranges import range_partition
from shiftledger.plans import inputs
from shiftledger.plans.catalog import QUERIES
from shiftledger.plans.sql import build_sql
from shiftledger.schema import BY_DATE, BY_DATE_AND_MACHINE
from shiftledger.sources import store
from shiftledger.sources.tables import HISTORY
from shiftledger.sources.workspace import stage_as_parquet
from tests.awkward_tables import BASE_TIMESTAMP, write_tables
from tests.support import (
    simulate_cluster,
    assert_matches_sql,
    create_master_df,
    settings,
    shuffles,
    collect_tuples,
)

LINE_COUNT = 10_000


@pytest.mark.parametrize("words", [2, sieves.WORDS])
def test_bloom_filter_has_no_false_negatives_and_drops_no_rows(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieves, "WORDS", words)
    df = spark.range(1000).select(
        "id", F.nullif(F.col("id") % 500, F.lit(0)).alias("key")
    )
    bloom_filter = sieves.BloomFilter(df.filter("id < 30"), ["key"])
    matched_ids, unmatched_ids = (
        [row_id for row_id, _ in collect_tuples(filter_fn(df))]
        for filter_fn in (bloom_filter.caught, bloom_filter.missed)
    )
    assert {*range(30), *range(500, 530)} <= set(matched_ids)
    assert unmatched_ids and sorted(matched_ids + unmatched_ids) == list(range(1000))


@pytest.fixture(scope="module")
def plant_dir(tmp_path_factory):
    """Write synthetic reports (one resent, one loaded twice) and a history of similar size."""

    def make_record(i, month):
        day = f"{month}-{i // 400 + 1:02}"
        return day, f"Eje {i % 7}", i, f"M-{i % 11}", f"Ana {str(i % 53) * 3}"

    def make_report_line(i, received_at):
        return (
            i // 100,
            i % 100,
            "febrero",
            received_at,
            *map(str, make_record(i, "2026-02")),
        )

    timestamps = [BASE_TIMESTAMP.replace(month=2, day=day) for day in (1, 20)]
    lines = [
        make_report_line(i, timestamps[2 * i // LINE_COUNT]) for i in range(LINE_COUNT)
    ]
    lines += lines[100:200] + [make_report_line(i, timestamps[1]) for i in range(50)]
    history = [(*make_record(i, "2025-11"), "Noviembre") for i in range(LINE_COUNT)]
    tables = {"report_a": lines, "master_history": history}
    return write_tables(tmp_path_factory.mktemp("plant"), tables)


@pytest.fixture
def shuffles_per_line(spark, plant_dir):
    """Return a function that checks a query against its SQL and measures rows shuffled per line."""

    def measure(query_name):
        with simulate_cluster(spark), shuffles(spark) as metrics:
            # Force many input splits, as a production-sized table would have.
            with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
                assert_matches_sql(
                    QUERIES[query_name](spark, plant_dir),
                    plant_dir,
                    build_sql(query_name),
                )
        return metrics.rows / LINE_COUNT

    return measure


def test_line_history_shuffles_single_delivery_reports_once(shuffles_per_line):
    assert shuffles_per_line("report_line_history") < 1.5


def test_audit_sample_avoids_shuffling_all_records_by_source(spark, plant_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}), shuffles(
        spark
    ) as metrics:
        assert (
            len(QUERIES["audit_sample"](spark, plant_dir).collect()) == LINE_COUNT / 50
        )
    assert metrics.rows < 1.5 * LINE_COUNT


def test_merge_shuffles_existing_and_new_rows_once(shuffles_per_line):
    assert shuffles_per_line("merge_into_master") < 2.5


def test_hot_key_is_deduplicated_before_range_partitioning(spark):
    df = spark.range(200_000).select(
        F.when(F.col("id") < 1000, F.col("id")).alias("key")
    )
    with shuffles(spark) as metrics:
        distinct_rows = collect_tuples(range_partition(df, ["key"]).distinct())
    assert len(distinct_rows) == 1001 and {key for (key,) in distinct_rows} == {
        None,
        *range(1000),
    }
    assert metrics.rows < 2000


def test_upsert_shuffles_single_delivery_reports_once(shuffles_per_line):
    assert shuffles_per_line("upsert_resent_reports") < 1.5


def test_flag_unusual_reports_avoids_shuffling_names_per_delivery(spark, plant_dir):
    with simulate_cluster(spark), shuffles(spark) as metrics:
        assert len(QUERIES["flag_unusual_reports"](spark, plant_dir).collect()) == 101
    assert metrics.rows < 1.3 * LINE_COUNT


def test_compaction_shuffles_only_small_files(spark, plant_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "SMALL_FILE_BYTES", 5000)
    master = master_table(spark, str(tmp_path))
    history_df = HISTORY.read(spark, plant_dir)
    master.commit(1, history_df.filter("cantidad >= 10"))
    master.commit(2, history_df.filter("cantidad < 10"))
    with shuffles(spark) as metrics:
        master.compact(before=3)
    assert sorted(collect_tuples(master.read_segments().drop("load_no"))) == sorted(
        collect_tuples(history_df)
    )
    assert master.loads() == [] and metrics.rows < 100


def test_star_schema_avoids_shuffling_facts_per_dimension(spark, plant_dir):
    with simulate_cluster(spark), shuffles(spark) as metrics:
        with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
            facts = QUERIES["publish_star_schema"](spark, plant_dir).collect()
    assert sum(fact.registros for fact in facts) == 2 * LINE_COUNT
    assert sum(fact.total_piezas for fact in facts) == 2 * sum(range(LINE_COUNT))
    assert metrics.rows < 6 * LINE_COUNT


def test_cube_avoids_shuffling_records_per_grouping_set(spark, plant_dir):
    repartitioned_df = stage_as_parquet(HISTORY.read(spark, plant_dir).repartition(40))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}), shuffles(
        spark
    ) as metrics:
        assert_matches_sql(
            build_output_cube(repartitioned_df), plant_dir, build_sql("dashboard_cube")
        )
    assert metrics.rows < 2 * LINE_COUNT


def test_export_deduplicates_and_sorts_in_one_shuffle(shuffles_per_line):
    assert shuffles_per_line("export_master_csv") < 1.5


def test_csv_round_trip_uses_one_shuffle(shuffles_per_line):
    assert shuffles_per_line("sink_csv") < 1.5


def test_csv_round_trip_shuffles_fewer_bytes_than_unpacked_columns(spark, plant_dir):
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        with shuffles(spark) as baseline_metrics:
            expected = collect_tuples(inputs.master(spark, plant_dir, BY_DATE))
        with shuffles(spark) as metrics:
            assert sorted(
                collect_tuples(QUERIES["sink_csv"](spark, plant_dir))
            ) == sorted(expected)
    assert metrics.bytes < 0.85 * baseline_metrics.bytes


def test_packed_deduplication_preserves_values_and_date_order(spark):
    # Synthetic values that include the packed encoding's marker, separator and escape characters.
    values = [
        None,
        "",
        "-",
        "+",
        " ",
        "ñ",
        "\0",
        "\1",
        "\2",
        "\0\1",
        "\1\1",
        "\1\2",
        "\0\2",
        "+\0",
    ]
    quantities = [None, -(2**63), 0, 2**63 - 1]
    rows = [
        (day, value, quantity, value, day, value)
        for day in values
        for value in values
        for quantity in quantities
    ]
    with simulate_cluster(spark):
        master_df = deduplicate(
            create_master_df(spark, rows * 2), BY_DATE_AND_MACHINE, packed=True
        )
        actual = collect_tuples(
            master_df.sortWithinPartitions(F.asc_nulls_last("fecha"))
        )
    assert len(actual) == len(rows) and set(actual) == set(rows)
    assert actual == sorted(actual, key=lambda row: (row[0] is None, row[0]))


def test_monthly_publish_shuffles_existing_and_new_rows_once(shuffles_per_line):
    assert shuffles_per_line("publish_monthly_master") < 2.5


def test_kpi_refresh_shuffles_existing_and_new_rows_once(shuffles_per_line):
    assert shuffles_per_line("refresh_worker_kpis") < 2.5


def test_reload_joins_only_resent_report_lines(shuffles_per_line):
    assert shuffles_per_line("reload_one_source") < 2.5
