"""Tests for physical plan properties that query results on small datasets cannot reveal."""

import re

import pytest
from pyspark.sql import functions as F

from shiftledger.operators import joins
from shiftledger.operators.deliveries import get_current_lines
from shiftledger.operators.joins import join_key_metrics, null_safe_join, key_rows
from shiftledger.operators.ranking import with_row_number
from shiftledger.plans import inputs
from shiftledger.plans.catalog import QUERIES
from shiftledger.sources.report_files import inspect_registered, scan_records
from shiftledger.sources.tables import REPORTS, ensure_parallelism
from tests.awkward_tables import BASE_TIMESTAMP, write_tables
from tests.support import (
    simulate_cluster,
    assert_same_rows,
    create_register_and_inbox,
    settings,
    collect_tuples,
)

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_report(spark):
    """Return skewed report lines, half of which share one report_id."""
    return spark.range(20_000, numPartitions=8).select(
        F.lit("A").alias("layout"),
        F.when(F.col("id") % 2 == 0, F.col("id") % 500)
        .otherwise(-1)
        .alias("report_id"),
        F.when(F.col("id") >= 0, 1).alias("received_at"),
        F.col("id").alias("line_no"),
        F.sha1(F.col("id").cast("string")).alias("producto"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "ingest_sources",
        "detect_file_layout",
        "row_reconciliation",
        "top_worker_rows",
        "dashboard_cube",
    ],
)
def test_plans_are_small_and_avoid_python_udfs_and_cross_joins(
    spark, medium_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, medium_dir))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
    assert len(plan) < 100_000


@pytest.mark.parametrize("name", ["ingest_sources", "kpi_by_worker"])
def test_codegen_methods_stay_under_jit_size_limit(spark, medium_dir, plan_of, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = plan_of(QUERIES[name](spark, medium_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8_000


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("scan_report_files", "file_bytes"),
        ("ingest_sources", "file_bytes"),
        ("file_rejection_causes", "file_bytes"),
        ("top_worker_by_origin", "cant_aprobada"),
    ],
)
def test_inputs_are_scanned_once(spark, medium_dir, plan_of, name, column):
    with simulate_cluster(spark):
        plan = plan_of(QUERIES[name](spark, medium_dir), "formatted")
    assert len(re.findall(f"ReadSchema: .*{column}", plan)) == 1


def test_large_file_is_parsed_by_multiple_tasks(spark):
    content = "Fecha,Producto,Cantidad,Maquina,Operador\n" + ",Eje,1\n" * 40_000
    inspected = inspect_registered(
        *create_register_and_inbox(spark, [("enero", "A", content)])
    )
    with simulate_cluster(spark):
        assert (
            scan_records(inspected).select(F.spark_partition_id()).distinct().count()
            >= 5
        )


def test_top_n_queries_avoid_full_sort(spark, medium_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        QUERIES["preview_head"](spark, medium_dir)
    )
    per_group_plan = plan_of(QUERIES["top_workers_per_machine"](spark, medium_dir))
    assert re.search("WindowGroupLimit.*Partial", per_group_plan)


def test_ensure_parallelism_skips_shuffle_with_enough_splits(
    spark, medium_dir, plan_of
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert "Exchange" not in plan_of(
            ensure_parallelism(REPORTS["A"].read(spark, medium_dir), "report_id")
        )


def test_duplicate_lines_are_spread_across_all_partitions(spark, tmp_path):
    duplicates = [
        (1, 1, "enero", BASE_TIMESTAMP, "2026-01-05", "Eje", "5", "M-1", "Ana")
    ] * 1_000
    lines = inputs.repartitioned_cells(
        spark, write_tables(tmp_path, {"report_a": duplicates}), ["A"]
    )
    partition_ids = lines.select(F.spark_partition_id()).distinct()
    assert partition_ids.count() == spark.sparkContext.defaultParallelism


def test_joining_aggregates_on_hot_key_uses_aqe_skew_join(spark, hot_report, plan_of):
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        joined_df = null_safe_join(
            hot_report, hot_report.groupBy("report_id").count(), ["report_id"]
        )
        for df in (joined_df, get_current_lines(hot_report)):
            assert len(df.collect()) == 20_000
            assert "skew=true" in plan_of(df)


@pytest.mark.parametrize("hottest", ["M-1", None])
def test_salting_distributes_hot_key_and_preserves_rows(spark, monkeypatch, hottest):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 50)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    machine = F.when(
        F.col("id") % 2 == 0, (F.col("id") % 200).cast("string")
    ).otherwise(hottest)
    df = spark.range(20_000).withColumn("maquina", machine)
    metrics_df = df.groupBy("maquina").agg(F.count("*").alias("size"), key_rows())
    with simulate_cluster(spark), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_key_metrics(df, metrics_df, "maquina")
        partition_counts = collect_tuples(
            joined_df.groupBy(F.spark_partition_id(), "size").count()
        )
    assert joined_df.columns == ["id", "maquina", "size"]
    for size in (100, 10_000):
        assert (
            sum(
                count for _, group_size, count in partition_counts if group_size == size
            )
            == 10_000
        )
    assert max(count for *_, count in partition_counts) < 2_500


@pytest.mark.parametrize("name", ["quantity_outliers", "worker_machine_effects"])
def test_salting_preserves_results(spark, awkward_dir, monkeypatch, name):
    unsalted = collect_tuples(QUERIES[name](spark, awkward_dir))
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 2)
    assert unsalted
    assert_same_rows(QUERIES[name](spark, awkward_dir), unsalted)


def test_row_numbering_splits_skewed_group_across_tasks(spark, hot_report):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(
            hot_report, ["line_no"], "place", within=["report_id"]
        )
        hot_key_df = numbered_df.withColumn("task", F.spark_partition_id()).where(
            "report_id = -1"
        )
        assert hot_key_df.select("task").distinct().count() >= 3
