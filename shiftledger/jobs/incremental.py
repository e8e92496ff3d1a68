"""Update stored tables incrementally.

Each update commits one numbered load. Loads are idempotent and atomic: rerunning one is a no-op,
and an interrupted load leaves the table unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.dates import work_day, work_month
from shiftledger.functions.quantities import null_to_zero
from shiftledger.operators.deliveries import (
    filter_by_deliveries,
    get_latest_deliveries,
    build_resent_reports_filter,
)
from shiftledger.operators.joins import (
    null_safe_join,
    anti_join_stored,
    build_common_keys_filter,
)
from shiftledger.operators.kpis import aggregate_output, with_mean
from shiftledger.schema import MASTER_COLUMNS, MASTER_SCHEMA, REPORT_KEY
from shiftledger.sources.store import CompactedTable, KeyedTable, AppendOnlyTable
from shiftledger.sources.workspace import stage_as_parquet

LINE_KEY = (*REPORT_KEY, "line_no")

# Report IDs are assigned in arrival order, so each load touches only a few ID ranges.
REPORTS_PER_RANGE = 4096
REPORT_RANGES = 256

SOURCE_DAY_KEY = ("fecha", "origen")


def master_table(spark: SparkSession, path: str) -> CompactedTable:
    """Return the master table, partitioned by production month."""
    return CompactedTable(
        spark, path, MASTER_SCHEMA, work_month(work_day(F.col("fecha")))
    )


def report_partition() -> Column:
    """Return the partition expression that buckets rows by report ID range."""
    return F.pmod(F.floor(F.col("report_id") / REPORTS_PER_RANGE), F.lit(REPORT_RANGES))


def merge_records(
    master: AppendOnlyTable, records: DataFrame, load_no: int, arranged: bool = False
) -> None:
    """Insert records missing from the master table. `records` must already be deduplicated.

    Only the matching production months are read, and existing rows are never rewritten. For large
    loads, cluster the input by date and set `arranged`, so that only rows whose date and source
    already exist in the table are shuffled.
    """
    prefilter_keys = SOURCE_DAY_KEY if arranged else ()
    inserts = anti_join_stored(
        records, master.read(near=records), MASTER_COLUMNS, prefilter_keys
    )
    master.commit(load_no, inserts, arranged=arranged)


def compute_storage_stats(master: CompactedTable) -> DataFrame:
    """Summarize each monthly segment and uncompacted load. Load numbers are days since 1970."""
    month = master.partition
    load_date = F.date_from_unix_date("load_no").cast("string")
    months = master.read_segments().withColumns(
        {"kind": F.lit("month"), "segment": month}
    )
    loads = master.read_unmerged().withColumns(
        {"kind": F.lit("load"), "segment": load_date}
    )
    return (
        months.unionByName(loads)
        .groupBy("kind", "segment")
        .agg(
            F.count_distinct("load_no").alias("loads"),
            F.count("*").alias("registros"),
            F.sum("cantidad").alias("total_piezas"),
        )
    )


def get_merge_outcomes(
    master: AppendOnlyTable, records: DataFrame, load_no: int
) -> DataFrame:
    """Label each master row after a merge as "inserted", "matched" by `records`, or "kept"."""
    existing = master.read(before=load_no)
    key_filter = build_common_keys_filter(records, existing, SOURCE_DAY_KEY)
    candidates = key_filter.caught(records).withColumn("outcome", F.lit("matched"))
    joined = null_safe_join(
        key_filter.caught(existing), candidates, MASTER_COLUMNS, "left"
    )
    existing_outcomes = joined.unionByName(
        key_filter.missed(existing), allowMissingColumns=True
    )
    inserted = master.read_load(load_no).withColumn("outcome", F.lit("inserted"))
    return (
        existing_outcomes.drop("load_no")
        .fillna({"outcome": "kept"})
        .unionByName(inserted)
    )


def current_lines_table(spark: SparkSession, path: str) -> KeyedTable:
    metadata_schema = (
        "layout string, report_id bigint, line_no int, received_at timestamp_ntz"
    )
    schema = f"{metadata_schema}, {MASTER_SCHEMA}"
    return KeyedTable(
        spark, path, schema, LINE_KEY, partition=report_partition(), family=REPORT_KEY
    )


def upsert_deliveries(table: KeyedTable, records: DataFrame, load_no: int) -> None:
    """Upsert cleaned report lines, keeping only the latest delivery of each report.

    A newer delivery overwrites existing lines and deletes those it no longer contains. Older
    deliveries are ignored, and additional lines of the stored delivery are inserted.
    """
    incoming = stage_as_parquet(records.select(*table.schema.names))
    existing = stage_as_parquet(
        table.read(among=incoming.select(*REPORT_KEY).distinct())
    )
    resent_filter = build_resent_reports_filter(incoming, existing)
    resent_lines = stage_as_parquet(resent_filter.caught(incoming))
    latest = stage_as_parquet(get_latest_deliveries(resent_lines.unionByName(existing)))

    upserts = filter_by_deliveries(resent_lines, latest)
    outdated = null_safe_join(existing, latest, latest.columns, "left_anti")
    deletes = stage_as_parquet(outdated.join(upserts, list(LINE_KEY), "left_anti"))
    table.commit(load_no, upserts.unionByName(resent_filter.missed(incoming)), deletes)


def worker_kpi_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the worker totals table, which tracks each row's last load and records added by it."""
    metrics_schema = "total_piezas bigint, registros bigint, promedio double"
    schema = (
        f"operador string, {metrics_schema}, changed_in int, added_registros bigint"
    )
    return KeyedTable(spark, path, schema, ["operador"])


def update_worker_kpis(table: KeyedTable, new_records: DataFrame, load_no: int) -> None:
    """Update worker totals with master rows not yet counted, such as those inserted by a merge."""
    increments = stage_as_parquet(aggregate_output(new_records, ["operador"]))
    existing = table.read(among=increments.select("operador"))
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("total_piezas", "registros", "added_registros")
    ]
    totals = (
        increments.withColumn("added_registros", F.col("registros"))
        .unionByName(
            existing.drop("changed_in", "added_registros"), allowMissingColumns=True
        )
        .groupBy("operador")
        .agg(*sum_exprs)
    )
    table.commit(load_no, with_mean(totals).withColumn("changed_in", F.lit(load_no)))


def get_worker_kpi_outcomes(table: KeyedTable, load_no: int) -> DataFrame:
    """Return worker KPIs as of a load, labelled "inserted", "updated" or "unchanged"."""
    added_count = null_to_zero(
        F.when(F.col("changed_in") == load_no, F.col("added_registros"))
    )
    outcome = (
        F.when(added_count == 0, "unchanged")
        .when(added_count == F.col("registros"), "inserted")
        .otherwise("updated")
    )
    return (
        table.read(before=load_no + 1)
        .withColumns({"new_registros": added_count, "outcome": outcome})
        .drop("changed_in", "added_registros")
    )
