"""Queries that create a stored table, update it, and return its final state."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.dates import local_time
from shiftledger.jobs import incremental, line_history, publish, star_schema
from shiftledger.jobs.file_ledger import FileLoader
from shiftledger.operators.conform import clean_records, deduplicate_with_counts
from shiftledger.operators.deliveries import (
    filter_by_deliveries,
    get_latest_deliveries,
    build_resent_reports_filter,
)
from shiftledger.operators.joins import anti_join_stored
from shiftledger.operators.ranges import range_partition
from shiftledger.plans import inputs
from shiftledger.schema import BY_DATE, BY_WORKER, MASTER_COLUMNS
from shiftledger.sources.tables import HISTORY
from shiftledger.sources.workspace import new_folder, stage_as_parquet

SECOND_LOAD_FROM = "2026-02-15"
COMPACTION_CUTOFFS = (datetime.date(2026, 2, 1), datetime.date(2026, 4, 1))


def merge_into_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current reports into the historical master without inserting duplicates."""
    master = incremental.master_table(spark, new_folder(spark, "master"))
    master.commit(1, inputs.history(spark, data_dir, BY_DATE), arranged=True)
    records = stage_as_parquet(inputs.master(spark, data_dir, BY_DATE))
    incremental.merge_records(master, records, load_no=2, arranged=True)
    return incremental.get_merge_outcomes(master, records, load_no=2)


def upsert_resent_reports(
    spark: SparkSession, data_dir: str, second_load_from: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert the reports in two batches, so that a re-sent report replaces its earlier delivery."""
    table = incremental.current_lines_table(spark, new_folder(spark, "current-lines"))
    records = inputs.records(spark, data_dir)
    in_first_load = F.col("received_at") < local_time(second_load_from)
    incremental.upsert_deliveries(table, records.filter(in_first_load), load_no=1)
    incremental.upsert_deliveries(table, records.filter(~in_first_load), load_no=2)
    return table.read()


def refresh_worker_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the historical worker KPIs, then update them incrementally with new records."""
    table = incremental.worker_kpi_table(spark, new_folder(spark, "worker-kpis"))
    incremental.update_worker_kpis(
        table, inputs.history(spark, data_dir, BY_WORKER), load_no=1
    )
    history = HISTORY.read(spark, data_dir)
    records = inputs.master(spark, data_dir, BY_WORKER)
    new_records = anti_join_stored(
        stage_as_parquet(records), history, MASTER_COLUMNS, incremental.SOURCE_DAY_KEY
    )
    incremental.update_worker_kpis(table, new_records, load_no=2)
    return incremental.get_worker_kpi_outcomes(table, load_no=2)


def reload_one_source(
    spark: SparkSession, data_dir: str, origen: str = "Febrero"
) -> DataFrame:
    """Store the master, then rebuild one source from only the latest deliveries of its reports."""
    output_dir = new_folder(spark, "master")
    publish.write_by_source(inputs.master(spark, data_dir, BY_DATE), output_dir)
    cells = inputs.cells(spark, data_dir)
    lines = inputs.repartitioned_cells(spark, data_dir)
    resent_filter = build_resent_reports_filter(cells)
    latest = get_latest_deliveries(resent_filter.caught(cells))
    corrected = filter_by_deliveries(resent_filter.caught(lines), latest).unionByName(
        resent_filter.missed(lines)
    )
    publish.reload_source(
        clean_records(inputs.to_raw_records(corrected)), origen, output_dir
    )
    return publish.read_by_source(spark, output_dir)


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, second_load_from: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Load the inbox in two batches, interrupting and resuming the second; return the ledger."""
    register = inputs.register(spark, data_dir)
    inbox = inputs.inbox(spark, data_dir)
    output_dir = new_folder(spark, "file-ledger")
    loader = FileLoader(register, output_dir)
    loader.load(inbox.filter(F.col("received_at") < local_time(second_load_from)))
    loader.store_records(inbox)

    restarted_loader = FileLoader(register, output_dir)
    restarted_loader.load(inbox)
    return restarted_loader.ledger.read().select(
        "file_id", "load_no", "status", "rows_stored", "piezas_stored"
    )


def publish_monthly_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical and current master rows by production month, and return monthly stats."""
    master = inputs.master_with_history(spark, data_dir, BY_DATE)
    published = publish.publish_by_month(
        master, new_folder(spark, "published"), arranged=True
    )
    return publish.compute_monthly_stats(published)


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical and current rows as a star schema; return facts with dimension names."""
    output_dir = new_folder(spark, "star")
    master = inputs.master_with_history(spark, data_dir, BY_WORKER)
    star_schema.publish_star_schema(master, output_dir)
    return star_schema.read_facts(spark, output_dir)


def report_line_history(
    spark: SparkSession, data_dir: str, second_load_from: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Load the reports in two batches and return every line version with its validity period."""
    table = line_history.history_table(spark, new_folder(spark, "line-history"))
    records = inputs.records(spark, data_dir)
    in_first_load = F.col("received_at") < local_time(second_load_from)
    line_history.update_history(table, records.filter(in_first_load), load_no=1)
    line_history.update_history(table, records.filter(~in_first_load), load_no=2)
    return table.read().drop("deliveries")


def compact_daily_loads(
    spark: SparkSession,
    data_dir: str,
    cut_offs: Sequence[datetime.date] = COMPACTION_CUTOFFS,
) -> DataFrame:
    """Store the master by arrival day, compact days before each cutoff and return storage stats."""
    master = incremental.master_table(spark, new_folder(spark, "daily-master"))
    first_day = F.unix_date(F.min("received_at").cast("date")).alias("load_no")
    records = stage_as_parquet(
        inputs.records(spark, data_dir).select(*MASTER_COLUMNS, "received_at")
    )
    master.create(
        deduplicate_with_counts(range_partition(records, BY_DATE), first_day),
        arranged=True,
    )
    for cutoff in cut_offs:
        master.compact(before=(cutoff - datetime.date(1970, 1, 1)).days)
    return incremental.compute_storage_stats(master)
