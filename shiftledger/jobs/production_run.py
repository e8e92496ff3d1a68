"""End-to-end job that ingests report files and writes the master CSV, audit and KPI tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.quantities import null_to_zero
from shiftledger.jobs.consolidate import (
    QUALITY_METRICS,
    ConsolidationResult,
    consolidate,
)
from shiftledger.layouts import LAYOUTS, Layout
from shiftledger.operators import kpis
from shiftledger.operators.file_quality import reconcile_row_counts
from shiftledger.operators.ordering import preview
from shiftledger.session import map_concurrently
from shiftledger.sources.report_files import OK
from shiftledger.sources.store import overwrite_table

Report = Callable[[ConsolidationResult], DataFrame]


def run_summary(run: ConsolidationResult) -> DataFrame:
    """Return one row with ingest counts, data quality metrics, and the top machine and worker."""

    def get_top_ranked(key: str) -> Column:
        top_df = (
            kpis.aggregate_output(run.totals, [key])
            .orderBy(*kpis.ranking_order(key))
            .limit(1)
        )
        return top_df.select(key).scalar()

    def aggregate_file_statuses(agg_expr: Column) -> Column:
        return run.statuses.agg(agg_expr).scalar()

    totals_df = run.counted_master.agg(
        null_to_zero(F.sum("copies")).alias("rows_read"),
        *(null_to_zero(F.sum(name)).alias(name) for name in QUALITY_METRICS),
        F.count("*").alias("master_rows"),
        null_to_zero(F.sum(F.col("copies") - 1)).alias("duplicates_removed"),
        null_to_zero(F.sum("cantidad")).alias("total_piezas"),
    )
    return totals_df.select(
        aggregate_file_statuses(F.count("*")).alias("files_expected"),
        aggregate_file_statuses(F.count_if(F.col("status") != OK)).alias(
            "files_failed"
        ),
        "*",
        get_top_ranked("maquina").alias("top_maquina"),
        get_top_ranked("operador").alias("top_operador"),
    )


REPORTS: Mapping[str, Report] = {
    "run_summary": run_summary,
    "ingest_status": lambda run: run.statuses.select(
        "file_id", "file_name", "status", "rows_read"
    ),
    "row_reconciliation": lambda run: reconcile_row_counts(
        run.statuses, run.counted_master
    ),
    "master_summary": lambda run: kpis.summary(run.master),
    "preview_head": lambda run: preview(run.master),
    "kpi_by_machine": lambda run: kpis.machine_kpis(run.totals),
    "worker_ranking": lambda run: kpis.worker_ranking(run.totals),
    "top_worker_profile": lambda run: kpis.top_worker_profile(run.totals),
    "top_worker_by_origin": lambda run: kpis.top_worker_by_origin(run.totals),
}


def run_production_report(
    register: DataFrame,
    inbox: DataFrame,
    output_dir: str,
    layouts: Sequence[Layout] = LAYOUTS,
    reports: Mapping[str, Report] = REPORTS,
) -> dict[str, DataFrame]:
    """Consolidate the files, then write each report as a table under `output_dir`.

    The master CSV is fully written before any report starts, so a failing report leaves it intact.
    The reports are independent of each other and run concurrently.
    """
    run = consolidate(register, inbox, output_dir, layouts)

    def write_report(name: str) -> DataFrame:
        return overwrite_table(reports[name](run), output_dir, name)

    return map_concurrently(register.sparkSession, write_report, reports)
