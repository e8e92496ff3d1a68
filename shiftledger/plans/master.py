"""Queries that build, sort, export and summarise the master table."""

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators import kpis, ordering
from shiftledger.operators.conform import deduplicate
from shiftledger.plans import inputs
from shiftledger.schema import BY_DATE_AND_MACHINE
from shiftledger.sources.master_csv import (
    read_csv_records,
    read_master_csv,
    write_master_csv,
)
from shiftledger.sources.store import overwrite_table
from shiftledger.sources.workspace import new_folder


def master_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, union and deduplicate the three report tables, and store the result."""
    return overwrite_table(
        inputs.master(spark, data_dir), new_folder(spark, "master"), "master"
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical master with exact duplicates removed."""
    return inputs.history(spark, data_dir)


def export_master_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the master in date order, and return the raw CSV text of each record."""
    return read_csv_records(spark, _export_master(spark, data_dir))


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the master to CSV and read it back as a DataFrame."""
    return read_master_csv(spark, _export_master(spark, data_dir))


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all master rows, numbered in date order."""
    return ordering.sort_by_date(inputs.master(spark, data_dir))


def preview_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten master rows in date order."""
    return ordering.preview(inputs.master(spark, data_dir))


def master_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master's row count, date range, distinct counts, and total and mean output."""
    return kpis.summary(inputs.master(spark, data_dir))


def summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master's row count and its total and mean output."""
    return master_summary(spark, data_dir).select(
        "registros", "total_piezas", "promedio"
    )


def summary_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max date as strings, skipping deduplication as it cannot affect them."""
    return kpis.summary(inputs.records(spark, data_dir)).select(
        "first_fecha", "last_fecha"
    )


def summary_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of products, machines and workers in the master."""
    summary = kpis.summary(inputs.records(spark, data_dir))
    return summary.select("productos", "maquinas", "operadores")


def _export_master(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_folder(spark, "export")
    master = deduplicate(
        inputs.records(spark, data_dir), BY_DATE_AND_MACHINE, packed=True
    )
    write_master_csv(master, output_dir, arranged=True)
    return output_dir
