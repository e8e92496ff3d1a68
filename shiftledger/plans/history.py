"""Analytical queries over the historical master table."""

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators import (
    dashboard,
    kpis,
    record_quality,
    spellings,
    staffing,
    trends,
)
from shiftledger.plans import inputs
from shiftledger.schema import BY_WORKER
from shiftledger.sources.tables import HISTORY


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of output by source, machine and product, with all subtotals."""
    return dashboard.build_output_cube(inputs.history(spark, data_dir, BY_WORKER))


def top_workers_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's top three workers and their share of its output."""
    return kpis.top_workers_per_machine(inputs.history(spark, data_dir))


def best_machine_per_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine on which each worker produced the most pieces."""
    return kpis.worker_profiles(inputs.history(spark, data_dir)).drop(
        "registros", "promedio"
    )


def daily_machine_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily output per machine with a seven-day rolling mean and running total."""
    return trends.daily_machine_output(inputs.history(spark, data_dir))


def monthly_worker_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's rank per calendar month and the month-over-month change."""
    return trends.monthly_worker_standings(inputs.history(spark, data_dir))


def machine_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more days in each machine's records."""
    return trends.find_idle_periods(HISTORY.read(spark, data_dir))


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose quantity is an outlier for their machine."""
    return record_quality.quantity_outliers(HISTORY.read(spark, data_dir))


def machine_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines recorded under multiple spellings and propose a canonical name for each."""
    return spellings.find_machine_variants(inputs.history(spark, data_dir))


def product_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map historical and current product spellings to canonical names, keeping sizes distinct."""
    return spellings.resolve_products(inputs.master_with_history(spark, data_dir))


def resolve_worker_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map worker name variants to a canonical name so that output aggregates correctly."""
    return spellings.resolve_workers(inputs.history(spark, data_dir))


def staffing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of machines that share regular workers."""
    return staffing.find_staffing_groups(inputs.history(spark, data_dir))
