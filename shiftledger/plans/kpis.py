"""Machine, worker and product KPIs for the current reports."""

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators import dashboard, kpis, rejects
from shiftledger.plans import inputs
from shiftledger.schema import FIRST_QUARTER
from shiftledger.sources.workspace import checkpoint


def kpi_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pieces per machine with rank, share of total and output relative to the maximum."""
    return kpis.machine_kpis(inputs.master(spark, data_dir))


def machine_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total pieces across all named machines."""
    return kpis.grand_total(_machine_totals(spark, data_dir))


def machine_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's percentage of the grand total."""
    shares = kpis.with_shares(checkpoint(_machine_totals(spark, data_dir)))
    return shares.select("maquina", "total_piezas", "share_pct")


def machine_relative_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's output scaled to a maximum of 30, for bar charts."""
    shares = kpis.with_shares(checkpoint(_machine_totals(spark, data_dir)))
    return shares.select("maquina", "total_piezas", "relative_output")


def sort_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank machines by total output in descending order."""
    ranked = kpis.rank_by_total(_machine_totals(spark, data_dir), "maquina")
    return ranked.select("place", "maquina", "total_piezas").orderBy("place")


def machine_output_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's January, February and March output with month-over-month changes."""
    return dashboard.machine_output_by_source(inputs.master(spark, data_dir))


def kpi_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pieces per product with rank and cumulative share."""
    return kpis.product_kpis(inputs.master(spark, data_dir))


def kpi_by_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total pieces, record count and mean output per worker."""
    return kpis.aggregate_output(inputs.master(spark, data_dir), ["operador"])


def worker_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all workers by total pieces produced."""
    return kpis.worker_ranking(inputs.master(spark, data_dir))


def top_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worker with the highest output and their KPIs."""
    return kpis.get_top_worker(inputs.master(spark, data_dir))


def top_worker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top worker, their KPIs and their highest-output machine."""
    return kpis.top_worker_profile(inputs.master(spark, data_dir))


def top_worker_best_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top worker's highest-output machine and the pieces they produced on it."""
    return top_worker_profile(spark, data_dir).select(
        "best_maquina", "best_maquina_piezas"
    )


def top_worker_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top worker's output in January, February and March."""
    return kpis.top_worker_by_origin(inputs.master(spark, data_dir))


def top_worker_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all master records for the top worker."""
    return kpis.top_worker_rows(inputs.master(spark, data_dir))


def sort_by_label_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output for the January, February and March sources, in calendar order."""
    return kpis.filter_and_sort_by_labels(
        kpis.aggregate_output(inputs.master(spark, data_dir), ["origen"]), FIRST_QUARTER
    )


def reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reject rate per machine, product and worker, and overall."""
    return rejects.reject_rates(_inspection_counts(spark, data_dir))


def reject_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's daily reject rate, flagging values above the three-sigma limit."""
    return rejects.control_chart(_inspection_counts(spark, data_dir))


def _machine_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.aggregate_output(inputs.master(spark, data_dir), ["maquina"])


def _inspection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects.inspection_counts(inputs.current_raw(spark, data_dir, "C"))
