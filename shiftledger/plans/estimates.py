"""Queries based on sketches, sampling or fitted models, which have no exact expected result."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftledger.functions.dates import local_time
from shiftledger.models import schedules, unusual_reports, worker_effects
from shiftledger.models.forecast import backtest_forecast
from shiftledger.models.imputation import impute_quantities
from shiftledger.models.reject_risk import predict_reject_risk
from shiftledger.operators import sampling, sketches
from shiftledger.operators.ranges import range_partition
from shiftledger.plans import inputs
from shiftledger.schema import BY_LINE
from shiftledger.sources.store import overwrite_table
from shiftledger.sources.tables import HISTORY
from shiftledger.sources.workspace import checkpoint, new_folder


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct names and records per source and overall from stored HLL sketches."""
    source_sketches = sketches.build_hll_sketches(HISTORY.read(spark, data_dir))
    stored_sketches = overwrite_table(
        source_sketches, new_folder(spark, "distinct"), "sketches"
    )
    return sketches.estimate_distinct(stored_sketches)


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, middle and upper quantiles of record quantity for each machine."""
    return sketches.estimate_quantity_quantiles(HISTORY.read(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 0.5% of the report lines."""
    return sketches.find_frequent_values(inputs.records(spark, data_dir), "producto")


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 2% sample, stratified by source, to audit against the plants' logs."""
    return sampling.audit_sample(inputs.history(spark, data_dir))


def worker_machine_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate separate worker and machine effects on output, for a fair comparison."""
    return worker_effects.worker_machine_effects(inputs.history(spark, data_dir))


def impute_missing_quantity(
    spark: SparkSession, data_dir: str, held_out_from: str = "2026-03-15"
) -> DataFrame:
    """Impute layout A's unparseable quantities and predict a holdout set to evaluate the model."""
    lines = inputs.current_raw(spark, data_dir, "A")
    output_dir = new_folder(spark, "imputation")
    return impute_quantities(lines, local_time(held_out_from), output_dir).predictions


def predict_high_rejects(
    spark: SparkSession, data_dir: str, scored_from: str = "2026-03-01"
) -> DataFrame:
    """Train on earlier layout C lines and score later ones for the risk of over 5% rejects."""
    lines = inputs.current_raw(spark, data_dir, "C")
    output_dir = new_folder(spark, "reject-risk")
    return predict_reject_risk(lines, local_time(scored_from), output_dir).predictions


def forecast_machine_output(
    spark: SparkSession,
    data_dir: str,
    start: datetime.date = datetime.date(2025, 12, 8),
) -> DataFrame:
    """Backtest a two-week forecast of daily output per machine, trained on data before `start`."""
    output_dir = new_folder(spark, "forecast")
    return backtest_forecast(
        inputs.history(spark, data_dir), start, output_dir
    ).predictions


def cluster_machine_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign machines to four clusters based on their weekly working pattern."""
    profiles = schedules.build_weekday_profiles(inputs.history(spark, data_dir))
    clustered = schedules.cluster_schedules(profiles, new_folder(spark, "schedules"))
    return clustered.select("maquina", "registros", "cluster_no")


def flag_unusual_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all deliveries by deviation from their layout's baseline, with the reason."""
    lines = range_partition(
        inputs.cells(spark, data_dir).drop("source_label"), BY_LINE
    ).distinct()
    delivery_metrics = checkpoint(unusual_reports.compute_delivery_metrics(lines))
    baselines = overwrite_table(
        unusual_reports.fit_baselines(delivery_metrics),
        new_folder(spark, "unusual"),
        "norms",
    )
    return unusual_reports.score_deliveries(delivery_metrics, baselines)
