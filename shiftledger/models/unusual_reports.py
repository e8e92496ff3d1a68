"""Detect anomalous deliveries against per-layout baselines and rank them for review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.dates import work_day
from shiftledger.functions.quantities import null_to_zero
from shiftledger.layouts import LAYOUTS, Layout
from shiftledger.operators.cell_quality import validate_records
from shiftledger.operators.joins import null_safe_join
from shiftledger.operators.ranking import with_row_number
from shiftledger.schema import DELIVERY_KEY
from shiftledger.sources.workspace import stage_as_parquet

# Delivery metrics, each mapped to the minimum standard deviation used for its z-score.
METRIC_MIN_STDDEVS = {
    "size": 0.1,
    "quantity_level": 0.05,
    "quantity_spread": 0.05,
    "lateness": 0.5,
}
# Per-delivery counts of lines with each type of data quality error.
ERROR_METRICS = (
    "bad_dates",
    "bad_quantities",
    "negative_quantities",
    "missing_names",
    "unknown_names",
)

_NAME_COLUMNS = ("producto", "maquina", "operador")
_IQR_IN_SIGMAS = 1.349


def compute_delivery_metrics(
    raw_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Compute `lines` and the metrics in `METRIC_MIN_STDDEVS` and `ERROR_METRICS` per delivery."""
    lines_df = stage_as_parquet(validate_records(raw_df, layouts).drop("raw"))
    log_quantity = F.when(F.col("cantidad") > 0, F.log("cantidad"))
    delay_days = F.datediff(F.col("received_at").cast("date"), work_day(F.col("fecha")))
    has_missing_name = F.col("no_product") | F.col("no_machine") | F.col("no_worker")
    deliveries_df = lines_df.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("lines"),
        F.log(F.count("*")).alias("size"),
        F.avg(log_quantity).alias("quantity_level"),
        F.stddev_samp(log_quantity).alias("quantity_spread"),
        F.avg(F.asinh(delay_days)).alias("lateness"),
        F.count_if("bad_date").alias("bad_dates"),
        F.count_if("bad_quantity").alias("bad_quantities"),
        F.count_if("negative_quantity").alias("negative_quantities"),
        F.count_if(has_missing_name).alias("missing_names"),
    )
    metrics_df = deliveries_df.join(
        _count_unknown_names(lines_df), list(DELIVERY_KEY), "left"
    )
    return metrics_df.fillna({"unknown_names": 0})


def fit_baselines(metrics_df: DataFrame) -> DataFrame:
    """Compute the metric quartiles and error rates for each layout."""
    quartiles = [
        F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"usual_{name}")
        for name in METRIC_MIN_STDDEVS
    ]
    error_rates = [
        (F.sum(name) / F.sum("lines")).alias(f"usual_{name}") for name in ERROR_METRICS
    ]
    return metrics_df.groupBy("layout").agg(*quartiles, *error_rates)


def score_deliveries(
    metrics_df: DataFrame, baselines_df: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Rank deliveries by anomaly `score`, the largest z-score across their metrics.

    `reason` names the highest-scoring metric, and `is_unusual` flags scores above `threshold`.
    """
    z_scores = {
        name: _metric_z_score(name, min_stddev)
        for name, min_stddev in METRIC_MIN_STDDEVS.items()
    }
    z_scores |= {name: _error_rate_z_score(name) for name in ERROR_METRICS}
    top_anomaly = F.greatest(
        *(
            F.struct(null_to_zero(z_score).alias("score"), F.lit(name).alias("reason"))
            for name, z_score in z_scores.items()
        )
    )
    scored_df = (
        null_safe_join(metrics_df, baselines_df, ["layout"], "left")
        .withColumn("oddest", top_anomaly)
        .select(
            *DELIVERY_KEY,
            "lines",
            F.round("oddest.score", 6).alias("score"),
            "oddest.reason",
        )
        .withColumn("is_unusual", F.col("score") > threshold)
    )
    return with_row_number(scored_df, [F.desc("score"), *DELIVERY_KEY], "place")


def _count_unknown_names(lines_df: DataFrame) -> DataFrame:
    """Count occurrences of names unique to each delivery, divided by the number of name columns."""

    def is_constant(column: str) -> Column:
        has_no_nulls = F.count(column) == F.count("*")
        return (F.count(column) == 0) | (
            has_no_nulls & (F.min(column) == F.max(column))
        )

    # Partial aggregation emits one fixed-width row per name, however many deliveries use it.
    usage_df = (
        lines_df.unpivot(list(DELIVERY_KEY), list(_NAME_COLUMNS), "field", "name")
        .groupBy("field", "name", "layout")
        .agg(
            F.min("report_id").alias("report_id"),
            F.min("received_at").alias("received_at"),
            F.count("*").alias("count"),
            (is_constant("report_id") & is_constant("received_at")).alias("alone"),
        )
    )
    names_df = usage_df.groupBy("field", "name").agg(
        (F.every("alone") & (F.count("*") == 1)).alias("alone"),
        F.min(F.struct(*DELIVERY_KEY, "count")).alias("use"),
    )
    return (
        names_df.filter("alone")
        .select("use.*")
        .groupBy(*DELIVERY_KEY)
        .agg((F.sum("count") / len(_NAME_COLUMNS)).alias("unknown_names"))
    )


def _metric_z_score(metric: str, min_stddev: float) -> Column:
    """Return the absolute robust z-score, based on the median and interquartile range.

    The standard deviation is scaled up for unusually short deliveries to allow for sampling error.
    """
    q1, median, q3 = (F.col(f"usual_{metric}")[index] for index in range(3))
    stddev = F.greatest((q3 - q1) / _IQR_IN_SIGMAS, F.lit(min_stddev))
    if metric != "size":
        variance_scale = F.exp(F.col("usual_size")[1]) / F.col("lines")
        stddev *= F.sqrt(F.greatest(variance_scale, F.lit(1.0)))
    return F.abs(F.col(metric) - median) / stddev


def _error_rate_z_score(metric: str) -> Column:
    """Return the signed z-score of an error rate against its baseline.

    The arcsine transform stabilizes the variance so that it depends only on the line count.
    """
    observed_rate = F.col(metric) / F.col("lines")
    baseline_rate = F.col(f"usual_{metric}")
    return (
        2
        * F.sqrt("lines")
        * (F.asin(F.sqrt(observed_rate)) - F.asin(F.sqrt(baseline_rate)))
    )
