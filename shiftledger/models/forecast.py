"""Forecast each machine's daily output."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.quantities import null_to_zero
from shiftledger.models.evaluation import EvaluationResult, report_metrics
from shiftledger.operators.trends import aggregate_by_machine_day
from shiftledger.sources.store import overwrite_table

BASELINE_WEEKS = 4
WEEKLY_DECAY = 0.95


def forecast_output(
    master_df: DataFrame, start_date: datetime.date, days: int = 14
) -> DataFrame:
    """Forecast `days` days from `start_date` for each machine active in the preceding four weeks.

    Machines follow weekly schedules, so `forecast` is the exponentially weighted mean for the same
    weekday over all prior weeks in which the machine has records. Recent weeks weigh more, and
    missing days count as 0. `baseline` is the unweighted daily mean of the last four weeks, and
    `actual` is the output recorded in the master table for that day.
    """
    offset = F.col("offset")
    pieces = F.col("total_piezas")
    lag_weeks = F.when(offset < 0, F.floor((-offset - 1) / 7))
    weight = F.pow(WEEKLY_DECAY, lag_weeks)

    def sum_weighted_pieces(weekday: int) -> Column:
        return F.sum(F.when(F.pmod(offset, 7) == weekday, pieces * weight))

    horizon_entry = F.when(offset.between(0, days - 1), F.struct(offset, pieces))
    machine_stats_df = (
        aggregate_by_machine_day(master_df)
        .withColumn("offset", F.datediff("work_day", F.lit(start_date)))
        .groupBy("maquina")
        .agg(
            F.sum(F.when(offset.between(-7 * BASELINE_WEEKS, -1), pieces)).alias(
                "recent"
            ),
            F.array(*map(sum_weighted_pieces, range(7))).alias("by_weekday"),
            F.collect_set(weight).alias("week_weights"),
            F.map_from_entries(F.collect_list(horizon_entry)).alias("actuals"),
        )
        .filter(F.col("recent").isNotNull())
    )

    total_weight = F.aggregate(
        F.sort_array("week_weights"), F.lit(0.0), lambda acc, x: acc + x
    )
    return machine_stats_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    ).select(
        "maquina",
        F.date_add(F.lit(start_date), offset).alias("work_day"),
        null_to_zero(F.try_element_at("actuals", offset)).alias("actual"),
        (F.col("recent") / (7 * BASELINE_WEEKS)).alias("baseline"),
        F.greatest(F.get("by_weekday", offset % 7) / total_weight, F.lit(0.0)).alias(
            "forecast"
        ),
    )


def backtest_forecast(
    master_df: DataFrame, start_date: datetime.date, output_dir: str, days: int = 14
) -> EvaluationResult:
    """Backtest against actuals in the master table, and write `forecasts` and `metrics`."""
    forecasts_df = overwrite_table(
        forecast_output(master_df, start_date, days), output_dir, "forecasts"
    )

    def compute_rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("actual"), 2)))

    metrics_df = forecasts_df.agg(
        compute_rmse("forecast").alias("forecast_error"),
        compute_rmse("baseline").alias("baseline_error"),
    )
    return report_metrics(forecasts_df, metrics_df, output_dir)
