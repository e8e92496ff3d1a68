"""Time series of production output.

Records are aggregated by day or month before any window function is applied. Each window partition
therefore holds at most one row per calendar day, however many records the machine or worker has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.dates import work_day, work_month
from shiftledger.operators.kpis import ranking_order, aggregate_output
from shiftledger.operators.ranking import with_row_number


def with_work_day(master: DataFrame) -> DataFrame:
    return master.withColumn("work_day", work_day(F.col("fecha")))


def aggregate_by_machine_day(master: DataFrame) -> DataFrame:
    """Return total pieces and record count per machine for each valid date with records."""
    return aggregate_output(with_work_day(master), ["maquina", "work_day"]).drop(
        "promedio"
    )


def daily_machine_output(master: DataFrame) -> DataFrame:
    """Return daily output per machine with a seven-calendar-day rolling mean and running total."""
    machine_window = Window.partitionBy("maquina").orderBy("day_no")
    rolling_sum = F.sum("total_piezas").over(
        machine_window.rangeBetween(-6, Window.currentRow)
    )
    return (
        aggregate_by_machine_day(master)
        .withColumn("day_no", F.unix_date("work_day"))
        .withColumns(
            {
                "mean_7_days": rolling_sum / 7,
                "running_piezas": F.sum("total_piezas").over(machine_window),
            }
        )
        .drop("day_no")
    )


def find_idle_periods(master: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least `min_days` between the days on which a machine has records."""
    previous_day = F.lag("work_day").over(
        Window.partitionBy("maquina").orderBy("work_day")
    )
    gaps = aggregate_by_machine_day(master).withColumn("previous_day", previous_day)
    return gaps.select(
        "maquina",
        F.date_add("previous_day", 1).alias("first_idle_day"),
        F.date_sub("work_day", 1).alias("last_idle_day"),
        (F.datediff("work_day", "previous_day") - 1).alias("idle_days"),
    ).filter(F.col("idle_days") >= min_days)


def monthly_worker_standings(master: DataFrame) -> DataFrame:
    """Return each worker's rank per calendar month and the month-over-month change."""
    with_month = master.withColumn("month", F.trunc(work_day(F.col("fecha")), "month"))
    totals = aggregate_output(with_month, ["month", "operador"])
    ranked = with_row_number(
        totals, ranking_order("operador"), "place", within=["month"]
    )

    worker_window = Window.partitionBy("operador").orderBy("month")
    worked_last_month = F.add_months(F.lag("month").over(worker_window), 1) == F.col(
        "month"
    )
    previous_rank = F.when(worked_last_month, F.lag("place").over(worker_window))
    return ranked.withColumn("previous_place", previous_rank).select(
        work_month(F.col("month")).alias("work_month"),
        "operador",
        "total_piezas",
        "registros",
        "place",
        "previous_place",
        (F.col("previous_place") - F.col("place")).alias("places_gained"),
    )
