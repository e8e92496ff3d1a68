"""Metrics for rejected pieces, which cannot be derived from the master's net quantity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.dates import parse_date
from shiftledger.functions.names import normalize_machine, normalize_product
from shiftledger.functions.quantities import coerce_numeric, percent

RATE_DIMENSIONS = ("maquina", "producto", "operador", "total")


def inspection_counts(raw: DataFrame) -> DataFrame:
    """Clean raw records that have both counts, keeping `aprobada` and `rechazada` separate."""
    return raw.withColumns(
        {
            "work_day": parse_date(F.col("fecha")),
            "producto": normalize_product(F.col("producto")),
            "maquina": normalize_machine(F.col("maquina")),
            "aprobada": coerce_numeric(F.col("cantidad")),
            "rechazada": coerce_numeric(F.col("rechazada")),
        }
    ).drop("fecha", "cantidad")


def reject_rates(counts: DataFrame) -> DataFrame:
    """Compute the percentage of rejected pieces per machine, product and worker, and overall."""
    unpivoted = counts.withColumn("total", F.lit("total")).unpivot(
        ["aprobada", "rechazada"], list(RATE_DIMENSIONS), "dimension", "member"
    )
    totals = unpivoted.groupBy("dimension", "member").agg(
        F.count("member").alias("registros"),
        F.sum("aprobada").alias("aprobadas"),
        F.sum("rechazada").alias("rechazadas"),
    )
    inspected = F.col("aprobadas") + F.col("rechazadas")
    return totals.filter(F.col("registros") > 0).withColumn(
        "reject_pct", F.when(inspected > 0, percent(F.col("rechazadas"), inspected))
    )


def control_chart(counts: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Build a p-chart of each machine's daily reject rate against its own upper control limit."""
    aprobada = F.col("aprobada")
    rechazada = F.col("rechazada")
    is_valid = (
        F.col("maquina").isNotNull()
        & F.col("work_day").isNotNull()
        & (F.least(aprobada, rechazada) >= 0)
    )
    daily_totals = counts.groupBy("maquina", "work_day").agg(
        F.sum(F.when(is_valid, aprobada + rechazada)).alias("inspected"),
        F.sum(F.when(is_valid, rechazada)).alias("rechazadas"),
    )
    inspected = F.col("inspected")
    rechazadas = F.col("rechazadas")
    rate = F.col("machine_rate")
    machine_window = Window.partitionBy("maquina")
    overall_rate = F.sum(rechazadas).over(machine_window) / F.sum(inspected).over(
        machine_window
    )
    return (
        daily_totals.filter(inspected > 0)
        .withColumn("reject_rate", rechazadas / inspected)
        .withColumn("machine_rate", overall_rate)
        .withColumn(
            "upper_limit", rate + sigmas * F.sqrt(rate * (1 - rate) / inspected)
        )
        .withColumn("out_of_control", F.col("reject_rate") > F.col("upper_limit"))
    )
