"""Groups of machines connected by shared regular workers."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.operators.components import with_component
from shiftledger.operators.joins import null_safe_join
from shiftledger.operators.kpis import aggregate_output
from shiftledger.sources.workspace import checkpoint


def find_staffing_groups(
    master: DataFrame, min_records: int = 5, min_share: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Find the connected components of machines that share regular workers.

    A worker is a regular on a machine if they have at least `min_records` records on it and those
    make up at least `min_share` of all their records.
    """
    pairs = aggregate_output(master, ["maquina", "operador"]).select(
        "maquina", "operador", "registros"
    )
    worker_totals = pairs.groupBy("operador").agg(
        F.sum("registros").alias("worker_registros")
    )
    record_count = F.col("registros")
    is_regular = (record_count >= min_records) & (
        record_count * min_share.denominator
        >= F.col("worker_registros") * min_share.numerator
    )
    pairs = checkpoint(
        null_safe_join(pairs, worker_totals, ["operador"]).select(
            "maquina", "operador", is_regular.alias("is_regular")
        )
    )

    # A worker is a regular on at most 1 / min_share machines. An edge from each to the first by
    # name connects them all, and counting only the self-loop counts the worker once per group.
    first_machine = F.min("maquina").over(Window.partitionBy("operador"))
    edges = pairs.filter("is_regular").select(
        F.col("maquina").alias("src"), first_machine.alias("dst")
    )
    regular_counts = edges.filter(F.col("src") == F.col("dst")).select(
        F.col("src").alias("maquina"), F.lit(1).alias("regulars")
    )
    machines = (
        pairs.select("maquina", F.lit(0).alias("regulars"))
        .unionByName(regular_counts)
        .groupBy("maquina")
        .agg(F.sum("regulars").alias("regulars"))
    )

    machine_components = checkpoint(with_component(machines, F.col("maquina"), edges))
    group_stats = machine_components.groupBy("component").agg(
        F.min("maquina").alias("group_name"),
        F.count("*").alias("group_maquinas"),
        F.sum("regulars").alias("group_operadores"),
    )
    return null_safe_join(machine_components, group_stats, ["component"]).drop(
        "component", "regulars"
    )
