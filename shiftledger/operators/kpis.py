"""Output KPIs per machine, worker and product. Names match exactly; ties sort by name ascending."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.quantities import null_to_zero, percent
from shiftledger.operators.ranking import (
    top_rows_per_group,
    with_row_number,
    with_running_total,
)
from shiftledger.schema import FIRST_QUARTER

# The `relative_output` value assigned to the machine with the highest output.
RELATIVE_SCALE = 30

_METRIC_COLUMNS = ("total_piezas", "registros", "promedio")


def rollup(master: DataFrame) -> DataFrame:
    """Pre-aggregate the master by worker, machine and source, with record counts in `registros`.

    The result can replace the master in queries that only aggregate output by those three keys.
    """
    return master.groupBy("operador", "maquina", "origen").agg(
        F.sum("cantidad").alias("cantidad"), F.count("*").alias("registros")
    )


def aggregate_output(
    master: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute total pieces, record count and mean per group, excluding rows with a null key."""
    # Drop null-key groups by their zero record count. A filter on the keys would be pushed down
    # below the cleaning step that produces them, causing every name to be cleaned twice.
    keys_not_null = reduce(and_, (F.col(key).isNotNull() for key in keys))
    totals = master.groupBy(*keys).agg(
        F.sum("cantidad").alias("total_piezas"),
        _count_records(master, keys_not_null),
        *extra_aggs,
    )
    return with_mean(totals.filter(F.col("registros") > 0))


def with_mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn("promedio", F.try_divide("total_piezas", "registros"))


def ranking_order(key: str) -> list[Column]:
    """Return the sort order for all rankings: total pieces descending, then `key` ascending."""
    return [F.desc("total_piezas"), F.asc(key)]


def rank_by_total(totals: DataFrame, key: str) -> DataFrame:
    """Add a unique, 1-based rank as `place`."""
    return with_row_number(totals, ranking_order(key), "place")


def summary(master: DataFrame) -> DataFrame:
    """Return one row of summary metrics. Dates compare as strings, and distinct counts are exact.

    All metrics are derived from per-column value counts, computed in a single pass.
    """
    value_counts = (
        master.unpivot(
            "cantidad", ["fecha", "producto", "maquina", "operador"], "field", "value"
        )
        .groupBy("field", "value")
        .agg(F.count("*").alias("registros"), F.sum("cantidad").alias("piezas"))
    )

    def for_field(field: str, column: str = "value") -> Column:
        return F.when(F.col("field") == field, F.col(column))

    return with_mean(
        value_counts.agg(
            null_to_zero(F.sum(for_field("fecha", "registros"))).alias("registros"),
            F.min(for_field("fecha")).alias("first_fecha"),
            F.max(for_field("fecha")).alias("last_fecha"),
            F.count(for_field("producto")).alias("productos"),
            F.count(for_field("maquina")).alias("maquinas"),
            F.count(for_field("operador")).alias("operadores"),
            null_to_zero(F.sum(for_field("fecha", "piezas"))).alias("total_piezas"),
        )
    )


def machine_kpis(master: DataFrame) -> DataFrame:
    """Compute each machine's output, rank, share of the total and output relative to the best."""
    ranked = rank_by_total(aggregate_output(master, ["maquina"]), "maquina")
    return with_shares(ranked.select("maquina", "place", *_METRIC_COLUMNS))


def grand_total(totals: DataFrame) -> DataFrame:
    return totals.agg(null_to_zero(F.sum("total_piezas")).alias("grand_total"))


def with_shares(totals: DataFrame, scale: int = RELATIVE_SCALE) -> DataFrame:
    """Express each total relative to the sum (`share_pct`) and the maximum (`relative_output`)."""
    total = F.col("total_piezas")
    max_total = totals.agg(F.max(total)).scalar()
    return totals.withColumn("grand_total", grand_total(totals).scalar()).withColumns(
        {
            "share_pct": percent(total, F.col("grand_total")),
            "relative_output": (F.try_divide(total, max_total) * scale).cast("long"),
        }
    )


def product_kpis(master: DataFrame) -> DataFrame:
    """Compute each product's output, rank and cumulative share for a Pareto chart."""
    totals = aggregate_output(
        master, ["producto"], F.count_distinct("maquina").alias("maquinas")
    )
    running_totals = with_running_total(
        rank_by_total(totals, "producto"), ["place"], "total_piezas", "running_piezas"
    )
    return running_totals.select(
        "producto",
        "place",
        *_METRIC_COLUMNS,
        "maquinas",
        percent(F.col("total_piezas"), F.col("group_total")).alias("share_pct"),
        percent(F.col("running_piezas"), F.col("group_total")).alias("cumulative_pct"),
    )


def worker_ranking(master: DataFrame) -> DataFrame:
    ranked = rank_by_total(aggregate_output(master, ["operador"]), "operador")
    return ranked.select("operador", "place", *_METRIC_COLUMNS)


def get_top_worker(master: DataFrame) -> DataFrame:
    """Return the metrics of the highest-output worker, or no rows if the master has no workers."""
    return (
        aggregate_output(master, ["operador"])
        .orderBy(*ranking_order("operador"))
        .limit(1)
    )


def top_worker_rows(master: DataFrame) -> DataFrame:
    return master.filter(
        F.col("operador") == get_top_worker(master).select("operador").scalar()
    )


def top_worker_profile(master: DataFrame) -> DataFrame:
    """Compute the top worker's metrics and best machine in a single pass over the master."""
    top_worker = worker_profiles(master).orderBy(*ranking_order("operador")).limit(1)
    return top_worker.select(
        "operador", *_METRIC_COLUMNS, "best_maquina", "best_maquina_piezas"
    )


def top_worker_by_origin(
    master: DataFrame, labels: Sequence[str] = FIRST_QUARTER
) -> DataFrame:
    """Compute the top worker's output for each listed source they appear in, in a single pass."""
    by_source = master.groupBy("operador", "origen").agg(
        F.sum("cantidad").alias("piezas"),
        _count_records(master, F.col("operador").isNotNull()),
    )
    source_metrics = F.when(
        F.col("origen").isin(*labels), F.struct("origen", "piezas", "registros")
    )
    top_worker = (
        by_source.filter(F.col("registros") > 0)
        .groupBy("operador")
        .agg(
            F.sum("piezas").alias("total_piezas"),
            F.collect_list(source_metrics).alias("sources"),
        )
        .orderBy(*ranking_order("operador"))
        .limit(1)
    )
    sources = top_worker.select("operador", F.inline_outer("sources"))
    return filter_and_sort_by_labels(sources, labels).select(
        "origen", "label_no", "operador", "piezas", "registros"
    )


def filter_and_sort_by_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Keep rows whose `origen` is in `labels`, sorted by its position in the list (`label_no`)."""
    label_no = F.array_position(F.lit(list(labels)), F.col("origen")).cast("int")
    return (
        df.withColumn("label_no", label_no)
        .filter(F.col("label_no") > 0)
        .orderBy("label_no")
    )


def worker_profiles(master: DataFrame) -> DataFrame:
    """Compute each worker's output, machine count and highest-output machine."""
    per_machine = master.groupBy("operador", "maquina").agg(
        F.sum("cantidad").alias("piezas"),
        _count_records(master, F.col("operador").isNotNull()),
    )
    candidate = F.struct(
        F.bitwise_not("piezas").alias("most_first"), "maquina", "piezas"
    )
    best_machine = F.min(F.when(F.col("maquina").isNotNull(), candidate))
    profiles = per_machine.groupBy("operador").agg(
        F.sum("piezas").alias("total_piezas"),
        F.sum("registros").alias("registros"),
        F.count("maquina").alias("maquinas"),
        best_machine["maquina"].alias("best_maquina"),
        best_machine["piezas"].alias("best_maquina_piezas"),
    )
    return with_mean(profiles.filter(F.col("registros") > 0))


def top_workers_per_machine(master: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each machine's top workers, with their share of the output of all its workers."""
    totals = aggregate_output(master, ["maquina", "operador"])
    machine_totals = totals.groupBy("maquina").agg(
        F.sum("total_piezas").alias("machine_piezas")
    )
    top_workers = top_rows_per_group(
        totals, ranking_order("operador"), top_n, "place", ["maquina"]
    )
    share = percent(F.col("total_piezas"), F.col("machine_piezas"))
    return top_workers.join(machine_totals, "maquina").select(
        "maquina", "place", "operador", *_METRIC_COLUMNS, share.alias("share_pct")
    )


def _count_records(master: DataFrame, condition: Column) -> Column:
    """Count the records that meet `condition`, in either the master or its `rollup`."""
    weight = F.col("registros") if "registros" in master.columns else F.lit(1)
    return F.sum(F.when(condition, weight).otherwise(0)).alias("registros")
