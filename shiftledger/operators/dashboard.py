"""Cross-tabulations of the master table for dashboards."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.quantities import percent
from shiftledger.operators.kpis import aggregate_output, with_mean
from shiftledger.schema import FIRST_QUARTER
from shiftledger.sources.workspace import stage_as_parquet

CUBE_DIMENSIONS = ("origen", "maquina", "producto")

_WORKER_COLUMN = "_worker"


def build_output_cube(
    master_df: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Aggregate output and distinct worker counts for every grouping set of `dimensions`.

    Null always means "all": a record with a null dimension is excluded from the grouping sets that
    include that dimension.
    """
    measures = {"total_piezas": F.col("cantidad"), "registros": F.lit(1)}
    by_worker_df = master_df.withColumns(
        {_WORKER_COLUMN: F.col("operador"), **measures}
    )
    grouping_set_dfs = []
    for depth in range(len(dimensions), -1, -1):
        by_worker_df = stage_as_parquet(
            by_worker_df.groupBy(*dimensions[:depth], _WORKER_COLUMN).agg(
                *_output_sum_aggs()
            )
        )
        grouping_set_dfs.append(
            _aggregate_subsets_with_last_dimension(by_worker_df, dimensions[:depth])
        )
    cube_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), grouping_set_dfs
    )
    return with_mean(cube_df.filter(F.col("registros") > 0)).select(
        *dimensions, "total_piezas", "registros", "promedio", "operadores"
    )


def _aggregate_subsets_with_last_dimension(
    by_worker_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate every grouping set of `dimensions` that includes the last dimension.

    Partitioning by that dimension and worker lets each task deduplicate workers per cube cell
    locally, which avoids shuffling each row once per grouping set.
    """
    optional_dims = dimensions[:-1]
    required_dims = dimensions[-1:]
    df = (
        by_worker_df.repartition(*required_dims, _WORKER_COLUMN)
        if optional_dims
        else by_worker_df
    )
    for dimension in required_dims:
        df = df.filter(F.col(dimension).isNotNull())
    for dimension in optional_dims:
        df = df.withColumn(
            dimension, F.explode(F.array_distinct(F.array(dimension, F.lit(None))))
        )
    if optional_dims:
        df = df.groupBy(*dimensions, _WORKER_COLUMN).agg(*_output_sum_aggs())
    return df.groupBy(*dimensions).agg(
        *_output_sum_aggs(), F.count(_WORKER_COLUMN).alias("operadores")
    )


def _output_sum_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total_piezas", "registros")]


def machine_output_by_source(
    master_df: DataFrame, source_labels: Sequence[str] = FIRST_QUARTER
) -> DataFrame:
    """Pivot machine output by source, with the percentage change between consecutive sources."""
    source = F.col("origen")

    def sum_quantity_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("cantidad")))

    def pct_change(previous: Column, current: Column) -> Column:
        return F.when(previous > 0, percent(current - previous, previous))

    source_columns = [label.lower() for label in source_labels]
    source_totals = [
        sum_quantity_if(source == label).alias(label.lower()) for label in source_labels
    ]
    other_total = sum_quantity_if(source.isNull() | ~source.isin(*source_labels)).alias(
        "otros"
    )
    pct_changes = [
        pct_change(F.col(a), F.col(b)).alias(f"{b}_change_pct")
        for a, b in pairwise(source_columns)
    ]
    return aggregate_output(master_df, ["maquina"], *source_totals, other_total).select(
        "maquina", *source_columns, "otros", "total_piezas", *pct_changes
    )
