"""Row numbers, running totals and exact quantiles computed in parallel within each group.

A window function processes each group in a single task, or the whole table if there are no groups.
This module range-partitions the rows instead, so a large group spans many tasks. Each partition is
numbered independently and then offset by the sizes of the preceding partitions.
"""

import json
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.partitions import row_index_in_partition
from shiftledger.operators.joins import null_safe_join
from shiftledger.sources.workspace import checkpoint

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number in the given order, restarting for each `within` group."""
    partitioned = _sorted_range_partitions(df, order_by, within)
    row_number = F.col("_before") + F.col("_index") - F.col("_first_index") + 1
    return _with_partition_offsets(partitioned, F.lit(1), within).select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    order_by: SortOrder,
    value_col: str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of integer `value_col` as `output_col`, and its sum as `group_total`."""
    partitioned = _sorted_range_partitions(df, order_by, within)
    partition_window = Window.partitionBy("_slice", *within).orderBy("_index")
    partial_sums = partitioned.withColumn(
        output_col, F.sum(value_col).over(partition_window)
    )
    return _with_partition_offsets(partial_sums, F.col(value_col), within).select(
        *df.columns,
        (F.col("_before") + F.col(output_col)).alias(output_col),
        "group_total",
    )


def top_rows(
    df: DataFrame, order_by: SortOrder, top_n: int, output_col: str
) -> DataFrame:
    """Return the first `top_n` rows with row numbers. Each task emits only its local top rows."""
    limited = (
        df.orderBy(*order_by).limit(top_n).coalesce(1).sortWithinPartitions(*order_by)
    )
    return limited.withColumn(output_col, row_index_in_partition() + 1)


def top_rows_per_group(
    df: DataFrame,
    order_by: SortOrder,
    top_n: int,
    output_col: str,
    within: Sequence[str],
) -> DataFrame:
    """Return the first `top_n` rows per group. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= top_n)


def exact_quantiles(
    frequencies: DataFrame,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    within: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the value at rank ceil(q * n) for each quantile q and each group of n values.

    `frequencies` has one row for each group and distinct value, with its `count`.
    """
    cumulative = with_running_total(
        frequencies, [value_col], "count", "reached", within
    )

    def quantile(q: Fraction) -> Column:
        reaches_rank = (
            F.col("reached") * q.denominator >= F.col("group_total") * q.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value_col)))

    quantile_aggs = [quantile(q).alias(name) for name, q in quantiles.items()]
    return cumulative.groupBy(*within).agg(*quantile_aggs, *extra_aggs)


def _sorted_range_partitions(
    df: DataFrame, order_by: SortOrder, within: Sequence[str]
) -> DataFrame:
    """Range-partition and sort, then checkpoint so the sampled range bounds cannot change."""
    ordered = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    id_columns = {"_slice": F.spark_partition_id(), "_index": row_index_in_partition()}
    return checkpoint(ordered.withColumns(id_columns))


def _with_partition_offsets(
    partitioned: DataFrame, weight: Column, within: Sequence[str]
) -> DataFrame:
    """Add each group's weight in preceding partitions, total weight and local start index."""
    sizes = partitioned.groupBy("_slice", *within).agg(
        F.sum(weight).alias("_weight"), F.min("_index").alias("_first_index")
    )
    if not within:
        return partitioned.withColumns(_global_partition_offsets(sizes))
    window = Window.partitionBy(*within)
    offset = F.sum("_weight").over(window.orderBy("_slice")) - F.col("_weight")
    offsets = sizes.withColumns(
        {"_before": offset, "group_total": F.sum("_weight").over(window)}
    )
    return null_safe_join(partitioned, offsets, ["_slice", *within])


def _global_partition_offsets(sizes: DataFrame) -> dict[str, Column]:
    """Compute offsets on the driver, collecting only one number per shuffle partition."""
    weights = dict(sizes.select("_slice", "_weight").collect())
    ordered_weights = (
        weights.get(index, 0) for index in range(max(weights, default=0) + 1)
    )
    *prefix_sums, total = accumulate(ordered_weights, initial=0)
    offsets = F.from_json(F.lit(json.dumps(prefix_sums)), "array<bigint>")
    return {
        "_before": F.get(offsets, "_slice"),
        "_first_index": F.lit(0),
        "group_total": F.lit(total).cast("long"),
    }
