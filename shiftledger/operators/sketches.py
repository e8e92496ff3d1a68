"""Bounded-size sketches that approximate metrics that are expensive to compute exactly."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.quantities import null_to_zero
from shiftledger.schema import MASTER_COLUMNS

# 2^14 registers: about 8 kB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_DISTINCT_COUNT_COLUMNS = {
    "productos": "producto",
    "maquinas": "maquina",
    "operadores": "operador",
}
_SKETCH_COLUMNS = (*_DISTINCT_COUNT_COLUMNS, "registros")


def build_hll_sketches(master: DataFrame) -> DataFrame:
    """Compute each source's row count and HyperLogLog sketches of its names and full records."""

    def build_sketch(value: Column) -> Column:
        return F.hll_sketch_agg(value, SKETCH_BITS)

    # Hash the values first because sketches ignore empty strings. The hash function ignores nulls,
    # so the record hash also includes a null flag for each column.
    name_sketches = [
        build_sketch(F.when(F.col(column).isNotNull(), F.xxhash64(column))).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    row_hash = F.xxhash64(
        *MASTER_COLUMNS, *(F.col(column).isNull() for column in MASTER_COLUMNS)
    )
    return master.groupBy("origen").agg(
        F.count("*").alias("rows_read"),
        *name_sketches,
        build_sketch(row_hash).alias("registros"),
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per source, plus an overall row with a null `origen`."""
    overall = sketches.agg(
        null_to_zero(F.sum("rows_read")).alias("rows_read"),
        *(F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
    )
    return sketches.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: F.hll_sketch_estimate(name) for name in _SKETCH_COLUMNS}
    )


def estimate_quantity_quantiles(
    master: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantity quantiles per machine, with relative rank error of at most `rank_error`."""
    estimates = F.percentile_approx(
        "cantidad", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        master.filter(F.col("maquina").isNotNull())
        .groupBy("maquina")
        .agg(
            F.count("*").alias("rows_read"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_frequent_values(
    df: DataFrame, column: str, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find the values that occur in at least `min_share` of the non-null rows, in a single pass.

    Counts are accurate to within `error` times the non-null row count. Values whose share is within
    2 * `error` of `min_share` may also be returned.
    """
    threshold = min_share - error
    if not 0 < error < threshold:
        raise ValueError("error must be positive and below half of min_share")
    top_k = math.ceil(1 / (threshold - error))
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
    num_counters = math.ceil(4 / error)
    estimates = df.agg(
        F.call_function(
            "approx_top_k", F.col(column), F.lit(top_k), F.lit(num_counters)
        ).alias("top"),
        F.count(column).alias("rows_read"),
    )
    return estimates.select(
        F.inline("top").alias(column, "estimated_rows"), "rows_read"
    ).filter(
        F.col(column).isNotNull()
        & (F.col("estimated_rows") >= F.col("rows_read") * threshold)
    )
