"""Helpers for partition-local row indexes and repartitioning compute-heavy workloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_index_in_partition() -> Column:
    """Return the zero-based index stored in the lower 33 bits of `monotonically_increasing_id`."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so AQE cannot coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
