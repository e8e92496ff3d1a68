"""Stream deduplication and incremental updates to stored totals."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.sources.store import KeyedTable
from shiftledger.sources.workspace import stage_as_parquet


def track_seen_keys(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key in each batch, with `is_new` set if no earlier batch had that key.

    A streaming `dropDuplicates` would send all duplicates of a row to one task, whereas an
    aggregation combines them before the shuffle. A replayed batch keeps its original timestamp.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    timestamped = df.withColumn("batch_time", F.current_timestamp())
    return timestamped.groupBy(*key).agg(is_new.alias("is_new"), *aggregates)


def deduplicate_stream(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `columns` once, in the batch where it first appears."""
    return track_seen_keys(df, columns).filter("is_new").drop("is_new")


def apply_increments(
    table: KeyedTable,
    increments: DataFrame,
    batch_no: int,
    **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Return the updated table rows for the keys in `increments`, which is evaluated only once.

    Non-key columns are summed unless `agg_funcs` specifies another aggregate function for them.
    """
    increments = stage_as_parquet(increments.select(*table.schema.names))
    stored = table.read(before=batch_no, among=increments.select(*table.key))
    value_cols = [name for name in table.schema.names if name not in table.key]
    return (
        stored.unionByName(increments)
        .groupBy(*table.key)
        .agg(*(agg_funcs.get(name, F.sum)(name).alias(name) for name in value_cols))
    )
