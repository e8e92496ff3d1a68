"""Range partitioning that co-locates duplicates and clusters rows for writing in one shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_MIN_ROWS = 20_000
MAX_HOT_KEYS = 1_000

_SAMPLE_FRACTION = 0.001


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by`, nulls last, so grouping by those columns needs no shuffle.

    Adjacent input rows mostly stay together, so they compress far better than with hash
    partitioning. Rows duplicated enough to skew a partition are found by sampling and deduplicated
    first. All other duplicates are kept. `df` is read three times, so stage it if it is expensive.
    """
    row_hash = F.xxhash64(*df.columns)
    counts = df.sample(_SAMPLE_FRACTION, seed=0).groupBy(row_hash).count()
    hot_keys = counts.filter(
        F.col("count") >= HOT_KEY_MIN_ROWS * _SAMPLE_FRACTION
    ).orderBy(F.desc("count"))
    if hot_hashes := [
        hash_value for hash_value, _ in hot_keys.limit(MAX_HOT_KEYS).collect()
    ]:
        df = df.filter(~row_hash.isin(hot_hashes)).union(
            df.filter(row_hash.isin(hot_hashes)).distinct()
        )
    return df.repartitionByRange(*map(F.asc_nulls_last, order_by))
