"""Null-safe joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.sieves import BloomFilter

KEY_ROWS = "key_rows"
ROWS_PER_LANE = 1_000_000
MAX_HOT_KEYS = 5_000
MAX_HOT_KEY_BYTES = 1_000


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on `join_keys` with null-safe equality, keeping the left side's key columns.

    Adaptive query execution (AQE) splits a skewed partition only when both sides were shuffled for
    the join itself. A plain join to per-key aggregates would reuse the aggregation's shuffle and
    miss this optimization; a null-safe join never reuses it.
    """
    condition = [
        F.col(f"left.{key}").eqNullSafe(F.col(f"right.{key}")) for key in join_keys
    ]
    joined_df = left_df.alias("left").join(right_df.alias("right"), condition, how)
    return joined_df.drop(*(F.col(f"right.{key}") for key in join_keys))


def build_common_keys_filter(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> BloomFilter:
    """Build a Bloom filter of the values in `columns` that occur in both DataFrames."""
    distinct_key_dfs = (df.select(*columns).distinct() for df in (left_df, right_df))
    return BloomFilter(null_safe_join(*distinct_key_dfs, columns), columns)


def anti_join_stored(
    rows: DataFrame,
    stored_df: DataFrame,
    join_keys: Sequence[str],
    coarse: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that have no match in `stored_df` on `join_keys`.

    A semi join first reduces the stored side to its matches. If `rows` is small enough for Spark
    to broadcast, a large stored table is scanned but never shuffled.

    `coarse` is a low-cardinality subset of the join keys used to prefilter both sides. Only rows
    whose coarse keys pass a Bloom filter of the common values are shuffled, whatever the input size.
    """
    if coarse:
        bloom_filter = build_common_keys_filter(rows, stored_df, coarse)
        unmatched_df = anti_join_stored(
            bloom_filter.caught(rows), bloom_filter.caught(stored_df), join_keys
        )
        return bloom_filter.missed(rows).unionByName(unmatched_df)
    matched_keys_df = null_safe_join(
        stored_df.select(*join_keys), rows.select(*join_keys), join_keys, "left_semi"
    )
    return null_safe_join(rows, matched_keys_df, join_keys, "left_anti")


def key_rows() -> Column:
    """Return the per-key row count aggregate used to detect hot keys."""
    return F.count("*").alias(KEY_ROWS)


def join_key_metrics(
    rows: DataFrame, metrics_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized `metrics_df` with one row per string `key` and a `key_rows` column.

    Hot keys are salted, so they are distributed across tasks even without AQE.
    """
    return salted_join(with_salt(rows, metrics_df, key), metrics_df, key, how).drop(
        _salt_column_name(key)
    )


def with_salt(rows: DataFrame, metrics_df: DataFrame, key: str) -> DataFrame:
    """Add a salt column that splits each key into ceil(`key_rows` / `ROWS_PER_LANE`) buckets.

    The salt comes from a hash of the row, so it is deterministic across task retries. Only a
    bounded list of the hottest keys is broadcast; rows with any other key get salt 0.
    """
    is_short_key = F.zeroifnull(F.octet_length(key)) <= MAX_HOT_KEY_BYTES
    hot_keys_df = metrics_df.filter((_salt_bucket_count() > 1) & is_short_key).select(
        key, _salt_bucket_count().alias("_lanes")
    )
    top_keys_df = F.broadcast(
        hot_keys_df.orderBy(F.desc("_lanes"), key).limit(MAX_HOT_KEYS)
    )
    salt = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_lanes", F.lit(1))).alias(
        _salt_column_name(key)
    )
    return null_safe_join(rows, top_keys_df, [key], "left").select(*rows.columns, salt)


def salted_join(
    rows: DataFrame, metrics_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join the output of `with_salt` to `metrics_df`, replicated once per salt bucket.

    `metrics_df` must have the same `key_rows` counts that were used to salt `rows`.
    """
    salts = F.explode(F.sequence(F.lit(0), _salt_bucket_count() - 1))
    replicated_df = metrics_df.withColumn(_salt_column_name(key), salts).drop(KEY_ROWS)
    return null_safe_join(rows, replicated_df, [key, _salt_column_name(key)], how)


def _salt_column_name(key: str) -> str:
    return f"{key}_lane"


def _salt_bucket_count() -> Column:
    return F.greatest(F.ceil(F.col(KEY_ROWS) / ROWS_PER_LANE), F.lit(1))
