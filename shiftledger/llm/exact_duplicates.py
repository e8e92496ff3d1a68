"""Exact deduplication with map-side handling of hot keys.

A Misra-Gries summary finds candidate heavy-hitter digests. A second pass computes the exact count
and surviving id of each, and that small table is broadcast, so duplicates of a frequent text are
never shuffled. All other digests are shuffled as usual.

Texts are duplicates if they are identical after lowercasing ASCII letters. In each duplicate group
the row with the largest `doc_id` is kept; null ids rank last.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.tables import pack_row, unpack_rows, text_or_empty
from shiftledger.operators.ranking import top_rows_per_group
from shiftledger.sources.workspace import stage_as_parquet

HEAVY_HITTER_COUNTERS = 2000
DIGEST_COLUMN = "text_sha256"


def find_exact_duplicate_groups(
    docs_df: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return each row's `doc_id`, its group's `keep_id` and `group_size`, `kept` and `text_sha256`.

    Null and empty texts form one group. Identical rows are each counted, and all rows with the
    surviving id are marked as kept. `counters` (at most 10,000) affects the plan but not the result.
    """
    digests_df = stage_as_parquet(
        docs_df.select("doc_id", text_digest().alias(DIGEST_COLUMN))
    )
    hot_keys_df = F.broadcast(select_hot_key_survivors(digests_df, counters))
    remaining_df = digests_df.join(hot_keys_df, DIGEST_COLUMN, "left_anti")
    groups_df = digests_df.join(hot_keys_df, DIGEST_COLUMN).unionByName(
        remaining_df.join(_select_survivors(remaining_df), DIGEST_COLUMN)
    )
    return groups_df.select(
        "doc_id", "keep_id", "group_size", _is_survivor().alias("kept"), DIGEST_COLUMN
    )


def drop_exact_duplicates(
    docs_df: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Keep exactly one row per distinct text, even if several rows share the surviving id."""
    hashed_df = docs_df.select("doc_id", text_digest().alias(DIGEST_COLUMN), pack_row())
    hot_keys_df = F.broadcast(
        select_hot_key_survivors(stage_as_parquet(hashed_df.drop("row")), counters)
    )
    candidates_df = hashed_df.join(hot_keys_df, DIGEST_COLUMN, "left").filter(
        F.col("group_size").isNull() | _is_survivor()
    )
    order_by = [F.desc("doc_id"), F.xxhash64("row.text")]
    return unpack_rows(
        top_rows_per_group(candidates_df, order_by, 1, "place", [DIGEST_COLUMN])
    )


def select_hot_key_survivors(digests_df: DataFrame, counters: int) -> DataFrame:
    """Return the surviving id and exact group size for at most `counters` frequent digests.

    Every duplicated digest that occurs in more than 1/counters of the rows is included.
    `freqItems` implements Misra-Gries: each task keeps that many counters and decrements them all
    when none is free for a new digest. Per-task summaries are merged by the same rule.
    """
    summary_df = digests_df.freqItems([DIGEST_COLUMN], support=1 / counters).toDF(
        "candidates"
    )
    candidates_df = stage_as_parquet(
        summary_df.select(F.explode("candidates").alias(DIGEST_COLUMN))
    )
    survivors_df = _select_survivors(
        digests_df.join(F.broadcast(candidates_df), DIGEST_COLUMN, "left_semi")
    )
    return stage_as_parquet(survivors_df.filter(F.col("group_size") > 1))


def text_digest() -> Column:
    """Return the SHA-256 of the ASCII-lowercased text.

    `lower` is faster than `translate`, but only gives the right result for pure ASCII text.
    """
    text = text_or_empty()
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.sha2(lowercased, 256)


def _select_survivors(digests_df: DataFrame) -> DataFrame:
    return digests_df.groupBy(DIGEST_COLUMN).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def _is_survivor() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("keep_id"))
