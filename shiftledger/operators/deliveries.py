"""Deduplication and change detection for reports delivered more than once.

A delivery is the set of rows of one report with the same `received_at`. Rows that also share a
`line_no` are duplicates. Lines are always shuffled on line-level keys, so a very long report is
distributed across tasks.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.quantities import null_to_zero
from shiftledger.operators.joins import null_safe_join
from shiftledger.operators.sieves import BloomFilter
from shiftledger.schema import DELIVERY_KEY, RECORD_COLUMNS, REPORT_KEY


def get_latest_deliveries(df: DataFrame) -> DataFrame:
    return df.groupBy(*REPORT_KEY).agg(F.max("received_at").alias("received_at"))


def filter_by_deliveries(df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    return null_safe_join(
        df, deliveries_df.select(*DELIVERY_KEY), DELIVERY_KEY, "left_semi"
    )


def build_resent_reports_filter(*line_dfs: DataFrame) -> BloomFilter:
    """Build a Bloom filter of reports with multiple deliveries or a null in any line key.

    The lines of all other reports are already current and need no comparison.
    """
    line_key = [*DELIVERY_KEY, "line_no"]
    keys_df = reduce(DataFrame.union, (df.select(*line_key) for df in line_dfs))
    has_complete_key = reduce(and_, (F.col(name).isNotNull() for name in line_key))
    is_sent_once = F.every(has_complete_key) & (
        F.min("received_at") == F.max("received_at")
    )
    reports_df = keys_df.groupBy(*REPORT_KEY).agg(is_sent_once.alias("sent_once"))
    return BloomFilter(reports_df.filter(~F.col("sent_once")), REPORT_KEY)


def get_current_lines(df: DataFrame) -> DataFrame:
    """Return the deduplicated lines of each report's latest delivery."""
    return filter_by_deliveries(df.distinct(), get_latest_deliveries(df))


def get_resent_deliveries(df: DataFrame) -> DataFrame:
    """Return deliveries after each report's first, with the prior timestamp as `previous_at`."""
    report_window = Window.partitionBy(*REPORT_KEY).orderBy("received_at")
    deliveries_df = df.select(*DELIVERY_KEY).distinct()
    return deliveries_df.withColumn(
        "previous_at", F.lag("received_at").over(report_window)
    ).filter(F.col("previous_at").isNotNull())


def get_lines_to_compare(df: DataFrame) -> DataFrame:
    """Return the lines of each resend (flagged `is_later`) and of the preceding delivery.

    Reports sent only once are filtered out here to avoid cleaning them or shuffling them by line.
    """
    compared_deliveries_df = (
        get_resent_deliveries(df)
        .withColumnRenamed("received_at", "resent_at")
        .withColumn("received_at", F.explode(F.array("previous_at", "resent_at")))
    )
    return (
        null_safe_join(df, compared_deliveries_df, DELIVERY_KEY)
        .withColumn("is_later", F.col("received_at") == F.col("resent_at"))
        .withColumn("received_at", F.col("resent_at"))
        .drop("resent_at")
    )


def count_changes(comparison_df: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged lines in each resend.

    Expects the cleaned output of `get_lines_to_compare`.
    """
    resend_key = [*DELIVERY_KEY, "previous_at"]
    in_later = F.col("in_later")
    in_earlier = F.col("in_earlier")
    versions_df = comparison_df.groupBy(*resend_key, "line_no", *RECORD_COLUMNS).agg(
        F.bool_or("is_later").alias("in_later"),
        F.bool_or(~F.col("is_later")).alias("in_earlier"),
    )
    quantity_delta = F.col("cantidad") * (in_later.cast("int") - in_earlier.cast("int"))
    line_changes_df = versions_df.groupBy(*resend_key, "line_no").agg(
        F.bool_or(in_later).alias("in_later"),
        F.bool_or(in_earlier).alias("in_earlier"),
        (F.count("*") > 1).alias("differs"),
        F.sum(quantity_delta).alias("gained"),
    )
    return line_changes_df.groupBy(*resend_key).agg(
        F.count_if(~in_earlier).alias("lines_added"),
        F.count_if(~in_later).alias("lines_removed"),
        F.count_if(in_earlier & in_later & F.col("differs")).alias("lines_changed"),
        F.count_if(in_earlier & in_later & ~F.col("differs")).alias("lines_same"),
        null_to_zero(F.sum("gained")).alias("piezas_change"),
    )
