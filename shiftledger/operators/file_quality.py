"""Report file audits: header drift, duplicates, register mismatches and row reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.quantities import null_to_zero
from shiftledger.layouts import LAYOUTS, Layout, get_layout_setting
from shiftledger.operators.conform import tag_origin
from shiftledger.operators.joins import null_safe_join
from shiftledger.schema import RAW_FIELDS
from shiftledger.sources.report_files import OK
from shiftledger.sources.workspace import checkpoint

_RECONCILIATION_COLUMNS = ("files_loaded", "rows_read", "rows_kept", "master_rows")


def detect_header_drift(
    inspected_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Report missing, renamed and extra columns, with file counts and first and last seen times."""
    return (
        inspected_df.filter(F.col("status").isin(OK, "missing_column"))
        .select("layout", "file_id", "received_at", F.inline(_header_findings(layouts)))
        .groupBy("layout", "column_name", "drift")
        .agg(
            F.count_distinct("file_id").alias("file_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def find_register_mismatches(
    register_df: DataFrame, detected_df: DataFrame
) -> DataFrame:
    """Return files that differ between register and inbox, each with its most severe `finding`."""
    expected_df = register_df.select(
        "file_id",
        F.col("file_name").alias("registered_name"),
        F.col("layout").alias("registered_layout"),
    )
    received_df = detected_df.select(
        "file_id",
        F.col("file_name").alias("arrived_name"),
        F.col("layout").alias("detected_layout"),
    )
    finding = (
        F.when(F.col("arrived_name").isNull(), "never_arrived")
        .when(F.col("registered_name").isNull(), "unregistered")
        .when(F.col("detected_layout") != F.col("registered_layout"), "other_layout")
        .when(F.col("arrived_name") != F.col("registered_name"), "other_name")
    )
    joined_df = expected_df.join(received_df.distinct(), "file_id", "full")
    return joined_df.withColumn("finding", finding).filter(F.col("finding").isNotNull())


def find_duplicate_files(inbox_df: DataFrame) -> DataFrame:
    """Find non-empty files that are byte-identical to an earlier one. Only digests are shuffled."""
    digest = F.sha2(F.nullif("file_bytes", F.lit(b"")), 256)
    if "piece_no" in inbox_df.columns:
        # Identical files are split into identical chunks, so their chunk digests match in order.
        chunk_digests = F.sort_array(F.collect_list(F.struct("piece_no", "digest")))[
            "digest"
        ]
        chunks_df = inbox_df.withColumn("digest", F.coalesce("digest", digest)).dropna(
            subset="digest"
        )
        digests_df = chunks_df.groupBy("file_id", "received_at").agg(
            F.sha2(F.array_join(chunk_digests, ""), 256).alias("digest")
        )
    else:
        digests_df = inbox_df.select("file_id", "received_at", digest.alias("digest"))
    digests_df = checkpoint(digests_df).dropna(subset="digest")
    originals_df = digests_df.groupBy("digest").agg(
        F.min(F.struct("received_at", "file_id"))["file_id"].alias("original_id")
    )
    joined_df = null_safe_join(digests_df, originals_df, ["digest"]).drop("digest")
    return joined_df.filter(F.col("file_id") != F.col("original_id"))


def reconcile_row_counts(
    statuses_df: DataFrame, master_counts_df: DataFrame
) -> DataFrame:
    """Reconcile input and cleaned row counts per source, and append a "TOTAL" row.

    The counts are computed independently: input counts come from file validation in `statuses_df`,
    and cleaned counts come from the `copies` column of `master_counts_df`.
    """
    input_counts_df = tag_origin(statuses_df.filter(F.col("status") == OK)).select(
        "origen", F.lit(1).alias("files_loaded"), "rows_read"
    )
    output_counts_df = master_counts_df.select(
        "origen", F.col("copies").alias("rows_kept"), F.lit(1).alias("master_rows")
    )
    sum_aggs = [
        null_to_zero(F.sum(name)).alias(name) for name in _RECONCILIATION_COLUMNS
    ]
    by_source_df = (
        input_counts_df.unionByName(output_counts_df, allowMissingColumns=True)
        .groupBy("origen")
        .agg(*sum_aggs)
    )
    total_df = by_source_df.agg(F.lit("TOTAL").alias("origen"), *sum_aggs)

    difference = F.col("rows_kept") - F.col("rows_read")
    status = F.when(difference == 0, "OK").otherwise(F.format_string("%+d", difference))
    return by_source_df.withColumn("status", status).unionByName(
        total_df, allowMissingColumns=True
    )


def _header_findings(layouts: Sequence[Layout]) -> Column:
    header = F.col("header")
    expected_names = get_layout_setting(
        layouts, lambda layout: list(map(layout.headers.get, RAW_FIELDS))
    )
    matched_names = F.transform(
        "positions", lambda position: F.get(header, position - 1)
    )

    def make_finding(name: Column, drift: Column) -> Column:
        return F.struct(name.alias("column_name"), drift.alias("drift"))

    def detect_mismatch(expected_name: Column, matched_name: Column) -> Column:
        drift = F.when(matched_name.isNull(), "absent").otherwise("renamed")
        return F.when(
            ~matched_name.eqNullSafe(expected_name), make_finding(expected_name, drift)
        )

    extra_findings = F.transform(
        F.array_except(header, matched_names),
        lambda name: make_finding(name, F.lit("extra")),
    )
    return F.concat(
        F.array_compact(F.zip_with(expected_names, matched_names, detect_mismatch)),
        extra_findings,
    )
