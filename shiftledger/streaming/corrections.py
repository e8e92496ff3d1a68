"""Streaming totals that retract a report's earlier delivery when the report is re-sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.jobs.incremental import report_partition
from shiftledger.operators.deliveries import build_resent_reports_filter
from shiftledger.operators.joins import null_safe_join, anti_join_stored
from shiftledger.operators.ranges import range_partition
from shiftledger.schema import BY_LINE, DELIVERY_KEY, REPORT_KEY
from shiftledger.sources.store import CompactedTable, KeyedTable
from shiftledger.sources.workspace import stage_as_parquet
from shiftledger.streaming.counting import apply_increments
from shiftledger.streaming.job import StreamingJob

_TOTALS_KEY = ["origen", "maquina"]
_TOTALS_SCHEMA = "origen string, maquina string, total_piezas bigint, registros bigint"
_LINE_SCHEMA = (
    "layout string, report_id bigint, received_at timestamp_ntz, line_no int, "
    "origen string, maquina string, cantidad bigint"
)


def corrected_totals(records: DataFrame, folder: str) -> StreamingJob:
    """Maintain piece and line totals per source and machine from each report's latest delivery.

    Each batch stores only previously unseen lines, so the stream itself is stateless. For each
    affected report, it subtracts the superseded lines from the totals and adds the lines that
    became current.
    """
    spark = records.sparkSession
    totals = KeyedTable(spark, f"{folder}/totals", _TOTALS_SCHEMA, _TOTALS_KEY)
    contributions = CompactedTable(
        spark, f"{folder}/contributions", _LINE_SCHEMA, report_partition()
    )
    line_cols = contributions.schema.names

    def apply_batch(batch_df: DataFrame, batch_no: int) -> None:
        staged = stage_as_parquet(batch_df)
        unseen = anti_join_stored(
            staged, contributions.read(near=staged), line_cols, coarse=DELIVERY_KEY
        )
        contributions.commit(
            batch_no, range_partition(unseen, BY_LINE).distinct(), arranged=True
        )
        new_lines = contributions.read_load(batch_no)
        changes = _net_changes(new_lines, contributions.read(near=new_lines), batch_no)

        updated = apply_increments(totals, changes, batch_no)
        is_empty = F.col("registros") == 0
        totals.commit(
            batch_no, updated.filter(~is_empty), removed=updated.filter(is_empty)
        )

    tables = [totals, contributions]
    return StreamingJob(
        records.select(*line_cols), apply_batch, totals.read, folder, tables
    )


def _net_changes(
    new_lines: DataFrame, contributions: DataFrame, batch_no: int
) -> DataFrame:
    """Compute net changes to the totals, comparing only re-sent reports against their history."""
    resent_filter = build_resent_reports_filter(contributions)
    report_keys = resent_filter.caught(new_lines).select(*REPORT_KEY).distinct()
    affected = resent_filter.caught(contributions).join(
        report_keys, list(REPORT_KEY), "left_semi"
    )
    inserts = resent_filter.missed(new_lines).withColumn("sign", F.lit(1))
    sign = F.col("sign")
    return (
        inserts.unionByName(
            _with_change_sign(affected, batch_no).select(inserts.columns)
        )
        .filter(F.col("maquina").isNotNull() & (sign != 0))
        .groupBy(*_TOTALS_KEY)
        .agg(
            F.sum(sign * F.col("cantidad")).alias("total_piezas"),
            F.sum(sign).alias("registros"),
        )
    )


def _with_change_sign(contributions: DataFrame, batch_no: int) -> DataFrame:
    """Add a `sign`: 1 for a line that the batch made current, -1 for one that it superseded."""
    received_at = F.col("received_at")
    is_from_earlier_batch = F.col("load_no") < batch_no
    latest = contributions.groupBy(*REPORT_KEY).agg(
        F.max(received_at).alias("latest_now"),
        F.max(F.when(is_from_earlier_batch, received_at)).alias("latest_before"),
    )
    is_current = received_at == F.col("latest_now")
    was_current = is_from_earlier_batch & (received_at == F.col("latest_before"))
    sign = is_current.cast("int") - was_current.cast("int")
    return null_safe_join(contributions, latest, REPORT_KEY).withColumn("sign", sign)
