"""SCD Type 2 history of report lines, with a validity interval for each version.

A version spans consecutive deliveries of a report in which a line has the same values. Each version
stores its delivery timestamps so that late-arriving deliveries can be inserted in the right order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.jobs.incremental import LINE_KEY, report_partition
from shiftledger.operators.deliveries import build_resent_reports_filter
from shiftledger.operators.joins import null_safe_join
from shiftledger.schema import DELIVERY_KEY, MASTER_COLUMNS, MASTER_SCHEMA, REPORT_KEY
from shiftledger.sources.store import KeyedTable
from shiftledger.sources.workspace import stage_as_parquet

_VERSION_KEY = [*LINE_KEY, "version_no"]
_SCHEMA = (
    "layout string, report_id bigint, line_no int, version_no int, valid_from timestamp_ntz, "
    f"valid_to timestamp_ntz, ended_by string, {MASTER_SCHEMA}, deliveries array<timestamp_ntz>"
)


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    partition = report_partition()
    return KeyedTable(
        spark, path, _SCHEMA, _VERSION_KEY, partition=partition, family=REPORT_KEY
    )


def update_history(table: KeyedTable, records: DataFrame, load_no: int) -> None:
    """Merge cleaned report lines in any order or batching, updating only the affected reports."""
    line_columns = [*LINE_KEY, *MASTER_COLUMNS]
    incoming = stage_as_parquet(records.select(*line_columns, "received_at"))
    existing = stage_as_parquet(
        table.read(among=incoming.select(*REPORT_KEY).distinct())
    )
    existing_lines = existing.select(
        *line_columns, F.explode("deliveries").alias("received_at")
    )
    lines = incoming.unionByName(existing_lines)
    resent_filter = build_resent_reports_filter(lines)
    versions = stage_as_parquet(
        build_line_versions(stage_as_parquet(resent_filter.caught(lines)))
    )
    deletes = stage_as_parquet(
        resent_filter.caught(existing).join(versions, _VERSION_KEY, "left_anti")
    )
    table.commit(
        load_no,
        versions.unionByName(_build_initial_versions(resent_filter.missed(lines))),
        deletes,
    )


def get_versions_as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the versions that were valid at `timestamp`."""
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return history.filter((F.col("valid_from") <= timestamp) & not_expired)


def build_line_versions(lines: DataFrame) -> DataFrame:
    """Build line versions from complete reports, marking closed ones "changed" or "withdrawn"."""
    next_at = F.lead("received_at").over(
        Window.partitionBy(*REPORT_KEY).orderBy("received_at")
    )
    deliveries = lines.select(*DELIVERY_KEY).distinct().withColumn("next_at", next_at)

    line_window = Window.partitionBy(*LINE_KEY).orderBy("received_at")
    values = F.struct(*MASTER_COLUMNS)
    is_consecutive = F.lag("next_at").over(line_window).eqNullSafe(F.col("received_at"))
    is_new_version = ~(
        is_consecutive & F.lag(values).over(line_window).eqNullSafe(values)
    )
    in_next_delivery = F.lead("received_at").over(line_window) == F.col("next_at")
    ended_by = F.when(in_next_delivery, "changed").when(
        F.col("next_at").isNotNull(), "withdrawn"
    )
    return (
        null_safe_join(lines.distinct(), deliveries, DELIVERY_KEY)
        .withColumns({"opens": is_new_version, "ended_by": ended_by})
        .withColumn("version_no", F.count_if("opens").over(line_window).cast("int"))
        .groupBy(*_VERSION_KEY, *MASTER_COLUMNS)
        .agg(
            F.min("received_at").alias("valid_from"),
            F.max_by("next_at", "received_at").alias("valid_to"),
            F.max_by("ended_by", "received_at").alias("ended_by"),
            F.sort_array(F.collect_list("received_at")).alias("deliveries"),
        )
    )


def _build_initial_versions(lines: DataFrame) -> DataFrame:
    """Build initial versions for reports with a single delivery, without deduplicating lines."""
    version_columns = {
        "version_no": F.lit(1),
        "valid_to": F.lit(None).cast("timestamp_ntz"),
        "ended_by": F.lit(None).cast("string"),
        "deliveries": F.array("received_at"),
    }
    return lines.withColumns(version_columns).withColumnRenamed(
        "received_at", "valid_from"
    )
