"""Readers for a data directory's tables at each stage of cleaning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators.conform import (
    clean_records,
    deduplicate,
    nullify_missing_cells,
    standardize_columns,
    tag_origin,
    union_all,
)
from shiftledger.operators.deliveries import get_current_lines
from shiftledger.schema import MASTER_COLUMNS
from shiftledger.sources.report_files import inspect_registered
from shiftledger.sources.tables import (
    HISTORY,
    INBOX,
    REGISTER,
    REPORTS,
    ensure_parallelism,
)

ALL_LAYOUTS = tuple(REPORTS)


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union report tables or streams, keyed by layout, after standardizing their column names."""
    return union_all(
        [
            standardize_columns(df, name, REPORTS[name].cells)
            for name, df in reports.items()
        ]
    )


def cells(
    spark: SparkSession, data_dir: str, layouts: Sequence[str] = ALL_LAYOUTS
) -> DataFrame:
    """Read the report lines with their cell values exactly as stored."""
    return union_reports(
        {name: REPORTS[name].read(spark, data_dir) for name in layouts}
    )


def repartitioned_cells(
    spark: SparkSession, data_dir: str, layouts: Sequence[str] = ALL_LAYOUTS
) -> DataFrame:
    """Return the same rows as `cells`, repartitioned so that CPU-heavy queries use every core."""
    # Partitioning by row index distributes duplicates evenly and is deterministic on task retry.
    tables = {name: REPORTS[name].read(spark, data_dir) for name in layouts}
    indexed = {
        name: table.select("*", "_metadata.row_index") for name, table in tables.items()
    }
    return ensure_parallelism(union_reports(indexed), "row_index").drop("row_index")


def to_raw_records(lines: DataFrame) -> DataFrame:
    """Convert missing cells to null and tag each report line with its source."""
    return tag_origin(nullify_missing_cells(lines))


def raw(
    spark: SparkSession, data_dir: str, layouts: Sequence[str] = ALL_LAYOUTS
) -> DataFrame:
    return to_raw_records(cells(spark, data_dir, layouts))


def current_raw(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    """Return the raw lines from the latest delivery of each report in the given layout."""
    return nullify_missing_cells(
        get_current_lines(cells(spark, data_dir, [layout]).drop("source_label"))
    )


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean all report lines."""
    return clean_records(to_raw_records(repartitioned_cells(spark, data_dir)))


def master(spark: SparkSession, data_dir: str, order: Sequence[str] = ()) -> DataFrame:
    return deduplicate(records(spark, data_dir), order)


def history(spark: SparkSession, data_dir: str, order: Sequence[str] = ()) -> DataFrame:
    """Read the historical master, dropping the duplicates introduced by appending exports."""
    return deduplicate(HISTORY.read(spark, data_dir), order)


def master_with_history(
    spark: SparkSession, data_dir: str, order: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated union of `history` and `master`."""
    current_records = records(spark, data_dir).select(*MASTER_COLUMNS)
    return deduplicate(
        current_records.unionByName(HISTORY.read(spark, data_dir)), order
    )


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    return REGISTER.read(spark, data_dir)


def inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(INBOX.read(spark, data_dir), "file_id")


def inspected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspect_registered(register(spark, data_dir), inbox(spark, data_dir))
