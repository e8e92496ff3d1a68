"""Queries over raw report files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.jobs.consolidate import consolidate, consolidate_detected, load_layout
from shiftledger.jobs.production_run import run_production_report
from shiftledger.layouts import LAYOUT_A, LAYOUT_B, LAYOUT_C, Layout
from shiftledger.operators import file_quality
from shiftledger.operators.conform import (
    clean_records,
    deduplicate_with_counts,
    tag_origin,
)
from shiftledger.operators.layout_proposals import propose_layouts, recover_records
from shiftledger.operators.lineage import trace_duplicates
from shiftledger.operators.rejections import find_rejection_causes
from shiftledger.plans import inputs
from shiftledger.schema import MASTER_COLUMNS, RAW_FIELDS
from shiftledger.sources.report_files import (
    count_records,
    detect_layouts,
    file_statuses,
    inspect_registered,
    scan_numbered_records,
    scan_records,
)
from shiftledger.sources.workspace import new_folder, stage_as_parquet


def consolidate_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master CSV from the registered files, skipping invalid ones; return its rows."""
    output_dir = new_folder(spark, "consolidation")
    return consolidate(*_read_register_and_inbox(spark, data_dir), output_dir).master


def production_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master CSV with all audit and KPI tables, and return the run's summary row."""
    output_dir = new_folder(spark, "production-run")
    return run_production_report(
        *_read_register_and_inbox(spark, data_dir), output_dir
    )["run_summary"]


def consolidate_detected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master from every file whose layout can be detected, registered or not."""
    output_dir = new_folder(spark, "detected")
    return consolidate_detected(*_read_register_and_inbox(spark, data_dir), output_dir)


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expected file's record count and status, including any rejection reason."""
    statuses = file_statuses(
        inputs.register(spark, data_dir), inputs.inspected_files(spark, data_dir)
    )
    return statuses.select("file_id", "file_name", "status", "rows_read")


def file_rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected file's missing headers, malformed records or first invalid byte."""
    register, inbox = _read_register_and_inbox(spark, data_dir)
    return find_rejection_causes(register, inspect_registered(register, inbox))


def master_record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and line of each record and of the copy retained in the master."""
    raw = scan_numbered_records(*_read_register_and_inbox(spark, data_dir))
    return trace_duplicates(clean_records(tag_origin(raw)))


def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, source-tagged records from all accepted files, before deduplication."""
    return _scan_and_clean_records(inputs.inspected_files(spark, data_dir)).select(
        "file_id", *MASTER_COLUMNS
    )


def scan_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from all accepted files."""
    return scan_records(inputs.inspected_files(spark, data_dir)).select(
        "file_id", *RAW_FIELDS
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from the plain comma-separated files (layout A)."""
    return _scan_layout(spark, data_dir, LAYOUT_A)


def scan_csv_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from the semicolon-separated files (layout B)."""
    return _scan_layout(spark, data_dir, LAYOUT_B)


def scan_csv_skip_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from the files with a preamble before the header (layout C)."""
    return _scan_layout(spark, data_dir, LAYOUT_C)


def conform_layout_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load layout A's files into the five standard columns, filling missing quantities with 0."""
    return _load_layout(spark, data_dir, LAYOUT_A)


def conform_layout_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load layout B's files, which have custom headers, day-first dates and units in quantities."""
    return _load_layout(spark, data_dir, LAYOUT_B)


def conform_layout_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load layout C's files, whose quantity is approved minus rejected pieces."""
    return _load_layout(spark, data_dir, LAYOUT_C)


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per source and overall to verify that cleaning lost no rows."""
    inspected = stage_as_parquet(inputs.inspected_files(spark, data_dir))
    statuses = file_statuses(inputs.register(spark, data_dir), inspected)
    return file_quality.reconcile_row_counts(
        statuses, deduplicate_with_counts(_scan_and_clean_records(inspected))
    )


def detect_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each inbox file's layout from its content alone and count its records."""
    return count_records(detect_layouts(inputs.inbox(spark, data_dir)), "layout").drop(
        "status"
    )


def map_unknown_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the encoding, delimiter, preamble and column mapping of files with unknown layouts."""
    return propose_layouts(inputs.inbox(spark, data_dir))


def recover_unmapped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records recoverable from rejected files using the proposed layouts."""
    return recover_records(inputs.inbox(spark, data_dir))


def register_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are missing, unexpected, or differ from their registered layout or name."""
    register, inbox = _read_register_and_inbox(spark, data_dir)
    return file_quality.find_register_mismatches(register, detect_layouts(inbox))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inbox files that are exact duplicates of an earlier file, and identify the original."""
    return file_quality.find_duplicate_files(inputs.inbox(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dropped, renamed or added columns per layout, and when each change first appeared."""
    return file_quality.detect_header_drift(inputs.inspected_files(spark, data_dir))


def _read_register_and_inbox(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.register(spark, data_dir), inputs.inbox(spark, data_dir)


def _scan_and_clean_records(inspected: DataFrame) -> DataFrame:
    return clean_records(tag_origin(scan_records(inspected)))


def _scan_layout(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    register, inbox = _read_register_and_inbox(spark, data_dir)
    inspected = inspect_registered(
        register.filter(F.col("layout") == layout.name), inbox, [layout]
    )
    return scan_records(inspected, [layout]).select("file_id", *layout.headers)


def _load_layout(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    output_dir = new_folder(spark, "layout-load")
    records, _ = load_layout(
        *_read_register_and_inbox(spark, data_dir), layout, output_dir
    )
    return records
