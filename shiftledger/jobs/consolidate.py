"""Consolidate report files into the master table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shiftledger.functions.quantities import (
    coerce_numeric,
    contains_letters,
    null_to_zero,
)
from shiftledger.layouts import LAYOUT_A, LAYOUT_B, LAYOUTS, Layout
from shiftledger.operators.cell_quality import quantity_quality_aggs
from shiftledger.operators.conform import (
    clean_records,
    deduplicate_with_counts,
    deduplicate,
    tag_origin,
)
from shiftledger.operators.kpis import rollup
from shiftledger.operators.rejections import find_rejection_causes
from shiftledger.schema import MASTER_COLUMNS, RECORD_COLUMNS
from shiftledger.session import run_concurrently
from shiftledger.sources.master_csv import write_master_csv
from shiftledger.sources.report_files import (
    OK,
    count_records,
    detect_layouts,
    file_statuses,
    inspect_registered,
    scan_records,
    scan_staged_records,
)
from shiftledger.sources.store import overwrite_table
from shiftledger.sources.workspace import stage_as_parquet

log = logging.getLogger(__name__)

QUALITY_METRICS = ("null_quantities", "text_quantities", "rejected_pieces")


class NothingLoadedError(RuntimeError):
    """Raised when no file could be loaded. `statuses` lists the failure reason for each file."""

    def __init__(self, statuses: DataFrame, status_counts: dict[str, int]) -> None:
        super().__init__(
            f"no report file could be loaded; files by status: {status_counts}"
        )
        self.statuses = statuses


@dataclass(frozen=True)
class ConsolidationResult:
    """The result of `consolidate`.

    Attributes:
        statuses: The register, with each file's `status` and `rows_read`.
        counted_master: The master table, with each row's occurrence count (`copies`) and the
            `QUALITY_METRICS` summed over those occurrences.
        totals: The `rollup` of the master table, from which all KPIs are derived.
    """

    statuses: DataFrame
    counted_master: DataFrame
    totals: DataFrame

    @property
    def master(self) -> DataFrame:
        return self.counted_master.select(*MASTER_COLUMNS)


def consolidate(
    register: DataFrame,
    inbox: DataFrame,
    output_dir: str,
    layouts: Sequence[Layout] = LAYOUTS,
) -> ConsolidationResult:
    """Load the registered files and write `master_csv` and `failed_files` under `output_dir`.

    Each file is read once and accepted or rejected as a whole; `failed_files` has one row per
    rejection cause. If no file is accepted, nothing is written and `NothingLoadedError` is raised.
    """
    spark = register.sparkSession
    inspected = stage_as_parquet(inspect_registered(register, inbox, layouts))
    statuses, counted_master = run_concurrently(
        spark,
        statuses=lambda: _require_loadable_file(
            file_statuses(register, inspected, layouts)
        ),
        master=lambda: stage_as_parquet(_build_counted_master(inspected, layouts)),
    ).values()
    results = run_concurrently(
        spark,
        master=lambda: write_master_csv(counted_master, output_dir),
        failed=lambda: _write_failed_files(
            find_rejection_causes(register, inspected, layouts), output_dir
        ),
        totals=lambda: stage_as_parquet(rollup(counted_master)),
    )
    return ConsolidationResult(statuses, counted_master, results["totals"])


def consolidate_detected(
    register: DataFrame,
    inbox: DataFrame,
    output_dir: str,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Load every file by its detected layout; write `master` and `failed_files` under `output_dir`.

    The register only supplies the source label, which is null for unregistered files.
    """
    labelled = inbox.join(register.select("file_id", "source_label"), "file_id", "left")
    detected = stage_as_parquet(detect_layouts(labelled, layouts))
    statuses = _require_loadable_file(
        count_records(detected, "file_name", layouts=layouts)
    )

    records = clean_records(tag_origin(scan_staged_records(detected, layouts)), layouts)
    master = overwrite_table(deduplicate(records), output_dir, "master")
    _write_failed_files(
        statuses.filter(F.col("status") != OK).drop("rows_read"), output_dir
    )
    return master


def load_layout(
    register: DataFrame, inbox: DataFrame, layout: Layout, output_dir: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write one layout's cleaned records to `<output_dir>/records` without deduplicating.

    Also returns and logs `rows_read` and the `QUALITY_METRICS`, collected in the same pass.
    """
    entries = register.filter(F.col("layout") == layout.name)
    raw = scan_records(inspect_registered(entries, inbox, [layout]), [layout])
    rejected_sum = null_to_zero(F.sum(coerce_numeric(F.col("rechazada")))).alias(
        "rejected_pieces"
    )
    metrics = Observation()
    records = clean_records(
        raw.observe(metrics, *quantity_quality_aggs(), rejected_sum), [layout]
    )
    stored = overwrite_table(
        records.select("file_id", *RECORD_COLUMNS), output_dir, "records"
    )
    log.info("Loaded layout %s: %s", layout.name, metrics.get)
    return stored, metrics.get


def _build_counted_master(inspected: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    raw = tag_origin(scan_staged_records(inspected, layouts)).withColumns(
        _row_quality_metrics()
    )
    sum_exprs = [F.sum(name).alias(name) for name in QUALITY_METRICS]
    return deduplicate_with_counts(clean_records(raw, layouts), *sum_exprs)


def _row_quality_metrics() -> dict[str, Column]:
    """Build per-row metrics for known issues: nulls in layout A, units in B, and rejected pieces."""
    layout = F.col("layout")
    quantity = F.col("cantidad")
    return {
        "null_quantities": ((layout == LAYOUT_A.name) & quantity.isNull()).cast("int"),
        "text_quantities": (
            (layout == LAYOUT_B.name) & contains_letters(quantity)
        ).cast("int"),
        "rejected_pieces": coerce_numeric(F.col("rechazada")),
    }


def _require_loadable_file(statuses: DataFrame) -> DataFrame:
    statuses = stage_as_parquet(statuses)
    status_counts = dict(statuses.groupBy("status").count().collect())
    if OK not in status_counts:
        raise NothingLoadedError(statuses, status_counts)
    log.info("Files by status: %s", status_counts)
    return statuses


def _write_failed_files(failed_files: DataFrame, output_dir: str) -> None:
    overwrite_table(failed_files, output_dir, "failed_files")
