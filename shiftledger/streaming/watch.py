"""Unattended file ingestion from a drop folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.quantities import null_to_zero
from shiftledger.jobs.incremental import master_table, merge_records
from shiftledger.layouts import LAYOUTS, Layout
from shiftledger.operators.conform import clean_records, deduplicate, tag_origin
from shiftledger.operators.rejections import CAUSE_SCHEMA, find_rejection_causes
from shiftledger.schema import MASTER_COLUMNS
from shiftledger.session import small_file_session
from shiftledger.sources import folders
from shiftledger.sources.master_csv import write_master_csv
from shiftledger.sources.report_files import (
    MISSING,
    OK,
    inspect_registered,
    scan_staged_records,
)
from shiftledger.sources.store import CompactedTable, KeyedTable
from shiftledger.sources.workspace import stage_as_parquet
from shiftledger.streaming.job import StreamingJob

FILES_PER_BATCH = 100_000

_FILE_STATUS_SCHEMA = (
    "file_id string, status string, size_bytes long, rows_read long, piezas_read long"
)


class FolderWatcher:
    """Ingests each file moved into `folder` exactly once and tracks its status.

    Files are matched to `register` by name, which must equal the `file_id`. `output_dir` contains
    the `master` table, the rejection causes in `rejections`, and the `board` table with the status,
    size, record count and piece count of every expected or received file.
    """

    def __init__(
        self,
        register: DataFrame,
        folder: str,
        output_dir: str,
        layouts: Sequence[Layout] = LAYOUTS,
        files_per_batch: int = FILES_PER_BATCH,
        whole_file_bytes: int = folders.MAX_WHOLE_FILE_BYTES,
    ) -> None:
        self.spark = spark = small_file_session(register.sparkSession)
        self.register = register
        self.folder = folder
        self.output_dir = output_dir
        self.layouts = layouts
        self.whole_file_bytes = whole_file_bytes
        self.master = master_table(spark, f"{output_dir}/master")
        self.board = KeyedTable(
            spark, f"{output_dir}/board", _FILE_STATUS_SCHEMA, ["file_id"]
        )
        self.rejections = CompactedTable(
            spark, f"{output_dir}/rejections", f"file_id string, {CAUSE_SCHEMA}"
        )
        self._odd_sized = CompactedTable(
            spark, f"{output_dir}/odd_sized", folders.LISTING_SCHEMA
        )
        self._exported_before = None
        self._has_searched = False
        self._job = StreamingJob(
            folders.stream_inbox(spark, folder, files_per_batch, whole_file_bytes),
            lambda files, batch_id: self._take_in(files, batch_id + 1),
            self.board.read,
            output_dir,
            (self.master, self.board, self.rejections, self._odd_sized),
        )

    def catch_up(self) -> DataFrame:
        """Ingest new files, refresh `master_csv` if any file loads, and return the file statuses."""
        if not self.board.loads():
            expected_files = self.register.select(
                "file_id", F.lit(MISSING).alias("status")
            )
            self.board.commit(0, expected_files.to(self.board.schema))
        self._has_searched = False
        file_statuses = self._job.catch_up()
        if self._exported_before != (next_load := self.board.next_load()):
            if not file_statuses.filter(F.col("status") == OK).isEmpty():
                write_master_csv(self.master.read(), self.output_dir)
            self._exported_before = next_load
        return file_statuses

    def _take_in(self, streamed_files: DataFrame, load_id: int) -> None:
        empty_or_large_files = self._claim_odd_sized(load_id)
        files = stage_as_parquet(
            streamed_files.unionByName(empty_or_large_files, allowMissingColumns=True)
        )
        inspected = stage_as_parquet(
            inspect_registered(self.register, files, self.layouts)
        )
        raw = tag_origin(scan_staged_records(inspected, self.layouts))
        records = stage_as_parquet(
            clean_records(raw, self.layouts).select("file_id", *MASTER_COLUMNS)
        )
        merge_records(self.master, deduplicate(records), load_id)
        causes = find_rejection_causes(self.register, inspected, self.layouts)
        self.rejections.commit(load_id, causes.filter(F.col("status") != MISSING))
        self.board.commit(load_id, _build_file_status_rows(files, inspected, records))

    def _claim_odd_sized(self, load_id: int) -> DataFrame:
        """Read new empty or large files, committing the list so a replay reads the same files.

        `catch_up` only processes files present when it starts, so it lists the folder just once.
        """
        if not self._odd_sized.has(load_id):
            claimed_files = self._odd_sized.read()
            new_files = claimed_files.limit(0)
            if not self._has_searched:
                listing = folders.list_odd_sized(
                    self.spark, self.folder, self.whole_file_bytes
                )
                new_files = listing.join(claimed_files, "file_id", "left_anti")
            self._odd_sized.commit(load_id, new_files)
            self._has_searched = True
        return folders.read_empty_or_large_files(self._odd_sized.read_load(load_id))


def _build_file_status_rows(
    files: DataFrame, inspected: DataFrame, records: DataFrame
) -> DataFrame:
    metrics = {"rows_read": F.count("*"), "piezas_read": F.sum("cantidad")}
    file_totals = records.groupBy("file_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    is_loaded = F.col("status") == OK
    return (
        files.select("file_id", F.col("file_size").alias("size_bytes"))
        .distinct()
        .join(inspected.select("file_id", "status").distinct(), "file_id", "left")
        .join(file_totals, "file_id", "left")
        .withColumns(
            {name: F.when(is_loaded, null_to_zero(F.col(name))) for name in metrics}
        )
        .fillna({"status": "unregistered"})
    )
