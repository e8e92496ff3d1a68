"""Streaming jobs that maintain the master table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.jobs.incremental import master_table, merge_records
from shiftledger.layouts import LAYOUTS, Layout
from shiftledger.operators.conform import clean_records, deduplicate, tag_origin
from shiftledger.schema import MASTER_COLUMNS
from shiftledger.sources.report_files import OK, inspect_registered, scan_staged_records
from shiftledger.sources.store import AggregatingTable, CompactedTable
from shiftledger.sources.workspace import stage_as_parquet
from shiftledger.streaming.job import StreamingJob, store_batch


def ingest_files(
    register: DataFrame,
    arrivals: DataFrame,
    folder: str,
    layouts: Sequence[Layout] = LAYOUTS,
) -> StreamingJob:
    """Merge new records from incoming files into `master`; log invalid files in `rejected_files`."""
    inspected = inspect_registered(register, arrivals, layouts)
    master = master_table(register.sparkSession, f"{folder}/master")
    rejected = rejected_files_table(register, folder)

    def apply_batch(files: DataFrame, batch_no: int) -> None:
        files = stage_as_parquet(files)
        rejected.commit(batch_no, files.filter(F.col("status") != OK))
        records = clean_records(
            tag_origin(scan_staged_records(files, layouts)), layouts
        )
        merge_records(master, stage_as_parquet(deduplicate(records)), batch_no)

    def read_master() -> DataFrame:
        return master.read().drop("load_no")

    return StreamingJob(inspected, apply_batch, read_master, folder, [master, rejected])


def rejected_files_table(register: DataFrame, folder: str) -> CompactedTable:
    """Return the table in which `ingest_files` records each rejected file and its `status`."""
    schema = register.select("file_id", "file_name", F.lit("").alias("status")).schema
    return CompactedTable(register.sparkSession, f"{folder}/rejected_files", schema)


def maintain_master(records: DataFrame, folder: str) -> StreamingJob:
    """Maintain a deduplicated table of cleaned records with their first and last arrival times.

    The master table is the job's only state; it is not duplicated in the streaming state store.
    """
    agg_funcs = {"first_received_at": F.min, "last_received_at": F.max}
    arrivals = records.select(
        *MASTER_COLUMNS, *map(F.col("received_at").alias, agg_funcs)
    )
    path = f"{folder}/master"
    table = AggregatingTable(
        records.sparkSession, path, arrivals.schema, MASTER_COLUMNS, **agg_funcs
    )
    return StreamingJob(
        arrivals, partial(store_batch, table), table.read, folder, [table]
    )
