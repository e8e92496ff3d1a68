"""Load each file exactly once, tracking processed files in a ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.layouts import LAYOUTS, Layout
from shiftledger.operators.conform import clean_records
from shiftledger.schema import RECORD_SCHEMA
from shiftledger.sources.report_files import OK, inspect_registered, scan_staged_records
from shiftledger.sources.store import CompactedTable, AppendOnlyTable
from shiftledger.sources.workspace import stage_as_parquet, temporary_stages


class FileLoader:
    """Incremental loader for registered files that are not yet in the ledger.

    A load commits to three tables in order: the claimed files, their records, and their ledger
    entries. A restart skips committed steps, so it processes exactly the files claimed by the
    interrupted load. Files that have arrived since are deferred to the next load.
    """

    def __init__(
        self, register: DataFrame, output_dir: str, layouts: Sequence[Layout] = LAYOUTS
    ) -> None:
        self.register = register
        self.layouts = layouts
        spark = register.sparkSession
        id_ddl = f"file_id {register.schema['file_id'].dataType.simpleString()}"
        ledger_schema = (
            f"{id_ddl}, status string, rows_stored bigint, piezas_stored bigint"
        )
        self.claims = AppendOnlyTable(
            spark, f"{output_dir}/claims", f"{id_ddl}, status string"
        )
        self.records = AppendOnlyTable(
            spark, f"{output_dir}/records", f"{id_ddl}, {RECORD_SCHEMA}"
        )
        self.ledger = CompactedTable(spark, f"{output_dir}/ledger", ledger_schema)

    def load(self, inbox: DataFrame) -> int:
        """Run the next load or resume an interrupted one, and return the load number."""
        load_no = self.store_records(inbox)
        file_totals = (
            self.records.read_load(load_no)
            .groupBy("file_id")
            .agg(
                F.count("*").alias("rows_stored"),
                F.sum("cantidad").alias("piezas_stored"),
            )
        )
        entries = self.claims.read_load(load_no).join(file_totals, "file_id", "left")
        self.ledger.commit(
            load_no, entries.fillna({"rows_stored": 0, "piezas_stored": 0})
        )
        self.ledger.tidy()
        return load_no

    def store_records(self, inbox: DataFrame) -> int:
        """Commit claims and records without updating the ledger, and return the load number."""
        load_no = self.ledger.next_load()
        if self.records.has(load_no):
            return load_no
        if self.claims.has(load_no):
            pending = self.register.join(
                self.claims.read_load(load_no), "file_id", "left_semi"
            )
        else:
            pending = self.register.join(self.ledger.read(), "file_id", "left_anti")
        with temporary_stages(self.register.sparkSession):
            inspected = stage_as_parquet(
                inspect_registered(pending, inbox, self.layouts)
            )
            self.claims.commit(
                load_no, inspected.select("file_id", "status").distinct()
            )
            accepted_claims = self.claims.read_load(load_no).filter(
                F.col("status") == OK
            )
            accepted_files = inspected.join(accepted_claims, "file_id", "left_semi")
            raw = scan_staged_records(accepted_files, self.layouts)
            self.records.commit(load_no, clean_records(raw, self.layouts))
        return load_no
