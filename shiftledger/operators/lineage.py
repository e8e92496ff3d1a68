"""Record-level lineage from the master to its source files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.conform import deduplicate_with_counts
from shiftledger.operators.joins import null_safe_join
from shiftledger.schema import MASTER_COLUMNS
from shiftledger.sources.workspace import stage_as_parquet

_SOURCE_LOCATION_COLUMNS = ("file_id", "file_line")


def trace_duplicates(records: DataFrame) -> DataFrame:
    """Link each cleaned record, identified by `file_id` and `file_line`, to its first occurrence.

    The first occurrence is in the earliest received file, and is the only one marked as `kept`.
    """
    records = stage_as_parquet(
        records.select(*_SOURCE_LOCATION_COLUMNS, "received_at", *MASTER_COLUMNS)
    )
    first_occurrences = deduplicate_with_counts(
        records,
        F.min(F.struct("received_at", *_SOURCE_LOCATION_COLUMNS)).alias("first"),
    )
    return null_safe_join(records, first_occurrences, MASTER_COLUMNS).select(
        *_SOURCE_LOCATION_COLUMNS,
        *MASTER_COLUMNS,
        "copies",
        *(
            F.col("first")[name].alias(f"first_{name}")
            for name in _SOURCE_LOCATION_COLUMNS
        ),
        (F.col("first") == F.struct("received_at", *_SOURCE_LOCATION_COLUMNS)).alias(
            "kept"
        ),
    )
