"""Quarantine invalid records that cleaning would silently pass through or fill with zero."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.layouts import LAYOUTS, Layout
from shiftledger.operators.cell_quality import QUALITY_FLAGS, validate_records
from shiftledger.schema import RAW_FIELDS, RECORD_COLUMNS
from shiftledger.sources.store import overwrite_table
from shiftledger.sources.workspace import checkpoint


class QuarantineResult(NamedTuple):
    quarantined: DataFrame
    valid: DataFrame


def quarantine_invalid_rows(
    raw_df: DataFrame, output_dir: str, layouts: Sequence[Layout] = LAYOUTS
) -> QuarantineResult:
    """Write invalid rows to `quarantine` with their raw values and flags, and the rest to `valid`."""
    passthrough_cols = [column for column in raw_df.columns if column not in RAW_FIELDS]
    is_flagged = F.col("is_flagged")
    validated_df = validate_records(raw_df, layouts)
    checkpointed_df = checkpoint(
        validated_df.withColumn("raw", F.when(is_flagged, F.col("raw")))
    )

    invalid_df = checkpointed_df.filter(is_flagged).select(
        *passthrough_cols, "raw.*", *QUALITY_FLAGS
    )
    valid_df = checkpointed_df.filter(~is_flagged).select(
        *passthrough_cols, *RECORD_COLUMNS
    )
    return QuarantineResult(
        overwrite_table(invalid_df, output_dir, "quarantine"),
        overwrite_table(valid_df, output_dir, "valid"),
    )
