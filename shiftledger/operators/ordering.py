"""Sort the master by date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.ranking import top_rows, with_row_number
from shiftledger.schema import MASTER_COLUMNS


def sort_by_date(master: DataFrame) -> DataFrame:
    """Assign `row_no` in date string order, nulls last, using the other columns as tiebreakers."""
    return with_row_number(master, _date_order(), "row_no").select(
        "row_no", *MASTER_COLUMNS
    )


def preview(master: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first `num_rows` rows of `sort_by_date` without a full sort."""
    return top_rows(master, _date_order(), num_rows, "row_no").select(
        "row_no", *MASTER_COLUMNS
    )


def _date_order() -> list[Column]:
    return [F.asc_nulls_last(column) for column in MASTER_COLUMNS]
