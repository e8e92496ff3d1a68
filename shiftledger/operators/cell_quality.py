"""Data quality checks on raw cells, capturing errors that cleaning would hide."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.dates import (
    detect_date_format,
    parse_date_with_formats,
    work_day,
)
from shiftledger.functions.quantities import (
    coerce_numeric,
    contains_letters,
    null_to_zero,
    percent,
)
from shiftledger.functions.text import NULL_MARKERS, is_blank, trim
from shiftledger.layouts import LAYOUTS, Layout
from shiftledger.operators.conform import (
    clean_records,
    is_zero_filled,
    nullify_missing_cells,
    reports_rejects,
)
from shiftledger.schema import RAW_FIELDS

QUALITY_FLAGS = (
    "bad_date",
    "bad_quantity",
    "negative_quantity",
    "no_product",
    "no_machine",
    "no_worker",
)


def quantity_quality_aggs() -> list[Column]:
    """Return aggregates that count raw rows, null quantities and quantities containing letters."""
    quantity = F.col("cantidad")
    return [
        F.count("*").alias("rows_read"),
        F.count_if(quantity.isNull()).alias("null_quantities"),
        F.count_if(contains_letters(quantity)).alias("text_quantities"),
    ]


def compute_quantity_metrics(
    raw_df: DataFrame, *group_keys: str, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Compute `quantity_quality_aggs` per group, plus rejected pieces where layouts report them."""
    rejected_quantity = F.when(
        reports_rejects(layouts), coerce_numeric(F.col("rechazada"))
    )
    return raw_df.groupBy(*group_keys).agg(
        *quantity_quality_aggs(), F.sum(rejected_quantity).alias("rejected_pieces")
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each text column's missing, blank and padded values, cardinality and maximum length.

    Cells are grouped by value first, so the checks run once per distinct value.
    """
    cells_df = df.unpivot([], list(columns), "column_name", "value")
    value_counts_df = cells_df.groupBy("column_name", "value").count()
    # Placeholder rows give each column a profile even for empty input, without affecting counts.
    placeholders_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )

    def count_cells_if(condition: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, F.col("count"))))

    value, trimmed = F.col("value"), F.col("trimmed")
    return (
        value_counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .withColumn("trimmed", trim(value))
        .groupBy("column_name")
        .agg(
            count_cells_if(F.lit(True)).alias("rows_read"),
            count_cells_if(value.isNull() | (value == "")).alias("null_cells"),
            count_cells_if(value.isin(*NULL_MARKERS)).alias("marker_cells"),
            count_cells_if((value != "") & (trimmed == "")).alias("blank_cells"),
            count_cells_if((trimmed != "") & (trimmed != value)).alias("padded_cells"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def profile_date_formats(raw_df: DataFrame) -> DataFrame:
    """Count rows per layout and date format, and how many have an ambiguous day/month order."""
    raw_date = F.col("fecha")
    rows_read = F.col("rows_read")
    is_ambiguous = parse_date_with_formats(
        raw_date, "D/M/Y"
    ) != parse_date_with_formats(raw_date, "M/D/Y")
    format_counts_df = (
        raw_df.groupBy("layout", "fecha")
        .count()
        .groupBy("layout", detect_date_format(raw_date).alias("date_form"))
        .agg(
            F.sum("count").alias("rows_read"),
            null_to_zero(F.sum(F.when(is_ambiguous, F.col("count")))).alias(
                "ambiguous_rows"
            ),
        )
    )
    share_pct = percent(rows_read, F.sum(rows_read).over(Window.partitionBy("layout")))
    return format_counts_df.select(
        "layout", "date_form", rows_read, share_pct.alias("share_pct"), "ambiguous_rows"
    )


def validate_records(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Clean the rows and add `QUALITY_FLAGS`, `is_flagged` and the original values as `raw`."""
    raw_df = nullify_missing_cells(df.withColumn("raw", F.struct(*RAW_FIELDS)))
    cleaned_df = clean_records(
        raw_df.withColumn("bad_quantity", is_zero_filled(layouts)), layouts
    )
    flag_exprs = {
        "bad_date": work_day(F.col("fecha")).isNull(),
        "negative_quantity": F.col("cantidad") < 0,
        "no_product": is_blank(F.col("producto")),
        "no_machine": is_blank(F.col("maquina")),
        "no_worker": is_blank(F.col("operador")),
    }
    return cleaned_df.withColumns(flag_exprs).withColumn(
        "is_flagged", reduce(or_, map(F.col, QUALITY_FLAGS))
    )
