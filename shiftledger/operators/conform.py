"""Conform raw records from any layout to the master schema."""

from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.dates import hint_affects_parsing, normalize_date
from shiftledger.functions.names import normalize_machine, normalize_product
from shiftledger.functions.packing import serialize_row, deserialize_row
from shiftledger.functions.quantities import (
    clean_quantity,
    coerce_numeric,
    net_quantity,
    parse_count,
    read_quantity,
)
from shiftledger.functions.text import capitalize, null_if_missing
from shiftledger.layouts import LAYOUTS, Layout
from shiftledger.operators.ranges import range_partition
from shiftledger.schema import MASTER_COLUMNS, RAW_FIELDS
from shiftledger.sources.workspace import stage_as_parquet


def standardize_columns(
    report_df: DataFrame, layout: str, field_to_column: Mapping[str, str]
) -> DataFrame:
    """Rename a parsed report's columns to field names, add missing fields as null and `layout`."""
    renamed_df = report_df.withColumnsRenamed(
        {column: field for field, column in field_to_column.items()}
    )
    missing_fields = {
        field: F.lit(None).cast("string")
        for field in RAW_FIELDS
        if field not in field_to_column
    }
    return renamed_df.withColumns({**missing_fields, "layout": F.lit(layout)})


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def nullify_missing_cells(df: DataFrame) -> DataFrame:
    return df.withColumns(_null_if_missing_exprs())


def tag_origin(df: DataFrame) -> DataFrame:
    """Replace `source_label` with its case-normalized form, `origen`."""
    return df.withColumn("origen", capitalize(F.col("source_label"))).drop(
        "source_label"
    )


def clean_records(raw_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Clean the raw fields using each row's layout rules, without dropping any rows.

    The worker name is left unchanged. Also supports streaming DataFrames.
    """
    return raw_df.withColumns(_cleaning_exprs(tuple(layouts))).drop("rechazada")


def deduplicate(
    records_df: DataFrame, range_columns: Sequence[str] = (), *, packed: bool = False
) -> DataFrame:
    """Deduplicate records on the six master columns, combining duplicates before the shuffle.

    With `range_columns`, the shuffle uses `range_partition`, which can save a downstream shuffle.
    With `packed`, rows are serialized to reduce shuffle size, so the range partitioning follows
    the string order of the columns.
    """
    df = records_df.select(*MASTER_COLUMNS)
    if packed:
        df = stage_as_parquet(
            df.select(*dict.fromkeys([*range_columns, *MASTER_COLUMNS]))
        )
        serialized_df = range_partition(
            df.select(serialize_row(df.schema).alias("text")), ["text"]
        ).distinct()
        return serialized_df.select(deserialize_row(F.col("text"), df.schema)).select(
            *MASTER_COLUMNS
        )
    return (
        range_partition(stage_as_parquet(df), range_columns) if range_columns else df
    ).distinct()


def deduplicate_with_counts(records_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate on the master columns, adding the row count as `copies` and any `extra_aggs`."""
    return records_df.groupBy(*MASTER_COLUMNS).agg(
        F.count("*").alias("copies"), *extra_aggs
    )


def reports_rejects(layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Return true for rows whose layout reports both approved and rejected pieces."""
    return F.col("layout").isin(
        [layout.name for layout in layouts if layout.reports_rejects]
    )


def is_zero_filled(layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Return true for raw rows with an unparseable count that cleaning will replace with 0."""
    quantity = F.col("cantidad")
    has_invalid_count = (
        parse_count(quantity).isNull() | parse_count(F.col("rechazada")).isNull()
    )
    return F.when(reports_rejects(layouts), has_invalid_count).otherwise(
        read_quantity(quantity).isNull()
    )


# Cache these expressions because building each one takes hundreds of Python-to-JVM calls.
@cache
def _null_if_missing_exprs() -> dict[str, Column]:
    return {field: null_if_missing(F.col(field)) for field in RAW_FIELDS}


@cache
def _cleaning_exprs(layouts: tuple[Layout, ...]) -> dict[str, Column]:
    raw_date = F.col("fecha")
    quantity = F.col("cantidad")
    date_expr = normalize_date(raw_date)
    for layout in layouts:
        if hint_affects_parsing(layout.date_hint):
            hinted_date = normalize_date(raw_date, layout.date_hint)
            date_expr = F.when(F.col("layout") == layout.name, hinted_date).otherwise(
                date_expr
            )
    net_expr = net_quantity(
        coerce_numeric(quantity), coerce_numeric(F.col("rechazada"))
    )
    return {
        "fecha": date_expr,
        "producto": normalize_product(F.col("producto")),
        "cantidad": F.when(reports_rejects(layouts), net_expr).otherwise(
            clean_quantity(quantity)
        ),
        "maquina": normalize_machine(F.col("maquina")),
    }
