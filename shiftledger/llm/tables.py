"""Parquet table definitions for a corpus directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
LABELS = Table("labels", "doc_id bigint, quality bigint, toxic bigint")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_rows(df: DataFrame, *added_columns: str) -> DataFrame:
    """Unpack the `pack_row` struct and append `added_columns`, replacing any of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in names), *added_columns
    )
