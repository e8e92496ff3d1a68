"""Parse and clean piece counts.

`read_quantity` and `parse_count` return null for missing or invalid numbers, so that audits can
distinguish a reported zero from an imputed one. The cleaning functions default to 0, as in the
master table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches units and remarks: Spanish letters, whitespace and the slash in "pzas/día".
UNIT_PATTERN = r"(?U)[a-záéíóúñ\s/]+"

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_INTEGER = r"\A\d{1,15}\z"


def read_quantity(cell: Column) -> Column:
    """Parse a count that may include units, such as "64 pzas", truncating any decimals."""
    without_units = F.regexp_replace(F.lower(cell), UNIT_PATTERN, "")
    return _parse_integer(cell, F.regexp_extract(without_units, rf"\A{_DECIMAL}\z", 0))


def parse_count(cell: Column) -> Column:
    """Parse a count that must be a decimal number without units, truncating any decimals."""
    number_text = F.regexp_extract(
        cell, rf"\A\s*+({_DECIMAL}(?:[eE][+-]?\d++)?)\s*+\z", 1
    )
    return _parse_integer(cell, number_text)


def clean_quantity(cell: Column) -> Column:
    return null_to_zero(read_quantity(cell))


def coerce_numeric(cell: Column) -> Column:
    return null_to_zero(parse_count(cell))


def net_quantity(approved: Column, rejected: Column) -> Column:
    """Return approved minus rejected pieces (possibly negative), or 0 on 64-bit overflow."""
    return null_to_zero(F.try_subtract(approved, rejected))


def contains_letters(cell: Column) -> Column:
    return cell.rlike("[a-zA-Z]")


def null_to_zero(number: Column) -> Column:
    return F.coalesce(number, F.lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part * 100.0, total)


def _parse_integer(cell: Column, number_text: Column) -> Column:
    """Cast plain integers (the common case) directly to long; cast other values via double."""
    truncated = number_text.try_cast("double").try_cast("long")
    # The double 2^63 is out of range, but Spark clamps it to the max long. Add 1 to detect overflow.
    range_checked = F.try_add(truncated, F.lit(1)) - 1
    return F.when(cell.rlike(_PLAIN_INTEGER), cell.try_cast("long")).otherwise(
        range_checked
    )
