"""String helpers for missing-value markers, Unicode whitespace and capitalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that spreadsheets and export tools use for missing values.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \N{NEXT LINE}\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(ord("\N{EN QUAD}"), ord("\N{HAIR SPACE}") + 1)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def null_if_missing(cell: Column) -> Column:
    """Convert empty cells and missing-value markers to null."""
    return F.when(~cell.isin("", *NULL_MARKERS), cell)


def trim(text: Column) -> Column:
    """Trim all Unicode whitespace; Spark's built-in trim leaves tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return F.coalesce(trim(text) == "", F.lit(True))


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def replace(text: Column, old: str, new: str = "") -> Column:
    """Replace non-overlapping occurrences of a literal string, from left to right."""
    return F.replace(text, F.lit(old), F.lit(new))
