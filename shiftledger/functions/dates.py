"""Parse production dates. A date format consists of Y, M and D with separators, such as "D/M/Y"."""

import re
from itertools import zip_longest

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.text import trim

# Formats used by the plants, in order of precedence. Ambiguous dates are parsed day-first.
DATE_FORMATS = ("Y-M-D", "D/M/Y", "M/D/Y", "D-M-Y", "Y/M/D", "D.M.Y")
UNDATED = "undated"

_DATE_PART_PATTERNS = {
    "Y": "((?!0000)[0-9]{4})",
    "M": "([0-9]{1,2})",
    "D": "([0-9]{1,2})",
}
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_date(cell: Column, hint: str | None = None) -> Column:
    """Parse with the first format that yields a valid date, trying `hint` first, or return null."""
    return F.coalesce(
        *(
            parse_date_with_formats(cell, *formats)
            for formats in _group_formats_by_precedence(hint)
        )
    )


def parse_date_with_formats(cell: Column, *formats: str) -> Column:
    """Parse with the first format whose pattern matches the whole cell; return null on failure.

    Surrounding whitespace is allowed. A single regex reorders the date parts for all formats at
    once, since the capture groups of non-matching formats are empty.
    """
    for fmt in formats:
        if sorted(filter(str.isalpha, fmt)) != sorted(_DATE_PART_PATTERNS):
            raise ValueError(
                f"a date form holds Y, M and D once each, and no other letter: {fmt}"
            )
    groups = list(enumerate(filter(str.isalpha, "".join(formats)), start=1))
    replacement = "-".join(
        "".join(f"${i}" for i, letter in groups if letter == part) for part in "YMD"
    )
    pattern = (
        rf"(?Us)\A(?:\s*+(?:{'|'.join(map(_format_to_regex, formats))})\s*+\z|.*+)"
    )
    return F.try_to_date(F.regexp_replace(cell, pattern, replacement))


def normalize_date(cell: Column, hint: str | None = None) -> Column:
    """Normalize a date to yyyy-MM-dd, falling back to the trimmed text if parsing fails."""
    normalized = F.coalesce(parse_date(cell, hint).cast("string"), trim(cell))
    if hint_affects_parsing(hint):
        return normalized
    return F.when(cell.rlike(_ISO_DATE_PATTERN), cell).otherwise(normalized)


def hint_affects_parsing(hint: str | None) -> bool:
    """Return whether trying the `hint` format first could change how any date is parsed."""
    return _group_formats_by_precedence(hint) != _group_formats_by_precedence(None)


def detect_date_format(cell: Column) -> Column:
    """Return the format that `parse_date` uses for the cell, or "missing" or "unparsed"."""
    detected_format = F.when(cell.isNull(), "missing")
    for fmt in DATE_FORMATS:
        detected_format = detected_format.when(
            parse_date_with_formats(cell, fmt).isNotNull(), fmt
        )
    return detected_format.otherwise("unparsed")


def work_day(fecha: Column) -> Column:
    """Convert a cleaned `fecha` to a date, or null if it is not a valid yyyy-MM-dd date."""
    return F.when(fecha.rlike(_ISO_DATE_PATTERN), F.try_to_date(fecha))


def work_month(day: Column) -> Column:
    """Format a date as yyyy-MM, or return "undated" for null."""
    return F.coalesce(F.substring(day.cast("string"), 1, 7), F.lit(UNDATED))


def local_time(text: str) -> Column:
    """Parse a plant-local timestamp such as "2026-02-15 06:00", ignoring the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def _format_to_regex(form: str) -> str:
    return "".join(_DATE_PART_PATTERNS.get(char, re.escape(char)) for char in form)


def _group_formats_by_precedence(hint: str | None) -> list[list[str]]:
    """Group formats by precedence so that mutually exclusive formats can be tried together."""
    formats_by_regex: dict[str, list[str]] = {}
    for fmt in dict.fromkeys([hint, *DATE_FORMATS] if hint else DATE_FORMATS):
        formats_by_regex.setdefault(_format_to_regex(fmt), []).append(fmt)
    return [
        sorted(filter(None, formats))
        for formats in zip_longest(*formats_by_regex.values())
    ]
