"""Parse and format CSV text with regular expressions.

Spark's CSV reader operates on paths or single lines. It cannot skip a preamble, validate a whole
file or map columns from each file's own header, and it repairs malformed input that validation must
reject. Report files are therefore parsed with the patterns below. They never backtrack, so matching
takes linear time and constant stack space regardless of input length.

A cell that starts with a double quote is quoted: embedded delimiters and line endings are literal,
a doubled quote is an escaped quote, and text after the closing quote is appended. Any other quote
is literal.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.text import replace

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_DELIMITER = "<delimiter>"
_LINE_END = r"(?>\r\n|\r|\n|\z)"
_BLANK_LINES = rf"(?:[ \t&&[^{_DELIMITER}]]*+{_LINE_END})*+"
_CELL = rf'(?>(?:"(?>[^"]*)")*+(?!")[^{_DELIMITER}\r\n]*)'
_RECORD = rf"{_CELL}(?:{_DELIMITER}{_CELL})*+"
_NEXT_RECORD = rf"{_BLANK_LINES}(?!\z)({_RECORD}){_LINE_END}"


class CsvDialect:
    """Column expressions for parsing CSV text with a delimiter that may vary per row.

    Lines containing only spaces and tabs are not treated as records.
    """

    def __init__(self, delimiter: Column | str = ",") -> None:
        self._delimiter = F.lit(delimiter)
        self._escaped = F.concat(F.lit("\\"), self._delimiter)

    def records(self, text: Column) -> Column:
        """Split text into records without line endings, stopping at an unterminated quoted cell."""
        return F.regexp_extract_all(text, self._pattern(rf"\G{_NEXT_RECORD}"), 1)

    def count_records(self, text: Column) -> Column:
        """Count records, extracting an empty capture group to avoid copying their contents."""
        return F.size(
            F.regexp_extract_all(text, self._pattern(rf"\G{_NEXT_RECORD}()"), 2)
        )

    def record_lines(self, text: Column) -> Column:
        """Return structs pairing each `record` with the number of preceding `blank` lines."""
        gaps = F.regexp_extract_all(
            text, self._pattern(rf"\G({_BLANK_LINES}){_NEXT_RECORD}"), 1
        )
        return F.zip_with(
            self.records(text),
            gaps,
            lambda rec, gap: F.struct(
                rec.alias("record"), count_line_ends(gap).alias("blank")
            ),
        )

    def first_record(self, text: Column) -> Column:
        """Return the first record, or null if there is none."""
        return F.get(
            F.regexp_extract_all(text, self._pattern(rf"\A{_NEXT_RECORD}"), 1), 0
        )

    def after_first_record(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(rf"\A{_NEXT_RECORD}"), "")

    def blocks(self, text: Column, lines: int) -> Column:
        """Split text at record boundaries into blocks that can be parsed independently."""
        block_pattern = rf"\G(?:(?!\z){_RECORD}{_LINE_END}){{1,{lines}}}+"
        return F.regexp_extract_all(text, self._pattern(block_pattern), 0)

    def cells(self, record: Column) -> Column:
        """Split a record into its unquoted cell values."""
        terminated = F.concat(record, self._delimiter)
        raw_cells = F.regexp_extract_all(
            terminated, self._pattern(rf"\G({_CELL}){_DELIMITER}"), 1
        )
        plain_cells = F.split(record, self._escaped)
        return F.when(
            record.contains('"'), F.transform(raw_cells, _unquote_cell)
        ).otherwise(plain_cells)

    def is_empty(self, text: Column) -> Column:
        return F.regexp_like(text, self._pattern(rf"\A{_BLANK_LINES}\z"))

    def is_closed(self, text: Column) -> Column:
        """Return true unless the text ends inside a quoted cell."""
        return F.regexp_like(text, self._pattern(rf"\A(?:{_RECORD}{_LINE_END})*+\z"))

    def is_well_formed(self, text: Column, max_cells: Column) -> Column:
        """Return true if all quoted cells are closed and no record exceeds `max_cells` cells."""
        pattern = F.concat(
            self._pattern(rf"\A(?:{_CELL}(?:{_DELIMITER}{_CELL}){{0,"),
            F.greatest(max_cells - 1, F.lit(0)),
            F.lit(rf"}}+{_LINE_END})*+\z"),
        )
        return F.regexp_like(text, pattern)

    def _pattern(self, template: str) -> Column:
        return F.replace(F.lit(template), F.lit(_DELIMITER), self._escaped)


def skip_preamble(text: Column, lines: Column | int) -> Column:
    """Drop a leading byte-order mark and the first `lines` physical lines, ignoring quoting."""
    line_pattern = rf"\A{BYTE_ORDER_MARK}?+(?:[^\r\n]*+{_LINE_END})"
    return F.regexp_replace(
        text, F.concat(F.lit(line_pattern + "{0,"), F.lit(lines), F.lit("}+")), ""
    )


def count_line_ends(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\r\n|\r|\n"))


def quote_cell(value: Column) -> Column:
    """Format a value for comma-delimited CSV with minimal quoting. Null becomes an empty string."""
    quoted = F.concat(F.lit('"'), replace(value, '"', '""'), F.lit('"'))
    needs_quotes = reduce(or_, map(value.contains, ',"\r\n'))
    return F.coalesce(F.when(needs_quotes, quoted), value, F.lit(""))


def _unquote_cell(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape doubled quotes."""
    unquoted = F.regexp_replace(cell, r'\G"([^"]*+)"(?=("?))', "$1$2")
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
