"""Detect the table in a file of unknown encoding, delimiter and preamble.

Detection statistics are aggregated over all chunks of a file, so the result is the same whether
the file is stored as one row or many.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.csv_text import CsvDialect, count_line_ends, skip_preamble
from shiftledger.functions.dates import parse_date
from shiftledger.functions.encodings import (
    MULTIBYTE_CHARACTER,
    decode_bytes,
    bytes_to_latin1,
)
from shiftledger.functions.quantities import parse_count
from shiftledger.sources.large_files import make_chunks_self_contained, with_line_offset
from shiftledger.sources.workspace import stage_as_parquet

DELIMITERS = (",", ";", "\t", "|")
STARTS_WITH_NUMBER = r"(?U)\A\s*+[+-]?\d"

# Minimum number of non-empty cells in a table line. Titles and footers have fewer.
_MIN_TABLE_COLUMNS = 3


def detect_tables(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Detect each file's format and return a per-file and a per-chunk DataFrame.

    The first has `encoding`, `delimiter`, `preamble_lines`, `header_line` and `is_sound`. The
    second has `delimiter`, `names` (the header cells) and `body` (the records after the header).
    """
    is_chunked = "piece_no" in files.columns
    chunk_no = F.coalesce("piece_no", F.lit(0)) if is_chunked else F.lit(0)
    chunks = files.select("file_id", chunk_no.alias("piece_no"), "file_bytes")
    text = decode_bytes(F.col("file_bytes"), F.col("encoding"))
    encoded = chunks.join(_detect_encodings(chunks), "file_id")
    decoded = stage_as_parquet(encoded.withColumn("text", text).drop("file_bytes"))

    preamble = F.coalesce("preamble_lines", F.lit(0))
    if is_chunked:
        with_format = decoded.join(
            _detect_delimiter_and_preamble(with_line_offset(decoded, ["file_id"])),
            "file_id",
        )
        tables = make_chunks_self_contained(
            with_format, ["file_id"], inferred_csv_dialect(), preamble
        )
    else:
        with_format = decoded.join(
            _detect_delimiter_and_preamble(
                decoded.withColumn("lines_before", F.lit(0))
            ),
            "file_id",
        )
        tables = with_format.withColumns(
            {
                "text": skip_preamble(F.col("text"), preamble),
                "repeats_header": F.lit(False),
            }
        )
    tables = stage_as_parquet(_split_off_header(tables))
    file_formats = tables.groupBy(
        "file_id", "encoding", "delimiter", "preamble_lines"
    ).agg(
        F.max("header_line").alias("header_line"),
        F.bool_and("is_sound").alias("is_sound"),
    )
    return file_formats, tables.select("file_id", "delimiter", "names", "body")


def inferred_csv_dialect() -> CsvDialect:
    return CsvDialect(F.col("delimiter"))


def _detect_encodings(chunks: DataFrame) -> DataFrame:
    """Detect UTF-16 by its BOM or null bytes, and distinguish corrupt UTF-8 from Latin-1.

    In corrupt UTF-8, most non-ASCII bytes still form valid characters or a truncated final one.
    """
    content = bytes_to_latin1(F.col("file_bytes"))
    utf8_pattern = rf"{MULTIBYTE_CHARACTER}|(?:[\xC2\xC3]|[\xE0-\xF4][\x80-\xBF]+)\z"

    def count_bytes(pattern: str) -> Column:
        return F.sum(
            F.length("file_bytes") - F.length(F.regexp_replace(content, pattern, ""))
        )

    stats = chunks.groupBy("file_id").agg(
        F.max(F.when(F.col("piece_no") == 0, F.left(content, F.lit(2)))).alias(
            "opening"
        ),
        F.bool_and(F.is_valid_utf8(F.col("file_bytes").cast("string"))).alias(
            "is_utf8"
        ),
        (2 * count_bytes(utf8_pattern) > count_bytes(r"[\x80-\xFF]+")).alias(
            "looks_utf8"
        ),
    )
    leading_bytes = F.col("opening")
    encoding = (
        F.when(leading_bytes == "", None)
        .when(leading_bytes.rlike(r"\xFF\xFE|[^\x00]\x00"), "UTF-16LE")
        .when(leading_bytes.rlike(r"\xFE\xFF|\x00[^\x00]"), "UTF-16BE")
        .when(F.col("is_utf8") | F.col("looks_utf8"), "UTF-8")
        .otherwise("ISO-8859-1")
    )
    is_corrupt = encoding.eqNullSafe("UTF-8") & ~F.col("is_utf8")
    return stats.select(
        "file_id", encoding.alias("encoding"), is_corrupt.alias("is_damaged")
    )


def _detect_delimiter_and_preamble(chunks: DataFrame) -> DataFrame:
    """Pick the delimiter that yields the most table lines; earlier lines form the preamble."""
    text = F.when(F.col("piece_no") == 0, skip_preamble(F.col("text"), 0)).otherwise(
        F.col("text")
    )

    def score_delimiter(delimiter: str) -> Column:
        sep = re.escape(delimiter)
        non_empty_cells = f"{sep}++".join([rf"[^{sep}\r\n]++"] * _MIN_TABLE_COLUMNS)
        line_pattern = F.lit(rf"(?<![^\r\n]){sep}*+{non_empty_cells}")
        preamble = F.left(
            "text", F.nullifzero(F.regexp_instr("text", line_pattern)) - 1
        )
        return F.struct(
            F.sum(F.regexp_count("text", line_pattern)).alias("lines"),
            F.lit(delimiter).alias("delimiter"),
            F.min(F.col("lines_before") + count_line_ends(preamble))
            .cast("int")
            .alias("preamble"),
        )

    best = F.greatest(*map(score_delimiter, DELIMITERS)).alias("best")
    detected = F.when(F.col("best.lines") > 0, F.col("best"))
    best_per_file = chunks.withColumn("text", text).groupBy("file_id").agg(best)
    return best_per_file.select(
        "file_id",
        detected.delimiter.alias("delimiter"),
        detected.preamble.alias("preamble_lines"),
    )


def _split_off_header(tables: DataFrame) -> DataFrame:
    """Split each chunk into header and body, and flag whether it is well formed.

    A header has no dates or bare numbers, and fewer than a third of its cells start with a number.
    """
    csv, text = inferred_csv_dialect(), F.col("text")
    has_data = F.exists(
        "names", lambda c: parse_date(c).isNotNull() | parse_count(c).isNotNull()
    )
    number_prefixed = F.filter("names", lambda cell: cell.rlike(STARTS_WITH_NUMBER))
    has_header = F.col("has_header")
    skip_first_record = has_header | F.col("repeats_header")
    body = F.when(skip_first_record, csv.after_first_record(text)).otherwise(text)
    is_valid = (
        text.isNotNull()
        & ~F.col("is_damaged")
        & csv.is_well_formed(text, F.size("names"))
    )
    return (
        tables.withColumn("header_line", csv.first_record(text))
        .withColumn("names", csv.cells(F.col("header_line")))
        .withColumn(
            "has_header", ~has_data & (3 * F.size(number_prefixed) < F.size("names"))
        )
        .withColumns(
            {
                "is_sound": is_valid,
                "header_line": F.when(has_header, F.col("header_line")),
                "names": F.when(has_header, F.col("names")),
                "body": body,
            }
        )
        .drop("text")
    )
