"""Inspect and decode binary content that may not be valid UTF-8."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a well-formed UTF-8 sequence of two to four bytes (RFC 3629) in `bytes_to_latin1` output.
MULTIBYTE_CHARACTER = (
    r"(?:[\xC2-\xDF]|\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF])[\x80-\xBF]"
)


def bytes_to_latin1(content: Column) -> Column:
    """Decode as Latin-1 (one character per byte) so that regexes can match raw bytes."""
    return F.decode(content, "ISO-8859-1")


def valid_utf8_length(content: Column) -> Column:
    """Return the length in bytes of the longest valid UTF-8 prefix."""
    prefix_pattern = rf"\A(?:[\x00-\x7F]++|{MULTIBYTE_CHARACTER})*+"
    return F.length(F.regexp_extract(bytes_to_latin1(content), prefix_pattern, 0))


def decode_bytes(content: Column, encoding: Column) -> Column:
    """Decode as UTF-8, UTF-16LE, UTF-16BE or Latin-1 (fallback) without failing on invalid bytes."""

    def decode_utf16(charset: str, char_pattern: str) -> Column:
        sanitized = F.regexp_replace(
            bytes_to_latin1(content), rf"(?s)\G((?:{char_pattern})*+)..?", "$1"
        )
        return F.decode(F.encode(sanitized, "ISO-8859-1"), charset)

    return (
        F.when(
            encoding == "UTF-16LE",
            decode_utf16("UTF-16LE", r".[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF]"),
        )
        .when(
            encoding == "UTF-16BE",
            decode_utf16("UTF-16BE", r"[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF]."),
        )
        .when(encoding == "UTF-8", F.make_valid_utf8(content.cast("string")))
        .otherwise(bytes_to_latin1(content))
    )
