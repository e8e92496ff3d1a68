"""Read files too large for one task as chunks that can be parsed independently.

Chunks are split at line endings, which may fall inside a quoted cell depending on all preceding
text. Each chunk therefore computes its final quote state for both possible initial states, and a
window over these two flags resolves every boundary without reading any file sequentially.

Byte ranges are read through Arrow's file systems because Spark's text reader would decompress
files based on their extension and discard the original line endings.
"""

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.csv_text import CsvDialect, count_line_ends, skip_preamble
from shiftledger.functions.partitions import repartition_without_coalescing
from shiftledger.sources.shipping import ship_package
from shiftledger.sources.workspace import stage_as_parquet

CHUNK_BYTES = 4 * 2**20
# A longer record marks its file as malformed, so an unclosed quote cannot exhaust a task's memory.
MAX_RECORD_BYTES = 128 * 2**20

_CHUNK_SCHEMA = pa.schema(
    {"file_bytes": pa.binary(), "byte_offset": pa.int64(), "digest": pa.string()}
)
_SEARCH_BYTES = 2**16


def read_chunks(files_df: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read each file (`file_path`, `file_size`) in byte ranges indexed by a 0-based `piece_no`.

    `file_bytes` holds the lines that start in the chunk's range, beginning at `byte_offset`, or
    null if the last line is too long. `digest` is the hash of the range before line alignment.
    """
    if piece_bytes % 2:
        raise ValueError(
            "piece_bytes must be even, so that UTF-16 is cut between its code units"
        )
    max_record_bytes = MAX_RECORD_BYTES

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            start = row["piece_no"][0].as_py() * piece_bytes
            chunk = _read_chunk(
                row["file_path"][0].as_py(), start, piece_bytes, max_record_bytes
            )
            content = pa.record_batch(
                [[value] for value in chunk], schema=_CHUNK_SCHEMA
            )
            yield pa.record_batch(
                row.columns + content.columns, row.schema.names + _CHUNK_SCHEMA.names
            )

    ship_package(files_df.sparkSession)
    last_chunk_index = F.floor((F.col("file_size") - 1) / piece_bytes)
    ranges_df = files_df.withColumn(
        "piece_no", F.explode(F.sequence(F.lit(0), last_chunk_index))
    )
    schema = f"{ranges_df.schema.toDDL()}, file_bytes binary, byte_offset bigint, digest string"
    return repartition_without_coalescing(
        ranges_df, "file_path", "piece_no"
    ).mapInArrow(read_partition, schema)


def make_chunks_self_contained(
    chunks_df: DataFrame,
    file: Sequence[str],
    dialect: CsvDialect,
    preamble_lines: Column,
) -> DataFrame:
    """Rewrite each chunk's `text` as the header followed by complete records.

    `file` lists the key columns that identify a file. Adds `repeats_header` and `lines_through`,
    the file's cumulative count of line endings through the end of the text. Null text stays null.
    """
    text = F.col("text")
    lines_to_skip = preamble_lines - F.col("lines_before")
    is_leading_chunk = (F.col("piece_no") == 0) | (lines_to_skip > 0)
    without_preamble_df = with_line_offset(
        stage_as_parquet(chunks_df), file
    ).withColumns(
        {
            "text": F.when(
                is_leading_chunk, skip_preamble(text, lines_to_skip)
            ).otherwise(text),
            "lines_through": F.col("lines_before") + count_line_ends(text),
        }
    )
    aligned_df = _align_to_record_boundaries(
        stage_as_parquet(without_preamble_df.drop("lines_before")), file, dialect
    )
    return _prepend_header(aligned_df, file, dialect)


def with_line_offset(chunks_df: DataFrame, file: Sequence[str]) -> DataFrame:
    """Add `lines_before`, the line ending count in the `text` of the same file's earlier chunks."""
    line_counts_df = chunks_df.select(
        *file, "piece_no", count_line_ends(F.col("text")).alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy(*file).orderBy("piece_no")
    ) - F.col("lines")
    offsets_df = line_counts_df.select(
        *file, "piece_no", lines_before.alias("lines_before")
    )
    return chunks_df.join(stage_as_parquet(offsets_df), [*file, "piece_no"])


def _read_chunk(
    uri: str, start: int, size: int, max_record_bytes: int
) -> tuple[bytes | None, int, str]:
    file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    with file_system.open_input_file(path) as file:
        digest = hashlib.sha256(file.read_at(size, start)).hexdigest()
        aligned_start = _next_line_start(file, start, size)
        if aligned_start is None or aligned_start >= start + size:
            return b"", start, digest
        end = _next_line_start(file, start + size, max_record_bytes)
        return (
            None if end is None else file.read_at(end - aligned_start, aligned_start),
            aligned_start,
            digest,
        )


def _next_line_start(file: pa.NativeFile, offset: int, within: int) -> int | None:
    """Return the first line start or EOF at or after `offset`, or None if beyond the search limit."""
    if not 0 < offset < file.size():
        return min(offset, file.size())
    dtype = _detect_code_unit(file.read_at(2, 0))
    for start in range(offset - dtype.itemsize, offset + within, _SEARCH_BYTES):
        data = file.read_at(_SEARCH_BYTES + dtype.itemsize, start)
        code_units = np.frombuffer(data, dtype, len(data) // dtype.itemsize)
        is_lf = code_units == ord("\n")
        is_cr = code_units == ord("\r")
        if len(line_ends := np.flatnonzero(is_lf[:-1] | is_cr[:-1] & ~is_lf[1:])):
            return start + (int(line_ends[0]) + 1) * dtype.itemsize
        if start + len(data) == file.size():
            return file.size()
    return None


def _detect_code_unit(prefix: bytes) -> np.dtype:
    """Return the code unit dtype, detecting UTF-16 by a BOM or one zero byte in the first character."""
    if prefix == b"\xff\xfe" or prefix[0] and not prefix[1]:
        return np.dtype("<u2")
    return np.dtype(
        ">u2" if prefix == b"\xfe\xff" or prefix[1] and not prefix[0] else "u1"
    )


def _align_to_record_boundaries(
    chunks_df: DataFrame, file: Sequence[str], dialect: CsvDialect
) -> DataFrame:
    """Move the remainder of a record split inside a quoted cell to the chunk where it starts."""
    text = F.col("text")
    join_keys = [*file, "piece_no"]
    with_boundaries_df = chunks_df.join(
        stage_as_parquet(_find_record_boundaries(chunks_df, file, dialect)), join_keys
    )
    fragment = F.left(text, "handed").alias("end")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("piece_no", fragment)))
    suffixes_df = (
        with_boundaries_df.filter((F.col("handed") > 0) & F.col("fits"))
        .groupBy(*file, "receiver")
        .agg(F.array_join(sorted_fragments["end"], "").alias("ending"))
        .withColumnRenamed("receiver", "piece_no")
    )
    suffix = F.coalesce("ending", F.lit(""))
    aligned_columns = {
        "text": F.concat(F.substr(text, F.col("handed") + 1), suffix),
        "lines_through": F.col("lines_through") + count_line_ends(suffix),
    }
    return (
        with_boundaries_df.join(stage_as_parquet(suffixes_df), join_keys, "left")
        .withColumns(aligned_columns)
        .select(chunks_df.columns)
    )


def _find_record_boundaries(
    chunks_df: DataFrame, file: Sequence[str], dialect: CsvDialect
) -> DataFrame:
    """Find the prefix of each chunk that continues a record from an earlier chunk.

    `handed` is the prefix length in characters, `receiver` is the chunk to append it to, and `fits`
    is whether the total length appended to that chunk is within `MAX_RECORD_BYTES`.
    """
    text = F.coalesce("text", F.lit(""))
    chunk_index = F.col("piece_no")
    text_in_quotes = F.concat(F.lit('"'), text)
    ends_record = dialect.first_record(text_in_quotes).isNotNull()
    remaining_length = F.when(
        ends_record, F.length(dialect.after_first_record(text_in_quotes))
    ).otherwise(0)
    state_exprs = {
        "opens": ~dialect.is_closed(text),
        "stays_open": ~dialect.is_closed(text_in_quotes),
        "ends_record": ends_record,
        "head": F.length(text) - remaining_length,
    }

    # Each chunk resets the quote state to a fixed value, preserves it, or toggles it.
    chunk_window = Window.partitionBy(*file).orderBy("piece_no")
    toggle_count = F.count_if(F.col("opens") & ~F.col("stays_open")).over(chunk_window)
    reset_state = F.when(
        F.col("opens") == F.col("stays_open"), F.col("opens").cast("int")
    )
    last_reset = F.last(reset_state + F.col("flips"), ignorenulls=True).over(
        chunk_window
    )
    ends_in_quotes = (F.coalesce(last_reset, F.lit(0)) + F.col("flips")) % 2 == 1
    record_start_chunk = F.when(
        ~F.col("begins_open") | F.col("ends_record"), chunk_index
    )
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    is_within_limit = (
        F.sum("handed").over(Window.partitionBy(*file, "receiver")) <= MAX_RECORD_BYTES
    )
    return (
        chunks_df.select(
            *file, "piece_no", *(expr.alias(name) for name, expr in state_exprs.items())
        )
        .withColumn("flips", toggle_count)
        .withColumn("ends_open", ends_in_quotes)
        .withColumn("begins_open", F.lag("ends_open", 1, False).over(chunk_window))
        .withColumn("receiver", F.max(record_start_chunk).over(preceding_window))
        .withColumn("handed", F.when(F.col("begins_open"), F.col("head")).otherwise(0))
        .select(*file, "piece_no", "handed", "receiver", is_within_limit.alias("fits"))
    )


def _prepend_header(
    chunks_df: DataFrame, file: Sequence[str], dialect: CsvDialect
) -> DataFrame:
    text = F.col("text")
    headers_df = (
        chunks_df.select(*file, "piece_no", dialect.first_record(text).alias("record"))
        .filter(F.col("record").isNotNull())
        .groupBy(*file)
        .agg(
            F.min("piece_no").alias("header_no"),
            F.min_by("record", "piece_no").alias("record"),
        )
    )
    needs_header = F.coalesce(F.col("piece_no") > F.col("header_no"), F.lit(False))
    text_with_header = F.when(
        needs_header, F.concat("record", F.lit("\n"), text)
    ).otherwise(text)
    return (
        chunks_df.join(stage_as_parquet(headers_df), list(file), "left")
        .withColumns({"text": text_with_header, "repeats_header": needs_header})
        .drop("header_no", "record")
    )
