"""Validate report files and split them into raw records.

Each file is one row with `file_id` and `file_bytes`, or one row per chunk with a `piece_no` if it
is too large for one task (see `large_files`). Inspection replaces the bytes with:

* `status`: "ok", or the first reason to reject the whole file;
* `header`: the column names in the first record;
* `positions`: the 1-based column index of each raw field;
* `body`: the text of the remaining records;
* `byte_count`: the size in bytes;
* `bad_byte_at`: the file offset of the first invalid UTF-8 byte, if any.

All other columns are passed through to the file's records.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.csv_text import CsvDialect, count_line_ends, skip_preamble
from shiftledger.functions.encodings import valid_utf8_length
from shiftledger.functions.partitions import repartition_without_coalescing
from shiftledger.functions.text import null_if_missing
from shiftledger.layouts import LAYOUTS, Layout, get_csv_dialect, get_layout_setting
from shiftledger.schema import RAW_FIELDS
from shiftledger.sources.large_files import make_chunks_self_contained
from shiftledger.sources.workspace import stage_as_parquet

OK = "ok"
MISSING = "missing"
NO_LAYOUT = "no_layout"

# Staged files above this size are split into blocks and parsed across several tasks.
REPARTITION_THRESHOLD_BYTES = 16 * 2**20
BLOCK_LINES = 2_000

_CONTENT_COLUMNS = ("header", "positions", "body")
# A chunked file takes the first of these statuses found in any chunk, so it is "empty" only if
# every chunk is.
_CHUNK_STATUSES = [
    "unknown_layout",
    "bad_encoding",
    "malformed",
    "missing_column",
    OK,
    "empty",
]


def inspect_registered(
    register: DataFrame, inbox: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Validate each registered file against its registered layout and add its `source_label`."""
    entries_df = register.select("file_id", "layout", "source_label")
    return inspect_files(inbox.join(entries_df, "file_id"), layouts)


def inspect_files(
    files_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Validate each file in full against the layout named in its `layout` column."""
    whole_files_df, chunks_df = _separate_whole_files_and_chunks(files_df)
    inspected_df = _inspect_text(
        whole_files_df.withColumn("text", _text_after_preamble(layouts)), layouts
    ).drop("file_bytes")
    if chunks_df is None:
        return inspected_df
    return inspected_df.unionByName(
        _inspect_chunks(chunks_df, layouts), allowMissingColumns=True
    )


def detect_layouts(inbox: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Inspect each file using the first layout it matches.

    Files that match no layout get a null `layout` and the status "no_layout".
    """
    whole_files_df, chunks_df = _separate_whole_files_and_chunks(inbox)
    layout_match = F.col("fit")
    text = _text_after_preamble(layouts)
    first_match = F.coalesce(
        layout_match,
        F.when(F.col("status") == OK, F.struct("layout", *_CONTENT_COLUMNS)),
    )
    matches_df = whole_files_df.withColumn("fit", F.lit(None))
    for layout in layouts:
        candidates_df = matches_df.withColumn(
            "layout", F.when(layout_match.isNull(), layout.name)
        )
        inspected_df = _inspect_text(candidates_df.withColumn("text", text), layouts)
        matches_df = inspected_df.select(
            *whole_files_df.columns, first_match.alias("fit")
        )
    detected_df = matches_df.select(
        *whole_files_df.columns, _unpack_struct(layout_match)
    ).drop("file_bytes")

    if chunks_df is not None:
        layout_names = F.explode(F.lit([layout.name for layout in layouts]))
        inspected_chunks_df = _inspect_chunks(
            chunks_df.withColumn("layout", layout_names), layouts
        )
        matched_layout = F.when(F.col("status") == OK, F.col("layout"))
        inspected_chunks_df = inspected_chunks_df.withColumn(
            "layout", matched_layout
        ).drop("status")
        detected_df = detected_df.unionByName(
            inspected_chunks_df, allowMissingColumns=True
        )
    return detected_df.withColumn(
        "status", F.when(F.col("layout").isNull(), NO_LAYOUT).otherwise(OK)
    )


def count_records(
    inspected_df: DataFrame,
    *passthrough_columns: str,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return one row per file with its status and `rows_read`, which is null for rejected files."""
    record_count = F.when(
        F.col("status") == OK, get_csv_dialect(layouts).count_records(F.col("body"))
    )
    return inspected_df.groupBy("file_id", *passthrough_columns, "status").agg(
        F.sum(record_count).alias("rows_read")
    )


def file_statuses(
    register: DataFrame, inspected_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add `status` and `rows_read` to the register, marking files that never arrived "missing"."""
    counts_df = count_records(inspected_df, layouts=layouts)
    return register.join(counts_df, "file_id", "left").fillna({"status": MISSING})


def scan_records(
    inspected_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    share_out_above_bytes: int = 0,
) -> DataFrame:
    """Parse valid files into one row of raw fields per record, with null for missing cells.

    Cells are mapped to fields using each file's own header. See `split_records` for
    `share_out_above_bytes`.
    """
    valid_df = inspected_df.filter(F.col("status") == OK)
    return _bind_fields(
        split_records(valid_df, get_csv_dialect(layouts), share_out_above_bytes)
    )


def scan_staged_records(
    inspected_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Run `scan_records` on staged inspection results, shuffling only the large files."""
    return scan_records(inspected_df, layouts, REPARTITION_THRESHOLD_BYTES)


def scan_numbered_records(
    register: DataFrame, inbox: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse registered files like `scan_records`, adding each record's first physical `file_line`."""
    dialect = get_csv_dialect(layouts)
    line_counts = F.col("counts")
    with_line_count_df = inbox.withColumn(
        "lines_through", count_line_ends(_decode_utf8())
    )
    valid_df = inspect_registered(register, with_line_count_df, layouts).filter(
        F.col("status") == OK
    )

    def attach_line_offset(block: Column, index: Column) -> Column:
        remaining_counts = F.slice(line_counts, index + 1, F.size(line_counts))
        lines_before = F.col("lines_through") - F.aggregate(
            remaining_counts, F.lit(0), lambda acc, x: acc + x
        )
        return F.struct(block.alias("block"), lines_before.alias("lines_before"))

    blocks_df = (
        valid_df.withColumn("body", dialect.blocks(F.col("body"), BLOCK_LINES))
        .withColumn("counts", F.transform("body", count_line_ends))
        .select("*", F.inline(F.transform("body", attach_line_offset)))
        .drop("body", "counts")
    )
    blocks_df = repartition_without_coalescing(blocks_df, "file_id", "lines_before")
    records_df = blocks_df.select(
        "*", F.posexplode(dialect.record_lines(F.col("block"))).alias("no", "own")
    )
    embedded_newlines = count_line_ends(F.col("own.record"))
    block_window = Window.partitionBy("file_id", "lines_before").orderBy("no")
    last_line = F.col("lines_before") + F.sum(
        F.col("own.blank") + embedded_newlines + 1
    ).over(block_window)
    numbered_df = records_df.drop("block").withColumns(
        {
            "file_line": last_line - embedded_newlines,
            "cells": dialect.cells(F.col("own.record")),
        }
    )
    return _bind_fields(numbered_df.drop("lines_before", "lines_through", "no", "own"))


def split_records(
    files_df: DataFrame, dialect: CsvDialect, share_out_above_bytes: int = 0
) -> DataFrame:
    """Split each `body` into one row of `cells` per record, distributing blocks across tasks.

    By default, `files_df` is scanned once. If `share_out_above_bytes` is set, only larger files are
    shuffled, but `files_df` is scanned twice. This suits a Parquet table, whose statistics make the
    second scan cheap.
    """
    body = F.col("body")
    is_large = F.col("byte_count") > share_out_above_bytes
    is_single_block = F.octet_length(body) < 16 * BLOCK_LINES
    body_blocks = F.when(is_single_block, F.array(body)).otherwise(
        dialect.blocks(body, BLOCK_LINES)
    )
    blocks_df = (
        (files_df.filter(is_large) if share_out_above_bytes else files_df)
        .select("*", F.posexplode(body_blocks).alias("block_no", "block"))
        .withColumn("body", F.col("block"))
        .drop("block")
    )
    if share_out_above_bytes:
        large_df = blocks_df.repartition("file_id", "block_no").drop("block_no")
        blocks_df = files_df.filter(~is_large).unionByName(large_df)
    else:
        blocks_df = repartition_without_coalescing(
            blocks_df, "file_id", "block_no"
        ).drop("block_no")
    return (
        blocks_df.withColumn("record", F.explode(dialect.records(body)))
        .withColumn("cells", dialect.cells(F.col("record")))
        .drop("body", "record")
    )


def _bind_fields(records: DataFrame) -> DataFrame:
    for step in _field_extraction_steps():
        records = records.withColumns(step)
    return records.drop(
        "status", "header", "positions", "cells", "byte_count", "bad_byte_at"
    )


def _separate_whole_files_and_chunks(
    files_df: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    invalid_byte_offset = F.when(
        _decode_utf8().isNull(), valid_utf8_length(F.col("file_bytes"))
    )
    files_df = files_df.withColumns(
        {"byte_count": F.length("file_bytes"), "bad_byte_at": invalid_byte_offset}
    )
    if "piece_no" not in files_df.columns:
        return files_df, None
    is_whole_file = F.col("piece_no").isNull()
    absolute_offset = F.col("byte_offset") + F.col("bad_byte_at")
    return files_df.filter(is_whole_file), files_df.filter(~is_whole_file).withColumn(
        "bad_byte_at", absolute_offset
    )


def _inspect_text(files_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    passthrough_columns = [column for column in files_df.columns if column != "text"]
    for name, expr in _inspection_exprs(tuple(layouts)).items():
        files_df = files_df.withColumn(name, expr)
    return files_df.select(*passthrough_columns, _unpack_struct(F.col("findings")))


def _inspect_chunks(chunks_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Inspect each chunk independently, then assign the file-level status to all of them.

    If a file is checked against several layouts, keep the first one it matches.
    """
    decoded_df = chunks_df.withColumn("text", _decode_utf8()).drop("file_bytes")
    self_contained_df = make_chunks_self_contained(
        decoded_df,
        ["file_id", "layout"],
        get_csv_dialect(layouts),
        _preamble_line_count(layouts),
    )
    is_too_long = (F.col("status") == "bad_encoding") & F.col("byte_count").isNull()
    status = F.when(is_too_long, "malformed").otherwise(F.col("status"))
    inspected_df = stage_as_parquet(
        _inspect_text(self_contained_df, layouts).withColumn("status", status)
    )

    status_rank = F.array_position(F.lit(_CHUNK_STATUSES), F.col("status"))
    layout_rank = F.array_position(
        F.lit([layout.name for layout in layouts]), F.col("layout")
    )
    best_match = F.min_by(
        F.struct("layout", "status"), F.struct(F.col("status") != OK, layout_rank)
    )
    file_statuses_df = (
        inspected_df.groupBy("file_id", "layout")
        .agg(F.min_by("status", status_rank).alias("status"))
        .groupBy("file_id")
        .agg(best_match.alias("best"))
        .select("file_id", "best.*")
    )
    return inspected_df.drop("status").join(
        stage_as_parquet(file_statuses_df), ["file_id", "layout"]
    )


def _decode_utf8() -> Column:
    """Decode `file_bytes` as text, returning null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("file_bytes").cast("string"))


def _text_after_preamble(layouts: Sequence[Layout]) -> Column:
    return skip_preamble(_decode_utf8(), _preamble_line_count(layouts))


def _preamble_line_count(layouts: Sequence[Layout]) -> Column:
    return get_layout_setting(layouts, lambda layout: layout.preamble_lines)


def _unpack_struct(struct: Column) -> Column:
    """Unpack a struct with a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, which here would
    parse every file again. It does not push filters below the generator that yields their column.
    """
    return F.inline(F.array(struct))


@cache
def _inspection_exprs(layouts: tuple[Layout, ...]) -> dict[str, Column]:
    """Return the column expressions that derive `findings` from `text`, in dependency order."""
    dialect = get_csv_dialect(layouts)
    text = F.col("text")
    header = F.col("header")

    def get_headers_by_field(layout: Layout) -> list[list[str] | None]:
        return [
            list(layout.accepted_headers(f)) if f in layout.headers else None
            for f in RAW_FIELDS
        ]

    def find_header_position(names: Column) -> Column:
        primary, fallback = (
            F.array_position(header, F.element_at(names, index)) for index in (1, -1)
        )
        return F.when(primary > 0, primary).otherwise(fallback).cast("int")

    status = (
        F.when(F.col("positions").isNull(), "unknown_layout")
        .when(text.isNull(), "bad_encoding")
        .when(header.isNull() & dialect.is_empty(text), "empty")
        .when(~dialect.is_well_formed(text, F.size(header)), "malformed")
        .when(F.array_contains("positions", 0), "missing_column")
        .otherwise(OK)
    )
    body = dialect.after_first_record(text)
    return {
        "first_record": dialect.first_record(text),
        "header": dialect.cells(F.col("first_record")),
        "positions": F.transform(
            get_layout_setting(layouts, get_headers_by_field), find_header_position
        ),
        "findings": F.struct(
            status.alias("status"), header, "positions", body.alias("body")
        ),
    }


@cache
def _field_extraction_steps() -> list[dict[str, Column]]:
    """Return the successive projections that extract a record's raw fields from its `cells`."""
    positions = F.col("positions")
    return [
        {
            field: F.try_element_at("cells", positions[i])
            for i, field in enumerate(RAW_FIELDS)
        },
        {field: null_if_missing(F.col(field)) for field in RAW_FIELDS},
    ]
