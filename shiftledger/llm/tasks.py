"""Utilities for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftledger.llm.arrays import sizes_to_offsets, find_equal_runs
from shiftledger.sources.shipping import ship_package

BATCH_BYTES = 1 << 19
BATCH_ROWS = 2048
ROW_BYTES = BATCH_BYTES // BATCH_ROWS

Batches = Iterator[pa.RecordBatch]

_COMPRESSED_TEXT_FIELD = pa.field(
    "packed", pa.struct({"size": pa.int32(), "frame": pa.binary()})
)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into slices of about `BATCH_BYTES` of text; a long last row may exceed this.

    This bounds task memory, since intermediate arrays are many times larger than the input text.
    """
    for batch in batches:
        row_sizes = np.full(len(batch), ROW_BYTES)
        if "text" in batch.schema.names:
            row_sizes += (
                pc.binary_length(batch["text"].cast(pa.binary()))
                .fill_null(0)
                .to_numpy()
            )
        elif _COMPRESSED_TEXT_FIELD in batch.schema:
            row_sizes += batch["packed"].field("size").to_numpy()
        starts, _ = find_equal_runs(sizes_to_offsets(row_sizes)[:-1] // BATCH_BYTES)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert Arrow strings to UTF-8 bytes, mapping nulls to empty bytes."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode Arrow strings, mapping nulls to empty strings and invalid UTF-8 to U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def from_utf8_bytes(texts: Sequence[bytes]) -> pa.Array:
    """Convert bytes to Arrow strings, reversing `to_utf8_bytes`. Like Spark, allow invalid UTF-8."""
    return pa.array(texts, pa.binary()).view(pa.string())


def map_partitions(
    df: DataFrame, partition_fn: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Pass each partition in small batches to `partition_fn`, which yields `schema`'s columns."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in partition_fn(split_batches(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame, compute_fn: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to each small batch.

    Existing columns with the same names are replaced, regardless of their case.
    """
    ship_package(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    retained_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in added_schema.names
    ]
    output_schema = StructType(
        [*(df.schema[i] for i in retained_indices), *added_schema]
    ).toNullable()

    def process_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            computed = pa.record_batch(list(compute_fn(batch)), schema=arrow_schema)
            yield pa.record_batch(
                batch.select(retained_indices).columns + computed.columns,
                output_schema.names,
            )

    return df.mapInArrow(process_partition, output_schema)


def with_compressed_text(df: DataFrame) -> DataFrame:
    """Replace `text` with a Zstandard-compressed `packed` column.

    Zstandard compresses prose much better than Spark's shuffle compression does.
    """

    def compress(batch: pa.RecordBatch) -> list:
        codec = pa.Codec("zstd")
        return [
            [
                (len(text), codec.compress(text, asbytes=True))
                for text in to_utf8_bytes(batch["text"])
            ]
        ]

    return with_computed_columns(
        df, compress, "packed struct<size: int, frame: binary>"
    ).drop("text")


def decompress_texts(compressed: pa.StructArray) -> Iterator[bytes]:
    """Lazily decompress each value produced by `with_compressed_text` to bytes."""
    codec = pa.Codec("zstd")
    return (
        codec.decompress(row["frame"], row["size"], asbytes=True)
        for row in compressed.to_pylist()
    )


def drop_where(
    docs_df: DataFrame, annotate_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Drop rows matching `condition`, evaluated on the columns `annotate_fn` derives from `text`.

    The other input columns are nested in a struct so that derived columns cannot overwrite them.
    """
    passthrough_struct = F.struct("*").withField("text", F.lit(0)).alias("others")
    filtered_df = annotate_fn(
        docs_df.select(F.col("text").alias("text"), passthrough_struct)
    ).where(~condition)
    restored_row = F.col("others").withField("text", F.col("text"))
    return filtered_df.select(restored_row.alias("row")).select("row.*")


def sum_over_partitions(
    df: DataFrame,
    update_fn: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Accumulate batches into a per-partition array with `update_fn`, then sum those arrays.

    The element-wise sum runs in Spark, so the driver collects only one array of `shape`.
    """

    def accumulate(batches: Batches) -> Iterator[Sequence]:
        sums = np.zeros(shape)
        for batch in batches:
            update_fn(sums, batch)
        nonzero_indices = np.flatnonzero(sums)
        yield nonzero_indices, sums.flat[nonzero_indices]

    partial_sums_df = map_partitions(df, accumulate, "cell long, value double")
    sums_table = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums_table["cell"].to_numpy()] = sums_table["value"].to_numpy()
    return total
