"""Readers for a folder-based inbox and a CSV register of expected files.

File names are unique within a folder, so the name also serves as the `file_id`. Files larger than
`whole_file_bytes` are read in parallel chunks; this threshold does not affect the results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.text import replace
from shiftledger.sources import filesystem
from shiftledger.sources.large_files import CHUNK_BYTES, read_chunks
from shiftledger.sources.workspace import stage_as_parquet

MAX_WHOLE_FILE_BYTES = 128 * 2**20
LISTING_SCHEMA = (
    "file_id string, file_name string, file_path string, file_size bigint, "
    "received_at timestamp_ntz"
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """Read the expected files from a CSV file with the header file_name,source_label,layout."""
    schema = "file_name string, source_label string, layout string"
    register_df = spark.read.csv(
        path, schema, header=True, escape='"', enforceSchema=False
    )
    duplicate = (
        register_df.groupBy("file_name").count().filter(F.col("count") > 1).first()
    )
    if duplicate:
        raise ValueError(f"the register lists {duplicate.file_name} more than once")
    return register_df.select(F.col("file_name").alias("file_id"), "*")


def read_inbox(
    spark: SparkSession,
    folder: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read all files in a folder."""
    regular_df = _filter_regular_files(
        spark.read.format("binaryFile").load(folder), whole_file_bytes
    )
    empty_or_large_df = read_empty_or_large_files(
        stage_as_parquet(list_odd_sized(spark, folder, whole_file_bytes)), piece_bytes
    )
    return regular_df.unionByName(empty_or_large_df, allowMissingColumns=True)


def stream_inbox(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Stream files from a folder. Empty or large files trigger a batch but are excluded from it."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    stream_df = reader.option("maxFilesPerTrigger", files_per_batch).load(folder)
    return _filter_regular_files(stream_df, whole_file_bytes)


def list_odd_sized(
    spark: SparkSession, folder: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """List files too large to read whole, and empty files, for which Spark returns no row."""
    files_df = spark.read.format("binaryFile").load(folder)
    file_ids_df = filesystem.input_files(files_df).select(
        _file_name_from_uri(F.col("value")).alias("file_id")
    )
    listing_df = file_ids_df.join(
        _select_file_metadata(files_df), "file_id", "left"
    ).withColumns(
        {"file_name": F.col("file_id"), "file_size": F.zeroifnull("file_size")}
    )
    return listing_df.filter(~F.col("file_size").between(1, whole_file_bytes))


def read_empty_or_large_files(
    listing_df: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the files listed by `list_odd_sized`."""
    is_empty = F.col("file_size") == 0
    empty_df = listing_df.filter(is_empty).withColumn("file_bytes", F.lit(b""))
    if (large_df := listing_df.filter(~is_empty)).isEmpty():
        return empty_df
    return empty_df.unionByName(
        read_chunks(large_df, piece_bytes), allowMissingColumns=True
    )


def _filter_regular_files(files_df: DataFrame, whole_file_bytes: int) -> DataFrame:
    regular_df = files_df.filter(F.col("length").between(1, whole_file_bytes))
    return _select_file_metadata(regular_df, F.col("content").alias("file_bytes"))


def _select_file_metadata(files_df: DataFrame, *extra_columns: Column) -> DataFrame:
    name = _file_name_from_uri(F.col("_metadata.file_path"))
    return files_df.select(
        name.alias("file_id"),
        name.alias("file_name"),
        "_metadata.file_path",
        F.col("length").alias("file_size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        *extra_columns,
    )


def _file_name_from_uri(uri: Column) -> Column:
    return F.url_decode(replace(F.substring_index(uri, "/", -1), "+", "%2B"))
