"""Replay a stored table as a stream to backfill a streaming job."""

import math

from pyspark.sql import DataFrame, SparkSession

from shiftledger.sources.tables import Table
from shiftledger.sources.workspace import new_folder

BATCHES = 3


def replay(
    spark: SparkSession, table: Table, data_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Stream a table's rows, unchanged and unordered, in about `num_batches` micro-batches.

    Each micro-batch consists of whole files. The table is read in place unless it has too few
    files, in which case it is first copied into smaller ones.
    """
    df = table.read(spark, data_dir)
    path = table.path(data_dir)
    num_files = len(df.inputFiles())
    if num_files <= num_batches:
        num_files = num_batches * max(spark.sparkContext.defaultParallelism // 2, 1)
        path = new_folder(spark, f"{table.name}-replay")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            path
        )
        num_files = len(spark.read.schema(table.schema).parquet(path).inputFiles())
    reader = spark.readStream.schema(table.schema)
    return reader.option(
        "maxFilesPerTrigger", math.ceil(num_files / num_batches)
    ).parquet(path)
