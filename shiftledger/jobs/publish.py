"""Publish the master table partitioned by production month or by source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.dates import work_month
from shiftledger.operators.conform import deduplicate
from shiftledger.operators.trends import with_work_day
from shiftledger.schema import BY_DATE, MASTER_COLUMNS, MASTER_SCHEMA
from shiftledger.sources.store import claim_folder, overwrite_table
from shiftledger.sources.workspace import PARQUET_CODEC

BY_MONTH = "master_by_month"
BY_SOURCE = "master_by_source"


def publish_by_month(
    master_df: DataFrame, output_dir: str, arranged: bool = False
) -> DataFrame:
    """Overwrite the BI table with the master plus a parsed `work_day`, partitioned by `work_month`.

    Set `arranged` if the master is already range-partitioned by date, to skip the shuffle.
    """
    dated_df = with_work_day(master_df).withColumn(
        "work_month", work_month(F.col("work_day"))
    )
    # Rebalance so that a small month produces one file and a large one is split across tasks.
    output_df = dated_df if arranged else dated_df.hint("rebalance", "work_month")
    return overwrite_table(output_df, output_dir, BY_MONTH, "work_month")


def compute_monthly_stats(published_df: DataFrame) -> DataFrame:
    return published_df.groupBy("work_month").agg(
        F.count("*").alias("registros"),
        F.sum("cantidad").alias("total_piezas"),
        F.min("work_day").alias("first_day"),
        F.max("work_day").alias("last_day"),
    )


def write_by_source(master_df: DataFrame, output_dir: str) -> None:
    """Overwrite the table partitioned by source, so each source can be reloaded independently."""
    keyed_df = master_df.withColumn("source", _source_partition_key(F.col("origen")))
    overwrite_table(keyed_df, output_dir, BY_SOURCE, "source")


def reload_source(records_df: DataFrame, origen: str, output_dir: str) -> None:
    """Overwrite a source's partition with its rows in `records_df`, or empty it if there are none.

    Other partitions are neither read nor written. If the reload is interrupted, rerun it.
    """
    spark = records_df.sparkSession
    table_path = claim_folder(spark, output_dir, BY_SOURCE)
    partition_key = (
        spark.range(1, numPartitions=1)
        .select(_source_partition_key(F.lit(origen)))
        .first()[0]
    )
    source_df = deduplicate(records_df.filter(F.col("origen") == origen), BY_DATE)
    source_df.write.mode("overwrite").parquet(
        f"{table_path}/source={partition_key}", compression=PARQUET_CODEC
    )


def read_by_source(spark: SparkSession, output_dir: str) -> DataFrame:
    reader = spark.read.schema(f"{MASTER_SCHEMA}, source string")
    return reader.parquet(f"{output_dir}/{BY_SOURCE}").select(*MASTER_COLUMNS)


def _source_partition_key(origen: Column) -> Column:
    """Build a readable, path-safe and unique partition value from any source label."""
    prefix = F.substring(F.regexp_replace(origen, "[^A-Za-z0-9]", ""), 1, 40)
    return F.concat(prefix, F.lit("-"), F.md5(origen))
