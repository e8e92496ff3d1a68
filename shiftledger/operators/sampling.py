"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.operators.joins import KEY_ROWS, join_key_metrics
from shiftledger.operators.ranking import with_row_number
from shiftledger.schema import MASTER_COLUMNS, RECORD_COLUMNS
from shiftledger.sources.workspace import stage_as_parquet

_BUCKET_BITS = 10


def audit_sample(master: DataFrame, one_in: int = 50, seed: int = 0) -> DataFrame:
    """Uniformly sample ceil(n / `one_in`) records from each source of n records.

    The records with the smallest hashes are selected, so the sample depends only on the records and
    the seed. A histogram of the hashes determines each source's cutoff bucket, and only the records
    up to and including that bucket are sorted.
    """
    null_flags = [F.col(column).isNull() for column in MASTER_COLUMNS]
    records = stage_as_parquet(master.select(*MASTER_COLUMNS))
    hashed = records.withColumn(
        "ticket", F.xxhash64(F.lit(seed), *MASTER_COLUMNS, *null_flags)
    )
    hashed = hashed.withColumn("bucket", F.shiftright("ticket", 64 - _BUCKET_BITS))

    source_window = Window.partitionBy("origen")
    offset = F.sum("count").over(source_window.orderBy("bucket")) - F.col("count")
    last_buckets = (
        hashed.groupBy("origen", "bucket")
        .count()
        .withColumns(
            {"source_rows": F.sum("count").over(source_window), "earlier": offset}
        )
        .filter(F.col("earlier") * one_in < F.col("source_rows"))
        .groupBy("origen", "source_rows")
        .agg(F.max("bucket").alias("last_bucket"))
    )
    # Sources are few and large, so stage the cutoffs to allow a broadcast or else a salted join.
    cutoffs = stage_as_parquet(last_buckets.withColumn(KEY_ROWS, F.col("source_rows")))
    candidates = join_key_metrics(hashed, cutoffs, "origen").filter(
        F.col("bucket") <= F.col("last_bucket")
    )
    return (
        with_row_number(
            candidates, ["ticket", *RECORD_COLUMNS], "pick_no", within=["origen"]
        )
        .filter((F.col("pick_no") - 1) * one_in < F.col("source_rows"))
        .select("origen", "pick_no", "source_rows", *RECORD_COLUMNS)
    )
