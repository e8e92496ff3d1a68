"""Streaming jobs that monitor the input feeds. Each takes a stream of raw rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.dates import local_time, parse_date
from shiftledger.functions.names import normalize_machine
from shiftledger.functions.quantities import contains_letters
from shiftledger.sources.store import KeyedTable
from shiftledger.sources.workspace import stage_as_parquet
from shiftledger.streaming.counting import deduplicate_stream
from shiftledger.streaming.job import StreamingJob, upsert_job

_RUN_KEY = ["maquina", "run_start"]
_RUN_SCHEMA = (
    "maquina string, run_start timestamp_ntz, run_end timestamp_ntz, arrivals bigint"
)


def feed_quality(
    raw: DataFrame, folder: str, period: str = "24 hours", every: str = "6 hours"
) -> StreamingJob:
    """Count rows and data quality issues per layout over sliding windows of arrival time."""
    checks = {
        "null_quantities": F.col("cantidad").isNull(),
        "text_quantities": contains_letters(F.col("cantidad")),
        "bad_dates": parse_date(F.col("fecha")).isNull(),
        "unnamed_rows": F.col("maquina").isNull() | F.col("operador").isNull(),
    }
    metrics = (
        raw.withColumns(checks)
        .groupBy("layout", F.window("received_at", period, every))
        .agg(
            F.count("*").alias("rows_read"),
            *(F.count_if(name).alias(name) for name in checks),
        )
        .select(
            "layout", F.col("window.start").alias("period_start"), "rows_read", *checks
        )
    )
    return upsert_job(metrics, ["layout", "period_start"], folder, "feed_quality")


def reporting_runs(raw: DataFrame, folder: str, gap_hours: int = 48) -> StreamingJob:
    """Sessionize each machine's reports into runs of arrivals at most `gap_hours` apart.

    Each micro-batch pre-aggregates new arrivals into tumbling windows of `gap_hours`, so a busy
    machine costs no more than a quiet one. A run cannot split within such a window. The batch then
    reads only the stored runs within one gap of its time range and merges spans at most one gap
    apart, which allows a late arrival to merge two existing runs.
    """
    runs = KeyedTable(raw.sparkSession, f"{folder}/runs", _RUN_SCHEMA, _RUN_KEY)
    gap = F.make_dt_interval(hours=F.lit(gap_hours))

    def apply_batch(new_arrivals: DataFrame, batch_id: int) -> None:
        arrival_spans = new_arrivals.select(
            "maquina",
            F.window("received_at", f"{gap_hours} hours")["start"].alias("slot"),
            F.col("received_at").alias("run_start"),
            F.col("received_at").alias("run_end"),
            F.lit(1).alias("arrivals"),
        )
        slots = stage_as_parquet(_merge_spans(arrival_spans, "slot").drop("slot"))
        time_range = slots.agg(
            F.min("run_start").cast("string"), F.max("run_end").cast("string")
        )
        batch_start, batch_end = map(local_time, time_range.first())
        is_within_gap = (F.col("run_end") >= batch_start - gap) & (
            F.col("run_start") <= batch_end + gap
        )
        stored_runs = stage_as_parquet(
            runs.read(
                batch_id, among=slots.select("maquina").distinct(), where=is_within_gap
            )
        )
        merged_runs = stage_as_parquet(
            _merge_spans(_with_run_no(slots.unionByName(stored_runs), gap), "run_no")
        )
        runs.commit(
            batch_id,
            merged_runs,
            removed=stored_runs.join(merged_runs, _RUN_KEY, "left_anti"),
        )

    normalized = raw.dropna(subset="maquina").withColumn(
        "maquina", normalize_machine(F.col("maquina"))
    )
    arrivals = deduplicate_stream(normalized, ["maquina", "received_at"])
    return StreamingJob(arrivals, apply_batch, runs.read, folder, [runs])


def _with_run_no(spans: DataFrame, gap: Column) -> DataFrame:
    window = Window.partitionBy("maquina").orderBy("run_start")
    previous_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "follows_silence", F.col("run_start") > previous_end + gap
    )
    return flagged.withColumn("run_no", F.count_if("follows_silence").over(window))


def _merge_spans(spans: DataFrame, group_col: str) -> DataFrame:
    return spans.groupBy("maquina", group_col).agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("arrivals").alias("arrivals"),
    )
