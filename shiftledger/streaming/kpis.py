"""Streaming jobs that maintain production KPIs. Each takes a stream of cleaned records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.dates import work_month
from shiftledger.operators.kpis import ranking_order, aggregate_output, with_mean
from shiftledger.operators.ranking import top_rows_per_group
from shiftledger.operators.sieves import BloomFilter
from shiftledger.operators.trends import with_work_day
from shiftledger.schema import MASTER_COLUMNS
from shiftledger.session import small_file_session
from shiftledger.sources.store import CompactedTable, KeyedTable
from shiftledger.sources.workspace import stage_as_parquet
from shiftledger.streaming.counting import apply_increments, deduplicate_stream
from shiftledger.streaming.job import StreamingJob

SOURCE_PARTITIONS = 64
# Skew threshold: a machine day with more arrivals than this is aggregated across multiple tasks.
BUSY_DAY_ARRIVALS = 500_000

_TOTALS_SCHEMA = "total_piezas bigint, registros bigint"
_MACHINE_DAY_KEY = ["maquina", "work_day"]
_ARRIVAL_SCHEMA = (
    "work_day date, maquina string, operador string, producto string, cantidad bigint, "
    "origen string, received_at timestamp_ntz"
)


def machine_kpis(records: DataFrame, folder: str) -> StreamingJob:
    """Maintain total pieces, record count and mean per machine over deduplicated records."""
    schema = f"maquina string, {_TOTALS_SCHEMA}, promedio double"
    table = KeyedTable(
        records.sparkSession, f"{folder}/machine_kpis", schema, ["maquina"]
    )

    def apply_batch(new_records: DataFrame, batch_no: int) -> None:
        totals = apply_increments(
            table, aggregate_output(new_records, table.key), batch_no
        )
        table.commit(batch_no, with_mean(totals))

    changes = deduplicate_stream(records, MASTER_COLUMNS)
    return StreamingJob(changes, apply_batch, table.read, folder, [table])


def daily_output(records: DataFrame, folder: str) -> StreamingJob:
    """Maintain output per machine and production day; late records update their original day.

    Duplicates count once towards the output, but each is recorded as an arrival. Arrivals are
    partitioned by production month, and each batch recomputes the machine days that it affects,
    so the stream itself is stateless.
    """
    spark = small_file_session(records.sparkSession)
    key = _MACHINE_DAY_KEY
    schema = f"maquina string, work_day date, {_TOTALS_SCHEMA}, last_received_at timestamp_ntz"
    month = work_month(F.col("work_day"))
    table = KeyedTable(spark, f"{folder}/daily_output", schema, key, partition=month)
    arrivals = CompactedTable(spark, f"{folder}/arrivals", _ARRIVAL_SCHEMA, month)

    def apply_batch(batch_df: DataFrame, batch_no: int) -> None:
        arrivals.commit(
            batch_no, with_work_day(batch_df).dropna(subset=key), arranged=True
        )
        new_arrivals = arrivals.read_load(batch_no)
        affected_month_rows = arrivals.read(
            near=new_arrivals.select("work_day").distinct()
        )
        table.commit(batch_no, _recompute_affected_days(affected_month_rows, batch_no))

    changes = records.select(*MASTER_COLUMNS, "received_at")
    return StreamingJob(changes, apply_batch, table.read, folder, [table, arrivals])


def worker_leaderboard(
    records: DataFrame, folder: str, places: int = 10
) -> StreamingJob:
    """Publish the top workers per source after every batch.

    Totals are stored for all workers, since a negative quantity can drop a leader below an unranked
    worker. A source is fully re-ranked only when a leader's total decreases; otherwise its leaders
    are compared only with the workers in the batch.
    """
    spark = records.sparkSession
    key = ["origen", "operador"]
    worker_ddl = f"operador string, {_TOTALS_SCHEMA}"
    bucket = F.pmod(F.xxhash64("origen"), F.lit(SOURCE_PARTITIONS))
    totals = KeyedTable(
        spark,
        f"{folder}/worker_totals",
        f"origen string, {worker_ddl}",
        key,
        partition=bucket,
    )
    boards = CompactedTable(
        spark, f"{folder}/leaderboard", f"origen string, place int, {worker_ddl}"
    )

    def apply_batch(new_records: DataFrame, batch_no: int) -> None:
        updated = stage_as_parquet(
            apply_increments(totals, aggregate_output(new_records, key), batch_no)
        )
        totals.commit(batch_no, updated)
        candidates = _get_leaderboard_candidates(
            boards.read_last_load().drop("place"), updated, totals
        )
        board = top_rows_per_group(
            candidates, ranking_order("operador"), places, "place", ["origen"]
        )
        boards.commit(batch_no, board)

    changes = deduplicate_stream(records, MASTER_COLUMNS)
    return StreamingJob(
        changes, apply_batch, boards.read_last_load, folder, [totals, boards]
    )


def _recompute_affected_days(arrivals: DataFrame, batch_no: int) -> DataFrame:
    """Recompute the output of the machine days affected by a batch from all their `arrivals`.

    A single shuffle by machine day serves both deduplication and aggregation. Only skewed days are
    shuffled by the full record.
    """
    key, load_no = _MACHINE_DAY_KEY, F.col("load_no")
    is_in_batch = load_no == batch_no
    is_skewed = F.count("*") > BUSY_DAY_ARRIVALS
    has_history_or_skew = F.bool_or(is_in_batch) & (F.bool_or(~is_in_batch) | is_skewed)
    days = arrivals.groupBy(*key).agg(
        is_skewed.alias("is_busy"), has_history_or_skew.alias("needs_care")
    )
    days = stage_as_parquet(days.filter("needs_care"))
    rows = arrivals.filter(is_in_batch).union(
        BloomFilter(days, key).caught(arrivals.filter(~is_in_batch))
    )

    dedup_key = [*key, "operador", "producto", "cantidad", "origen"]
    latest_aggs = [F.max(name).alias(name) for name in ("received_at", "load_no")]

    def compute_totals(df: DataFrame) -> DataFrame:
        return aggregate_output(
            df.groupBy(*dedup_key).agg(*latest_aggs), key, *latest_aggs
        )

    if (skewed_days := days.filter("is_busy")).isEmpty():
        totals = compute_totals(rows.repartition(*key))
    else:
        skew_filter = BloomFilter(skewed_days, key)
        totals = compute_totals(skew_filter.missed(rows).repartition(*key)).union(
            compute_totals(skew_filter.caught(rows))
        )
    return totals.filter(is_in_batch).withColumnRenamed(
        "received_at", "last_received_at"
    )


def _get_leaderboard_candidates(
    leaders: DataFrame, updated: DataFrame, totals: KeyedTable
) -> DataFrame:
    """Return the current totals of all workers who could appear on the next leaderboard."""
    updated_leaders = leaders.join(
        updated.selectExpr(*totals.key, "total_piezas AS now"), totals.key
    )
    sources_to_rerank = updated_leaders.filter(
        F.col("now") < F.col("total_piezas")
    ).select("origen")
    unchanged = leaders.join(updated, totals.key, "left_anti")
    return (
        unchanged.unionByName(updated)
        .unionByName(totals.read(among=sources_to_rerank))
        .distinct()
    )
