"""Queries that replay stored tables through a streaming job and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators.conform import clean_records
from shiftledger.plans import inputs
from shiftledger.session import map_concurrently
from shiftledger.sources.tables import HISTORY, INBOX, REPORTS
from shiftledger.sources.workspace import new_folder
from shiftledger.streaming import corrections, kpis, master, monitoring
from shiftledger.streaming.replay import replay


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they arrive, validating each and adding its new records to the master."""
    register = inputs.register(spark, data_dir)
    file_stream = replay(spark, INBOX, data_dir)
    return master.ingest_files(
        register, file_stream, new_folder(spark, "ingest")
    ).catch_up()


def stream_master_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deduplicated master with each record's first and last arrival time."""
    return master.maintain_master(
        _cleaned_stream(spark, data_dir), new_folder(spark, "master")
    ).catch_up()


def stream_machine_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain total pieces, record count and mean output per machine."""
    return kpis.machine_kpis(
        _cleaned_stream(spark, data_dir), new_folder(spark, "kpis")
    ).catch_up()


def stream_daily_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily output per machine, updating past days when late records arrive."""
    return kpis.daily_output(
        _cleaned_stream(spark, data_dir), new_folder(spark, "daily")
    ).catch_up()


def stream_worker_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten workers per source as master rows are published."""
    history_stream = replay(spark, HISTORY, data_dir)
    return kpis.worker_leaderboard(
        history_stream, new_folder(spark, "leaderboard")
    ).catch_up()


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per source and machine as re-sent reports replace earlier deliveries."""
    records = _cleaned_stream(spark, data_dir)
    return corrections.corrected_totals(records, new_folder(spark, "totals")).catch_up()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each layout's feed for invalid cells over sliding 24-hour windows."""
    return monitoring.feed_quality(
        _raw_stream(spark, data_dir), new_folder(spark, "feeds")
    ).catch_up()


def stream_machine_reporting_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize report arrivals per machine to detect reporting gaps."""
    return monitoring.reporting_runs(
        _raw_stream(spark, data_dir), new_folder(spark, "runs")
    ).catch_up()


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    streams = map_concurrently(
        spark, lambda layout: replay(spark, REPORTS[layout], data_dir), REPORTS
    )
    return inputs.to_raw_records(inputs.union_reports(streams))


def _cleaned_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(_raw_stream(spark, data_dir))
