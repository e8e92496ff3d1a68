"""Tests for incremental micro-batch processing and crash recovery in streaming jobs."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException

from shiftledger.schema import MASTER_SCHEMA
from shiftledger.sources import filesystem, store
from shiftledger.sources.store import AppendOnlyTable
from shiftledger.sources.tables import HISTORY
from shiftledger.sources.workspace import shared_folder
from shiftledger.streaming import corrections, kpis, master, monitoring
from shiftledger.streaming.job import StreamingJob
from shiftledger.streaming.replay import replay
from tests.awkward_tables import BASE_TIMESTAMP
from tests.support import (
    assert_same_rows,
    create_df,
    create_register_and_inbox,
    settings,
    collect_tuples,
)

SCHEMA = f"layout string, report_id bigint, line_no int, received_at timestamp_ntz, {MASTER_SCHEMA}"


def timestamp_after(hours):
    return BASE_TIMESTAMP + datetime.timedelta(hours=hours)


def make_line_event(
    line_no=1, hours=0, fecha="2026-02-09", cantidad=10, maquina="M-1", operador="Ana"
):
    return (
        "A",
        1,
        line_no,
        timestamp_after(hours),
        fecha,
        None,
        cantidad,
        maquina,
        operador,
        "Febrero",
    )


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the source, restart the job from its checkpoint and return its result."""

    def run(job, rows):
        input_df = create_df(spark, rows, SCHEMA) if isinstance(rows, list) else rows
        input_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        stream_df = spark.readStream.schema(input_df.schema).parquet(
            str(tmp_path / "feed")
        )
        return job(stream_df, str(tmp_path / "job")).catch_up()

    return run


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like `deliver`, but fail right after the first sink commit, before Spark checkpoints it."""
    original_touch = filesystem.touch

    def touch_and_fail(spark, path):
        original_touch(spark, path)
        raise OSError("power cut")

    def run(job, rows):
        with monkeypatch.context() as patch:
            patch.setattr(filesystem, "touch", touch_and_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                deliver(job, rows)

    return run


@pytest.mark.parametrize("files", [1, 7])
def test_replay_emits_each_row_exactly_once_across_batches(
    spark, awkward_dir, tmp_path, files
):
    history_df = HISTORY.read(spark, awkward_dir)
    history_df.repartition(files).write.parquet(HISTORY.path(tmp_path))
    sink_table = AppendOnlyTable(spark, str(tmp_path / "stored"), HISTORY.schema)
    job = StreamingJob(
        replay(spark, HISTORY, str(tmp_path)),
        lambda batch_df, batch_id: sink_table.commit(batch_id, batch_df),
        sink_table.read,
        str(tmp_path / "job"),
    )
    assert_same_rows(job.catch_up().drop("load_no"), collect_tuples(history_df))
    assert sink_table.loads() == [0, 1, 2]


def test_machine_kpis_deduplicate_records_after_crash(deliver, deliver_and_crash):
    assert_same_rows(
        deliver(kpis.machine_kpis, [make_line_event()]), [("M-1", 10, 1, 10.0)]
    )
    deliver_and_crash(kpis.machine_kpis, [make_line_event(cantidad=20)])
    totals_df = deliver(
        kpis.machine_kpis,
        [
            make_line_event(hours=9000),
            make_line_event(cantidad=20),
            make_line_event(cantidad=0),
        ],
    )
    assert_same_rows(totals_df, [("M-1", 30, 3, 10.0)])


def test_master_preserves_first_and_last_received_at_after_crash(
    deliver, deliver_and_crash
):
    deliver_and_crash(master.maintain_master, [make_line_event(hours=5)])
    master_df = deliver(
        master.maintain_master, [make_line_event(hours=2), make_line_event(cantidad=1)]
    )
    assert_same_rows(
        master_df.select("cantidad", "first_received_at", "last_received_at"),
        [
            (10, timestamp_after(2), timestamp_after(5)),
            (1, timestamp_after(0), timestamp_after(0)),
        ],
    )


def test_master_merges_duplicates_without_state_store(deliver, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "LOADS_BEFORE_MERGE", 2)
    for hours in (5, 1, 9, 4):
        master_df = deliver(
            master.maintain_master,
            [make_line_event(hours=hours), make_line_event(hours=3)],
        )
    assert_same_rows(
        master_df, [(*make_line_event()[4:], timestamp_after(1), timestamp_after(9))]
    )
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_feed_quality_counts_replayed_batch_once(deliver, deliver_and_crash):
    deliver_and_crash(
        monitoring.feed_quality, [make_line_event(), make_line_event(fecha="ayer")]
    )
    quality_df = deliver(
        monitoring.feed_quality, [make_line_event(cantidad=None, maquina=None)]
    )
    assert_same_rows(quality_df.drop("period_start"), [("A", 3, 1, 0, 1, 1)] * 4)


def test_directory_count_stays_bounded_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "LOADS_BEFORE_MERGE", 2)
    feed_path = str(tmp_path / "feed")
    staging_glob = f"{shared_folder(spark)}/stage-*"
    events = [make_line_event(line_no=i) for i in range(5)] + [
        make_line_event(line_no=0),
        make_line_event(hours=1, cantidad=7),
    ]
    create_df(spark, events, SCHEMA).write.option("maxRecordsPerFile", 1).parquet(
        feed_path
    )
    staging_dirs_before = filesystem.glob(spark, staging_glob)
    stream_df = (
        spark.readStream.schema(SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(feed_path)
    )

    totals_df = corrections.corrected_totals(stream_df, str(tmp_path)).catch_up()

    assert_same_rows(totals_df, [("Febrero", "M-1", 7, 1)])
    assert filesystem.glob(spark, staging_glob) == staging_dirs_before
    for table in ("totals", "contributions"):
        assert len(list((tmp_path / table).glob("load_no=*"))) <= 2
    assert len(list((tmp_path / "contributions/segments").iterdir())) == 1


def test_far_future_date_does_not_block_updates_to_earlier_days(
    deliver, deliver_and_crash
):
    deliver(kpis.daily_output, [make_line_event(), make_line_event(fecha="2062-01-01")])
    deliver_and_crash(kpis.daily_output, [make_line_event(cantidad=5, hours=1)])
    daily_df = deliver(kpis.daily_output, [make_line_event(hours=700)])
    assert_same_rows(
        daily_df,
        [
            ("M-1", datetime.date(2026, 2, 9), 15, 2, timestamp_after(700)),
            ("M-1", datetime.date(2062, 1, 1), 10, 1, timestamp_after(0)),
        ],
    )


@pytest.mark.parametrize("busy_above", [2, 1000])
def test_daily_output_is_recomputed_without_state_store(
    deliver, tmp_path, monkeypatch, busy_above
):
    monkeypatch.setattr(kpis, "BUSY_DAY_ARRIVALS", busy_above)
    monkeypatch.setattr(store, "LOADS_BEFORE_MERGE", 2)
    null_worker_event = make_line_event(operador=None)
    march_event = make_line_event(fecha="2026-03-01")
    assert deliver(
        kpis.daily_output,
        [make_line_event(fecha="2026-02-30"), make_line_event(maquina=None)],
    ).isEmpty()
    deliver(
        kpis.daily_output,
        [
            make_line_event(hours=9),
            make_line_event(),
            null_worker_event,
            make_line_event(maquina="M-2"),
        ],
    )
    deliver(kpis.daily_output, [march_event])
    daily_df = deliver(
        kpis.daily_output,
        [null_worker_event, make_line_event(operador="", hours=1), march_event],
    )
    assert_same_rows(
        daily_df,
        [
            ("M-1", datetime.date(2026, 2, 9), 30, 3, timestamp_after(9)),
            ("M-2", datetime.date(2026, 2, 9), 10, 1, timestamp_after(0)),
            ("M-1", datetime.date(2026, 3, 1), 10, 1, timestamp_after(0)),
        ],
    )
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_negative_quantity_promotes_next_worker_to_leaderboard(
    deliver, deliver_and_crash
):
    def create_job(stream_df, job_dir):
        return kpis.worker_leaderboard(stream_df, job_dir, places=1)

    leaderboard_df = deliver(
        create_job, [make_line_event(), make_line_event(cantidad=8, operador="Beto")]
    )
    assert_same_rows(leaderboard_df, [("Febrero", 1, "Ana", 10, 1)])
    deliver_and_crash(create_job, [make_line_event(cantidad=-5)])
    assert_same_rows(deliver(create_job, []), [("Febrero", 1, "Beto", 8, 1)])


def test_leaderboard_update_does_not_read_totals_of_other_sources(deliver, tmp_path):
    def create_job(stream_df, job_dir):
        return kpis.worker_leaderboard(stream_df, job_dir, places=2)

    deliver(create_job, [(*make_line_event(operador="Eva")[:-1], "Enero")])
    # Deliberately corrupted, so that the job fails if it reads these totals again.
    for file in (tmp_path / "job/worker_totals").rglob("*.parquet"):
        file.write_bytes(b"not Parquet")
    deliver(
        create_job,
        [
            make_line_event(),
            make_line_event(cantidad=8, operador="Beto"),
            make_line_event(cantidad=7, operador="Ciro"),
        ],
    )
    assert_same_rows(
        deliver(create_job, [make_line_event(cantidad=2, operador="Ciro")]),
        [
            ("Enero", 1, "Eva", 10, 1),
            ("Febrero", 1, "Ana", 10, 1),
            ("Febrero", 2, "Ciro", 9, 2),
        ],
    )


def test_resent_report_retracts_previous_version(deliver, deliver_and_crash):
    job = corrections.corrected_totals
    assert_same_rows(
        deliver(
            job, [make_line_event(), make_line_event(), make_line_event(line_no=2)]
        ),
        [("Febrero", "M-1", 20, 2)],
    )
    deliver_and_crash(job, [make_line_event(hours=5, maquina="M-2")])
    totals_df = deliver(
        job,
        [
            make_line_event(line_no=2, hours=5, maquina="M-2"),
            make_line_event(hours=2, cantidad=99),
        ],
    )
    assert_same_rows(totals_df, [("Febrero", "M-2", 20, 2)])


def test_corrected_totals_deduplicate_lines_without_state_store(deliver, tmp_path):
    job = corrections.corrected_totals
    deliver(job, [make_line_event(), make_line_event(line_no=2)])
    assert_same_rows(
        deliver(job, [make_line_event(line_no=2), make_line_event(line_no=3)]),
        [("Febrero", "M-1", 30, 3)],
    )
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_late_event_merges_two_reporting_sessions(deliver, deliver_and_crash):
    sessions_df = deliver(
        monitoring.reporting_runs, [make_line_event(), make_line_event(hours=96)]
    )
    assert_same_rows(
        sessions_df,
        [
            ("M-1", timestamp_after(0), timestamp_after(0), 1),
            ("M-1", timestamp_after(96), timestamp_after(96), 1),
        ],
    )
    deliver_and_crash(monitoring.reporting_runs, [make_line_event(hours=48)])
    sessions_df = deliver(
        monitoring.reporting_runs,
        [make_line_event(hours=96), make_line_event(hours=145)],
    )
    assert_same_rows(
        sessions_df,
        [
            ("M-1", timestamp_after(0), timestamp_after(96), 3),
            ("M-1", timestamp_after(145), timestamp_after(145), 1),
        ],
    )


def test_ingestion_records_rejected_files_and_continues(
    spark, tmp_path, deliver, deliver_and_crash
):
    # Synthetic files: one with invalid UTF-8, and two with the same record.
    valid_csv = "Fecha,Producto,Cantidad,Maquina,Operador\n,eje,3"
    register_df, inbox_df = create_register_and_inbox(
        spark, [("enero", "A", content) for content in (b"\xff", valid_csv, valid_csv)]
    )

    def create_job(stream_df, job_dir):
        return master.ingest_files(register_df, stream_df, job_dir)

    assert deliver(create_job, inbox_df.filter("file_id = 0")).isEmpty()
    deliver_and_crash(create_job, inbox_df.filter("file_id = 1"))
    assert_same_rows(
        deliver(create_job, inbox_df.filter("file_id = 2")),
        [(None, "Eje", 3, None, None, "Enero")],
    )
    rejected_table = master.rejected_files_table(register_df, str(tmp_path / "job"))
    assert_same_rows(rejected_table.read(), [(0, "0.csv", "bad_encoding", 0)])
