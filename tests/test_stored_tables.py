"""Tests for incrementally loaded tables, including interrupted and replayed loads."""

import datetime
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shiftledger.functions.dates import local_time
from shiftledger.jobs import incremental, line_history, publish, star_schema
from shiftledger.jobs.file_ledger import FileLoader
from shiftledger.plans import inputs
from shiftledger.plans.sql import build_sql
from shiftledger.schema import MASTER_SCHEMA
from shiftledger.sources import workspace
from shiftledger.sources.store import KeyedTable
from tests.awkward_tables import BASE_TIMESTAMP
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    create_master_df,
    create_register_and_inbox,
    settings,
)

OLD_RECORD = ("2025-12-01", "Eje", 5, "M-1", "Ana", "Diciembre")
BLANK_RECORD = (None, None, 0, None, None, "Enero")
NEW_RECORD = ("2026-01-02", "", 7, None, "Ana", "Enero")


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_staging_writes_to_configured_shared_folder(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {workspace.SHARED_FOLDER_SETTING: str(tmp_path)}):
            assert workspace.stage_as_parquet(spark.range(3)).count() == 3
    assert get_parquet_mtimes(tmp_path)


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_keyed_table_matches_dict_semantics_across_snapshots(spark, tmp_path):
    schema = "name string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["name"], loads_per_snapshot=2)
    rng, states = random.Random(3), [{}]
    for load_no in range(6):
        *upserted_keys, deleted_key = rng.sample(["a", "b", "c", "", None], 3)
        upserts = dict.fromkeys(upserted_keys, load_no)
        table.commit(
            load_no,
            create_df(spark, upserts.items(), schema),
            create_df(spark, [(deleted_key,)], "name string"),
        )
        states.append(
            {
                name: value
                for name, value in (states[-1] | upserts).items()
                if name != deleted_key
            }
        )
    for load_no, state in enumerate(states):
        assert_same_rows(table.read(before=load_no), state.items())
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 2


def test_keyed_table_rejects_out_of_order_load(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.commit(5, spark.range(1))
    with pytest.raises(ValueError, match="load 4"):
        table.commit(4, spark.range(1))


def test_interrupted_merge_leaves_master_unchanged_and_succeeds_on_retry(
    spark, tmp_path, monkeypatch
):
    master = incremental.master_table(spark, str(tmp_path))
    incremental.merge_records(
        master, create_master_df(spark, [OLD_RECORD, BLANK_RECORD]), 1
    )
    initial_mtimes = get_parquet_mtimes(tmp_path)
    records_df = create_master_df(spark, [BLANK_RECORD, NEW_RECORD])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("shiftledger.sources.filesystem.touch", lambda *_: 1 / 0)
        incremental.merge_records(master, records_df, 2)
    assert_same_rows(master.read(), [(*OLD_RECORD, 1), (*BLANK_RECORD, 1)])

    for load_no in (2, 2, 3):
        incremental.merge_records(master, records_df, load_no)
    assert_same_rows(
        master.read(), [(*OLD_RECORD, 1), (*BLANK_RECORD, 1), (*NEW_RECORD, 2)]
    )
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_load_reads_only_affected_partitions(spark, tmp_path):
    master = incremental.master_table(spark, str(tmp_path / "master"))
    lines_table = incremental.current_lines_table(spark, str(tmp_path / "lines"))

    def run_load(load_no, report_id, row):
        incremental.merge_records(master, create_master_df(spark, [row]), load_no)
        line_df = create_df(
            spark,
            [("A", report_id, 1, BASE_TIMESTAMP, *row)],
            lines_table.schema.toDDL(),
        )
        incremental.upsert_deliveries(lines_table, line_df, load_no)

    run_load(1, 1, OLD_RECORD)
    master.compact(before=2)
    # Deliberately corrupt the existing files so that later loads fail if they read any of them.
    for path in get_parquet_mtimes(tmp_path):
        path.write_bytes(b"unreadable")
    for load_no in (2, 3):
        run_load(load_no, 1 + incremental.REPORTS_PER_RANGE, NEW_RECORD)
    assert [master.read_load(load_no).count() for load_no in (2, 3)] == [1, 0]


def test_compaction_preserves_records_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    later_record = ("2026-01-03", *NEW_RECORD[1:])
    rows = [
        (*OLD_RECORD, 1),
        (*NEW_RECORD, 1),
        (*BLANK_RECORD, 2),
        (*later_record, 3),
        ("2026-01-04", *NEW_RECORD[1:], 5),
    ]
    master = incremental.master_table(spark, str(tmp_path / "master"))
    master.create(create_df(spark, rows, f"{MASTER_SCHEMA}, load_no int"))
    master.compact(before=3)
    initial_mtimes = get_parquet_mtimes(tmp_path)
    unaffected_mtimes = {
        path: initial_mtimes[path]
        for path in initial_mtimes
        if "2026-01" not in path.parent.name
    }

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("shiftledger.sources.filesystem.touch", lambda *_: 1 / 0)
        master.compact(before=5)
    assert_same_rows(master.read(), rows)
    master.compact(before=5)
    master.commit(3, create_master_df(spark, [later_record]))

    assert_same_rows(master.read(), rows)
    assert (
        len(unaffected_mtimes) == 2
        and unaffected_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    )
    assert len(get_parquet_mtimes(tmp_path)) == 4 and master.superseded() == []
    expected = [
        ("month", "2025-12", 1, 1, 5),
        ("month", "2026-01", 2, 2, 14),
        ("month", "undated", 1, 1, 0),
        ("load", "1970-01-06", 1, 1, 7),
    ]
    assert_same_rows(incremental.compute_storage_stats(master), expected)


def test_compaction_lists_but_retains_superseded_files_from_earlier_runs(
    spark, tmp_path
):
    incremental.master_table(spark, str(tmp_path)).commit(
        1, create_master_df(spark, [OLD_RECORD])
    )
    master = incremental.master_table(spark, str(tmp_path))
    master.compact(before=2)
    assert master.superseded() == [str(tmp_path / "load_no=1")]
    assert_same_rows(master.read(), [(*OLD_RECORD, 1)])
    assert master.next_load() == 2


@pytest.mark.parametrize("loads", [[(0, 1), (2, 3, 4)], [(0, 4), (3, 1), (2,), (3, 1)]])
def test_line_history_is_independent_of_load_order(spark, tmp_path, loads):
    timestamps = [BASE_TIMESTAMP + datetime.timedelta(days) for days in range(5)]
    deliveries = [
        {1: OLD_RECORD, 2: BLANK_RECORD},
        {1: OLD_RECORD, 2: BLANK_RECORD},
        {1: NEW_RECORD},
        {1: OLD_RECORD, 2: BLANK_RECORD},
        {1: OLD_RECORD},
    ]
    table = line_history.history_table(spark, str(tmp_path))
    schema = incremental.current_lines_table(spark, "").schema.toDDL()
    for load_no, days in enumerate(loads):
        lines = [
            ("A", 7, line_no, timestamps[day], *row)
            for day in days
            for line_no, row in deliveries[day].items()
        ]
        line_history.update_history(table, create_df(spark, lines * 2, schema), load_no)

    history_df = table.read().drop("layout", "report_id", "deliveries")
    expected = [
        (1, 1, timestamps[0], timestamps[2], "changed", *OLD_RECORD),
        (1, 2, timestamps[2], timestamps[3], "changed", *NEW_RECORD),
        (1, 3, timestamps[3], None, None, *OLD_RECORD),
        (2, 1, timestamps[0], timestamps[2], "withdrawn", *BLANK_RECORD),
        (2, 2, timestamps[3], timestamps[4], "withdrawn", *BLANK_RECORD),
    ]
    assert_same_rows(history_df, expected)
    assert_same_rows(
        line_history.get_versions_as_of(history_df, local_time(str(timestamps[2]))),
        expected[1:2],
    )


def test_star_schema_merges_spelling_variants_and_publishes_atomically(
    spark, tmp_path, monkeypatch
):
    day, output_dir = "2026-01-02", str(tmp_path)
    rows = [
        (day, "Brida 3/8", 5, "M-1", "Ana Sol", "Enero"),
        (day, "Brida 3/8", 6, "M-1", "Ana Sol", "Enero"),
        (day, "Brda 3/8", 7, "m 1", "ANA SAL", "Enero"),
        ("ayer", " ", -1, "--", None, "Mayo"),
    ]
    star_schema.publish_star_schema(create_master_df(spark, rows), output_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("shiftledger.sources.filesystem.touch", lambda *_: 1 / 0)
        star_schema.publish_star_schema(create_master_df(spark, []), output_dir)

    merged_fact = (
        datetime.date(2026, 1, 2),
        "Brida 3/8",
        "M-1",
        "Ana Sol",
        "Enero",
        3,
        18,
    )
    unknown_fact = (None, None, None, None, "Mayo", 1, -1)
    assert_same_rows(
        star_schema.read_facts(spark, output_dir), [merged_fact, unknown_fact]
    )
    snapshot_dir = star_schema.get_current_snapshot_dir(spark, output_dir)
    spellings_df = spark.read.parquet(f"{snapshot_dir}/spellings_maquina")
    assert_same_rows(
        spellings_df, [("--", None, 1), ("M-1", "M-1", 2), ("m 1", "M-1", 2)]
    )


def test_upserts_are_idempotent_and_independent_of_batching_and_order(
    spark, awkward_dir, tmp_path
):
    table = incremental.current_lines_table(spark, str(tmp_path))
    records_df = workspace.stage_as_parquet(inputs.records(spark, awkward_dir))
    batch_col = F.pmod(F.hash("report_id", "received_at", "line_no"), 3)
    for load_no, batch_id in enumerate([2, 0, 1, 2]):
        incremental.upsert_deliveries(
            table, records_df.filter(batch_col == batch_id), load_no
        )
    assert_matches_sql(table.read(), awkward_dir, build_sql("upsert_resent_reports"))


def test_worker_kpi_update_is_idempotent(spark, tmp_path):
    table = incremental.worker_kpi_table(spark, str(tmp_path))
    for load_no, row in [(1, OLD_RECORD), (2, NEW_RECORD), (2, NEW_RECORD)]:
        incremental.update_worker_kpis(table, create_master_df(spark, [row]), load_no)
    assert_same_rows(
        incremental.get_worker_kpi_outcomes(table, 2),
        [("Ana", 12, 2, 6.0, 1, "updated")],
    )


def test_reload_source_leaves_other_partitions_unchanged(spark, tmp_path):
    output_dir = str(tmp_path)
    publish.write_by_source(
        create_master_df(spark, [OLD_RECORD, BLANK_RECORD]), output_dir
    )
    december_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(tmp_path).items()
        if "Diciembre" in str(path)
    }

    for _ in range(2):
        publish.reload_source(
            create_master_df(
                spark, [NEW_RECORD, NEW_RECORD, (*OLD_RECORD[:5], "Mayo")]
            ),
            "Enero",
            output_dir,
        )
        assert_same_rows(
            publish.read_by_source(spark, output_dir), [OLD_RECORD, NEW_RECORD]
        )
    publish.reload_source(create_master_df(spark, []), "Enero", output_dir)
    assert_same_rows(publish.read_by_source(spark, output_dir), [OLD_RECORD])
    assert (
        december_mtimes
        and december_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    )


def test_republishing_overwrites_all_month_partitions(spark, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        publish.publish_by_month(create_master_df(spark, [OLD_RECORD]), str(tmp_path))
        publish.publish_by_month(
            create_master_df(spark, [NEW_RECORD, BLANK_RECORD]), str(tmp_path)
        )
    partitions = {
        path.name for path in (tmp_path / publish.BY_MONTH).glob("work_month=*")
    }
    assert partitions == {"work_month=2026-01", "work_month=undated"}


def test_restarted_load_resumes_same_files_without_rereading(spark, tmp_path):
    header = "Fecha,Producto,Cantidad,Maquina,Operador\n"
    contents = [header + ",,1\n,,1", header + ",,10", "broken", header + ",,100"]
    register_df, inbox_df = create_register_and_inbox(
        spark, [("enero", "A", content) for content in contents]
    )

    FileLoader(register_df, str(tmp_path)).load(inbox_df.filter("file_id = 0"))
    FileLoader(register_df, str(tmp_path)).store_records(inbox_df.filter("file_id < 3"))

    # Deliberately corrupt the processed files so that rereading one would change the ledger.
    corrupted_inbox_df = inbox_df.withColumn(
        "file_bytes", F.expr("if(file_id < 3, x'ff', file_bytes)")
    )
    loader = FileLoader(register_df, str(tmp_path))
    assert [loader.load(corrupted_inbox_df), loader.load(corrupted_inbox_df)] == [2, 3]
    assert_same_rows(
        loader.ledger.read(),
        [
            (0, "ok", 2, 2, 1),
            (1, "ok", 1, 10, 2),
            (2, "missing_column", 0, 0, 2),
            (3, "ok", 1, 100, 3),
        ],
    )
    assert loader.records.read().count() == 4
