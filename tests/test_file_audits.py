"""Tests for rejection causes, lineage and duplicates at any file size. All data is synthetic."""

import gzip
import os
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from shiftledger import LAYOUT_A, LAYOUT_B, LAYOUT_C
from shiftledger.operators.conform import clean_records, tag_origin
from shiftledger.operators.file_quality import (
    find_duplicate_files,
    detect_header_drift,
    find_register_mismatches,
)
from shiftledger.operators.lineage import trace_duplicates
from shiftledger.operators.rejections import find_rejection_causes
from shiftledger.session import FILES_PER_TASK, small_file_session
from shiftledger.sources import folders, large_files
from shiftledger.sources.folders import MAX_WHOLE_FILE_BYTES, read_inbox
from shiftledger.sources.master_csv import read_master_csv
from shiftledger.sources.report_files import (
    detect_layouts,
    inspect_registered,
    scan_numbered_records,
)
from shiftledger.streaming.watch import FolderWatcher
from tests.awkward_tables import BASE_TIMESTAMP
from tests.support import (
    assert_same_rows,
    create_register_and_inbox,
    settings,
    collect_tuples,
)
from tests.test_report_files import HEADER_A, HEADER_C, write_register_and_inbox

parametrize_whole_file_bytes = pytest.mark.parametrize(
    "whole_file_bytes", [MAX_WHOLE_FILE_BYTES, 1]
)


@parametrize_whole_file_bytes
def test_reports_each_rejection_cause(spark, tmp_path, whole_file_bytes):
    files = {
        "sound": (LAYOUT_A, f"{HEADER_A}\n1,2"),
        "lost": (LAYOUT_A, None),
        "void": (LAYOUT_A, ""),
        "blank": (LAYOUT_C, "a long title\nand another\n\n \t\n"),
        "latin": (
            LAYOUT_A,
            f"\N{BYTE ORDER MARK}{HEADER_A}\nñ€😀\n".encode() + b"\xf1\n\xff",
        ),
        "packed.csv.gz": (LAYOUT_A, gzip.compress(f"{HEADER_A}\n1,2".encode())),
        "wide": (LAYOUT_A, 'a,b\n\n1,2,3\n"x,\ny,z",2\r1,2,\r\n1,"open\n1,2,3\n'),
        "open": (LAYOUT_A, '\n"Fecha,Producto\n1,2,3'),
        "short": (LAYOUT_B, "Fecha;Item;qty;Maquina\n1;2;3;4\n1;2;3;4"),
    }
    register, folder = write_register_and_inbox(spark, tmp_path, files)
    inspected = inspect_registered(
        register, read_inbox(spark, folder, whole_file_bytes, 6)
    )
    expected = [
        ("lost", "missing", "missing", None, None, None),
        ("void", "empty", "zero_bytes", None, None, None),
        ("blank", "empty", "no_header", None, None, None),
        ("latin", "bad_encoding", "invalid_utf8", None, None, 3 + 41 + 10),
        ("packed.csv.gz", "bad_encoding", "invalid_utf8", None, None, 1),
        ("wide", "malformed", "too_many_cells", None, 1, None),
        ("wide", "malformed", "too_many_cells", None, 3, None),
        ("wide", "malformed", "unclosed_quote", None, 4, None),
        ("open", "malformed", "unclosed_quote", None, 0, None),
        ("short", "missing_column", "absent_header", "Qty", None, None),
        ("short", "missing_column", "absent_header", "Responsable", None, None),
    ]
    assert_same_rows(
        find_rejection_causes(register, inspected).drop("file_name"), expected
    )


@parametrize_whole_file_bytes
def test_traces_records_to_source_line_and_first_occurrence(
    spark, tmp_path, whole_file_bytes
):
    files = {
        "a": (LAYOUT_A, f'\n{HEADER_A}\r\n,Eje,5\n \n\n,"two\r\nlines",6\r,EJE,5'),
        "c": (LAYOUT_C, f"title\n\n\n{HEADER_C}\n,Leva,1\n,eje,7,2\n\n"),
    }
    register, folder = write_register_and_inbox(spark, tmp_path, files)
    os.utime(f"{folder}/c", (0, 86_400))
    raw_df = scan_numbered_records(
        register, read_inbox(spark, folder, whole_file_bytes, 4)
    )
    lineage_df = trace_duplicates(clean_records(tag_origin(raw_df)))
    expected = [
        ("a", 3, 5, 3, "c", 6, False),
        ("a", 6, 6, 1, "a", 6, True),
        ("a", 8, 5, 3, "c", 6, False),
        ("c", 5, 1, 1, "c", 5, True),
        ("c", 6, 5, 3, "c", 6, True),
    ]
    assert_same_rows(
        lineage_df.drop("fecha", "producto", "maquina", "operador", "origen"), expected
    )


def test_line_numbers_continue_across_blocks(spark):
    content = HEADER_A + "".join(f'\n\n,"\n",{3 * i}' for i in range(1, 3000))
    raw_df = scan_numbered_records(
        *create_register_and_inbox(spark, [("enero", "A", content)])
    )
    assert raw_df.filter("file_line = cantidad").count() == 2999


@parametrize_whole_file_bytes
def test_files_sharing_only_a_prefix_are_not_duplicates(
    spark, tmp_path, whole_file_bytes
):
    text = "1,2\n" * 9
    for day, (name, content) in enumerate(
        {"b": text, "a": text, "c": text + "3", "d": ""}.items()
    ):
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (0, 86_400 * day))
    inbox = read_inbox(spark, str(tmp_path), whole_file_bytes, 8)
    assert collect_tuples(find_duplicate_files(inbox).drop("received_at")) == [
        ("a", "b")
    ]


def test_splits_file_on_cr_line_endings(spark, tmp_path):
    (tmp_path / "old").write_bytes(b"1,2\r" * 100)
    chunks = read_inbox(spark, str(tmp_path), 1, 40).select("file_bytes")
    assert collect_tuples(chunks) == [(b"1,2\r" * 10,)] * 10


def test_oversized_record_rejects_only_its_own_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_files, "MAX_RECORD_BYTES", 50_000)
    files = {
        "quote": (LAYOUT_A, f'{HEADER_A}\n,"' + ",Eje,1\n" * 20_000 + '"\n'),
        "line": (LAYOUT_A, f"{HEADER_A}\n" + "x" * 200_000),
        "sound": (LAYOUT_A, f"{HEADER_A}\n" + ('"' + "\n" * 999 + '"\n') * 200),
    }
    register, folder = write_register_and_inbox(spark, tmp_path, files)
    inspected = inspect_registered(register, read_inbox(spark, folder, 1, 10_000))
    assert_same_rows(
        find_rejection_causes(register, inspected).select("file_id", "status", "cause"),
        [
            ("quote", "malformed", "unclosed_quote"),
            ("line", "malformed", "line_too_long"),
        ],
    )
    assert inspected.filter("length(body) > 50000").isEmpty()


def test_detects_header_drift_and_register_mismatches(spark):
    register, inbox = create_register_and_inbox(
        spark,
        [
            ("enero", "B", "Fecha;Item;Qty;Machine_ID;Responsable;Turno"),
            ("enero", "B", "Fecha;Item;Machine_ID;Responsable"),
            ("enero", "C", HEADER_A),
            ("enero", "A", None),
            ("enero", "A", HEADER_A),
        ],
    )
    drifts = [
        ("Dia de Produccion", "renamed", 2),
        ("Turno", "extra", 1),
        ("Qty", "absent", 1),
    ]
    assert_same_rows(
        detect_header_drift(inspect_registered(register, inbox)),
        [("B", *drift, BASE_TIMESTAMP, BASE_TIMESTAMP) for drift in drifts],
    )
    mismatches = find_register_mismatches(
        register.filter("file_id < 4"), detect_layouts(inbox)
    )
    expected = [(2, "other_layout"), (3, "never_arrived"), (4, "unregistered")]
    assert_same_rows(mismatches.select("file_id", "finding"), expected)


def test_watcher_tracks_every_file_after_failure_and_restart(spark, tmp_path):
    names = ("void", "small", "large", "bare", "bad", "lost")
    register, folder = write_register_and_inbox(
        spark, tmp_path, dict.fromkeys(names, (LAYOUT_A, None))
    )
    output = tmp_path / "output"

    def create_watcher_with_files(**new_files):
        for name, content in new_files.items():
            (tmp_path / "inbox" / name).write_text(content)
        return FolderWatcher(register, folder, str(output), whole_file_bytes=100)

    status_df = create_watcher_with_files(void="").catch_up()
    assert_same_rows(
        status_df.groupBy("status").count(), [("empty", 1), ("missing", 5)]
    )
    assert not (output / "master_csv").exists()

    failing_watcher = create_watcher_with_files(
        small=f"{HEADER_A}\n,Eje,5\n,Leva,1", bare=HEADER_A, stray="x"
    )
    failing_watcher.rejections.commit = lambda *_: 1 / 0
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        failing_watcher.catch_up()

    watcher = create_watcher_with_files(
        large=HEADER_A + "\n,Eje,5" * 20 + "\n,Buje,2", bad="a\n1,2"
    )
    expected = [
        ("void", "empty", 0, None, None),
        ("small", "ok", 55, 2, 6),
        ("large", "ok", 188, 21, 102),
        ("bare", "ok", 40, 0, 0),
        ("bad", "malformed", 5, None, None),
        ("lost", "missing", None, None, None),
        ("stray", "unregistered", 1, None, None),
    ]
    assert_same_rows(watcher.catch_up(), expected)
    exported = read_master_csv(spark, str(output)).select("producto", "cantidad")
    assert collect_tuples(exported) == [("Buje", 2), ("Eje", 5), ("Leva", 1)]
    causes = watcher.rejections.read().select("file_id", "cause")
    assert_same_rows(causes, [("void", "zero_bytes"), ("bad", "too_many_cells")])


def test_watcher_lists_folder_once_per_catch_up(spark, tmp_path, monkeypatch):
    files = {
        "bare": (LAYOUT_A, HEADER_A),
        "void": (LAYOUT_A, ""),
        "late": (LAYOUT_A, None),
    }
    register, folder = write_register_and_inbox(spark, tmp_path, files)
    monkeypatch.setattr(
        folders, "list_odd_sized", listing_spy := Mock(wraps=folders.list_odd_sized)
    )
    watcher = FolderWatcher(
        register, folder, str(tmp_path / "output"), files_per_batch=1
    )
    initial_statuses = [("bare", "ok"), ("void", "empty")]

    assert_same_rows(
        watcher.catch_up()["file_id", "status"],
        [*initial_statuses, ("late", "missing")],
    )
    assert watcher.board.loads() == [0, 1, 2] and listing_spy.call_count == 1

    (tmp_path / "inbox" / "late").touch()
    assert_same_rows(
        watcher.catch_up()["file_id", "status"], [*initial_statuses, ("late", "empty")]
    )
    assert listing_spy.call_count == 2


def test_watcher_packs_small_files_into_few_partitions(spark, tmp_path, monkeypatch):
    files = {str(i): (LAYOUT_A, HEADER_A) for i in range(300)}
    register, folder = write_register_and_inbox(spark, tmp_path, files)
    batch_stats = []

    def record_batch_stats(watcher, batch_df, batch_id):
        batch_stats.append((batch_df.count(), batch_df.rdd.getNumPartitions()))

    monkeypatch.setattr(FolderWatcher, "_take_in", record_batch_stats)
    with settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        FolderWatcher(register, folder, str(tmp_path / "output")).catch_up()
    assert batch_stats == [(300, 2)]


@pytest.mark.parametrize("split", ["1000000", "16m", "2GB"])
def test_small_file_session_preserves_conf_and_caps_files_per_task(
    spark, tmp_path, split
):
    for i in range(FILES_PER_TASK + 1):
        (tmp_path / str(i)).write_text("x")
    overrides = {
        "spark.sql.files.maxPartitionBytes": split,
        "spark.sql.files.minPartitionNum": "1",
    }
    with settings(spark, overrides):
        original_conf = spark.conf.getAll
        session = small_file_session(spark)
        assert spark.conf.getAll == original_conf
    assert session.conf.getAll.items() >= original_conf.items()
    assert (
        session.read.format("binaryFile").load(str(tmp_path)).rdd.getNumPartitions()
        == 2
    )
