"""Tests for the consolidation jobs and their master CSV output. All test data is synthetic."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from shiftledger import LAYOUT_A, LAYOUT_B, LAYOUT_C, cli
from shiftledger.jobs.consolidate import (
    NothingLoadedError,
    consolidate,
    consolidate_detected,
    load_layout,
)
from shiftledger.jobs.production_run import REPORTS, run_production_report
from shiftledger.jobs.quarantine import quarantine_invalid_rows
from shiftledger.operators.file_quality import reconcile_row_counts
from shiftledger.plans import inputs
from shiftledger.sources.master_csv import read_master_csv, write_master_csv
from tests.support import (
    simulate_cluster,
    assert_same_rows,
    create_df,
    create_master_df,
    create_register_and_inbox,
    collect_tuples,
)

INPUT_FILES = [
    (
        "enero",
        "A",
        "Fecha,Producto,Cantidad,Maquina,Operador\r\n"
        '2026-01-09,"Perno 3""",40,Sierra-A,Ana Sol\r\n'
        "2026-01-09,PERNO 3,40.0,Sierra A,Ana Sol\r\n"
        "2026-02-01,Leva,,VMC-01,Beto Paz\r\n",
    ),
    (
        "FEBRERO",
        "B",
        "Dia de Produccion;Item;Qty;Machine_ID;Responsable\r\n"
        "09/01/2026;PERNO 3;40 pzas;Sierra A;Ana Sol\r\n",
    ),
    (
        "marzo",
        "C",
        "BITACORA,,,,\r\nCorte mensual,,,,\r\n\r\n"
        "FECHA,PRODUCTO,CANT_APROBADA,CANT_RECHAZADA,MAQUINA,OPERADOR\r\n"
        ",Leva,72,8,VMC-01,Beto Paz\r\n",
    ),
    ("marzo", "A", "Fecha,Producto\r\n2026-03-01,Leva\r\n"),
    ("abril", "A", None),
]
EXPECTED_MASTER_ROWS = [
    ("2026-01-09", "Perno 3", 40, "Sierra-A", "Ana Sol", "Enero"),
    ("2026-01-09", "Perno 3", 40, "Sierra-A", "Ana Sol", "Febrero"),
    ("2026-02-01", "Leva", 0, "VMC-01", "Beto Paz", "Enero"),
    (None, "Leva", 64, "VMC-01", "Beto Paz", "Marzo"),
]
EXPECTED_REPORT_ROWS = {
    "run_summary": [(5, 2, 5, 1, 1, 8, 4, 1, 144, "Sierra-A", "Ana Sol")],
    "ingest_status": [
        (f"{file_id}.csv", f"{file_id}.csv", *load_result)
        for file_id, load_result in enumerate(
            [
                ("ok", 3),
                ("ok", 1),
                ("ok", 1),
                ("missing_column", None),
                ("missing", None),
            ]
        )
    ],
    "row_reconciliation": [
        ("Enero", 1, 3, 3, 2, "OK"),
        ("Febrero", 1, 1, 1, 1, "OK"),
        ("Marzo", 1, 1, 1, 1, "OK"),
        ("TOTAL", 3, 5, 5, 4, None),
    ],
    "master_summary": [(4, "2026-01-09", "2026-02-01", 2, 2, 2, 144, 36.0)],
    "preview_head": [
        (row_number, *row) for row_number, row in enumerate(EXPECTED_MASTER_ROWS, 1)
    ],
    "kpi_by_machine": [
        ("Sierra-A", 1, 80, 2, 40.0, 144, 8000 / 144, 30),
        ("VMC-01", 2, 64, 2, 32.0, 144, 6400 / 144, 24),
    ],
    "worker_ranking": [("Ana Sol", 1, 80, 2, 40.0), ("Beto Paz", 2, 64, 2, 32.0)],
    "top_worker_profile": [("Ana Sol", 80, 2, 40.0, "Sierra-A", 80)],
    "top_worker_by_origin": [
        ("Enero", 1, "Ana Sol", 40, 1),
        ("Febrero", 2, "Ana Sol", 40, 1),
    ],
}
CSV_HEADER_WITH_BOM = b"\xef\xbb\xbfFecha,Producto,Cantidad,Maquina,Operador,Origen\r\n"


def read_exported_files(output_dir):
    return [
        path.read_bytes() for path in sorted((output_dir / "master_csv").glob("*.csv"))
    ]


def test_consolidation_skips_bad_files_and_overwrites_previous_output(spark, tmp_path):
    write_master_csv(
        create_master_df(spark, [("1999-01-01", "Viejo", 1, "M", "W", "Mayo")]),
        str(tmp_path),
    )
    (tmp_path / "notes.txt").write_text("not ours")

    result = consolidate(*create_register_and_inbox(spark, INPUT_FILES), str(tmp_path))

    assert_same_rows(result.master, EXPECTED_MASTER_ROWS)
    assert collect_tuples(read_master_csv(spark, str(tmp_path))) == EXPECTED_MASTER_ROWS
    failed_files_df = spark.read.parquet(str(tmp_path / "failed_files"))
    missing_column_rows = [
        (3, "3.csv", "missing_column", "absent_header", name, None, None)
        for name in ("Cantidad", "Maquina", "Operador")
    ]
    assert_same_rows(
        failed_files_df,
        [*missing_column_rows, (4, "4.csv", "missing", "missing", None, None, None)],
    )
    assert {path.suffix for path in (tmp_path / "master_csv").glob("part-*")} == {
        ".csv"
    }
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    "job", [consolidate, consolidate_detected, run_production_report]
)
def test_job_raises_and_writes_nothing_when_no_files_load(spark, tmp_path, job):
    with pytest.raises(NothingLoadedError) as exc_info:
        job(*create_register_and_inbox(spark, INPUT_FILES[3:]), str(tmp_path))
    assert (
        exc_info.value.statuses.filter("file_name = '0.csv' AND status <> 'ok'").count()
        == 1
    )
    assert not list(tmp_path.iterdir())


def test_report_failure_preserves_master_csv(spark, tmp_path):
    reports = {
        "broken": lambda run: run.master.select(F.raise_error("no report").cast("int"))
    }
    with pytest.raises(Exception, match="no report"):
        run_production_report(
            *create_register_and_inbox(spark, INPUT_FILES),
            str(tmp_path),
            reports=reports,
        )
    assert collect_tuples(read_master_csv(spark, str(tmp_path))) == EXPECTED_MASTER_ROWS


@pytest.mark.parametrize(
    ("layout", "expected"),
    [(LAYOUT_A, [3, 1, 0, 0]), (LAYOUT_B, [1, 0, 1, 0]), (LAYOUT_C, [1, 0, 0, 8])],
)
def test_load_layout_reports_metrics(spark, tmp_path, layout, expected):
    records_df, metrics = load_layout(
        *create_register_and_inbox(spark, INPUT_FILES), layout, str(tmp_path)
    )
    metric_names = [
        "rows_read",
        "null_quantities",
        "text_quantities",
        "rejected_pieces",
    ]
    assert metrics == dict(zip(metric_names, expected, strict=True))
    assert records_df.count() == metrics["rows_read"]


def test_reconciliation_reports_missing_rows(spark):
    statuses_df = create_df(
        spark,
        [("enero", "ok", 5), ("mayo", "ok", 0)],
        "source_label string, status string, rows_read bigint",
    )
    counts_df = create_df(spark, [("Enero", 2)], "origen string, copies bigint")
    expected = [
        ("Enero", 1, 5, 2, 1, "-3"),
        ("Mayo", 1, 0, 0, 0, "OK"),
        ("TOTAL", 2, 5, 2, 1, None),
    ]
    assert_same_rows(reconcile_row_counts(statuses_df, counts_df), expected)


def test_every_csv_file_has_header_and_dates_are_sorted_across_files(spark, tmp_path):
    edge_case_values = [
        "#x",
        " pad ",
        'say "hi"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "back\\slash",
        "ñ\N{GRINNING FACE}",
        None,
    ]
    days = [None, "########", *(f"2026-01-{day:02}" for day in (9, 3, 3, 3, 3, 27))]
    rows = [
        (day, value, -i, value, value, "Enero")
        for i, day in enumerate(days)
        for value in edge_case_values
    ]
    with simulate_cluster(spark):
        write_master_csv(
            create_master_df(spark, rows), str(tmp_path), records_per_file=4
        )

    written_dates = []
    for content in read_exported_files(tmp_path):
        assert content.startswith(CSV_HEADER_WITH_BOM)
        text = content.removeprefix(CSV_HEADER_WITH_BOM).decode()
        records = list(csv.reader(io.StringIO(text, newline="")))
        minimally_quoted = io.StringIO()
        csv.writer(minimally_quoted).writerows(records)
        assert len(records) <= 4 and text == minimally_quoted.getvalue()
        written_dates += [record[0] for record in records]
    assert written_dates == sorted(written_dates, key=lambda day: (day == "", day))
    assert_same_rows(read_master_csv(spark, str(tmp_path)), rows)


def test_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    unmanaged_file = tmp_path / "master_csv" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("not ours")
    with pytest.raises(FileExistsError):
        write_master_csv(create_master_df(spark, EXPECTED_MASTER_ROWS), str(tmp_path))
    assert unmanaged_file.exists()


def test_empty_master_writes_header_only(spark, tmp_path):
    write_master_csv(create_master_df(spark, []), str(tmp_path))
    assert read_exported_files(tmp_path) == [CSV_HEADER_WITH_BOM]


def test_quarantine_stores_each_row_once_and_preserves_raw_values(
    spark, awkward_dir, tmp_path
):
    cells_df = inputs.cells(spark, awkward_dir)
    quarantined_df, valid_df = quarantine_invalid_rows(cells_df, str(tmp_path))
    key_cols = ["layout", "report_id", "received_at", "line_no"]
    assert_same_rows(
        quarantined_df.select(*key_cols).union(valid_df.select(*key_cols)),
        collect_tuples(cells_df.select(*key_cols)),
    )
    assert quarantined_df.select(*cells_df.columns).exceptAll(cells_df).isEmpty()
    assert valid_df.agg(F.min("cantidad")).first()[0] >= 0


@pytest.fixture
def folder_options(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    register_lines = ["file_name,source_label,layout"]
    for file_id, (label, layout, content) in enumerate(INPUT_FILES):
        register_lines.append(f"{file_id}.csv,{label},{layout}")
        if content:
            (tmp_path / "inbox" / f"{file_id}.csv").write_bytes(content.encode())
    (tmp_path / "register").write_text("\n".join(register_lines))
    return [f"--{name}={tmp_path / name}" for name in ("register", "inbox", "output")]


def test_cli_run_generates_reports_from_input_folder(
    spark, tmp_path, folder_options, capsys
):
    assert cli.main(["run", *folder_options]) == 0

    output_dir = tmp_path / "output"
    folders = {path.name for path in output_dir.iterdir() if path.is_dir()}
    assert folders == {"master_csv", "failed_files", *REPORTS}
    for name, rows in EXPECTED_REPORT_ROWS.items():
        assert_same_rows(spark.read.parquet(str(output_dir / name)), rows)
    assert set(EXPECTED_REPORT_ROWS) == set(REPORTS)
    assert "missing_column" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "printed"),
    [("watch", "Sierra-A"), ("load", "missing_column"), ("detect", "Sierra-A")],
)
def test_cli_ingest_commands_load_input_folder(
    folder_options, capsys, command, printed
):
    assert cli.main([command, *folder_options]) == 0
    assert printed in capsys.readouterr().out


def test_cli_query_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "dedup_exact", "--data-dir", awkward_dir, "--output", output_dir]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_dir),
        collect_tuples(inputs.history(spark, awkward_dir)),
    )


def test_cli_fails_when_no_files_load(tmp_path, folder_options, capsys):
    (tmp_path / "register").write_text("file_name,source_label,layout\n3.csv,enero,A")
    assert cli.main(["run", *folder_options]) == 1
    assert "no report file could be loaded" in capsys.readouterr().err
