"""Tests for file validation and parsing. All file contents, valid or corrupt, are synthetic."""

import random

import pytest

from shiftledger import LAYOUT_A, LAYOUTS, Layout
from shiftledger.functions.text import NULL_MARKERS
from shiftledger.operators.conform import clean_records
from shiftledger.schema import RAW_FIELDS, RECORD_COLUMNS
from shiftledger.sources import report_files
from shiftledger.sources.folders import read_inbox, read_register
from tests.support import assert_same_rows, create_register_and_inbox, collect_tuples

HEADER_A = "Fecha,Producto,Cantidad,Maquina,Operador"
HEADER_C = "FECHA,PRODUCTO,CANT_APROBADA,CANT_RECHAZADA,MAQUINA,OPERADOR"


def parse_by_character(text, layout):
    """Parse text into a list of values per record, or return None on an unterminated quote."""
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    lines = text.encode().splitlines(keepends=True)[layout.preamble_lines :]
    records = []
    cells = []
    value = ""
    raw_record = ""
    state = "start"
    for character in b"".join(lines).decode() + "\n":
        raw_record += character
        if state == "quoted" and character != '"':
            value += character
        elif character == '"' and state != "plain":
            value += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif character in (layout.delimiter, "\r", "\n"):
            cells, value, state = [*cells, value], "", "start"
            if character != layout.delimiter:
                records += [cells] if raw_record.strip(" \t\r\n") else []
                cells, raw_record = [], ""
        else:
            value, state = value + character, "plain"
    return None if state == "quoted" else records


def get_expected_status_and_records(text, layout):
    """Return the expected file status and raw records, using the reference parser."""
    records = parse_by_character(text, layout)
    if records == []:
        return "empty", []
    if records is None or max(map(len, records)) > len(records[0]):
        return "malformed", []
    header, positions = records[0], {}
    for field in layout.headers:
        matches = [
            header.index(name)
            for name in layout.accepted_headers(field)
            if name in header
        ]
        if not matches:
            return "missing_column", []
        positions[field] = matches[0]
    non_null_cells = [
        {i: v for i, v in enumerate(cells) if v and v not in NULL_MARKERS}
        for cells in records[1:]
    ]
    return "ok", [
        [cells.get(positions.get(field)) for field in RAW_FIELDS]
        for cells in non_null_cells
    ]


def generate_fuzzed_files(count, length):
    rng = random.Random(1)
    for _ in range(count):
        layout = rng.choice(LAYOUTS)
        line_endings = ["\r\n", "\n", "\r"]
        tokens = [
            layout.delimiter,
            '"',
            '""',
            ',"',
            "x",
            "ñ",
            "NA",
            " ",
            "\t",
            *line_endings,
        ]
        preamble = "".join(
            rng.choice(['"t', "", "t,,"]) + rng.choice(line_endings)
            for _ in range(layout.preamble_lines)
        )
        header = layout.delimiter.join(layout.headers.values()) + rng.choice(
            line_endings
        )
        prefix = preamble + rng.choices([header, "\n \n\n" + header, ""], [8, 1, 1])[0]
        yield layout, prefix + "".join(rng.choices(tokens, k=rng.randrange(length)))


def assert_matches_reference_parser(register_df, inbox_df, files, **scan_options):
    inspected_df = report_files.inspect_registered(register_df, inbox_df)
    expected = {
        file_id: get_expected_status_and_records(text, layout)
        for file_id, (layout, text) in files.items()
    }
    assert {"ok", "malformed"} <= {status for status, _ in expected.values()}
    assert_same_rows(
        report_files.file_statuses(register_df, inspected_df).select(
            "file_id", "status", "rows_read"
        ),
        [
            (file_id, status, len(rows) if status == "ok" else None)
            for file_id, (status, rows) in expected.items()
        ],
    )
    assert_same_rows(
        report_files.scan_records(inspected_df, **scan_options).select(
            "file_id", *RAW_FIELDS
        ),
        [(file_id, *row) for file_id, (_, rows) in expected.items() for row in rows],
    )


def write_register_and_inbox(spark, tmp_path, files):
    (tmp_path / "inbox").mkdir()
    entries = ["file_name,source_label,layout"]
    for name, (layout, content) in files.items():
        entries.append(f"{name},enero,{layout.name}")
        if content is not None:
            (tmp_path / "inbox" / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
    (tmp_path / "register.csv").write_text("\n".join(entries))
    return read_register(spark, str(tmp_path / "register.csv")), str(tmp_path / "inbox")


def test_file_statuses_and_precedence(spark):
    cases = [
        ("Z", None, "missing", None),
        ("a", b"\xff", "unknown_layout", None),
        ("A", b'"open\n' + b"x\n" * 5000 + b"\xf1", "bad_encoding", None),
        ("A", b"\xed\xa0\x80", "bad_encoding", None),
        ("A", "", "empty", None),
        ("A", "\N{BYTE ORDER MARK} \r\n\t", "empty", None),
        ("C", f"{HEADER_C}\n1\n2\n", "empty", None),
        ("A", '"Fecha', "malformed", None),
        ("A", "Fecha\n1,2", "malformed", None),
        ("A", f"{HEADER_A}\n1,2,3,4,5,", "malformed", None),
        ("A", HEADER_A.lower(), "missing_column", None),
        (
            "C",
            "\n\n\n" + HEADER_C.replace("CANT_APROBADA", "Cantidad"),
            "missing_column",
            None,
        ),
        ("A", HEADER_A, "ok", 0),
        ("B", HEADER_A.replace(",", ";") + "\nshort\n;;;;\n", "ok", 2),
        ("C", f'"title\r\r\r{HEADER_C}\r{HEADER_C}', "ok", 1),
    ]
    register_df, inbox_df = create_register_and_inbox(
        spark, [("enero", case[0], case[1]) for case in cases]
    )
    statuses_df = report_files.file_statuses(
        register_df, report_files.inspect_registered(register_df, inbox_df)
    )
    actual = collect_tuples(
        statuses_df.orderBy("file_id").select("status", "rows_read")
    )
    assert actual == [case[2:] for case in cases]


@pytest.mark.parametrize(
    "share_out_above_bytes", [report_files.REPARTITION_THRESHOLD_BYTES, 0]
)
def test_fuzzed_files_match_reference_parser(spark, monkeypatch, share_out_above_bytes):
    monkeypatch.setattr(report_files, "BLOCK_LINES", 2)
    files = dict(enumerate(generate_fuzzed_files(count=1500, length=30)))
    register_df, inbox_df = create_register_and_inbox(
        spark, [("", layout.name, text) for layout, text in files.values()]
    )
    assert_matches_reference_parser(
        register_df, inbox_df, files, share_out_above_bytes=share_out_above_bytes
    )


def test_chunked_files_match_reference_parser(spark, tmp_path):
    files = {
        f"{i}.csv": file
        for i, file in enumerate(generate_fuzzed_files(count=120, length=120))
    }
    register_df, inbox_dir = write_register_and_inbox(spark, tmp_path, files)
    inbox_df = read_inbox(spark, inbox_dir, whole_file_bytes=80, piece_bytes=16)
    assert inbox_df.filter("piece_no > 0").count() > 100
    assert_matches_reference_parser(register_df, inbox_df, files)


def test_layout_detection_handles_chunks_and_rejects_file_with_corrupt_chunk(
    spark, tmp_path
):
    lines = "2026-01-05,Eje,7,1,M,Ana\n" * 20
    files = {
        "sound.csv": (LAYOUT_A, f"t\nt\n\n{HEADER_C}\n{lines}"),
        "late_byte.csv": (LAYOUT_A, f"t\nt\n\n{HEADER_C}\n{lines}".encode() + b"\xf1"),
        "small.csv": (LAYOUT_A, f"{HEADER_A}\n1"),
    }
    _, inbox_dir = write_register_and_inbox(spark, tmp_path, files)
    detected_df = report_files.detect_layouts(
        read_inbox(spark, inbox_dir, whole_file_bytes=80, piece_bytes=120)
    )
    assert_same_rows(
        report_files.count_records(detected_df, "layout"),
        [
            ("sound.csv", "C", "ok", 20),
            ("late_byte.csv", None, "no_layout", None),
            ("small.csv", "A", "ok", 1),
        ],
    )


def test_inbox_distinguishes_empty_from_missing_files(spark, tmp_path):
    files = {
        "no bytes+%.csv": (LAYOUT_A, ""),
        "lost.csv": (LAYOUT_A, None),
        "a b+[1].csv": (LAYOUT_A, HEADER_A),
    }
    register_df, inbox_dir = write_register_and_inbox(spark, tmp_path, files)
    inspected_df = report_files.inspect_registered(
        register_df, read_inbox(spark, inbox_dir)
    )
    assert_same_rows(
        report_files.file_statuses(register_df, inspected_df).select(
            "file_name", "status"
        ),
        [("no bytes+%.csv", "empty"), ("lost.csv", "missing"), ("a b+[1].csv", "ok")],
    )


def test_register_rejects_duplicate_file_names(spark, tmp_path):
    (tmp_path / "register").write_text(
        "file_name,source_label,layout\na.csv,enero,A\na.csv,mayo,A"
    )
    with pytest.raises(ValueError, match="a.csv"):
        read_register(spark, str(tmp_path / "register"))


def test_large_cells_and_files_do_not_overflow_stack(spark):
    long_value = 'a "b",\n' * 50_000
    quoted = '"' + long_value.replace('"', '""') + '"'
    content = f"{HEADER_A}\n,{quoted}\n" + "\n" * 50_000 + "x\n" * 50_000
    register_df, inbox_df = create_register_and_inbox(spark, [("enero", "A", content)])
    records_df = report_files.scan_records(
        report_files.inspect_registered(register_df, inbox_df)
    )
    assert_same_rows(
        records_df.groupBy("producto").count(), [(long_value, 1), (None, 50_000)]
    )


def test_layout_detection_prefers_first_match(spark):
    ambiguous_content = f"{HEADER_A},Turno\n\n\n{HEADER_C}\n1\n"
    _, inbox_df = create_register_and_inbox(spark, [("", "", ambiguous_content)])
    counts_df = report_files.count_records(
        report_files.detect_layouts(inbox_df), "layout"
    )
    assert collect_tuples(counts_df) == [(0, "A", "ok", 2)]


def test_custom_layout_requires_only_configuration(spark):
    headers = dict(
        zip(RECORD_COLUMNS, ["Day", "Part", "Made", "Cell", "Who"], strict=True)
    )
    layouts = [
        *LAYOUTS,
        Layout("US", headers, delimiter="\t", preamble_lines=1, date_hint="M/D/Y"),
    ]
    files = [
        (
            "",
            "US",
            'Plant 9\nWho\tDay\tPart\tMade\tCell\nAl\t05/02/2026\t"a\tb"\t3 pcs\tCNC 1\n\t\n',
        ),
        ("", "A", f"{HEADER_A}\n05/02/2026"),
    ]
    inspected_df = report_files.inspect_registered(
        *create_register_and_inbox(spark, files), layouts
    )
    records_df = clean_records(
        report_files.scan_records(inspected_df, layouts), layouts
    )
    assert_same_rows(
        records_df.select(*RECORD_COLUMNS),
        [
            ("2026-05-02", "A\tB", 3, "CNC-1", "Al"),
            (None, None, 0, None, None),
            ("2026-02-05", None, 0, None, None),
        ],
    )


@pytest.mark.parametrize(
    "fault",
    [{"headers": {}}, {"delimiter": '"'}, {"delimiter": "d"}, {"preamble_lines": -1}],
)
def test_invalid_layout_raises_value_error(fault):
    with pytest.raises(ValueError):
        Layout(**{"name": "X", "headers": LAYOUT_A.headers, **fault})
