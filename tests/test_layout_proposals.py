"""Test layout inference on synthetic files, some of which are deliberately corrupted."""

import random

from shiftledger import LAYOUT_C
from shiftledger.operators.conform import clean_records
from shiftledger.operators.layout_proposals import propose_layouts, recover_records
from shiftledger.plans import files
from shiftledger.schema import RAW_FIELDS, RECORD_COLUMNS
from shiftledger.sources.folders import read_inbox
from shiftledger.sources.report_files import detect_layouts, scan_records
from tests.support import assert_same_rows, create_register_and_inbox, collect_tuples

STANDARD_COLUMN_MAP = {
    "Fecha": "fecha",
    "Producto": "producto",
    "Cantidad": "cantidad",
    "Maquina": "maquina",
    "Operador": "operador",
}
UNKNOWN_COLUMN_MAP = {
    "Who": "operador",
    "Bad": "rechazada",
    "On": "maquina",
    "Good": "cantidad",
    "When": "fecha",
    "What": "producto",
}
LEGACY_COLUMN_MAP = {
    LAYOUT_C.headers[field]: field for field in UNKNOWN_COLUMN_MAP.values()
}


def build_csv_text(column_map, delimiter=",", with_header=True, unit=" pzas"):
    rng = random.Random(len(column_map))
    lines = [list(column_map)] if with_header else []
    for _ in range(12):
        cells = {
            "fecha": f"{rng.randint(1, 28)}/02/2026",
            "producto": rng.choice(["PIÑÓN 3", '"Eje 2,5"""', "N/A"]),
            "cantidad": f"{rng.randint(100, 300)}{unit}",
            "rechazada": str(rng.randint(0, 9)),
            "maquina": f"Torno {rng.randint(1, 99)}",
            "operador": f"Ana {rng.choice(['Sol', 'Paz'])}",
            None: "2",
        }
        lines.append([cells[field] for field in column_map.values()])
    return "".join(delimiter.join(line) + "\r\n" for line in lines)


def get_field_positions(column_map):
    fields = list(column_map.values())
    return tuple(
        fields.index(field) + 1 if field in fields else None for field in RAW_FIELDS
    )


def test_infers_file_format_and_column_positions(spark):
    lowercase_map = {
        name.lower(): field for name, field in STANDARD_COLUMN_MAP.items()
    } | {"turno": None}
    partial_map = {"Fecha": "fecha", "Cantidad": "cantidad", "Maquina": "maquina"}
    cases = [
        (
            build_csv_text(UNKNOWN_COLUMN_MAP, "|"),
            ("UTF-8", "|", 0, *get_field_positions(UNKNOWN_COLUMN_MAP), "readable"),
        ),
        (
            "Title\t\t\n\n" + build_csv_text(UNKNOWN_COLUMN_MAP, "\t"),
            ("UTF-8", "\t", 2, *get_field_positions(UNKNOWN_COLUMN_MAP), "readable"),
        ),
        (
            build_csv_text(UNKNOWN_COLUMN_MAP, ";", with_header=False),
            ("UTF-8", ";", 0, *get_field_positions(UNKNOWN_COLUMN_MAP), "readable"),
        ),
        (
            build_csv_text(lowercase_map),
            ("UTF-8", ",", 0, *get_field_positions(lowercase_map), "readable"),
        ),
        (
            build_csv_text(STANDARD_COLUMN_MAP).encode("latin-1"),
            (
                "ISO-8859-1",
                ",",
                0,
                *get_field_positions(STANDARD_COLUMN_MAP),
                "readable",
            ),
        ),
        (
            build_csv_text(STANDARD_COLUMN_MAP).encode("utf-16"),
            ("UTF-16LE", ",", 0, *get_field_positions(STANDARD_COLUMN_MAP), "readable"),
        ),
        (
            build_csv_text(STANDARD_COLUMN_MAP).encode("utf-16-be") + b"\xd8",
            ("UTF-16BE", ",", 0, *get_field_positions(STANDARD_COLUMN_MAP), "readable"),
        ),
        (
            build_csv_text(STANDARD_COLUMN_MAP) + '"cut',
            ("UTF-8", ",", 0, *get_field_positions(STANDARD_COLUMN_MAP), "malformed"),
        ),
        (
            build_csv_text(partial_map),
            ("UTF-8", ",", 0, *get_field_positions(partial_map), "missing_column"),
        ),
        ("only a title\n", ("UTF-8", None, None, *get_field_positions({}), "no_table")),
        ("", (None, None, None, *get_field_positions({}), "no_table")),
    ]
    known_layout_contents = [
        build_csv_text(STANDARD_COLUMN_MAP | {"Turno": None}),
        "\n\n\n" + build_csv_text(LEGACY_COLUMN_MAP, unit=""),
    ]
    contents = [content for content, _ in cases] + known_layout_contents
    _, inbox = create_register_and_inbox(
        spark, [("", "", content) for content in contents]
    )

    columns = [
        "encoding",
        "delimiter",
        "preamble_lines",
        *(f"{field}_column" for field in RAW_FIELDS),
        "finding",
    ]
    proposals = propose_layouts(inbox).orderBy("file_id").select(*columns)
    assert collect_tuples(proposals) == [proposal for _, proposal in cases]


def test_recovered_records_match_known_layout_records(spark):
    known_csv = build_csv_text(LEGACY_COLUMN_MAP, unit="")
    unknown_csv = "Title\n" + build_csv_text(UNKNOWN_COLUMN_MAP, "|")
    contents = ["\n\n\n" + known_csv, unknown_csv.encode("utf-16"), known_csv + '"cut']
    _, inbox = create_register_and_inbox(
        spark, [("", "", content) for content in contents]
    )

    known_records = collect_tuples(
        clean_records(scan_records(detect_layouts(inbox))).select(*RECORD_COLUMNS)
    )
    assert len(known_records) == 12 and min(record[2] for record in known_records) > 90
    assert_same_rows(recover_records(inbox), [(1, *record) for record in known_records])


def test_recovers_quantities_only_from_valid_unambiguous_files(spark):
    record = "09/02/2026,Piñón 3,101,Torno 1,Ana Sol"
    known_header = ",".join(STANDARD_COLUMN_MAP)
    unknown_header = "When,What,Made,On,Who"
    with_unit = record.replace("101", "101 pzas")
    with_rejects = "\n".join(f"{with_unit},{rejects}" for rejects in (2, 5, 7, 9))
    cases = [
        (
            f"FECHA,PRODUCTO,CANT_APROBADA,MAQUINA,OPERADOR\n{record}",
            "missing_column",
            [],
        ),
        (f"{known_header},Horas\n{record},8".encode("latin-1"), "readable", [101]),
        (f"{unknown_header},Shift\n{with_unit},2", "ambiguous", []),
        (f"{unknown_header},Bad\n{with_rejects}", "readable", [99, 96, 94, 92]),
        (f"{unknown_header},Order\n{record},50001", "readable", [101]),
        (f"{unknown_header},Target\n{record},120", "ambiguous", []),
        (f"{known_header}\n{record}\n09/02/2026,Piñó".encode()[:-1], "malformed", []),
        (f"{known_header},2do turno\n{record},no".encode("latin-1"), "readable", [101]),
        (
            f"{known_header.lower()}\n09/02/2026,Qué,101,Torno 1,Ana Sol",
            "ambiguous",
            [],
        ),
    ]
    contents = [content for content, *_ in cases] + [
        "\n\n\n" + build_csv_text(LEGACY_COLUMN_MAP, unit="")
    ]
    _, inbox = create_register_and_inbox(
        spark, [("", "", content) for content in contents]
    )

    proposals = propose_layouts(inbox).orderBy("file_id").collect()
    assert [row.finding for row in proposals] == [finding for _, finding, _ in cases]
    assert {row.cantidad_column for row in proposals} == {3}
    assert proposals[6].encoding == "UTF-8"
    expected = [
        (file_id, "2026-02-09", "Piñón 3", quantity, "Torno-1", "Ana Sol")
        for file_id, (*_, quantities) in enumerate(cases)
        for quantity in quantities
    ]
    assert_same_rows(recover_records(inbox), expected)


def test_chunked_and_whole_file_proposals_match(spark, tmp_path):
    multiline_csv = build_csv_text(UNKNOWN_COLUMN_MAP, "|").replace(
        "Eje 2,5", "Eje\n2,5"
    )
    contents = [
        "\n\n\n" + build_csv_text(LEGACY_COLUMN_MAP, unit=""),
        ("A title that runs on for longer than a piece\n" * 3 + multiline_csv).encode(
            "utf-16"
        ),
        build_csv_text(UNKNOWN_COLUMN_MAP, ";", with_header=False).replace(
            "\r\n", "\r"
        ),
        build_csv_text(STANDARD_COLUMN_MAP).encode("latin-1"),
        build_csv_text(UNKNOWN_COLUMN_MAP) + '"cut',
    ]
    for i, content in enumerate(contents):
        (tmp_path / str(i)).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    whole_df = read_inbox(spark, str(tmp_path))
    chunked_df = read_inbox(spark, str(tmp_path), 10, 40)
    assert_same_rows(
        propose_layouts(chunked_df), collect_tuples(propose_layouts(whole_df))
    )
    recovered_counts = recover_records(chunked_df).groupBy("file_id").count()
    assert_same_rows(recovered_counts, [("1", 12), ("2", 12), ("3", 12)])


def test_proposals_cover_exactly_the_files_with_unknown_layouts(spark, awkward_dir):
    undetected = files.detect_file_layout(spark, awkward_dir).filter("layout IS NULL")
    proposals = files.map_unknown_layouts(spark, awkward_dir)
    assert_same_rows(
        proposals.select("file_id"), collect_tuples(undetected.select("file_id"))
    )
