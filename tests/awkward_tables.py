"""Small edge-case tables for tests. All values, including the corrupted ones, are synthetic."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq

from shiftledger.layouts import LAYOUTS
from shiftledger.sources.tables import HISTORY, INBOX, REGISTER, REPORTS

TABLES = (REGISTER, INBOX, HISTORY, *REPORTS.values())
BASE_TIMESTAMP = datetime.datetime(2026, 2, 10, 6)

_MISSING_VALUES = [None, "", "N/A", "null", " ", "\t\xa0"]
_CELL_VALUES = {
    "fecha": (
        "2026-01-05|2026-01-06|2026-02-09|2026-03-08|05/02/2026|01/15/2026|3-2-2026|2026/3/1"
        "|9.2.2026| 2026-1-5\xa0|31/02/2026|2026-02-30|05/02/26|0000-01-01|0001-01-01|9999-12-31"
        "|1582-10-10|2026-01-05 08:00|########|ayer|2026-01-05\n"
    ).split("|"),
    "producto": (
        'EJE DE ACERO|eje de acero|tapa del motor|TUBO 2"|tubo 2 "|"|perno m8x20|a de de b'
        "|PIÑÓN/eje|cafe\N{COMBINING ACUTE ACCENT}s|buje, 2;5|dos\r\nlineas|tres\nli\rneas| NA"
        "|\N{GRINNING FACE}cara|\N{FULLWIDTH LATIN SMALL LETTER A}|back\\slash $1"
    ).split("|"),
    "cantidad": (
        "10|10|20|20|30|300|0|-0|-15|12.9|-12.9|.5|7.|+8| 9 |9\xa0|64 pzas|90 PZAS.|1,200|1 200"
        "|1/2|1e3|2E+2|5d|0x1p3|1_000|aprox. 100|Infinity|1e999|9999999999999999999999"
    ).split("|"),
    "rechazada": "0|0|1|2|3|25|400|-2|1.9|2 pzas".split("|"),
    "maquina": (
        "CNC 01|CNC-01|CNC-01|cnc 01|CNC01|Torno A|Torno-A|torno a|VMC 07 B|VMC - 07|Mesa 1  2"
        "|Café\xa0B| Prensa\t9 |Mesa XL|?|Ana Sol"
    ).split("|"),
    "operador": (
        'Ana Sol|Ana Sol|ana sol|Ana Sol |Ána Sol|Ana Sal|Beto Paz|Beto Paz|Paz, "Beto"|Ciro Luz'
        "|Dora Mar|Eva Rey|Fito Gil|Gil\r\nFito|\N{GRINNING FACE}|\N{REPLACEMENT CHARACTER}"
    ).split("|"),
}
_LABELS = [
    "enero",
    "ENERO",
    "febrero",
    "Febrero",
    "marzo",
    "diciembre",
    " enero",
    "",
    "año/1=%",
]
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir, rows_by_table):
    """Write all tables to `data_dir` as Parquet. Tables not in `rows_by_table` are written empty."""
    for table in TABLES:
        fields = [field.split() for field in table.schema.split(",")]
        schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(table.name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), table.path(data_dir))
    return str(data_dir)


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    tables = {
        table.name: _random_reports(rng, table.cells) for table in REPORTS.values()
    }
    tables[HISTORY.name] = _random_history(rng)
    tables[REGISTER.name], tables[INBOX.name] = _random_register_and_inbox(rng)

    # Add a record that is already in the history, and an empty record reported by two sources.
    tables[HISTORY.name].append((None, "Eje", 5, "CNC-01", "Ana Sol", "Enero"))
    tables["report_a"] += [
        (900, 1, "enero", BASE_TIMESTAMP, None, "EJE", "5", "CNC 01", "Ana Sol"),
        (901, 1, "enero", BASE_TIMESTAMP, None, None, None, None, None),
        (902, 1, "marzo", BASE_TIMESTAMP, None, None, "0", None, None),
    ]
    return tables


def _random_cell(rng, field):
    return rng.choice(_MISSING_VALUES if rng.random() < 0.12 else _CELL_VALUES[field])


def _random_arrival_time(rng):
    """Return a timestamp on a six-hour boundary or a microsecond after, to test exact boundaries."""
    offset = datetime.timedelta(
        hours=6 * rng.randrange(160), microseconds=rng.choice([0, 0, 1])
    )
    return BASE_TIMESTAMP + offset


def _random_reports(rng, fields):
    rows = []
    for report_id in range(25):
        lines = {
            line_no: [_random_cell(rng, field) for field in fields]
            for line_no in range(rng.randint(1, 12))
        }
        for received_at in sorted(
            {_random_arrival_time(rng) for _ in range(rng.choice([1, 1, 2, 3]))}
        ):
            label = rng.choice(_LABELS)
            for line_no, cells in lines.items():
                if rng.random() < 0.15:
                    cells = [_random_cell(rng, field) for field in fields]
                rows += [(report_id, line_no, label, received_at, *cells)] * rng.choice(
                    [0, 1, 1, 1, 2]
                )
    rng.shuffle(rows)
    return rows


def _random_history(rng):
    start = datetime.date(2025, 10, 1)
    days = [str(start + datetime.timedelta(offset)) for offset in range(100)]
    days += [
        None,
        "",
        "2025-11-31",
        "2025-1-5",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
    ]
    machines = [
        None,
        "",
        "?",
        "CNC-01",
        "cnc-01",
        "CNC01",
        "Torno-A",
        "Tórno-A",
        "Ana Sol",
        "M-9",
    ]
    workers = [None, "", " ", *_CELL_VALUES["operador"]]
    rows = []
    for _ in range(900):
        worker_index = rng.randrange(len(workers))
        row = (
            rng.choice(days),
            rng.choice([None, "", "Eje", "Buje", "N/A"]),
            rng.choices([0, 10, 11, 12, 13, 120, -90], [2, 9, 9, 9, 9, 1, 1])[0],
            machines[
                (worker_index // 4 * 2 + rng.choices([0, 1, 2], [6, 4, 1])[0])
                % len(machines)
            ],
            workers[worker_index],
            rng.choice(["Octubre", "Noviembre", "Diciembre", ""]),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _random_register_and_inbox(rng):
    register, inbox = [], []
    for file_id in range(150):
        layout = rng.choice(LAYOUTS)
        if rng.random() < 0.9:
            registered_layout = rng.choices(
                [layout.name, "A", "C", "a", "D"], [30, 1, 1, 1, 1]
            )[0]
            register.append(
                (
                    file_id,
                    f"{file_id % 140}.csv",
                    rng.choice(_LABELS),
                    registered_layout,
                )
            )
        if rng.random() < 0.95:
            inbox.append(
                (
                    file_id,
                    f"{file_id}.csv",
                    _random_arrival_time(rng),
                    _random_file(rng, layout),
                )
            )
    inbox += [
        (200 + original_id, name, _random_arrival_time(rng), content)
        for original_id, name, _, content in inbox[:4]
    ]
    return register, inbox


def _random_file(rng, layout):
    fields = list(layout.headers)
    columns = [(rng.choice(layout.accepted_headers(field)), field) for field in fields]
    for name in rng.sample(
        ["Turno", "", "Cantidad", "Fecha", "FECHA", " Item"], rng.choice([0, 0, 2])
    ):
        columns.append((name, "operador"))
    rng.shuffle(columns)
    if rng.random() < 0.08:
        columns.pop()

    def format_cell(value):
        must_quote = value.startswith('"') or {layout.delimiter, "\r", "\n"} & set(
            value
        )
        is_quoted = must_quote or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if is_quoted else value

    def format_line(values):
        return layout.delimiter.join(map(format_cell, values))

    lines = ['BITACORA "X,,,', "Corte,,,", ""][: layout.preamble_lines] + rng.choice(
        [[], [], [" \t"]]
    )
    lines.append(format_line([name for name, _ in columns]))
    for _ in range(rng.choice([0, 3, 8])):
        width = rng.choices([len(columns), 2, len(columns) + 1], [60, 4, 1])[0]
        lines.append(
            format_line(
                [_random_cell(rng, field) or "" for _, field in (columns * 2)[:width]]
            )
        )
    footers = [[], ["", " "], ['""'], ['"a"b"c'], [lines[-1]], ['"cut']]
    lines += rng.choices(footers, [9, 1, 1, 1, 1, 1])[0]

    line_ending = rng.choice(["\r\n", "\n", "\r"])
    text = (
        rng.choice(["", "", "\N{BYTE ORDER MARK}"])
        + line_ending.join(lines)
        + rng.choice([line_ending, ""])
    )
    payloads = [
        text.encode(),
        text.encode("utf-16"),
        text.encode() + b"\xf1",
        b"",
        b"\r\n \n",
    ]
    return rng.choices(payloads, [30, 1, 1, 1, 1])[0]
