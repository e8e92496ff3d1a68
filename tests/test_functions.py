"""Test the cleaning rules against examples and Python reference code. All data is synthetic."""

import datetime
import itertools
import string
import sys

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftledger.functions import dates, names, quantities, text
from tests.support import create_df

hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def text_batch_strategy(alphabet):
    return st.lists(st.text(alphabet, max_size=10), min_size=250, max_size=250)


def evaluate(spark, function, cells):
    df = create_df(spark, [(cell,) for cell in cells], "cell string")
    return dict(df.select("cell", function(F.col("cell"))).collect())


def assert_function_outputs(spark, function, expected):
    assert evaluate(spark, function, expected) == expected


def test_null_if_missing_requires_exact_marker_match(spark):
    expected = {
        None: None,
        "": None,
        "N/A": None,
        "nan": None,
        "NAN": "NAN",
        " NA": " NA",
        " ": " ",
    }
    assert_function_outputs(spark, text.null_if_missing, expected)


def test_white_space_matches_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert set(text.WHITE_SPACE) == set(regex.findall(r"\p{White_Space}", all_chars))


def test_capitalize(spark):
    assert_function_outputs(
        spark,
        text.capitalize,
        {"ENERO": "Enero", "ñu Dos": "Ñu dos", " Mayo": " mayo", "": ""},
    )


def test_clean_quantity(spark):
    expected = {
        "78 pzas": 78,
        "100 PZAS.": 100,
        "5 PEQUEÑAS": 5,
        "223.0": 223,
        "-12.9": -12,
        "1\xa0200": 1200,
        "1.200": 1,
        "1/2": 12,
        "2 cajas de 50": 250,
        "1e3": 13,
        "9007199254740993": 9007199254740992,
        "9223372036854774784": 9223372036854774784,
        "-9223372036854775808": -(2**63),
    }
    unparseable = [
        None,
        "",
        ".",
        "sin dato",
        "1,200",
        "aprox. 100.",
        "10%",
        "1_000",
        "١٢",
        "1-2",
    ]
    too_large = ["9223372036854775807", "9223372036854775808", "9" * 400]
    assert_function_outputs(
        spark,
        quantities.clean_quantity,
        expected | dict.fromkeys(unparseable + too_large, 0),
    )
    assert_function_outputs(
        spark,
        quantities.read_quantity,
        {"0": 0, "aprox. 100": 0} | dict.fromkeys(unparseable + too_large),
    )


def test_coerce_numeric(spark):
    expected = {
        "325": 325,
        " 7\t": 7,
        "12.9": 12,
        "-3": -3,
        "1e3": 1000,
        "+.5E+1": 5,
        "7\n": 7,
    }
    unparseable = [
        None,
        "78 pzas",
        "5d",
        "5f",
        "0x1p3",
        "1,200",
        "7\xa0",
        "NaN",
        "inf",
        "1e19",
        "1e",
    ]
    assert_function_outputs(
        spark, quantities.coerce_numeric, expected | dict.fromkeys(unparseable, 0)
    )


def test_net_quantity_may_be_negative_but_never_overflows(spark):
    counts = create_df(
        spark, [(3, 10), (2**62, -(2**62))], "approved bigint, rejected bigint"
    )
    net = quantities.net_quantity(F.col("approved"), F.col("rejected"))
    assert [value for (value,) in counts.select(net).collect()] == [-7, 0]


def test_normalize_date(spark):
    equivalent_dates = [
        "2026-01-15",
        "2026-1-15",
        "15/01/2026",
        "01/15/2026",
        "15-01-2026",
        "2026/01/15",
        "15.1.2026",
    ]
    unchanged = [
        "31/02/2026",
        "2026-02-30",
        "05/02/26",
        "2026-01-15 08:00",
        "0000-01-01",
        "1/1/0000",
        "5/2-2026",
        None,
    ]
    expected = {
        "05/02/2026": "2026-02-05",
        "\xa05/2/2026\t": "2026-02-05",
        "29/02/2024": "2024-02-29",
        "10.10.1582": "1582-10-10",
        "1/1/0001": "0001-01-01",
        " ayer ": "ayer",
        " ": "",
    }
    expected |= dict.fromkeys(equivalent_dates, "2026-01-15") | {
        cell: cell for cell in unchanged
    }
    assert_function_outputs(spark, dates.normalize_date, expected)


@pytest.mark.parametrize("hint", [None, "D/M/Y", "M/D/Y", "Y-D-M", "M.D.Y"])
def test_normalize_date_uses_first_matching_format(spark, hint):
    def normalize_date_reference(cell):
        for date_format in ([hint] if hint else []) + list(dates.DATE_FORMATS):
            parts = dict(
                zip(date_format[::2], cell.split(date_format[1]), strict=False)
            )
            widths = [len(parts.get(letter, "")) for letter in "YMD"]
            if (
                widths[0] == 4
                and {*widths[1:]} <= {1, 2}
                and "".join(parts.values()).isdigit()
            ):
                try:
                    return str(datetime.date(*(int(parts[letter]) for letter in "YMD")))
                except ValueError:
                    pass
        return cell

    numbers = ["0", "2", "03", "13", "30", "2024", "0000"]
    cells = [
        f"{a}{separators[0]}{b}{separators[1]}{c}"
        for a, b, c in itertools.product(numbers, repeat=3)
        for separators in ("--", "//", "..", "/-")
    ]
    assert_function_outputs(
        spark,
        lambda cell: dates.normalize_date(cell, hint),
        {c: normalize_date_reference(c) for c in cells},
    )


def test_normalize_date_rejects_invalid_format_hint(spark):
    with pytest.raises(ValueError, match="date form"):
        dates.normalize_date(F.col("cell"), hint="dd/MM/yyyy")


def test_work_day_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2026-1-5",
        "2026-02-30",
        " 2026-01-05",
        "2026-01-05\n",
        "0000-01-01",
        "2026",
        None,
    ]
    assert_function_outputs(
        spark,
        dates.work_day,
        {"2026-01-05": datetime.date(2026, 1, 5)} | dict.fromkeys(invalid_dates),
    )


def test_normalize_product(spark):
    expected = {
        None: None,
        'TUERCA HEX 1/2"': "Tuerca Hex 1/2",
        "LEVA DE LATÓN m6x25": "Leva de Latón M6X25",
        "tapa del motor": "Tapa del Motor",
        "DE PIÑÓN/eje": "De Piñón/Eje",
        "a de de b": "A de De B",
        "eje  largo": "Eje  Largo",
        '\xa0tubo 2 "': "Tubo 2 ",
        "pin\N{COMBINING TILDE}on": "Pin\N{COMBINING TILDE}On",
        "ßa ǆa ΟΔΟΣ": "Ssa ǅa Οδος",
        '"': "",
        "x" * 50_000 + "-y": "X" + "x" * 49_999 + "-Y",
    }
    assert_function_outputs(spark, names.normalize_product, expected)


@hypothesis_settings
@given(
    text_batch_strategy(
        "aBñÑßǆǅﬁİıª中3 -'$\\\N{COMBINING ACUTE ACCENT}\N{DESERET SMALL LETTER LONG I}"
    )
)
def test_normalize_product_uses_unicode_title_case(spark, cells):
    assert_function_outputs(
        spark, names.normalize_product, {cell: cell.strip().title() for cell in cells}
    )


def test_normalize_machine(spark):
    expected = {
        "CNC  01": "CNC-01",
        "VMC 07 B": "VMC-07-B",
        "cnc\t01 ": "cnc-01",
        "Mesa 1 2": "Mesa-1 2",
        "Mesa 1  2": "Mesa-1 -2",
        "VMC - 07": "VMC --07",
        "Café\xa0B": "Café-B",
        "Centro Vertical 4": "Centro Vertical-4",
        " ": "",
    }
    unchanged = [None, "CNC-01", "CNC01", "torno a", "Mesa XL", "Mesa Ñ", "Mesa - B"]
    assert_function_outputs(
        spark, names.normalize_machine, expected | {cell: cell for cell in unchanged}
    )


@hypothesis_settings
@given(text_batch_strategy("aBZÑ_-1٣  \xa0\n"))
def test_normalize_machine_matches_python_reference(spark, cells):
    def normalize_machine_reference(cell):
        tokens = [
            "".join(chars) for _, chars in itertools.groupby(cell.strip(), str.isspace)
        ]
        for i in range(1, len(tokens), 2):
            prev_char = tokens[i - 1][-1]
            whitespace = tokens[i]
            next_token = tokens[i + 1]
            is_suffix = i + 2 == len(tokens) and next_token in set(
                string.ascii_uppercase
            )
            if next_token[0].isdecimal() and prev_char.isdecimal():
                tokens[i] = whitespace[0] + "-" * (len(whitespace) > 1)
            elif next_token[0].isdecimal() or (
                is_suffix and (prev_char.isalnum() or prev_char == "_")
            ):
                tokens[i] = "-"
        return "".join(tokens)

    assert_function_outputs(
        spark,
        names.normalize_machine,
        {cell: normalize_machine_reference(cell) for cell in cells},
    )


def test_name_folding(spark):
    assert_function_outputs(
        spark, names.fold_machine, {"Láser - 07_b": "láser07b", "?": ""}
    )
    assert_function_outputs(
        spark,
        names.fold_name,
        {"Láser - 07_b": "laser07b", "LA\N{COMBINING ACUTE ACCENT}SER": "laser"},
    )
    assert_function_outputs(
        spark,
        names.fold_worker,
        {"\tÑOÑO\xa0 Güe\N{COMBINING ACUTE ACCENT}l ": "nono guel"},
    )
