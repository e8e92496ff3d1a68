"""Tests for reports and audits using small synthetic tables and hand-calculated results."""

import datetime

from shiftledger.operators import (
    cell_quality,
    dashboard,
    deliveries,
    kpis,
    rejects,
    spellings,
    trends,
)
from shiftledger.schema import MASTER_SCHEMA, RAW_FIELDS
from tests.support import assert_same_rows, create_df, create_master_df

RAW_SCHEMA = ", ".join(f"{name} string" for name in ("layout", *RAW_FIELDS, "origen"))


def make_master_record(
    cantidad,
    month_day="01-05",
    producto="Eje",
    maquina="M-1",
    operador="Ana",
    origen="Enero",
):
    return (f"2026-{month_day}", producto, cantidad, maquina, operador, origen)


def make_raw_record(
    layout, cantidad, rechazada=None, fecha="2026-01-05", maquina="M 1"
):
    return (layout, fecha, "eje", cantidad, rechazada, maquina, "Ana", "Enero")


def january_date(day):
    return datetime.date(2026, 1, day)


def test_cube_excludes_null_machine_only_from_machine_groupings(spark):
    master_df = create_master_df(
        spark,
        [
            make_master_record(10),
            make_master_record(20, operador="Beto"),
            make_master_record(6, maquina=None),
        ],
    )
    expected = [
        ("Enero", "M-1", 30, 2, 15.0, 2),
        (None, "M-1", 30, 2, 15.0, 2),
        ("Enero", None, 36, 3, 12.0, 2),
        (None, None, 36, 3, 12.0, 2),
    ]
    assert_same_rows(
        dashboard.build_output_cube(master_df, ["origen", "maquina"]), expected
    )


def test_missing_source_has_null_change_and_unlisted_source_counts_as_other(spark):
    rows = [
        make_master_record(40),
        make_master_record(50, origen="Febrero"),
        make_master_record(3, origen="Mayo"),
    ]
    rows += [
        make_master_record(8, maquina="M-2"),
        make_master_record(9, maquina="M-2", origen="Marzo"),
    ]
    assert_same_rows(
        dashboard.machine_output_by_source(create_master_df(spark, rows)),
        [
            ("M-1", 40, 50, None, 3, 93, 25.0, None),
            ("M-2", 8, None, 9, None, 17, None, None),
        ],
    )


def test_top_worker_selection_includes_unlisted_sources(spark):
    rows = [
        make_master_record(1),
        make_master_record(2, origen="Marzo"),
        make_master_record(3, origen="Marzo"),
    ]
    rows += [
        make_master_record(90, origen="Mayo"),
        make_master_record(96, operador="Beto"),
        make_master_record(999, operador=None),
    ]
    master_df = create_master_df(spark, rows)
    for input_df in (master_df, kpis.rollup(master_df)):
        expected = [("Enero", 1, "Ana", 1, 1), ("Marzo", 3, "Ana", 5, 2)]
        assert_same_rows(kpis.top_worker_by_origin(input_df), expected)


def test_product_kpis_break_ties_by_name_and_compute_cumulative_share(spark):
    rows = [
        make_master_record(30),
        make_master_record(10, maquina="M-2"),
        make_master_record(40, producto="Buje"),
    ]
    rows += [
        make_master_record(20, producto="Leva", maquina=None),
        make_master_record(7, producto=None),
    ]
    expected = [
        ("Buje", 1, 40, 1, 40.0, 1, 40.0, 40.0),
        ("Eje", 2, 40, 2, 20.0, 2, 40.0, 80.0),
        ("Leva", 3, 20, 1, 20.0, 0, 20.0, 100.0),
    ]
    assert_same_rows(kpis.product_kpis(create_master_df(spark, rows)), expected)


def test_product_matching_tolerates_letter_typos_but_not_digit_changes(spark):
    long_name = "Eje " + "nota larga " * 300
    groups = [
        ["Brida 3/8", "Brda 3/8", "Bda3/8", "BRÍDA  3/8"],
        ["Brida 3/4"],
        ["Brida 3-8"],
        ["Brida 3/8."],
        [long_name, long_name[:1500] + "x" + long_name[1500:]],
    ]
    names = [name for group in groups for name in (group[0], *group)] + ["\t"]
    master_df = create_master_df(
        spark, [make_master_record(i, producto=name) for i, name in enumerate(names)]
    )
    resolved_df = spellings.resolve_products(master_df).select(
        "producto", "preferred", "spellings"
    )
    assert_same_rows(
        resolved_df,
        [(name, group[0], len(group)) for group in groups for name in group],
    )


def test_rolling_mean_spans_seven_days_and_idle_periods_exclude_two_day_gaps(spark):
    quantity_by_day = {"01-01": 7, "01-04": 14, "01-08": 21, "02-30": 99}
    master_df = create_master_df(
        spark,
        [
            make_master_record(quantity, day)
            for day, quantity in quantity_by_day.items()
        ],
    )
    expected = [
        ("M-1", january_date(1), 7, 1, 1.0, 7),
        ("M-1", january_date(4), 14, 1, 3.0, 21),
        ("M-1", january_date(8), 21, 1, 5.0, 42),
    ]
    assert_same_rows(trends.daily_machine_output(master_df), expected)
    assert_same_rows(
        trends.find_idle_periods(master_df),
        [("M-1", january_date(5), january_date(7), 3)],
    )


def test_previous_rank_is_null_after_missing_month(spark):
    rows = [make_master_record(9), make_master_record(1, "03-05")]
    rows += [
        make_master_record(5, f"0{month}-05", operador="Beto") for month in (1, 2, 3)
    ]
    expected = [
        ("2026-01", "Ana", 9, 1, 1, None, None),
        ("2026-01", "Beto", 5, 1, 2, None, None),
        ("2026-02", "Beto", 5, 1, 1, 2, 1),
        ("2026-03", "Beto", 5, 1, 1, 1, 0),
        ("2026-03", "Ana", 1, 1, 2, None, None),
    ]
    assert_same_rows(
        trends.monthly_worker_standings(create_master_df(spark, rows)), expected
    )


def test_computes_reject_rates_and_control_limit(spark):
    rows = [
        make_raw_record("C", "100", "0"),
        make_raw_record("C", "80", "20", "06/01/2026"),
    ]
    rows += [make_raw_record("C", "50", "x", fecha=None, maquina=None)]
    counts_df = rejects.inspection_counts(create_df(spark, rows, RAW_SCHEMA))
    groups_with_all_rows = [
        ("producto", "Eje"),
        ("operador", "Ana"),
        ("total", "total"),
    ]
    expected_rates = [
        ("maquina", "M-1", 2, 180, 20, 10.0),
        *((*group, 3, 230, 20, 8.0) for group in groups_with_all_rows),
    ]
    assert_same_rows(rejects.reject_rates(counts_df), expected_rates)
    expected_chart = [
        ("M-1", january_date(5), 100, 0, 0.0, 0.1, 0.19, False),
        ("M-1", january_date(6), 100, 20, 0.2, 0.1, 0.19, True),
    ]
    assert_same_rows(rejects.control_chart(counts_df), expected_chart)


def test_counts_line_changes_between_report_versions(spark):
    first_ts = datetime.datetime(2026, 1, 6)
    second_ts = datetime.datetime(2026, 1, 7)
    versions = {first_ts: {1: 10, 2: 20, 3: 30}, second_ts: {1: 10, 2: 25, 4: 1}}
    rows = [
        ("A", 1, received_at, line_no, *make_master_record(quantities[line_no]))
        for received_at, quantities in versions.items()
        for line_no in quantities
    ]
    metadata_schema = (
        "layout string, report_id long, received_at timestamp_ntz, line_no int"
    )
    lines_df = create_df(spark, rows + rows[:1], f"{metadata_schema}, {MASTER_SCHEMA}")
    changes_df = deliveries.count_changes(deliveries.get_lines_to_compare(lines_df))
    assert_same_rows(changes_df, [("A", 1, second_ts, first_ts, 1, 1, 1, 1, -24)])


def test_profiles_text_columns_and_date_formats(spark):
    dates = [
        None,
        "",
        "N/A",
        " \t",
        " 02/03/2026",
        "03/03/2026",
        "13/03/2026",
        "13/03/2026",
    ]
    raw_df = create_df(
        spark, [make_raw_record("B", "1", fecha=fecha) for fecha in dates], RAW_SCHEMA
    )
    assert_same_rows(
        cell_quality.profile_text_columns(raw_df, ["fecha"]),
        [("fecha", 8, 2, 1, 1, 1, 6, 11)],
    )
    day_first_df = cell_quality.profile_date_formats(raw_df).filter(
        "date_form = 'D/M/Y'"
    )
    assert_same_rows(day_first_df, [("B", "D/M/Y", 4, 50.0, 1)])
