"""Test that every exact query returns the same rows as its reference SQL."""

import pytest

from shiftledger.jobs.consolidate import NothingLoadedError
from shiftledger.plans.catalog import QUERIES
from shiftledger.plans.sql import build_sql, sql_names
from tests.support import assert_matches_sql

QUERIES_REQUIRING_FILES = {
    "consolidate_report_files",
    "consolidate_detected_files",
    "production_run_report",
}


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql_names()])
def test_query_matches_reference_sql(spark, chosen_dir, empty_dir, name):
    if chosen_dir == empty_dir and name in QUERIES_REQUIRING_FILES:
        with pytest.raises(NothingLoadedError):
            QUERIES[name](spark, chosen_dir)
    else:
        assert_matches_sql(
            QUERIES[name](spark, chosen_dir), chosen_dir, build_sql(name)
        )


@pytest.mark.parametrize(
    "name", ["ingest_status", "ingest_sources", "sort_by_date", "kpi_by_machine"]
)
def test_core_queries_on_realistic_tables(spark, medium_dir, name):
    assert_matches_sql(QUERIES[name](spark, medium_dir), medium_dir, build_sql(name))


@pytest.mark.parametrize(
    "name",
    [
        "master_summary",
        "row_reconciliation",
        "conform_layout_a",
        "kpi_by_machine",
    ],
)
def test_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), empty_dir, build_sql(name))
