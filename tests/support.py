"""Helpers for building small inputs and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftledger.schema import MASTER_SCHEMA
from shiftledger.sources.tables import INBOX, REGISTER
from tests.awkward_tables import BASE_TIMESTAMP


def create_df(spark, rows, schema):
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_master_df(spark, rows):
    return create_df(spark, rows, MASTER_SCHEMA)


def create_register_and_inbox(spark, files):
    """From (source_label, layout, content) per file; content None means that it never arrived."""
    register_rows = [
        (file_id, f"{file_id}.csv", label, layout)
        for file_id, (label, layout, _) in enumerate(files)
    ]
    inbox_rows = [
        (
            file_id,
            f"{file_id}.csv",
            BASE_TIMESTAMP,
            content.encode() if isinstance(content, str) else content,
        )
        for file_id, (_, _, content) in enumerate(files)
        if content is not None
    ]
    return create_df(spark, register_rows, REGISTER.schema), create_df(
        spark, inbox_rows, INBOX.schema
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the Parquet tables in `data_dir` and return (column names, rows)."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result_df, data_dir, statement):
    columns, expected = run_sql(data_dir, statement)
    assert sorted(result_df.columns) == sorted(columns)
    assert_same_rows(result_df.select(*columns), expected)


def assert_same_rows(result_df, expected):
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    actual = sorted(collect_tuples(result_df), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def simulate_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs stay distributed."""
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


@contextmanager
def shuffles(spark):
    """Collect shuffle write metrics for the jobs run inside the block.

    The yielded object's `rows` and `bytes` are set only after the block exits.
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = list(map(jvm_sc.statusStore().lastStageAttempt, stage_ids))
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)


def _values_match(value, wanted):
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
