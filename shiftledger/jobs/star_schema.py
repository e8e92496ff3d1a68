"""Publish the master as a star schema for BI tools, with name variants mapped to a canonical form.

Each run writes a snapshot to a new directory. It is committed to the `editions` table only after
all its tables are written and validated, so readers see either the old snapshot or the new one.
"""

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.quantities import null_to_zero
from shiftledger.operators.joins import null_safe_join
from shiftledger.operators.ranking import with_row_number
from shiftledger.operators.spellings import (
    machine_spellings,
    resolve_products,
    resolve_workers,
)
from shiftledger.operators.trends import with_work_day
from shiftledger.schema import BY_WORKER
from shiftledger.session import map_concurrently
from shiftledger.sources.store import AppendOnlyTable
from shiftledger.sources.workspace import PARQUET_CODEC, stage_as_parquet

DIMENSIONS = ("work_day", "producto", "maquina", "operador", "origen")
BROADCAST_THRESHOLD_BYTES = 64 << 20

# Smallest first, so all other dimensions are already surrogate keys when rows reach the worker join.
_DIMENSIONS_BY_SIZE = ("origen", "work_day", "producto", "maquina", "operador")
_NAME_RESOLVERS = {
    "producto": resolve_products,
    "maquina": machine_spellings,
    "operador": resolve_workers,
}


def publish_star_schema(master_df: DataFrame, output_dir: str) -> None:
    """Write `facts`, a `dim_<name>` table per dimension, and `spellings_<name>` for name variants.

    A dimension's null member represents unknown values. Raises `ValueError` and publishes nothing
    if the written totals do not reconcile with the master.
    """
    spark = master_df.sparkSession
    sorted_df = with_work_day(master_df).sortWithinPartitions(*BY_WORKER)
    master_df = stage_as_parquet(sorted_df.select(*DIMENSIONS, "cantidad"))
    snapshot_id = f"edition-{uuid.uuid4().hex}"
    snapshot_dir = f"{output_dir}/{snapshot_id}"

    key_mappings = map_concurrently(
        spark, lambda name: _write_dimension(master_df, name, snapshot_dir), DIMENSIONS
    )
    keyed_df = master_df
    for name in _DIMENSIONS_BY_SIZE:
        keyed_df = null_safe_join(
            keyed_df, _build_lookup(key_mappings[name], name), [name]
        )
    measures = F.count("*").alias("registros"), null_to_zero(F.sum("cantidad")).alias(
        "total_piezas"
    )
    facts_df = keyed_df.groupBy(*(f"{name}_key" for name in DIMENSIONS)).agg(*measures)
    facts_df = facts_df.sortWithinPartitions(
        *(f"{name}_key" for name in reversed(_DIMENSIONS_BY_SIZE))
    )
    facts_df, expected = (
        _write(facts_df, f"{snapshot_dir}/facts"),
        master_df.agg(*measures).first(),
    )
    map_concurrently(
        spark,
        lambda name: _validate_foreign_keys(facts_df, name, snapshot_dir, expected),
        DIMENSIONS,
    )

    snapshots = _snapshots_table(spark, output_dir)
    snapshots.commit(
        snapshots.next_load(),
        spark.range(1).select(F.lit(snapshot_id).alias("edition")),
    )


def get_current_snapshot_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the directory of the most recently published snapshot."""
    latest = _snapshots_table(spark, output_dir).read_last_load().first()
    if latest is None:
        raise FileNotFoundError(f"nothing has been published in {output_dir}")
    return f"{output_dir}/{latest.edition}"


def read_facts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published fact table with surrogate keys replaced by dimension values."""
    return _denormalize_facts(spark, get_current_snapshot_dir(spark, output_dir))


def _write_dimension(master_df: DataFrame, name: str, snapshot_dir: str) -> DataFrame:
    """Write a dimension and return the mapping from original master values to surrogate keys."""
    values_df = master_df.select(name).distinct()
    key_col = f"{name}_key"
    if name not in _NAME_RESOLVERS:
        return _write(
            with_row_number(values_df, [name], key_col), f"{snapshot_dir}/dim_{name}"
        )
    resolved_df = stage_as_parquet(
        values_df.join(
            _NAME_RESOLVERS[name](master_df).select(name, "preferred"), name, "left"
        )
    )
    dim_df = with_row_number(
        resolved_df.select("preferred").distinct(), ["preferred"], key_col
    )
    _write(dim_df.withColumnRenamed("preferred", name), f"{snapshot_dir}/dim_{name}")
    return _write(
        null_safe_join(resolved_df, dim_df, ["preferred"]),
        f"{snapshot_dir}/spellings_{name}",
    )


def _validate_foreign_keys(
    facts_df: DataFrame, name: str, snapshot_dir: str, expected: Row
) -> None:
    """Check totals after a dimension join, where orphan keys drop rows and duplicate keys fan out."""
    sum_exprs = [
        null_to_zero(F.sum(measure)).alias(measure)
        for measure in ("registros", "total_piezas")
    ]
    dim_df = facts_df.sparkSession.read.parquet(f"{snapshot_dir}/dim_{name}")
    key_col = f"{name}_key"
    actual = (
        facts_df.groupBy(key_col)
        .agg(*sum_exprs)
        .join(dim_df, key_col)
        .agg(*sum_exprs)
        .first()
    )
    if actual != expected:
        raise ValueError(
            f"{snapshot_dir} adds up to {tuple(actual)}, not to {tuple(expected)}"
        )


def _build_lookup(df: DataFrame, name: str) -> DataFrame:
    """Build a value-to-key lookup, broadcasting it if its estimated size is within the threshold."""
    lookup_df = df.select(name, f"{name}_key")
    row_bytes = F.zeroifnull(F.octet_length(F.col(name).cast("string"))) + 32
    (estimated_bytes,) = lookup_df.agg(null_to_zero(F.sum(row_bytes))).first()
    return (
        F.broadcast(lookup_df)
        if estimated_bytes <= BROADCAST_THRESHOLD_BYTES
        else lookup_df
    )


def _denormalize_facts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    facts_df = spark.read.parquet(f"{snapshot_dir}/facts")
    for name in reversed(_DIMENSIONS_BY_SIZE):
        facts_df = facts_df.join(
            _build_lookup(spark.read.parquet(f"{snapshot_dir}/dim_{name}"), name),
            f"{name}_key",
        )
    return facts_df.select(*DIMENSIONS, "registros", "total_piezas")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _snapshots_table(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{output_dir}/editions", "edition string")
