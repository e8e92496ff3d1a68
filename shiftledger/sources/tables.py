"""Parquet tables in a data directory: the register, inbox, per-layout reports and history."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shiftledger.schema import MASTER_SCHEMA


@dataclass(frozen=True)
class Table:
    """A table stored as `<data_dir>/<name>.parquet`; `cells` maps raw fields to its columns."""

    name: str
    schema: str
    cells: Mapping[str, str] = field(default_factory=dict)

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


def _report_table(name: str, **cells: str) -> Table:
    metadata_ddl = (
        "report_id bigint, line_no int, source_label string, received_at timestamp_ntz"
    )
    return Table(
        name,
        ", ".join([metadata_ddl, *(f"{col} string" for col in cells.values())]),
        cells,
    )


REGISTER = Table(
    "expected_files",
    "file_id bigint, file_name string, source_label string, layout string",
)
INBOX = Table(
    "inbox_files",
    "file_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary",
)
HISTORY = Table("master_history", MASTER_SCHEMA)
REPORTS = {
    "A": _report_table(
        "report_a",
        fecha="fecha",
        producto="producto",
        cantidad="cantidad",
        maquina="maquina",
        operador="operador",
    ),
    "B": _report_table(
        "report_b",
        fecha="dia_de_produccion",
        producto="item",
        cantidad="qty",
        maquina="machine_id",
        operador="responsable",
    ),
    "C": _report_table(
        "report_c",
        fecha="fecha",
        producto="producto",
        cantidad="cant_aprobada",
        rechazada="cant_rechazada",
        maquina="maquina",
        operador="operador",
    ),
}


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` if it has too few partitions to use the available cores.

    Large tables already have enough input splits and are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 > parallelism
        else df.repartition(parallelism, *keys)
    )
