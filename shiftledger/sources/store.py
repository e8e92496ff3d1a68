"""Parquet tables that are either fully overwritten or written incrementally in numbered loads.

A load is one directory, written by Spark and then committed by creating a marker file in it.
Readers ignore directories without a marker, so a job that fails midway leaves the table unchanged
and is safe to rerun. Each table expects a single writer at a time.

A table instance deletes only the superseded directories that it wrote itself. Those from earlier
runs are no longer read, and `superseded` lists them for external cleanup.
"""

import re
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from shiftledger.operators.ranges import range_partition
from shiftledger.operators.ranking import top_rows_per_group
from shiftledger.operators.sieves import BloomFilter
from shiftledger.sources import filesystem
from shiftledger.sources.workspace import PARQUET_CODEC

LOADS_BEFORE_MERGE = 50
SMALL_FILE_BYTES = 1 << 20

_COMMITTED = "_COMMITTED"
_COMMITTED_IN_FULL = "_COMMITTED_IN_FULL"
_ALL_PARTITIONS = "*"


def claim_folder(spark: SparkSession, output_dir: str, name: str) -> str:
    """Reserve and return `<output_dir>/<name>`; raise if it exists without an ownership marker."""
    path = f"{output_dir}/{name}"
    marker_path = f"{output_dir}/.{name}.shiftledger"
    if not filesystem.exists(spark, marker_path):
        if filesystem.exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by shiftledger, so it is not replaced"
            )
        filesystem.touch(spark, marker_path)
    return path


def overwrite_table(
    rows: DataFrame, output_dir: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite `<output_dir>/<name>` with `rows` and read the table back."""
    path = claim_folder(rows.sparkSession, output_dir, name)
    _overwrite(rows, path, *partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class AppendOnlyTable:
    """A table whose loads only append rows.

    If `partition` is given, each load is partitioned by it so that reads can prune partitions. The
    expression must have a bounded number of simple, non-null values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition = partition
        self._written: set[str] = set()

    def loads(self) -> list[int]:
        """Return the numbers of the committed, uncompacted loads in ascending order."""
        return self._marked(self._folder("*"), f"{_COMMITTED}*")

    def next_load(self) -> int:
        return max(self.loads(), default=0) + 1

    def has(self, load_no: int) -> bool:
        return bool(self._marked(self._folder(load_no), f"{_COMMITTED}*"))

    def commit(self, load_no: int, rows: DataFrame, *, arranged: bool = False) -> None:
        """Write `rows` as a load, unless that load is already committed.

        Set `arranged` to skip the shuffle when each task already covers few table partitions.
        """
        if not self.has(load_no):
            self._write(
                self._folder(load_no),
                rows.select(self.schema.names),
                _COMMITTED,
                arranged,
            )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows with their `load_no`, optionally only from loads earlier than `before`.

        If `near` is given, the scan is pruned to the partitions that its rows map to.
        """
        return self._scan(self._loads_before(before), self._parts_of(near))

    def read_load(self, load_no: int) -> DataFrame:
        """Read a single load, which must be one of `loads`."""
        return self._scan([load_no]).drop("load_no")

    def read_last_load(self) -> DataFrame:
        return self._scan(self.loads()[-1:]).drop("load_no")

    def superseded(self) -> list[str]:
        """Return the directories that are no longer needed to read the current rows."""
        return []

    def tidy(self) -> None:
        """Run post-load maintenance to keep reads cheap. Earlier reads must have finished."""
        for folder in self.superseded():
            if folder in self._written or folder.rpartition("/")[0] in self._written:
                filesystem.remove(self.spark, folder)
                self._written.discard(folder)

    def _folder(self, load_no: int | str) -> str:
        return f"{self.path}/load_no={load_no}"

    def _marked(self, folder_glob: str, marker: str) -> list[int]:
        markers = filesystem.glob(self.spark, f"{folder_glob}/{marker}")
        return sorted(
            int(re.search(r"=(-?\d+)/[^/]+$", path).group(1)) for path in markers
        )

    def _loads_before(self, before: int | None) -> list[int]:
        return [
            load_no for load_no in self.loads() if before is None or load_no < before
        ]

    def _parts_of(self, rows: DataFrame | None) -> str:
        """Return a glob pattern that matches the partition values of `rows`."""
        if rows is None or self.partition is None:
            return _ALL_PARTITIONS
        partition_values = (
            rows.select(self.partition.cast("string")).distinct().collect()
        )
        return "{" + ",".join(value for (value,) in partition_values) + "}"

    def _write(
        self, folder: str, rows: DataFrame, marker: str, arranged: bool = False
    ) -> None:
        if self.partition is None:
            _overwrite(rows, folder)
        elif arranged:
            _overwrite(rows.withColumn("part", self.partition), folder, "part")
        else:
            _overwrite(self._in_parts(rows), folder, "part")
        self._mark(folder, marker)

    def _in_parts(self, rows: DataFrame, *within: str) -> DataFrame:
        """Add `part` and rebalance: small partitions get one file, and skewed ones many tasks."""
        return rows.withColumn("part", self.partition).hint(
            "rebalance", *within, "part"
        )

    def _mark(self, folder: str, marker: str) -> None:
        self._written.add(folder)
        filesystem.touch(self.spark, f"{folder}/{marker}")

    def _scan(
        self,
        loads: Sequence[int],
        part_glob: str = _ALL_PARTITIONS,
        *extra_fields: StructField,
    ) -> DataFrame:
        folders = list(map(self._folder, loads))
        if part_glob != _ALL_PARTITIONS:
            matches = (
                filesystem.glob(self.spark, f"{path}/part={part_glob}")
                for path in folders
            )
            folders = list(chain.from_iterable(matches))
        return self._read_folders(self.path, folders, *extra_fields)

    def _read_folders(
        self, base_path: str, folders: Sequence[str], *extra_fields: StructField
    ) -> DataFrame:
        schema = StructType([*self.schema, *extra_fields]).add("load_no", "integer")
        reader = self.spark.read.schema(StructType([*schema]).add("part", "string"))
        if not folders:
            return reader.parquet().limit(0).select(schema.names)
        return (
            reader.option("basePath", base_path).parquet(*folders).select(schema.names)
        )


class CompactedTable(AppendOnlyTable):
    """An `AppendOnlyTable` whose older loads are compacted into one segment per partition.

    A compaction rewrites only the partitions with new rows, and is committed like a load. Rows keep
    their `load_no`, and every load up to the last compacted one is then treated as committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column | None = None,
    ) -> None:
        super().__init__(
            spark, path, schema, F.lit("all") if partition is None else partition
        )

    def loads(self) -> list[int]:
        latest_compaction = self._compactions()[-1:]
        return [
            load_no
            for load_no in super().loads()
            if all(load_no > n for n in latest_compaction)
        ]

    def next_load(self) -> int:
        return max(self.loads() + self._compactions(), default=0) + 1

    def has(self, load_no: int) -> bool:
        return any(
            load_no <= last_load for last_load in self._compactions()
        ) or super().has(load_no)

    def create(self, rows: DataFrame, *, arranged: bool = False) -> None:
        """Initialize a new table with multiple loads, identified by the `load_no` column."""
        rows = rows.select(*self.schema.names, "load_no", self.partition.alias("part"))
        output_df = rows if arranged else self._in_parts(rows, "load_no")
        output_df.write.partitionBy("load_no", "part").parquet(
            self.path, compression=PARQUET_CODEC
        )
        for folder in filesystem.glob(self.spark, self._folder("*")):
            self._mark(self._folder(folder.rpartition("=")[2]), _COMMITTED)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        part_glob = self._parts_of(near)
        rows = self.read_segments(part_glob).unionByName(
            self._scan(self.loads(), part_glob)
        )
        return rows if before is None else rows.filter(F.col("load_no") < before)

    def read_segments(self, part_glob: str = _ALL_PARTITIONS) -> DataFrame:
        """Read the latest compacted segment of each matching partition."""
        latest_segments = {
            part: folder for _, part, folder in self._segments(part_glob)
        }
        return self._read_folders(
            f"{self.path}/segments", list(latest_segments.values())
        )

    def read_unmerged(self) -> DataFrame:
        return self._scan(self.loads())

    def compact(self, before: int) -> None:
        """Compact the loads earlier than `before` into the segments.

        Only rows from small files are shuffled; larger files are concatenated within each task.
        """
        if loads := self._loads_before(before):
            rows = self._scan(loads)
            segments = self.read_segments(self._parts_of(rows))
            is_small = F.col("_metadata.file_size") < SMALL_FILE_BYTES
            small_file_rows = rows.filter(is_small).unionByName(
                segments.filter(is_small)
            )
            large_file_rows = rows.filter(~is_small).unionByName(
                segments.filter(~is_small)
            )
            compacted = (
                self._in_parts(small_file_rows)
                .drop("part")
                .unionByName(large_file_rows)
            )
            self._write(
                self._compaction(loads[-1]), compacted, _COMMITTED, arranged=True
            )
        super().tidy()

    def tidy(self) -> None:
        if len(loads := self.loads()) > LOADS_BEFORE_MERGE:
            self.compact(before=loads[-1])

    def superseded(self) -> list[str]:
        compacted_loads = sorted(set(super().loads()) - set(self.loads()))
        segments = self._segments(_ALL_PARTITIONS)
        latest_by_part = {part: load_no for load_no, part, _ in segments}
        replaced = [
            folder
            for load_no, part, folder in segments
            if load_no < latest_by_part[part]
        ]
        obsolete = [
            n for n in self._compactions()[:-1] if n not in latest_by_part.values()
        ]
        return [
            *map(self._folder, compacted_loads),
            *replaced,
            *map(self._compaction, obsolete),
        ]

    def _compaction(self, last_load: int | str) -> str:
        return f"{self.path}/segments/through={last_load}"

    def _compactions(self) -> list[int]:
        return self._marked(self._compaction("*"), _COMMITTED)

    def _segments(self, part_glob: str) -> list[tuple[int, str, str]]:
        """Return the compaction number, partition and directory of each segment, oldest first."""
        return [
            (load_no, part, f"{self._compaction(load_no)}/{part}")
            for load_no in self._compactions()
            for path in filesystem.glob(
                self.spark, f"{self._compaction(load_no)}/part={part_glob}"
            )
            for part in path.split("/")[-1:]
        ]


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    Each load stores only its changes, and reads select the latest row per key. After
    `loads_per_snapshot` loads, the next is written as a full snapshot and the earlier ones are no
    longer read. `partition` must be derived from the key.

    `family` lists key columns that group rows usually loaded together, such as a report's lines.
    Reads then shuffle only the groups that span loads, and a load may contain duplicate rows.
    """

    _REMOVED = StructField("removed", BooleanType())

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        loads_per_snapshot: int | None = None,
        partition: Column | None = None,
        family: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, partition)
        self.key = list(key)
        self.family = list(family)
        self.loads_per_snapshot = loads_per_snapshot or LOADS_BEFORE_MERGE

    def commit(
        self, load_no: int, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert `rows` and delete the keys in `removed`, unless the load is already committed."""
        if self.has(load_no):
            return
        live_loads = self._live_loads(None)
        if live_loads and load_no < live_loads[-1]:
            raise ValueError(
                f"load {load_no} comes after load {live_loads[-1]} of {self.path}"
            )
        changes = rows.select(*self.schema.names, F.lit(False).alias("removed"))
        if removed is not None:
            tombstones = removed.select(*self.key, F.lit(True).alias("removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if len(live_loads) < self.loads_per_snapshot:
            self._write(self._folder(load_no), changes, _COMMITTED)
        else:
            new_versions = changes.withColumn("load_no", F.lit(load_no))
            snapshot = self._current(
                self._versions(live_loads, None).unionByName(new_versions)
            )
            self._write(
                self._folder(load_no), snapshot.drop("load_no"), _COMMITTED_IN_FULL
            )

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, or the state prior to load `before` if `tidy` has retained it.

        `among` holds non-null values for a subset of the key columns. Only matching rows are
        shuffled and returned, and only their partitions are scanned. `where` is pushed down to the
        scan, so once it matches one version of a key it must match all later versions.
        """
        live_loads = self._live_loads(before)
        versions = self._versions(live_loads, among)
        if where is not None:
            versions = versions.filter(where | F.col("removed"))
        if among is not None:
            if self.family:
                typed_keys = among.to(versions.select(among.columns).schema)
                versions = BloomFilter(typed_keys, among.columns).caught(versions)
            versions = versions.join(among, among.columns, "left_semi")
        current = (
            self._current(versions)
            if len(live_loads) > 1
            else versions.filter(~F.col("removed"))
        )
        return current.select(*self.schema.names)

    def superseded(self) -> list[str]:
        return [
            self._folder(n)
            for n in sorted(set(self.loads()) - set(self._live_loads(None)))
        ]

    def _versions(self, loads: Sequence[int], near: DataFrame | None) -> DataFrame:
        return self._scan(loads, self._parts_of(near if loads else None), self._REMOVED)

    def _live_loads(self, before: int | None) -> list[int]:
        loads = self._loads_before(before)
        snapshots = self._marked(self._folder("*"), _COMMITTED_IN_FULL)
        latest_snapshot = max(set(snapshots).intersection(loads), default=0)
        return [load_no for load_no in loads if load_no >= latest_snapshot]

    def _in_parts(self, rows: DataFrame, *within: str) -> DataFrame:
        if not self.family:
            return super()._in_parts(rows, *within)
        range_cols = [*within, "part", *self.key]
        df = range_partition(rows.withColumn("part", self.partition), range_cols)
        value_cols = [name for name in self.schema.names if name not in self.key]
        return top_rows_per_group(
            df, ["removed", *value_cols], 1, "copy", range_cols
        ).drop("copy")

    def _current(self, versions: DataFrame) -> DataFrame:
        if not self.family:
            return self._newest(versions)
        spans_loads = (F.min("load_no") < F.max("load_no")).alias("spans_loads")
        groups = versions.groupBy(*self.family).agg(spans_loads)
        multi_load_filter = BloomFilter(groups.filter("spans_loads"), self.family)
        single_load_rows = multi_load_filter.missed(versions).filter(~F.col("removed"))
        return single_load_rows.unionByName(
            self._newest(multi_load_filter.caught(versions))
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(F.desc("load_no"))
        return (
            versions.withColumn("age", F.row_number().over(newest_first))
            .filter((F.col("age") == 1) & ~F.col("removed"))
            .drop("age")
        )


class AggregatingTable(KeyedTable):
    """A `KeyedTable` whose upserts aggregate new values with stored ones; keys are never deleted.

    `combine` maps each non-key column to an associative aggregate function, such as `min`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        **combine: Callable[[str], Column],
    ) -> None:
        super().__init__(spark, path, schema, key)
        self._figures = [
            aggregate(name).alias(name) for name, aggregate in combine.items()
        ]

    def commit(self, load_no: int, rows: DataFrame) -> None:
        """Upsert `rows`, which may have duplicate keys, unless the load is already committed."""
        super().commit(load_no, rows.groupBy(*self.key).agg(*self._figures))

    def _current(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy(*self.key, "removed").agg(*self._figures)


def _overwrite(rows: DataFrame, folder: str, *partition_by: str) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(folder, compression=PARQUET_CODEC)
