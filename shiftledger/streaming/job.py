"""Shared streaming job infrastructure: checkpointing and one committed load per micro-batch."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftledger.sources import filesystem
from shiftledger.sources.store import KeyedTable, AppendOnlyTable
from shiftledger.sources.workspace import temporary_stages

# State outgrows the heap, so use RocksDB unless the session configures another state store.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, Spark's default file manager spawns several processes per checkpoint file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamingJob:
    """A stream of changes and its micro-batch handler.

    Spark replays an unfinished batch with the same number, and commits are idempotent per load
    number. Restarting a job in the same `folder` therefore neither loses nor duplicates data.

    Attributes:
        changes: The streaming DataFrame, processed in update mode.
        apply_batch: Writes one batch, given its rows and batch number.
        result: Reads the job's current stored result.
        folder: The directory that contains the checkpoint and the job's tables.
        tables: The tables to run `tidy` on after each batch. Staged data is also deleted.
    """

    changes: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    folder: str
    tables: Sequence[AppendOnlyTable] = ()

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, with a trigger such as `processingTime="1 minute"`."""
        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
        )
        spark = self.changes.sparkSession
        disk_settings = (
            LOCAL_DISK_SETTINGS if filesystem.is_local(spark, self.folder) else {}
        )
        with _temporary_conf_defaults(spark, STATE_SETTINGS | disk_settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _run_batch(self, rows: DataFrame, batch_no: int) -> None:
        with temporary_stages(self.changes.sparkSession):
            self.apply_batch(rows, batch_no)
        for table in self.tables:
            table.tidy()


def upsert_job(
    changes: DataFrame, key: list[str], folder: str, name: str
) -> StreamingJob:
    """Build a job that upserts a streaming aggregation into the table `<folder>/<name>`."""
    table = KeyedTable(changes.sparkSession, f"{folder}/{name}", changes.schema, key)
    return StreamingJob(
        changes, partial(store_batch, table), table.read, folder, [table]
    )


def store_batch(table: AppendOnlyTable, rows: DataFrame, batch_no: int) -> None:
    """Commit a batch of a stateful stream, evaluating it exactly once."""
    if table.has(batch_no):
        # The replayed batch is already committed, but must run for Spark to advance its state.
        rows.write.format("noop").mode("append").save()
    else:
        table.commit(batch_no, rows)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query keeps its startup config."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
