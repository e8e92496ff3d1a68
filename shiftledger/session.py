"""Spark session configuration and helpers for running jobs concurrently."""

import re
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Outcome = TypeVar("Outcome")

# A task that scans thousands of files overflows its stack if all their rows are filtered out.
FILES_PER_TASK = 400

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # A run generates more classes than the default cache size of 100, so many would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile longer methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("shiftledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONFIG, **(settings or {})}).getOrCreate()


def small_file_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of `spark`, tuned to read many small files in few tasks.

    By default, when given many paths, Spark lists each in a separate task, caches the file metadata
    and block locations, and adds a 4 MB open cost per file when packing files into partitions.
    """
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    number, unit = re.search(r"(\d+)([kmgtp]?)", split_size).groups()
    split_bytes = int(number) * 1024 ** "bkmgtp".index(unit)
    listing_parallelism = 4 * spark.sparkContext.defaultParallelism
    target_config = spark.conf.getAll | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.files.openCostInBytes": str(split_bytes // FILES_PER_TASK + 1),
    }
    session = spark.newSession()
    for key, value in target_config.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def map_concurrently(
    spark: SparkSession, func: Callable[[str], Outcome], names: Collection[str]
) -> dict[str, Outcome]:
    """Apply `func` to each name concurrently, so that small independent jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def run_concurrently(
    spark: SparkSession, **steps: Callable[[], Outcome]
) -> dict[str, Outcome]:
    """Run independent callables concurrently and return their results keyed by step name."""
    return map_concurrently(spark, lambda name: steps[name](), steps)
