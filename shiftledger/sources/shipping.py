"""Distribute this package to the Python workers."""

import io
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

from shiftledger.sources import filesystem
from shiftledger.sources.workspace import new_folder


@lru_cache(maxsize=1)
def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already shipped as an archive."""
    package_dir = Path(__file__).parents[1]
    archive_name = f"{package_dir.name}.zip"
    if not package_dir.is_dir() or any(
        f.endswith(archive_name) for f in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = f"{new_folder(spark, 'code')}/{archive_name}"
    filesystem.create(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
