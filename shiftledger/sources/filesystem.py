"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, including hidden files."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def touch(spark: SparkSession, file: str) -> None:
    """Atomically create an empty file."""
    create(spark, file, b"")


def create(spark: SparkSession, file: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, file)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def write_if_empty(spark: SparkSession, file: str, content: bytes) -> None:
    """Write a small payload to an existing file only if the file is empty."""
    file_system, path = _resolve_hadoop_path(spark, file)
    if file_system.getFileStatus(path).getLen() == 0:
        with closing(file_system.create(path, True)) as stream:
            stream.write(content)


def rename(spark: SparkSession, file: str, new_file: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, file)
    if not file_system.rename(path, _resolve_hadoop_path(spark, new_file)[1]):
        raise OSError(f"{file} could not be renamed to {new_file}")


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders written by the current run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def input_files(df: DataFrame) -> DataFrame:
    """Return a DataFrame's input file paths in a `value` column, keeping the listing in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark)


def is_local(spark: SparkSession, location: str) -> bool:
    file_system, _ = _resolve_hadoop_path(spark, location)
    return file_system.getUri().getScheme() == "file"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
