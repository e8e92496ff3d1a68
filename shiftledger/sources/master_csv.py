"""Read and write the master table as spreadsheet-compatible CSV files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.csv_text import (
    BYTE_ORDER_MARK,
    CsvDialect,
    quote_cell,
    skip_preamble,
)
from shiftledger.functions.partitions import row_index_in_partition
from shiftledger.schema import BY_DATE, MASTER_COLUMNS
from shiftledger.session import map_concurrently
from shiftledger.sources import filesystem
from shiftledger.sources.store import claim_folder

FOLDER_NAME = "master_csv"
HEADER = ",".join(column.capitalize() for column in MASTER_COLUMNS)
LINE_END = "\r\n"

# Well below the worksheet limit of 1,048,576 rows.
RECORDS_PER_FILE = 500_000


def write_master_csv(
    master_df: DataFrame,
    output_dir: str,
    records_per_file: int = RECORDS_PER_FILE,
    *,
    arranged: bool = False,
) -> None:
    """Overwrite `<output_dir>/master_csv` with the master table, sorted by date in file name order.

    Each file has a `.csv` extension and is UTF-8 with a BOM, a header and CRLF line endings. Lines
    are formatted here and written as text because Spark's CSV writer also quotes a leading "#" and
    rewrites line endings inside values. Set `arranged` if the input is already range-partitioned
    with the date as its leading key; this skips the shuffle and sorts each partition by date only.
    """
    spark = master_df.sparkSession
    # Sorting by every column lets a high-volume date span several tasks, which limits skew.
    export_df = master_df.select(*MASTER_COLUMNS)
    sort_keys = list(map(F.asc_nulls_last, BY_DATE))
    sorted_df = (
        export_df.sortWithinPartitions(sort_keys[0])
        if arranged
        else export_df.orderBy(sort_keys)
    )

    line = F.concat_ws(
        ",", *(quote_cell(F.col(column).cast("string")) for column in MASTER_COLUMNS)
    )
    header = F.when(
        row_index_in_partition() % records_per_file == 0, BYTE_ORDER_MARK + HEADER
    )
    folder = claim_folder(spark, output_dir, FOLDER_NAME)
    (
        sorted_df.select(F.concat_ws(LINE_END, header, line))
        .write.mode("overwrite")
        .options(maxRecordsPerFile=records_per_file, compression="none")
        .text(folder, lineSep=LINE_END)
    )

    def rename_to_csv(file: str) -> None:
        partition_id, file_index = re.search(
            r"part-(\d+)-[^/]*c(\d+)\.txt$", file
        ).groups()
        filesystem.rename(
            spark,
            file,
            f"{folder}/part-{int(partition_id):07}-{int(file_index):04}.csv",
        )

    # Spark's first task writes a file even when it has no records, and that file needs a header too.
    files = filesystem.glob(spark, f"{folder}/part-*.txt")
    filesystem.write_if_empty(
        spark, min(files), (BYTE_ORDER_MARK + HEADER + LINE_END).encode()
    )
    map_concurrently(spark, rename_to_csv, files)


def read_csv_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the raw text of each exported record into `csv_record`, without its line ending."""
    files_df = spark.read.text(f"{output_dir}/{FOLDER_NAME}", wholetext=True)
    records = CsvDialect().records(skip_preamble(F.col("value"), lines=1))
    return files_df.select(F.explode(records).alias("csv_record"))


def read_master_csv(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read an exported master table. Empty strings become null, as CSV cannot distinguish the two."""
    cells_df = read_csv_records(spark, output_dir).select(
        CsvDialect().cells(F.col("csv_record")).alias("cells")
    )
    column_exprs = [
        F.nullif(F.col("cells")[index], F.lit("")).alias(column)
        for index, column in enumerate(MASTER_COLUMNS)
    ]
    return cells_df.select(*column_exprs).withColumn(
        "cantidad", F.col("cantidad").cast("long")
    )
