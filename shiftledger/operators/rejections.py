"""Report why files were rejected, in enough detail for their senders to fix them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.layouts import LAYOUTS, Layout, get_csv_dialect, get_layout_setting
from shiftledger.schema import RAW_FIELDS
from shiftledger.sources.report_files import MISSING, OK

CAUSE_SCHEMA = (
    "status string, cause string, column_name string, record_no long, byte_offset long"
)


def find_rejection_causes(
    register: DataFrame, inspected: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return one row per rejection `cause` for each registered file whose `status` is not "ok".

    `column_name` identifies a missing header, `record_no` a malformed record (the header is 0), and
    `byte_offset` the first invalid UTF-8 byte.
    """
    status, cause = F.col("status"), F.col("cause")
    record_count = F.when(
        status == "malformed", get_csv_dialect(layouts).count_records(F.col("body"))
    )
    annotated = inspected.withColumns(
        {"records": record_count, "records_before": F.lit(0)}
    )
    annotated = annotated.withColumn("causes", _rejection_causes_expr(layouts))
    if "piece_no" in inspected.columns:
        running_count = F.sum("records").over(
            Window.partitionBy("file_id").orderBy("piece_no")
        )
        annotated = annotated.withColumn(
            "records_before", running_count - F.col("records")
        )

    record_no = (
        (F.col("records_before") + F.col("record_no")).cast("long").alias("record_no")
    )
    causes = (
        annotated.select("*", F.inline_outer("causes"))
        .filter(cause.isNotNull() | (status == OK))
        .groupBy("file_id", "status", "cause", "column_name", record_no)
        .agg(
            F.min("bad_byte_at").alias("bad_byte_at"),
            F.sum("byte_count").alias("byte_count"),
        )
    )
    has_no_bytes = (status == "empty") & (F.col("byte_count") == 0)
    details = {
        "cause": F.when(has_no_bytes, "zero_bytes").otherwise(cause),
        "byte_offset": F.when(
            status == "bad_encoding", F.col("bad_byte_at").cast("long")
        ),
    }
    return (
        register.select("file_id", "file_name")
        .join(
            causes.withColumns(details).drop("bad_byte_at", "byte_count"),
            "file_id",
            "left",
        )
        .fillna({"status": MISSING, "cause": MISSING})
        .filter(status != OK)
    )


def _rejection_causes_expr(layouts: Sequence[Layout]) -> Column:
    """Build the array of rejection causes for one inspected row, numbering its records from 1."""
    csv = get_csv_dialect(layouts)
    status = F.col("status")
    body = F.col("body")

    def build_cause(
        name: Column | str, column: Column | None = None, record: Column | None = None
    ):
        return F.struct(
            F.lit(name).alias("cause"),
            F.lit(column).cast("string").alias("column_name"),
            F.lit(record).cast("long").alias("record_no"),
        )

    def check_cell_count(record: Column, index: Column) -> Column:
        has_extra_cells = F.size(csv.cells(record)) > F.size("header")
        return F.when(has_extra_cells, build_cause("too_many_cells", record=index + 1))

    def check_header(name: Column, position: Column) -> Column:
        return F.when(position == 0, build_cause("absent_header", column=name))

    last_record = F.when(F.col("header").isNull(), 0).otherwise(F.col("records") + 1)
    unclosed_quote = F.when(
        ~csv.is_closed(body), build_cause("unclosed_quote", record=last_record)
    )
    malformed_causes = F.when(
        body.isNull(), F.array(build_cause("line_too_long"))
    ).otherwise(
        F.array_append(F.transform(csv.records(body), check_cell_count), unclosed_quote)
    )
    required_headers = get_layout_setting(
        layouts, lambda layout: list(map(layout.headers.get, RAW_FIELDS))
    )
    return F.array_compact(
        F.when(status == "unknown_layout", F.array(build_cause(status)))
        .when(status == "bad_encoding", F.array(build_cause("invalid_utf8")))
        .when(status == "empty", F.array(build_cause("no_header")))
        .when(status == "malformed", malformed_causes)
        .when(
            status == "missing_column",
            F.zip_with(required_headers, "positions", check_header),
        )
    )
