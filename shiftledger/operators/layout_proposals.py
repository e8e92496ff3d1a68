"""Infer column mappings for files that match no known layout.

Files that load successfully serve as training data. They provide the first words of product,
machine and worker names, the typical magnitudes of quantities and rejects, and the headers of
unused columns. If a count column is still ambiguous, the file is reported and not loaded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.dates import parse_date
from shiftledger.functions.names import fold_name
from shiftledger.functions.quantities import (
    clean_quantity,
    contains_letters,
    net_quantity,
    null_to_zero,
    parse_count,
    read_quantity,
)
from shiftledger.functions.text import null_if_missing
from shiftledger.layouts import LAYOUT_A, LAYOUTS, Layout
from shiftledger.operators.conform import clean_records
from shiftledger.operators.joins import null_safe_join
from shiftledger.schema import RAW_FIELDS, RECORD_COLUMNS
from shiftledger.sources.report_files import (
    OK,
    detect_layouts,
    scan_staged_records,
    split_records,
)
from shiftledger.sources.unknown_files import (
    STARTS_WITH_NUMBER,
    detect_tables,
    inferred_csv_dialect,
)
from shiftledger.sources.workspace import stage_as_parquet

NAME_FIELDS = ("producto", "maquina", "operador")
COUNT_FIELDS = ("cantidad", "rechazada")
# Minimum fraction of a column's cells that must match its field; also the minimum magnitude score.
MIN_CONFIDENCE = 0.5

_APPROVED_FIELD = "aprobada"
# Numbers are bucketed by magnitude: 0, up to 3, up to 15, up to 63, and so on.
_NUM_MAGNITUDE_BUCKETS = 33


def propose_layouts(inbox: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Return one layout proposal for each file that matches no known layout.

    The `<field>_column` positions are 1-based. `confidence` is the lowest match score among the
    mapped columns. `finding` is "readable" if the proposal would load the file, otherwise
    "no_table", "malformed", "missing_column" or "ambiguous". A proposal is ambiguous if its
    confidence is low or an unmapped column might also hold a count.
    """
    proposals, _ = _infer_layouts(inbox, layouts)
    return proposals.drop("is_strict")


def recover_records(inbox: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Return cleaned records from files with no known layout but a "readable" proposal.

    Approved and rejected counts may include units, unless their headers and format match a known
    layout, in which case they are parsed strictly.
    """

    def read_count(field: str) -> Column:
        lenient_count = F.when(~F.col("is_strict"), read_quantity(F.col(field)))
        return null_to_zero(F.coalesce(parse_count(F.col(field)), lenient_count))

    proposals, tables = _infer_layouts(inbox, layouts)
    readable = stage_as_parquet(
        proposals.filter(F.col("finding") == "readable").drop("delimiter")
    )
    fields = {
        field: null_if_missing(F.try_element_at("cells", f"{field}_column"))
        for field in RAW_FIELDS
    }
    quantity = F.when(
        F.col("rechazada_column").isNull(), clean_quantity(F.col("cantidad"))
    )
    raw = (
        split_records(tables.join(readable, "file_id"), inferred_csv_dialect())
        .withColumns({**fields, "layout": F.lit(LAYOUT_A.name)})
        .withColumn(
            "pieces", quantity.otherwise(net_quantity(*map(read_count, COUNT_FIELDS)))
        )
    )
    cleaned = clean_records(raw).withColumn("cantidad", F.col("pieces"))
    return cleaned.select("file_id", *RECORD_COLUMNS)


def _infer_layouts(
    inbox: DataFrame, layouts: Sequence[Layout]
) -> tuple[DataFrame, DataFrame]:
    """Return the layout proposals and the table chunks they apply to."""
    is_known = F.col("status") == OK
    detected = detect_layouts(inbox.withColumn("raw", F.col("file_bytes")), layouts)
    detected = stage_as_parquet(
        detected.withColumn("raw", F.when(~is_known, F.col("raw")))
    )
    known_files = detected.filter(is_known).drop("raw")
    files, tables = detect_tables(
        detected.filter(~is_known).withColumnRenamed("raw", "file_bytes")
    )

    records = scan_staged_records(known_files, layouts)
    cells = records.unpivot([], NAME_FIELDS + COUNT_FIELDS, "field", "value")
    examples = stage_as_parquet(cells.groupBy("field", "value").count())
    profiles = _match_known_headers(
        _profile_columns(tables, examples), known_files, layouts
    )

    has_missing_field = F.greatest(
        *(F.col(f"{field}_column").isNull() for field in RECORD_COLUMNS)
    )
    finding = (
        F.when(F.col("delimiter").isNull(), "no_table")
        .when(~F.col("is_sound"), "malformed")
        .when(has_missing_field | F.col("lacks_rejects"), "missing_column")
        .when(F.col("has_rival") | (F.col("confidence") < MIN_CONFIDENCE), "ambiguous")
        .otherwise("readable")
    )
    proposals = files.join(_assign_fields(profiles), "file_id", "left")
    proposals = proposals.withColumn("finding", finding)
    return proposals.drop("is_sound", "lacks_rejects", "has_rival"), tables


def _first_word(name: Column) -> Column:
    return fold_name(F.regexp_extract(name, r"[\p{L}\p{M}]+", 0))


def _magnitude_bucket(cell: Column) -> Column:
    number = F.when(cell.rlike(STARTS_WITH_NUMBER), read_quantity(cell))
    return F.ceil(F.log2(F.abs(number.cast("double")) + 1) / 2).cast("int")


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Map the first word of each name in the training data to that word's most frequent field."""
    word_counts = (
        examples.filter(F.col("field").isin(*NAME_FIELDS))
        .groupBy("field", _first_word(F.col("value")).alias("word"))
        .agg(F.sum("count").alias("count"))
    )
    top_field = F.max(F.struct("count", "field"))["field"]
    return word_counts.groupBy("word").agg(
        F.when(F.col("word") != "", top_field).alias("word_field")
    )


def _fit_magnitude_scores(examples: DataFrame) -> dict[str, list[float]]:
    """Score how well each magnitude bucket fits each count field, from 0 to 1.

    A score is the bucket's frequency in the field divided by the max of both fields' and 5%.
    """
    numeric = examples.filter(F.col("field").isin(*COUNT_FIELDS))
    counts = (
        numeric.groupBy("field", _magnitude_bucket(F.col("value")).alias("size"))
        .sum("count")
        .dropna()
    )
    histograms = {field: [0] * _NUM_MAGNITUDE_BUCKETS for field in COUNT_FIELDS}
    for field, bucket, count in counts.collect():
        histograms[field][bucket] = count
    shares = {
        field: [count / max(sum(hist), 1) for count in hist]
        for field, hist in histograms.items()
    }
    max_shares = [
        max(0.05, *bucket_shares)
        for bucket_shares in zip(*shares.values(), strict=True)
    ]
    return {
        field: [a / b for a, b in zip(dist, max_shares, strict=True)]
        for field, dist in shares.items()
    }


def _profile_columns(tables: DataFrame, examples: DataFrame) -> DataFrame:
    """Profile each column: its header, dominant value type, and that type's `share` and stats."""
    value, cell_count = F.col("value"), F.col("cells")
    value_counts = (
        split_records(tables, inferred_csv_dialect())
        .select("file_id", "names", F.posexplode("cells").alias("index", "value"))
        .withColumn("name", F.get("names", "index"))
        .groupBy("file_id", "index", "name", "value")
        .agg(F.count(null_if_missing(value)).alias("cells"))
    )

    def weighted_mean(metric: Column) -> Column:
        return F.try_divide(F.sum(cell_count * metric), F.sum(cell_count))

    inferred_type = (
        F.when(parse_date(value).isNotNull(), "fecha")
        .when(F.col("size").isNotNull(), "number")
        .otherwise(F.col("word_field"))
    )
    numeric_stats = F.struct(
        *(
            weighted_mean(F.get(F.lit(scores), "size")).alias(f)
            for f, scores in _fit_magnitude_scores(examples).items()
        ),
        weighted_mean(F.col("size")).alias("size"),
        weighted_mean(contains_letters(value).cast("int")).alias("with_units"),
        # Reject counts vary or are sometimes 0, unlike shift numbers or hours worked.
        ((F.count_if(cell_count > 0) > 3) | (F.min("size") == 0)).alias("varies"),
    )
    features = value_counts.withColumns(
        {"word": _first_word(value), "size": _magnitude_bucket(value)}
    )
    type_counts = (
        null_safe_join(features, _build_vocabulary(examples), ["word"], "left")
        .groupBy("file_id", "index", "name", inferred_type.alias("looks_like"))
        .agg(numeric_stats.alias("numbers"), F.sum(cell_count).alias("votes"))
    )
    dominant_type = F.max(F.struct("votes", "looks_like", "numbers"))
    return type_counts.groupBy("file_id", "index", "name").agg(
        dominant_type["looks_like"].alias("looks_like"),
        F.try_divide(dominant_type["votes"], F.sum("votes")).alias("share"),
        dominant_type["numbers"].alias("numbers"),
    )


def _match_known_headers(
    profiles: DataFrame, known_files: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Map known headers to fields as `named`, ignoring case. Drop columns known to be unused."""
    name = F.col("name")
    header_field = F.coalesce(
        *(
            F.when(
                name == fold_name(F.lit(header)),
                _APPROVED_FIELD if is_approved else field,
            )
            for layout in layouts
            for field, header in layout.headers.items()
            for is_approved in [field == "cantidad" and layout.reports_rejects]
        )
    )
    known_headers = known_files.select(F.explode("header").alias("name")).distinct()
    unused_headers = known_headers.select(fold_name(name).alias("name")).filter(
        header_field.isNull()
    )
    normalized = profiles.withColumn("name", fold_name(name))
    return null_safe_join(normalized, unused_headers, ["name"], "left_anti").withColumn(
        "named", header_field
    )


def _assign_fields(profiles: DataFrame) -> DataFrame:
    """Map columns to fields by known header, falling back to inference from their values."""
    header_field = F.col("named")
    field = F.col("field")
    stats = F.col("numbers")
    is_number = F.col("looks_like").eqNullSafe("number")
    # Never subtract rejects from a quantity whose header identifies it as net output.
    is_net = F.bool_or(header_field.eqNullSafe("cantidad")).over(
        Window.partitionBy("file_id")
    )
    is_likely_rejects = (
        (stats.rechazada > stats.cantidad) & stats.varies & ~F.col("is_net")
    )
    candidate_field = (
        F.when(header_field == _APPROVED_FIELD, "cantidad")
        .when(header_field == "rechazada", F.when(~F.col("is_net"), header_field))
        .when(header_field.isNotNull(), header_field)
        .when(is_number, F.when(is_likely_rejects, "rechazada").otherwise("cantidad"))
        .otherwise(F.col("looks_like"))
    )
    fit_score = F.when(header_field.isNotNull(), 1.0).when(
        field == "cantidad", stats.cantidad
    )
    fit_score = fit_score.otherwise(stats.rechazada)
    match_score = (
        F.when(field.isin(*COUNT_FIELDS) & is_number, F.least("share", fit_score))
        .when(field == F.col("looks_like"), F.col("share"))
        .otherwise(0.0)
    )
    rank_window = Window.partitionBy("file_id", "field").orderBy(
        header_field.isNull(), F.desc("agreement"), "index"
    )
    assigned_field = F.when(F.row_number().over(rank_window) == 1, field)

    def for_field(field_name: str, column: Column | str) -> Column:
        return F.max_by(column, F.when(field == field_name, 1))

    # An unmapped numeric column may be the real quantity or, if its values are smaller, the rejects.
    unmapped_stats = F.when(field.isNull() & header_field.isNull() & is_number, stats)
    is_quantity_inferred = for_field("cantidad", header_field).isNull()
    rejects_unresolved = (
        ~F.bool_or("is_net") & for_field("rechazada", header_field).isNull()
    )
    is_ambiguous = (
        is_quantity_inferred & (F.max(unmapped_stats.cantidad) >= MIN_CONFIDENCE)
    ) | (
        rejects_unresolved
        & (F.min(unmapped_stats.size) < for_field("cantidad", stats.size))
    )
    is_approved = for_field("cantidad", header_field).eqNullSafe(_APPROVED_FIELD)
    return (
        profiles.withColumn("is_net", is_net)
        .withColumn("field", candidate_field)
        .withColumn("agreement", match_score)
        .withColumn("field", assigned_field)
        .groupBy("file_id")
        .agg(
            *(
                (for_field(name, "index") + 1).alias(f"{name}_column")
                for name in RAW_FIELDS
            ),
            F.min(F.when(field.isNotNull(), F.col("agreement"))).alias("confidence"),
            is_ambiguous.eqNullSafe(True).alias("has_rival"),
            (is_approved & for_field("rechazada", "index").isNull()).alias(
                "lacks_rejects"
            ),
            (is_approved & (for_field("cantidad", stats.with_units) < 0.5)).alias(
                "is_strict"
            ),
        )
    )
