"""Group spelling variants of names and choose a canonical spelling for each group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.names import fold_machine, fold_worker
from shiftledger.functions.text import replace
from shiftledger.operators.components import with_component
from shiftledger.operators.joins import null_safe_join
from shiftledger.operators.kpis import aggregate_output
from shiftledger.sources.workspace import checkpoint


def find_machine_variants(master: DataFrame) -> DataFrame:
    """Find machine spellings that differ from another only in case, whitespace or punctuation."""
    return (
        machine_spellings(master)
        .filter(F.col("spellings") > 1)
        .select(
            "maquina",
            "folded",
            "preferred",
            "registros",
            "total_piezas",
            "group_piezas",
        )
    )


def machine_spellings(master: DataFrame) -> DataFrame:
    """Map each machine spelling that contains a letter or digit to its `preferred` spelling."""
    spellings = aggregate_output(master, ["maquina"]).withColumn(
        "folded", fold_machine(F.col("maquina"))
    )
    non_empty = checkpoint(spellings).filter(F.col("folded") != "")
    return _with_group_metrics(non_empty, "maquina", "folded")


def resolve_workers(master: DataFrame) -> DataFrame:
    """Cluster worker spellings transitively at edit distance 1, ignoring case and accents."""
    clustered = _cluster_by_edit_distance(
        master, "operador", fold_worker(F.col("operador")), "(?s)."
    )
    return clustered.select(
        "operador", "preferred", "registros", "spellings", "group_piezas"
    )


def resolve_products(master: DataFrame) -> DataFrame:
    """Like `resolve_workers`, but ignore spaces and edit only letters, so sizes stay distinct."""
    normalized = replace(fold_worker(F.col("producto")), " ")
    return _cluster_by_edit_distance(master, "producto", normalized, r"\p{L}").select(
        "producto",
        "preferred",
        "registros",
        "total_piezas",
        "spellings",
        "group_piezas",
    )


def link_within_one_edit(
    df: DataFrame, text_col: str, id_col: str, editable_regex: str = "(?s)."
) -> DataFrame:
    """Build edges that connect all distinct strings one insertion, deletion or substitution apart.

    Each string yields a pattern "prefix * suffix" for every insertion point and every character
    matching `editable_regex`, where the wildcard matches zero or one such character. Two strings
    are one edit apart if and only if they share a pattern. This avoids pairwise comparison: each
    string is linked to the smallest ID for each of its patterns. A pattern matches at most one
    string per Unicode character, and is shuffled as a 128-bit hash.
    """
    slot = F.col("slot")
    prefix = F.left(text_col, F.shiftright(slot, 1))
    suffix = F.substr(text_col, F.shiftright(slot + 1, 1) + 1)
    masked_char = F.substr(text_col, F.shiftright(slot, 1) + 1, F.lit(1))
    hashes = [
        F.xxhash64(F.lit(seed), "before", "after").alias(f"hash_{seed}")
        for seed in (0, 1)
    ]
    patterns = (
        _filter_candidates_by_half(df.select(id_col, text_col), text_col, id_col)
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.length(text_col) * 2)))
        .filter((slot % 2 == 0) | masked_char.rlike(editable_regex))
        .select(id_col, prefix.alias("before"), suffix.alias("after"))
        .select(id_col, *hashes)
    )
    min_id = F.min(id_col).over(Window.partitionBy("hash_0", "hash_1"))
    return patterns.select(F.col(id_col).alias("src"), min_id.alias("dst"))


def _filter_candidates_by_half(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Keep only strings that share their first or last half with another string.

    A single edit leaves one half of the shorter string intact, so no matches are lost. Pattern
    generation is quadratic in string length, and this prunes nearly all long free-text values.
    """
    lengths = F.length(text_col), F.length(text_col) - 1
    blocking_keys = [
        F.xxhash64(F.lit(side), length, substring_fn(text_col, F.shiftright(length, 1)))
        for length in lengths
        for side, substring_fn in enumerate((F.left, F.right))
    ]
    halves = df.select(id_col, F.explode(F.array(*blocking_keys)).alias("half"))
    shared_keys = halves.groupBy("half").count().filter(F.col("count") > 1)
    return df.join(
        null_safe_join(halves, shared_keys, ["half"], "left_semi"), id_col, "left_semi"
    )


def _cluster_by_edit_distance(
    master: DataFrame, name_col: str, normalized: Column, editable_regex: str
) -> DataFrame:
    key_columns = {"folded": normalized, "id": F.monotonically_increasing_id()}
    spellings = checkpoint(
        aggregate_output(master, [name_col]).withColumns(key_columns)
    ).filter("folded != ''")
    nodes = checkpoint(spellings.groupBy("folded").agg(F.min("id").alias("id")))
    edges = link_within_one_edit(nodes, "folded", "id", editable_regex)
    components = with_component(nodes, F.col("id"), edges)
    clustered = checkpoint(null_safe_join(spellings, components.drop("id"), ["folded"]))
    return _with_group_metrics(clustered, name_col, "component")


def _with_group_metrics(
    spellings: DataFrame, name_col: str, group_col: str
) -> DataFrame:
    most_frequent = F.min(
        F.struct((-F.col("registros")).alias("most_first"), name_col)
    )[name_col]
    group_metrics = spellings.groupBy(group_col).agg(
        most_frequent.alias("preferred"),
        F.count("*").alias("spellings"),
        F.sum("total_piezas").alias("group_piezas"),
    )
    return null_safe_join(spellings, group_metrics, [group_col])
