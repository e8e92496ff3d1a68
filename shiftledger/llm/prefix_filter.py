"""Exact prefix filtering for set-similarity joins across connected components.

Elements are ordered by ascending frequency. The overlap of two sets is bounded by each set's
`reach`: its number of elements from the rarest shared one onwards. Only a set's rarest elements,
its prefix, can therefore produce a candidate pair. Boilerplate is frequent and sorts last, so it
generates no candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.partitions import repartition_without_coalescing
from shiftledger.llm.groups import (
    explode_salts,
    assign_salt,
    salt_bucket_count,
    with_group_aggregates,
)
from shiftledger.operators.joins import null_safe_join
from shiftledger.sources.workspace import stage_as_parquet


def find_cross_component_candidates(
    elements: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all cross-component (`src`, `dst`) pairs that could meet the Jaccard `threshold`.

    `sets` holds each `node` with its `size` and `component`; `elements` holds each node's distinct
    `element` values. Within a posting list (the nodes containing an element), the largest component
    is never joined with itself.
    """

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    prefixes = stage_as_parquet(
        _group_elements_by_posting_list(elements)
        .join(sets, "node")
        .filter(meets_threshold(F.col("reach"), F.col("size") + F.col("reach")))
    )
    postings = with_group_aggregates(
        prefixes, "holders", "node", F.min("size").alias("smallest")
    ).filter(meets_threshold(F.col("reach"), F.col("size") + F.col("smallest")))
    cross_component_postings = stage_as_parquet(
        null_safe_join(postings, _find_cross_component_postings(postings), ["holders"])
    )

    # The join can fan out heavily, so its input size must not determine the number of tasks.
    salted = cross_component_postings.withColumn(
        "lane", assign_salt("node", F.col("lanes"))
    )
    repartitioned = repartition_without_coalescing(salted, "holders", "lane")
    minority_postings = cross_component_postings.filter(
        F.col("component") != F.col("largest")
    ).select(
        "holders",
        explode_salts(F.col("lanes")).alias("lane"),
        F.struct("node", "component", "size", "reach").alias("outsider"),
    )
    pairs = repartitioned.join(minority_postings, ["holders", "lane"]).filter(
        (F.col("component") != F.col("outsider.component"))
        & (
            (F.col("component") == F.col("largest"))
            | (F.col("node") < F.col("outsider.node"))
        )
        & meets_threshold(
            F.least("reach", "outsider.reach"), F.col("size") + F.col("outsider.size")
        )
    )
    return pairs.select(
        F.col("node").alias("src"), F.col("outsider.node").alias("dst")
    ).distinct()


def _group_elements_by_posting_list(elements: DataFrame) -> DataFrame:
    """Compute one `reach` per node and posting list (`holders`), whose elements are interchangeable."""
    aggregates = F.count("*").alias("frequency"), F.bit_xor(F.xxhash64("node")).alias(
        "holders"
    )
    is_shared = F.col("frequency") > 1
    shared_elements = with_group_aggregates(
        elements, "element", "node", *aggregates, having=is_shared
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), "holders"
    )
    element_counts = shared_elements.groupBy("node", "frequency", "holders").count()
    return element_counts.select(
        "node", "holders", F.sum("count").over(frequency_window).alias("reach")
    )


def _find_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Return multi-component posting lists with their `largest` component and salt count (`lanes`)."""
    component_counts = postings.groupBy("holders", "component").count()
    posting_stats = component_counts.groupBy("holders").agg(
        F.count("*").alias("components"),
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        salt_bucket_count(F.sum("count")).alias("lanes"),
    )
    return posting_stats.filter(F.col("components") > 1).drop("components")
