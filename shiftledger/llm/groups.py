"""Skew-tolerant joins, group aggregations and connected components."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.tasks import BATCH_ROWS, Batches, map_partitions
from shiftledger.operators.components import with_component
from shiftledger.sources.workspace import stage_as_parquet

ROWS_PER_LANE = 250
MAX_SALT_BUCKETS = 1 << 14
MAX_HOT_KEYS = 10_000
MAX_EDGES_PER_BATCH = 1 << 19


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add per-group aggregates to each row, keeping only the groups that satisfy `having`.

    A window function would send an entire group to one task. Instead, groups are partially
    aggregated before the shuffle, and rows are salted into 64 buckets by `salt_by`. Aggregates are
    replicated only to the salt buckets their group occupies. Rows with a null `key` are dropped.
    """
    salted = df.withColumn("lane", assign_salt(salt_by, F.lit(64)))
    salt_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("lane"))
    )
    groups = salted.groupBy(key).agg(*aggregates, salt_bitmask.alias("lanes"))
    if having is not None:
        groups = groups.filter(having)
    salts = F.filter(F.lit(list(range(64))), lambda salt: F.bit_get("lanes", salt) == 1)
    replicated = groups.withColumn("lane", F.explode_outer(salts)).drop("lanes")
    return salted.join(replicated, [key, "lane"]).drop("lane")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join `lookup_df`, which has one row per key, salting hot keys by `salt_by`.

    At most `MAX_HOT_KEYS` keys are broadcast. Any key beyond that limit accounts for at most
    1 / `MAX_HOT_KEYS` of the rows.
    """
    salt_counts = df.groupBy(key).agg(salt_bucket_count(F.count("*")).alias("lanes"))
    hot_keys = F.broadcast(
        stage_as_parquet(
            salt_counts.filter("lanes > 1").orderBy(F.desc("lanes")).limit(MAX_HOT_KEYS)
        )
    )
    num_salts = F.coalesce("lanes", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "lane", assign_salt(salt_by, num_salts)
    )
    replicated = lookup_df.join(hot_keys, key, "left").withColumn(
        "lane", explode_salts(num_salts)
    )
    return (
        salted.drop("lanes")
        .join(replicated.drop("lanes"), [key, "lane"], "left")
        .drop("lane")
    )


def salt_bucket_count(row_count: Column) -> Column:
    return F.least(F.ceil(row_count / ROWS_PER_LANE), F.lit(MAX_SALT_BUCKETS)).cast(
        "int"
    )


def assign_salt(salt_by: str, num_salts: Column) -> Column:
    return F.pmod(F.xxhash64(salt_by), num_salts).cast("int")


def explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def connected_components(
    edges: DataFrame, edges_per_batch: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Label each `node` in the edge list (`src`, `dst`) with a representative node, `component`.

    Each task first contracts bounded chunks of edges locally. Only connections between chunks are
    left for the distributed algorithm, which needs several shuffles per iteration.
    """

    def contract_edges(batches: Batches) -> Iterator[tuple]:
        while chunk := list(islice(batches, math.ceil(edges_per_batch / BATCH_ROWS))):
            yield _find_roots(np.hstack([np.array(batch.columns) for batch in chunk]))

    edges = stage_as_parquet(edges.select("src", "dst"))
    coalesced_edges = edges.coalesce(edges.count() // edges_per_batch + 1)
    local_roots = stage_as_parquet(
        map_partitions(coalesced_edges, contract_edges, "node long, root long")
    )
    min_root = F.min("root").alias("least")
    root_edges = with_group_aggregates(local_roots, "node", "root", min_root).select(
        "root", "least"
    )
    nodes = local_roots.groupBy("node").agg(min_root)
    return stage_as_parquet(
        with_component(nodes, F.col("least"), root_edges.toDF("src", "dst")).drop(
            "least"
        )
    )


def _find_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a (2, n) edge array and the smallest node in each one's component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return nodes, nodes[roots]
