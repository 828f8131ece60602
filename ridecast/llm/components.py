"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from ridecast.llm.batches import Columns, map_batches
from ridecast.llm.tables import Materializer


def connected_components(
    edges: DataFrame, materialize: Materializer, links_per_task: int = 500_000
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` is a materialized DataFrame with two long columns. Each iteration contracts about
    ``links_per_task`` edges at a time within each task, then merges components across tasks using the
    large-star and small-star operations of Kiveris et al. (2014). A node's neighbours are only aggregated
    or joined, never collected into a list.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            buffer.append(
                np.column_stack([column.to_numpy() for column in batch.columns])
            )
            if sum(map(len, buffer)) >= links_per_task:
                yield _compute_local_components(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield _compute_local_components(np.concatenate(buffer))

    while True:
        num_partitions = edges.count() // links_per_task + 1
        stars = materialize(
            map_batches(
                edges.coalesce(num_partitions), contract_edges, "node long, root long"
            )
        )
        if num_partitions == 1 or _are_disjoint(stars):
            return stars
        edges = materialize(
            _small_star(materialize(_large_star(stars, materialize)), materialize)
        )


def _compute_local_components(edges: np.ndarray) -> Columns:
    """Compute components in memory, returning an edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    is_leaf = nodes != nodes[parents]
    return nodes[is_leaf], nodes[parents[is_leaf]]


def _are_disjoint(stars: DataFrame) -> bool:
    """Check whether every leaf appears exactly once and never as a root."""
    roles = stars.select("node", lit(True).alias("is_leaf")).union(
        stars.select("root", lit(False))
    )
    conflicts = roles.groupBy("node").agg(
        (bool_or("is_leaf") & (count("*") > 1)).alias("clashes")
    )
    return conflicts.filter("clashes").isEmpty()


def _large_star(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialize(
        edges.groupBy(col("node").alias("root")).agg(F.min("root").alias("lowest"))
    )
    return (
        edges.join(min_neighbours, "root", "left")
        .select("node", coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    rewired_edges = (
        edges.join(min_neighbours, "node")
        .filter("root != lowest")
        .select("root", "lowest")
    )
    return min_neighbours.union(rewired_edges).distinct().toDF("node", "root")
