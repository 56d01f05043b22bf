"""Connected components for graphs of any size and diameter.

Edges are rewritten by alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) until every node points to the smallest node in its component. Each step is a `min`
aggregation and a join, so the edges of a high-degree node are never collected in one task. Between steps, each task
also runs union-find on bounded chunks of its own edges, which eliminates most iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.joins import null_safe_join
from airtally.storage.scratch import materialize_with_cleanup

EDGES_PER_CHUNK = 200_000


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each `node` that has an edge to another node, with the smallest node in its component as `root`."""
    links = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    while True:
        # Materialize each iteration so Spark knows the actual size; every join would square a size estimate.
        links = materialize_with_cleanup(links.distinct())
        num_chunks = math.ceil(links.count() / chunk_links)
        links = materialize_with_cleanup(
            _collapse_chunks(links.coalesce(max(num_chunks, 1)), chunk_links)
        )
        endpoints = links.select(
            F.explode(F.array("node", "parent")).alias("node"), "parent"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("parent").alias("root"), F.max("parent").alias("rival")
        )
        if num_chunks <= 1 or nodes.where(F.col("root") != F.col("rival")).isEmpty():
            return nodes.drop("rival")
        links = _small_star(_large_star(links))


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Repoint each edge from its parent to that parent's smallest neighbour, if the neighbour is smaller."""
    with_grandparents = null_safe_join(
        links,
        _get_min_parents(links).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return with_grandparents.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node and all of its parents to the smallest of those parents."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return null_safe_join(links, _get_min_parents(links), ["node"]).select(
        child.alias("node"), F.col("lowest").alias("parent")
    )


def _collapse_chunks(links: DataFrame, chunk_links: int) -> DataFrame:
    """Replace each chunk of edges with direct edges to the smallest node of each component within that chunk."""

    def collapse_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        codes, node_ids = pd.factorize(
            pd.concat([chunk["node"], chunk["parent"]]), sort=True
        )
        endpoints = codes.reshape(2, -1)
        root = np.arange(len(node_ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        has_parent = root != np.arange(len(node_ids))
        return pd.DataFrame(
            {"node": node_ids[has_parent], "parent": node_ids[root[has_parent]]}
        )

    def collapse_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = None
        for batch in batches:
            buffer = pd.concat([buffer, batch])
            while len(buffer) > chunk_links:
                yield collapse_chunk(buffer.iloc[:chunk_links])
                buffer = buffer.iloc[chunk_links:]
        if buffer is not None:
            yield collapse_chunk(buffer)

    return links.mapInPandas(collapse_partition, links.schema)
