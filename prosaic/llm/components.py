"""Connected components of a large, possibly star-shaped, graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prosaic.session import cut_lineage, new_folder

#: Up to this many distinct links (16 MB) are followed within one task; more are shared out in rounds.
LINKS_IN_TASK = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read back, with their true size.

    A checkpoint keeps the size that Spark estimated for the plan before it.
    Each join multiplies the estimates of its sides, so over many rounds they
    would grow to numbers that take minutes to multiply.
    """
    path = new_folder(df.sparkSession, "rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Per node the smallest id among itself and its neighbours, as a stored table.

    It is stored before it is joined, so that Spark can split the rows of a
    node with very many neighbours over several tasks.
    """
    return cut_lineage(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))


def lowest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links ``a - b`` and for each the smallest node that it reaches.

    Every root is hung below the smallest root it is linked to, then all
    paths are shortened, until each link has one root.
    """
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, root = place[:len(a)], place[len(a):], np.arange(len(nodes))
    while True:
        high, low = np.maximum(root[x], root[y]), np.minimum(root[x], root[y])
        if (high == low).all():
            return nodes, nodes[root]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def _components_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches if batch.num_rows]
    if links:
        found = lowest_reachable(*(np.concatenate(side) for side in zip(*links)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["node", "component"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; component: smallest id reachable.

    Few links are followed within one task, since rounds of shuffles would
    mostly start tasks. For more, large-star and small-star steps take turns
    until nothing changes: the first links each larger neighbour of a node to
    the smallest one, the second does so with the smaller neighbours. The
    rounds grow with the logarithm of the longest chain. Both ways give the
    same rows. Loops and repeated edges are allowed; an empty table gives an
    empty result.
    """
    edges = cut_lineage(edges.filter("a <> b").select(
        F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")).distinct())
    if edges.count() <= LINKS_IN_TASK:
        return edges.coalesce(1).mapInArrow(_components_of_task, "node long, component long")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = cut_lineage(both.join(_lowest_neighbour(both), "a").filter("b > a")
                            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _lowest_neighbour(edges)
        joined = edges.join(low, "a")
        edges = stored(joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .unionAll(low.select("a", F.col("low").alias("b")))
                            .filter("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
