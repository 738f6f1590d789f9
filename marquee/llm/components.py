"""Connected components of a graph given as a table of links.

Each task first unites the links it holds with a union-find, which leaves one
link a node. The rest is settled by rounds of two joins: every node's larger
neighbours, then its smaller ones, are linked to its smallest neighbour, until
all nodes of a component point at its smallest id. A node's neighbours are
never gathered; only their minimum is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.sinks import checkpointed


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)
    nodes = [x for x in root if find(x) != x]
    if nodes:
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array([find(x) for x in nodes], pa.int64())], ["node", "low"]
        )


def _relinked(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at its smallest neighbour, or itself if smaller."""
    around = links.union(links.select("low", "node")).toDF("node", "other") if larger else links.toDF("node", "other")
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = around.join(least, "node")
    if larger:
        return moved.filter("other > node").selectExpr("other AS node", "least AS low").distinct()
    moved = moved.filter("other <> least").selectExpr("other AS node", "least AS low")
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two bigint columns) but the smallest of each component.

    A component is named by its smallest node; links of a node with itself or with null are ignored.
    """
    links = links.toDF("a", "b").filter("a <> b").selectExpr("greatest(a, b) AS node", "least(a, b) AS low")
    links = checkpointed(links.mapInArrow(_united, "node long, low long").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.expr("sum(cast(xxhash64(node, low) AS decimal(20, 0)))")).first()
        if now == state or not now[0]:
            return links.toDF("node", "component")
        state = now
        links = checkpointed(_relinked(_relinked(links, True), False))
