"""Connected components of a link table, by distributed union-find.

Links are rows (a, b) of two node ids. Every task first runs union-find over its own share of the
links and passes on no more than one link per node. When one share holds all links that is the
answer. Otherwise a pass of joins hangs every node's neighbours on the least one, which ties the
shares together, and both steps repeat until nothing moves. No share is larger than
``share_links``, a node with very many neighbours is summed map-side, and every pass is written to
the cluster's checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

# Links that one task takes at a time: some 100 MB of memory.
SHARE_LINKS = 500_000


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the least node next to it (itself included)."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    least = _least_neighbour(both).select("u", F.least("u", "m").alias("m"))
    return (
        both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the least of them."""
    down = links.select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).filter("u > v")
    least = _least_neighbour(down)
    return (
        down.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        .union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        .filter("a <> b").distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (node, least node of its component) of one share of links."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = top(a), top(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    ends = [(node, top(node)) for node in parent]
    table = np.array([e for e in ends if e[0] != e[1]], np.int64).reshape(-1, 2)
    yield pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], names=["a", "b"])


def connected_components(
    links: DataFrame, a: str = "a", b: str = "b", share_links: int = SHARE_LINKS
) -> DataFrame:
    """One row (node, component) for every node of ``links`` that is not the least of its
    component; ``component`` is the least node reachable. Links with a null end are ignored,
    repeated links and links of a node to itself count for nothing, and no links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    current = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
    current = current.filter("a <> b").checkpoint()
    before = None
    while True:
        shares = max(1, -(-current.count() // share_links))
        current = (current.coalesce(1) if shares == 1 else current.repartition(shares)).mapInArrow(_union_find, "a long, b long").checkpoint()
        if shares > 1:
            current = _small_star(_large_star(current)).checkpoint()
            # The links are stars, and so final, once a pass leaves them as they were.
            now = current.agg(
                F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
            ).first()
        if shares == 1 or now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
