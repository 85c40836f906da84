"""Connected components of a table of links, by alternating star contractions.

Each task first joins the links it holds, block by block, so that few passes over all links are left.
Each pass links nodes to the smallest neighbour they know, so the number of passes grows with
the logarithm of the longest path. Passes are written to shared storage, which cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.work import settle

# Links joined at once in a task
BLOCK_LINKS = 1 << 19


def stars(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links (u, v) as links from each node to the smallest one that they connect it with."""
    nodes, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    i, j = at[: len(u)], at[len(u) :]
    root = np.arange(len(nodes))
    while (apart := root[i] != root[j]).any():
        i, j = i[apart], j[apart]
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        np.minimum.at(root, high, low)
        while (root != (above := root[root])).any():
            root = above
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _join_blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting, held = [], 0

    def joined() -> pd.DataFrame:
        links = pd.concat(waiting)
        return pd.DataFrame(dict(zip("uv", stars(links["u"].to_numpy(), links["v"].to_numpy()), strict=True)))

    for batch in batches:
        waiting.append(batch)
        held += len(batch)
        if held >= BLOCK_LINKS:
            yield joined()
            waiting, held = [], 0
    if held:
        yield joined()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in `links` (u, v) that is not the smallest of its component."""
    own = links.where("u <> v").select("u", "v").distinct()
    links = settle(own.mapInPandas(_join_blocks, "u bigint, v bigint"), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        links = settle(_small_star(_large_star(links).distinct()).distinct(), "links")
