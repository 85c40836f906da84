"""Approximate nearest neighbours by cosine, over balanced posting lists.

Vectors are divided among lists, one per centroid. A vector near the boundary of several lists
is stored in each of them. A graph that links each centroid with its nearest ones, held in memory,
finds the lists near a vector. A query visits those whose centroid is at most a certain ratio farther
than its nearest one, so a query deep inside a list visits few and one between lists visits many. The
ratio depends on the table: for a bounded number of queries the true neighbours are found by comparing
all vectors, and the ratio is the least with which these queries reach a share `RECALL` of them.

Centroids come from halving a sample of at most `SAMPLE_ROWS` vectors until the parts are
equally small, so lists hold about equally many vectors. Every vector is listed. Lists are
compared in blocks of bounded size, so a list that a third of all vectors falls into is spread
over many tasks.

Defined results: vectors that are null, all zero, of an unusual length, or hold null or
non-finite components take no part; equal scores are ordered by vec_id; repeated rows are
repeated candidates, of which a query keeps one per vec_id; a query with fewer candidates
than asked for returns them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.work import settle

SAMPLE_ROWS = 20_000
# Vectors per list, as long as MAX_LISTS allows
LIST_ROWS = 400
MAX_LISTS = 4_096
# A vector is stored in lists whose centroid is at most this much farther than its nearest
STORE_RATIO = 1.06
STORE_LISTS = 4
# Share of the true neighbours to reach, and the queries it is measured on
RECALL, PROBES = 0.95, 256
# Added to distances before their ratio is taken, so that a vector on its centroid has one
OFFSET = 1e-3
# Links of a centroid in the graph: to the nearest ones, and to any others, which keep the graph in one piece
NEAR_LINKS, FAR_LINKS = 16, 4
# Centroids that a search starts from and keeps at first; it follows one in FOLLOWED of those it keeps at a time
STARTS, WIDTH, FOLLOWED = 32, 32, 8
# Rows of a list, and of the queries that visit it, compared by one task at a time
BLOCK_ROWS, BLOCK_QUERIES = 8_192, 1_024

FOUND = "query_id bigint, vec_id bigint, score double"


def halve(sample: np.ndarray, lists: int, seed: int = 3) -> np.ndarray:
    """Centres of `lists` parts of about equal size, from halving the largest part each time."""
    rng = np.random.default_rng(seed)
    parts = [np.arange(len(sample))]
    while len(parts) < min(lists, len(sample)):
        parts.sort(key=len)
        part = parts.pop()
        rows = sample[part]
        axis = rows[rng.integers(len(rows))] - rows[rng.integers(len(rows))]
        for _ in range(6):
            order = np.argsort(rows @ axis, kind="stable")
            left, right = order[: len(order) // 2], order[len(order) // 2 :]
            axis = rows[right].mean(axis=0) - rows[left].mean(axis=0)
        parts += [part[left], part[right]]
    centres = np.array([sample[p].mean(axis=0) for p in parts])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


class CentroidGraph:
    """Centroids with links to their nearest ones, to find those near a vector without comparing all."""

    def __init__(self, centres: np.ndarray) -> None:
        count = len(centres)
        rng = np.random.default_rng(7)
        near = centres @ centres.T
        np.fill_diagonal(near, -np.inf)
        nearest = np.argsort(-near, axis=1, kind="stable")[:, : min(NEAR_LINKS, count)]
        self.centres = centres.astype(np.float32)
        self.links = np.concatenate([nearest, rng.integers(count, size=(count, FAR_LINKS))], axis=1)
        self.starts = rng.permutation(count)[:STARTS]

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the `width` centroids nearest to each of the unit `vectors`, nearest first, and their
        distances; where fewer are reached, the rest is infinitely far."""
        count, rows = len(self.centres), np.arange(len(vectors))[:, None]
        width, vectors = min(width, count), vectors.astype(np.float32)
        seen = np.zeros((len(vectors), count), bool)
        found = np.zeros((len(vectors), width), np.int64)
        far, done = np.full(found.shape, np.inf), np.ones(found.shape, bool)
        row, node = np.repeat(rows[:, 0], len(self.starts)), np.tile(np.sort(self.starts), len(vectors))
        while len(row):
            seen[row, node] = True
            place = np.arange(len(row)) - np.searchsorted(row, row)
            fresh = np.zeros((len(vectors), place.max() + 1), np.int64)
            fresh_far = np.full(fresh.shape, np.inf)
            fresh[row, place] = node
            alike = np.einsum("ij,ij->i", vectors[row], self.centres[node])
            fresh_far[row, place] = np.sqrt(np.maximum(2 - 2 * alike, 0))
            far = np.concatenate([far, fresh_far], axis=1)
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            far = far[rows, order]
            found = np.concatenate([found, fresh], axis=1)[rows, order]
            done = np.concatenate([done, np.isinf(fresh_far)], axis=1)[rows, order]
            # follow the links of the nearest centroids not followed yet
            step = np.argsort(done, axis=1, kind="stable")[:, : max(width // FOLLOWED, 1)]
            row, column = np.nonzero(~done[rows, step])
            done[row, step[row, column]] = True
            linked = self.links[found[row, step[row, column]]]
            row, node = np.divmod(np.unique(row[:, None] * count + linked), count)
            new = ~seen[row, node]
            row, node = row[new], node[new]
        return found, far

    def lists_within(self, vectors: np.ndarray, ratio: float, least: int = 1, most: int | None = None) -> list[np.ndarray]:
        """For each of the unit `vectors` the lists whose centroid is at most `ratio` times as far as the
        nearest one; `least` lists in any case, and no more than `most`."""
        width = max(WIDTH, least)
        while True:
            found, far = self.search(vectors, width)
            near = far + OFFSET <= (far[:, :1] + OFFSET) * ratio
            if most is not None or width >= len(self.centres) or not near[:, -1].any():
                break
            width *= 2
        near[:, :least] = np.isfinite(far[:, :least])
        return [own[keep][:most] for own, keep in zip(found, near, strict=True)]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id, embedding` (doubles) of the vectors that can be compared."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    able = vectors.select("vec_id", value.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    usual = able.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return able.where(F.size("embedding") == (usual["n"] if usual else 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.empty((0, 0))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _listed(vectors: DataFrame, graph: CentroidGraph, ratio: float, least: int = 1, most: int | None = None) -> DataFrame:
    """Each vector with the lists near it, as `CentroidGraph.lists_within` finds them."""
    shared = vectors.sparkSession.sparkContext.broadcast(graph)  # at most MAX_LISTS centroids

    def assign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at : at + 1024]
                yield part.assign(lists=shared.value.lists_within(_unit(_matrix(part["embedding"])), ratio, least, most))

    return vectors.mapInPandas(assign, "vec_id bigint, embedding array<double>, lists array<int>")


def _compare(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The `k` nearest rows of each query, scored in double precision."""
    out = []
    if len(queries) and len(rows):
        wanted, stored = _matrix(queries["embedding"]), _matrix(rows["embedding"])
        sizes = np.sqrt(np.einsum("ij,ij->i", stored, stored))
        ids = rows["vec_id"].to_numpy()
        rough = _unit(wanted) @ (stored / sizes[:, None]).T
        for query_id, vector, scores in zip(queries["vec_id"], wanted, rough, strict=True):
            scores[ids == query_id] = -np.inf
            least = np.partition(scores, -k)[-k] if len(scores) > k else -2.0
            # all that rounding could put among the best, ties included
            near = np.flatnonzero(scores >= max(least - 1e-9, -2.0))
            exact = np.einsum("ij,ij->i", stored[near], np.broadcast_to(vector, (len(near), len(vector))))
            exact /= sizes[near] * np.sqrt(vector @ vector)
            best = np.lexsort((ids[near], -exact))[:k]
            out.append((np.full(len(best), query_id), ids[near][best], exact[best]))
    found = map(np.concatenate, zip(*out, strict=True)) if out else ([], [], [])
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))


def _best(found: DataFrame, k: int) -> DataFrame:
    """The `k` best rows of each query in `found` (query_id, vec_id, score), ranked."""
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def ratio_needed(vectors: DataFrame, queries: DataFrame, stored: DataFrame, centres: np.ndarray, k: int) -> float:
    """How much farther than the nearest centroid those of the visited lists may be, for queries to reach a share
    `RECALL` of their `k` true neighbours; measured on up to `PROBES` of the `queries` against all `vectors`."""
    # another order than that of the sample, whose vectors lie nearer to the centroids
    probes = queries.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(PROBES).toPandas().drop_duplicates("vec_id")
    if probes.empty:
        return 1.0
    shared = vectors.sparkSession.sparkContext.broadcast(probes)

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _compare(shared.value, batch, k)

    true = _best(vectors.mapInPandas(compare, FOUND), k)
    listed = settle(true, "true-neighbours").join(stored.select("vec_id", "list"), "vec_id").select("query_id", "vec_id", "list")
    listed = listed.distinct().toPandas()  # at most PROBES * k * STORE_LISTS rows, but for repeated ids
    if listed.empty:
        return 1.0
    far = np.sqrt(np.maximum(2 - 2 * _unit(_matrix(probes["embedding"])) @ centres.T, 0)) + OFFSET
    row = pd.Index(probes["vec_id"]).get_indexer(listed["query_id"])
    listed["ratio"] = far[row, listed["list"]] / far.min(axis=1)[row]
    needed = np.sort(listed.groupby(["query_id", "vec_id"])["ratio"].min().to_numpy())
    return float(needed[int(np.ceil(RECALL * len(needed))) - 1]) + 1e-9


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The `k` nearest other vectors found for each row of `vectors` (vec_id, embedding) with `is_query`."""
    vectors = usable_vectors(vectors)
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()
    lists = int(np.clip(total // LIST_ROWS, 1, MAX_LISTS))
    centres = halve(_unit(_matrix(sample["embedding"])), lists) if total else np.ones((1, 1))

    def by_list(listed: DataFrame) -> DataFrame:
        return listed.select("vec_id", "embedding", F.explode("lists").alias("list"))

    graph = CentroidGraph(centres)
    stored = by_list(settle(_listed(vectors, graph, STORE_RATIO, most=STORE_LISTS), "posting-lists"))
    queries = vectors.where(is_query)
    ratio = ratio_needed(vectors, queries, stored, centres, k)
    # k + 1 lists in any case, as a list may hold little more than the query itself
    asked = by_list(settle(_listed(queries, graph, ratio, least=k + 1), "list-visits"))
    # one row per list: how many blocks its rows and its queries are dealt into
    blocks = (
        stored.groupBy("list")
        .agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"))
        .join(asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("query_blocks")), "list")
    )
    blocks = F.broadcast(settle(blocks, "list-blocks"))  # at most MAX_LISTS rows

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return rows.join(blocks, "list").select("vec_id", "embedding", "list", block, every)

    keys = ["list", "row_blocks", "query_blocks"]
    found = (
        dealt(asked, "query_blocks", "row_blocks")
        .groupBy(*keys)
        .cogroup(dealt(stored, "row_blocks", "query_blocks").groupBy(*keys))
        .applyInPandas(lambda q, r: _compare(q, r, k), FOUND)
    )
    return _best(found, k)
