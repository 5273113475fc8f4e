"""Exact top-k search by inner product with two cover trees.

Queries and data are both indexed. A node of a tree has a centre and a
covering radius that holds all its vectors, so the best score between two
nodes is bounded by their centres and radii. A pair of nodes is dropped when
that bound is below the worst k-th score of the node's queries so far; the
most promising pairs are visited first.

Data and queries are dealt into blocks of bounded size by a hash of the id,
every block of queries meets every block of data, and the k best of each
meeting are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors in a block of data, and of queries, on average.
DATA_BLOCK = 16_384
QUERY_BLOCK = 16_384
#: Vectors in a leaf, and children of a node.
LEAF = 128
CHILDREN = 16


class _Node:
    __slots__ = ("members", "centre", "length", "radius", "children")

    def __init__(self, vectors: np.ndarray, members: np.ndarray) -> None:
        self.members = members
        self.centre = vectors[members[0]]
        self.length = float(np.sqrt(self.centre @ self.centre))
        distance = _distances(vectors, members, self.centre)
        self.radius = float(distance.max())
        self.children: list[_Node] = []
        if len(members) > LEAF and self.radius > 0:
            groups = self._cover(vectors, distance)
            if max(map(len, groups)) < 0.9 * len(members):  # else the vectors lie too far apart for smaller balls
                self.children = [_Node(vectors, g) for g in groups]

    def _cover(self, vectors: np.ndarray, distance: np.ndarray) -> list[np.ndarray]:
        """Groups around centres that lie more than half the radius apart, each vector with its nearest."""
        owner, nearest, centres = np.zeros(len(self.members), np.int64), distance.copy(), 1
        first = [0]
        while centres < CHILDREN and nearest.max() > self.radius / 2:
            far = int(nearest.argmax())
            other = _distances(vectors, self.members, vectors[self.members[far]])
            closer = other < nearest
            owner[closer], nearest[closer] = centres, other[closer]
            first.append(far)
            centres += 1
        groups = []
        for i, at in enumerate(first):
            inside = np.flatnonzero((owner == i) & (np.arange(len(owner)) != at))
            groups.append(self.members[np.concatenate([[at], inside])])  # the centre comes first
        return groups


def _distances(vectors: np.ndarray, members: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = vectors[members] - centre
    return np.sqrt(np.einsum("ij,ij->i", gap, gap))


class _Best:
    """The k best (score, id) of each query; ties go to the smaller id. An id takes one place, with its best score."""

    def __init__(self, queries: int, k: int, repeated: bool) -> None:
        self.repeated = repeated  # whether several vectors share an id
        self.score = np.full((queries, k), -np.inf)
        self.id = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        better = (scores >= self.score[queries, -1:]).any(axis=1)
        queries, scores = queries[better], scores[better]
        if not len(queries):
            return
        scores = np.concatenate([self.score[queries], scores], axis=1)
        ids = np.concatenate([self.id[queries], np.broadcast_to(ids, (len(queries), len(ids)))], axis=1)
        if self.repeated:
            order = np.lexsort((-scores, ids), axis=1)
            scores, ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
            scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
        order = np.lexsort((ids, -scores), axis=1)[:, : self.score.shape[1]]
        self.score[queries] = np.take_along_axis(scores, order, 1)
        self.id[queries] = np.take_along_axis(ids, order, 1)


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best vectors with another id than its own, best first.

    Vectors hold whole numbers; scores are exact below 2**53. Missing places score minus infinity.
    """
    best = _Best(len(queries), k, len(np.unique(ids)) < len(ids))

    def bound(q: _Node, d: _Node) -> float:
        return float(q.centre @ d.centre) + q.length * d.radius + d.length * q.radius + q.radius * d.radius

    q, d = _Node(queries, np.arange(len(queries))), _Node(data, np.arange(len(data)))
    todo = [(bound(q, d), q, d)]
    while todo:
        most, q, d = todo.pop()
        if most * (1 + 1e-12 * np.sign(most)) + 1e-6 < best.score[q.members, -1].min():
            continue
        if not q.children and not d.children:
            scores = queries[q.members] @ data[d.members].T
            scores[query_ids[q.members][:, None] == ids[d.members]] = -np.inf
            best.offer(q.members, scores, ids[d.members])
            continue
        pairs = [(x, y) for x in (q.children or [q]) for y in (d.children or [d])]
        todo += sorted(((bound(x, y), x, y) for x, y in pairs), key=lambda p: p[0])
    return best.score, best.id


def top_k(queries: DataFrame, data: DataFrame, k: int = 5, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's k best vectors.

    Vectors hold whole numbers and score by inner product; ties go to the
    smaller id, and a vector with the query's own id is left out. Rows with a
    null id or vector, or a vector with null or non-finite components, take no
    part; vectors meet only those of their own length. Rows repeated in full
    count once. Of several vectors with one id the best one counts.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = lambda t: t.where(F.col(id).isNotNull() & F.col(vector).isNotNull() & finite).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("v"))
    queries, data = clean(queries).distinct().checkpoint(), clean(data).distinct().checkpoint()
    query_blocks, data_blocks = max(1, -(-queries.count() // QUERY_BLOCK)), max(1, -(-data.count() // DATA_BLOCK))
    dealt = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    keys = ["qb", "db", "size"]
    queries = queries.withColumn("size", F.size("v")).withColumn("qb", dealt(query_blocks)).withColumn("db", every(data_blocks))
    data = data.withColumn("size", F.size("v")).withColumn("db", dealt(data_blocks)).withColumn("qb", every(query_blocks))

    def meet(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if q.empty or d.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        matrix = lambda t: np.stack(t["v"].to_numpy()).astype(float).reshape(len(t), -1)
        score, found = search(q["id"].to_numpy(), matrix(q), d["id"].to_numpy(), matrix(d), k)
        row, place = np.nonzero(np.isfinite(score))
        return pd.DataFrame({"query_id": q["id"].to_numpy()[row], "vec_id": found[row, place], "score": score[row, place].astype(np.int64)})

    found = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(meet, "query_id bigint, vec_id bigint, score bigint")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
