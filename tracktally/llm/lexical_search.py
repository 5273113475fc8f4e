"""Exact ranked search by words: an inner product of sparse vectors, with a ball tree over the documents.

A document is a vector of how strongly each term speaks for it, a question one
of how rare its terms are; both hold whole numbers, and so do scores. Each
task keeps a tree over some thousand documents at a time. A node has a
centroid and a radius for each term, since documents share so few terms that
one radius over all of them would never rule anything out. The product of a
question with centroid and radii, rounded up, bounds the scores below the
node. Nodes are visited best-first, and dropped for every question that
already has ``k`` better documents. What remains at a leaf is scored exactly.
"""

from __future__ import annotations

import heapq
import math
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tracktally.llm.words import pieces
from tracktally.session import work_root

#: Questions searched in one pass over the documents, and most bytes of their texts unless one alone has more.
QUESTIONS = 256
QUESTION_BYTES = 1 << 17
#: Documents in a leaf, and numbers in the matrix of one tree.
LEAF = 32
CELLS = 1 << 23
#: Columns into which terms are folded to tell near documents from far ones.
FOLDS = 128

#: A term is a longest run of ASCII letters, digits and characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[48:58] = _BETWEEN[65:91] = _BETWEEN[97:123] = _BETWEEN[128:] = False

_VECTOR = "doc_id bigint, n_terms bigint, term array<int>, tf array<bigint>"


@dataclass
class _Questions:
    """Questions as columns of term weights; ``terms`` are ascending hashes."""

    ids: list
    terms: np.ndarray
    counts: np.ndarray  # term x question


def _questions(rows: list) -> _Questions:
    texts = pa.array([r["text"] for r in rows], pa.string())
    hashes = [piece.word_hashes()[a:b].tolist() for piece in pieces(texts, True, _BETWEEN) for a, b in zip(piece.first[:-1], piece.first[1:], strict=True)]
    terms = np.array(sorted({h for part in hashes for h in part}), np.uint64)
    counts = np.zeros((len(terms), len(rows)), np.int64)
    for i, part in enumerate(hashes):
        for term, n in Counter(part).items():
            counts[np.searchsorted(terms, np.uint64(term)), i] = n
    return _Questions([r["item_id"] for r in rows], terms, counts)


def _vectors(terms: np.ndarray):
    """Turns documents into the number of their terms, and place and count of those that questions hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for piece in pieces(batch["text"], True, _BETWEEN):
                hashes, owner = piece.word_hashes(), piece.text_of_word
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[place] == hashes
                cell, tf = np.unique(owner[known] * len(terms) + place[known], return_counts=True)
                offsets = pa.array(np.searchsorted(cell, np.arange(piece.texts + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, v) for v in (pa.array(cell % len(terms), pa.int32()), pa.array(tf, pa.int64()))]
                ids = batch["doc_id"].slice(row, piece.texts)
                yield pa.record_batch([ids, pa.array(np.diff(piece.first), pa.int64()), *lists], names=["doc_id", "n_terms", "term", "tf"])
                row += piece.texts

    return count


class Best:
    """The ``k`` best documents of each question; equal scores go to the smaller id. Scores of 0 do not count."""

    def __init__(self, questions: int, k: int) -> None:
        self.score = np.zeros((questions, k), np.int64)
        self.id = np.full((questions, k), np.iinfo(np.int64).max)

    @property
    def least(self) -> np.ndarray:
        """The score that a document must reach to be among the best."""
        return np.maximum(self.score[:, -1], 1)

    def offer(self, questions: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each of the questions and a column for each of the ids."""
        better = (scores >= self.least[questions, None]).any(axis=1)
        questions = questions[better]
        scores = np.concatenate([self.score[questions], scores[better]], axis=1)
        ids = np.concatenate([self.id[questions], np.broadcast_to(ids, (len(questions), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.score.shape[1]]
        self.score[questions], self.id[questions] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _leaves(near: np.ndarray, members: np.ndarray) -> list:
    """A tree of nested pairs whose leaves are arrays of near documents."""
    if len(members) <= LEAF:
        return members
    far = lambda point: ((near[members] - point) ** 2).sum(axis=1)
    left = far(near[members[far(near[members].mean(axis=0)).argmax()]])
    right = far(near[members[left.argmax()]])
    order = np.argsort(left - right, kind="stable")
    cut = int(np.clip((left < right).sum(), len(members) // 8, len(members) - len(members) // 8))
    return [_leaves(near, members[order[:cut]]), _leaves(near, members[order[cut:]])]


def search(vectors: np.ndarray, near: np.ndarray, ids: np.ndarray, weights: np.ndarray, best: Best) -> int:
    """Offers the best documents to each question and returns how many pairs were scored.

    ``vectors`` (document x term) and ``weights`` (term x question) hold whole
    numbers that are not negative; ``near`` places documents for the tree.
    """
    nodes, reach = [], []  # children or members, and centroid plus radii

    def add(part) -> int:
        if isinstance(part, list):
            children = [add(p) for p in part]
            nodes.append((children, None))
            reach.append(np.maximum(reach[children[0]], reach[children[1]]))
        else:
            centre = vectors[part].mean(axis=0)
            radius = (vectors[part] - centre).max(axis=0)
            nodes.append((None, part))
            reach.append(centre + radius)
        return len(nodes) - 1

    root = add(_leaves(near, np.arange(len(vectors))))
    # A sum of n products that are not negative is off by less than n + 4 roundings, whatever their order.
    slack = 1 + (vectors.shape[1] + 4) * 2.0**-23
    bound = (np.stack(reach) @ weights.astype(np.float32)) * slack
    exact = np.float64 if weights.sum(axis=0).max(initial=0) * float(vectors.max(initial=0)) < 2**53 else np.int64
    todo, scored = [(-float(bound[root].max()), root)], 0
    while todo:
        _, node = heapq.heappop(todo)
        open_for = np.flatnonzero(bound[node] >= best.least)
        if not len(open_for):
            continue
        children, members = nodes[node]
        if children:
            for child in children:
                heapq.heappush(todo, (-float(bound[child, open_for].max()), child))
            continue
        used = np.flatnonzero(reach[node])
        scores = vectors[np.ix_(members, used)].astype(exact) @ weights[np.ix_(used, open_for)].astype(exact)
        best.offer(open_for, scores.T.astype(np.int64), ids[members])
        scored += scores.size
    return scored


def _rank(batches: Iterator[pd.DataFrame], weights: np.ndarray, n_docs: int, n_all: int, k: int) -> Iterator[pd.DataFrame]:
    terms, best = len(weights), Best(weights.shape[1], k)
    size = max(LEAF, CELLS // max(1, terms))
    for batch in batches:
        for at in range(0, len(batch), size):
            part = batch.iloc[at : at + size]
            lengths = part["term"].map(len).to_numpy()
            row = np.repeat(np.arange(len(part)), lengths)
            term, tf = np.concatenate(part["term"].to_numpy()), np.concatenate(part["tf"].to_numpy())
            long = 75 + (25 * part["n_terms"].to_numpy() * n_docs) // max(1, n_all)
            strength = (10**9 * tf) // (1000 * tf + 12 * long[row])
            vectors = np.zeros((len(part), terms), np.float32)  # at most a million: exact
            vectors[row, term] = strength
            near = np.bincount(row * FOLDS + term % FOLDS, strength, len(part) * FOLDS).reshape(-1, FOLDS).astype(np.float32)
            search(vectors, near, part["doc_id"].to_numpy(), weights, best)
    question, place = np.nonzero(best.score)
    yield pd.DataFrame({"question": question, "doc_id": best.id[question, place], "score": best.score[question, place]})


def rank_documents(docs: DataFrame, questions: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: the ``k`` best documents for each question.

    Terms are the longest runs of ASCII letters, digits and characters beyond
    ASCII, A-Z lower-cased. A term's weight grows with its rarity among the
    documents that have terms, its strength in a document with its count and
    against the document's length; a score sums weight times strength over
    the question's terms, repeats included. Scores are whole numbers above 0,
    and equal ones go to the smaller ``doc_id``.

    Every row counts as a document or question of its own. Null and empty
    texts have no terms, match nothing and are no documents in the counts;
    rows with a null ``doc_id`` are counted but not returned. Questions are
    searched a bounded number at a time, each time over all documents.
    """
    sized = questions.select("item_id", "text").where(F.length("text") > 0)
    most = sized.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    blocks = max(1, -(-most[0] // QUESTIONS), -(-(most[1] or 0) // QUESTION_BYTES))
    kind = questions.schema["item_id"].dataType
    parts = []
    for block in range(blocks):
        rows = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        asked = _questions(rows)
        if len(asked.terms):
            parts.append(_search_all(docs, asked, k, kind))
    if not parts:
        return docs.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id bigint, score bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _search_all(docs: DataFrame, asked: _Questions, k: int, kind: DataType) -> DataFrame:
    spark = docs.sparkSession
    path = f"{work_root(spark)}/tracktally/terms/{uuid.uuid4().hex}"
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_vectors(asked.terms), _VECTOR).write.parquet(path)
    vectors = spark.read.schema(_VECTOR).parquet(path)
    n_docs, n_all = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("term").alias("term")).groupBy("term").count().collect())  # a row for each term of the questions
    rarity = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(asked.terms))]
    weights = asked.counts * np.array(rarity, np.int64)[:, None]

    found = vectors.where(F.col("doc_id").isNotNull() & (F.size("term") > 0)).mapInPandas(
        lambda batches: _rank(batches, weights, n_docs, n_all, k), "question int, doc_id bigint, score bigint"
    )
    names = spark.createDataFrame(list(enumerate(asked.ids)), f"question int, item_id {kind.simpleString()}")
    place = F.row_number().over(Window.partitionBy("question").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", place).where(F.col("rank") <= k)
    return best.join(F.broadcast(names), "question").select("item_id", "rank", "doc_id", "score")  # at most QUESTIONS names

