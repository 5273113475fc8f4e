"""Ranked lexical search against scores of all pairs. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tracktally.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _plain(docs, questions, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, n_all = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in questions:
        scores = []
        for i, c in counts:
            n = sum(c.values())
            m = 75 + (25 * n * n_docs) // n_all if n else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out[item] = [(i, -s) for s, i in sorted(scores)[:k]]
    return {i: v for i, v in out.items() if v}


def test_best_documents_equal_those_of_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    words = ["Été", "x1", "ÀB", "漢字", "the"] + [f"w{i}" for i in range(300)]
    pick = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), 304)] for _ in range(n))
    docs = [(i, pick(rng.choice([1, 5, 40, 90]))) for i in range(900)] + [(900, None), (901, ""), (902, "?! --"), (None, pick(40)), (903, "the " * 50_000 + "w7")]
    docs += docs[:40] + [(2000 + i, docs[3][1]) for i in range(30)]  # repeated rows and ties
    questions = [(i, pick(rng.choice([1, 3, 30]))) for i in range(25)] + [(90, None), (91, ""), (92, "nowhere"), (93, "THE the w7,w7"), (94, docs[3][1])]
    monkeypatch.setattr(lexical_search, "QUESTIONS", 12)
    monkeypatch.setattr(lexical_search, "CELLS", 1 << 15)
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, n_terms int").repartition(3)
    asked = spark.createDataFrame(questions, "item_id int, text string")
    got = {}
    for r in lexical_search.rank_documents(table, asked, 7).orderBy("item_id", "rank").collect():
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    assert got == _plain(docs, questions, 7)
    assert lexical_search.rank_documents(table.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(table, asked.where(F.col("item_id") > 1000)).count() == 0


def test_the_tree_drops_documents_on_other_subjects():
    rng = np.random.default_rng(2)
    vectors = np.zeros((2048, 400), np.float32)
    for i in range(len(vectors)):  # eight subjects with fifty terms each
        vectors[i, rng.choice(50, 20, replace=False) + 50 * (i % 8)] = rng.integers(1, 10**6, 20)
    weights = np.zeros((400, 16), np.int64)
    for i in range(16):
        weights[rng.choice(50, 12, replace=False) + 50 * (i % 8), i] = rng.integers(1, 9000, 12)
    best = lexical_search.Best(16, 5)
    scored = lexical_search.search(vectors, vectors, np.arange(2048), weights, best)
    assert scored < 0.5 * 2048 * 16
    want = np.sort(vectors.astype(np.int64) @ weights, axis=0)[::-1][:5].T
    assert (best.score == want).all()
