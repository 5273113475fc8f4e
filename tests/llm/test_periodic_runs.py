"""Periodic runs against a search over every start and period. All texts are made up for the tests."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tracktally.llm import periodic_runs
from tracktally.llm.words import mix


def _plain(words):
    """Every run, by trying all periods from the smallest."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def _words(rng):
    """Random words with loops, loops of loops, and loops that end in the middle of a period."""
    alphabet = rng.choice([1, 2, 3, 50, 10_000])
    out = [rng.randrange(alphabet) for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(4)):
        unit = [rng.randrange(alphabet) for _ in range(rng.choice([1, 2, 5, 15, 16, 17, 31, 32, 40, 75, 130]))]
        if rng.random() < 0.4:
            unit = (unit[: rng.randrange(1, 9)] * 40)[: rng.randrange(10, 90)] + unit
        size = int(len(unit) * rng.choice([1.5, 2.9, 3, 3.1, 4.5]))
        out += (unit * 5)[:size] + [rng.randrange(alphabet) for _ in range(rng.randrange(30))]
    return out


def test_runs_equal_those_of_a_full_search():
    rng = random.Random(1)
    some = 0
    for _ in range(500):
        words = _words(rng)
        want = _plain(words)
        got = periodic_runs.find_runs(mix(np.array(words, np.uint64)))
        assert [tuple(r) for r in got.tolist()] == want, words
        some += len(want)
    assert some > 300


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "one", " é  漢字\tx ", "la " * 24, "la " * 23, "x" * 300_000, " ".join(f"w{i % 9000}" for i in range(60_000))]
    texts += [rng.choice(["", " "]) + "".join(f"w{w}" + rng.choice([" ", "\n", "  "]) for w in _words(rng)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts + texts)], "doc_id long, text string, runs string").repartition(3)
    rows = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("m")).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id % len(texts)] or "")
        want = [(0, 60_000, 9000)] if len(words) == 60_000 else _plain(words)
        dropped = {j for s, n, q in want for j in range(s + q, s + n)}
        assert [tuple(r) for r in row.m.runs] == want
        assert row.m.collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped)
        assert row.m.n_words == len(words)
    assert docs.limit(0).select(periodic_runs.periodic_runs(F.col("text"))).count() == 0
