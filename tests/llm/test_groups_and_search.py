"""Near duplicates, components, vector search and URL rules against brute force, on small made-up rows."""

import random
import tracemalloc

import numpy as np
import pytest

from tracktally.llm import jaccard_join, url_rules, vector_search
from tracktally.llm.components import connected_components


def _components(nodes, linked):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates(spark, size, percent):
    rng = random.Random(size)
    base = [f"Word{i}" for i in range(90)]
    texts = [None, "", " ", "one two", "ONE two", "one", "two one"]
    for _ in range(40):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(30)}"
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    similar = lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, node string, _row int")
    got = {r.doc_id: r for r in jaccard_join.near_duplicates(docs, size, percent).collect()}
    want = _components(range(len(texts)), similar)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
    kept = jaccard_join.drop_near_duplicates(docs.union(docs), size, percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_texts_are_compared_without_a_shuffle_of_all_texts(spark, capsys, monkeypatch):
    # Texts made up for this test: pairs of near copies.
    texts = [" ".join(f"{i // 2}w{k}" for k in range(i % 2, 60)) for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plans, links = [], jaccard_join._links

    def explained(*args):
        found = links(*args)
        found.explain(mode="formatted")
        plans.append(capsys.readouterr().out)
        return found

    monkeypatch.setattr(jaccard_join, "_links", explained)
    kept = jaccard_join.drop_near_duplicates(docs, size=3, percent=90)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4, 6]
    steps = [step for plan in plans for step in plan.split("\n\n") if "Exchange" in step.split("\n")[0]]
    assert steps and not [step for step in steps if "text#" in step]


def test_only_texts_that_may_be_similar_are_sent(spark, monkeypatch):
    # Texts made up for this test: each shares one half with the text before it, the other with the one after it. The last is a near copy.
    half = [" ".join(f"{i}x{k}" for k in range(1000)) for i in range(6)]
    texts = [f"{half[i]} {half[(i + 1) % 6]}" for i in range(6)]
    texts += [texts[0] + " end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sent, segments = [], jaccard_join._segments

    def counted(*args):
        found = segments(*args)
        sent.append(found.select("node").distinct().count())
        return found

    monkeypatch.setattr(jaccard_join, "_segments", counted)
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs, size=3, percent=90).collect()}
    assert got == {i: i % 6 for i in range(7)}
    assert sum(sent) == 2


def test_few_marked_hashes_take_little_memory(spark):
    hashes = spark.range(1000).selectExpr("xxhash64(id) hash")
    tracemalloc.start()
    try:
        marks = jaccard_join._marks(hashes)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 4 << 20
    marked = lambda numbers: jaccard_join._marked(marks, np.array([r.hash for r in numbers.selectExpr("xxhash64(id) hash").collect()]))
    assert marked(spark.range(1000)).all() and marked(spark.range(1000, 11000)).mean() < 0.01


def test_more_partitions_take_no_more_jobs(spark):
    docs = spark.createDataFrame([("a b c d",)], "text string")
    settings = {"spark.sql.shuffle.partitions": "", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    jobs = []
    try:
        for partitions in ("2", "40"):
            for name, value in settings.items():
                spark.conf.set(name, value or partitions)
            spark.sparkContext.setJobGroup(f"{partitions} partitions", "")
            jaccard_join._marks(spark.range(50000).selectExpr("xxhash64(id) hash"))
            jaccard_join._global_order(docs, "text", 3)
            jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{partitions} partitions")))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    assert jobs[0] == jobs[1] < 12


def test_sketches_never_differ_more_than_the_sets():
    rng = np.random.default_rng(4)
    for size in (1, 40, 300, 5000):
        one = rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
        for other in (one[: size // 2 + 1], np.append(one, one[: size // 9] + np.uint64(1)), one // np.uint64(1 << 20)):
            sets = [np.unique(one), np.unique(other)]
            a, b = (jaccard_join._sketches(np.zeros(len(s), np.int64), s, np.array([len(s)]))[0].as_py() for s in sets)
            assert jaccard_join._least_difference(a, b) <= len(np.setxor1d(*sets))


def test_one_document_of_each_group_stays(spark):
    # Texts made up for this test: near copies without an id, near copies that share one, and two texts without words.
    words = [" ".join(f"{name}{i}" for i in range(80)) for name in ("a", "b", "c")]
    rows = [(None, words[0]), (None, words[0] + " end"), (7, words[1]), (7, words[1] + " end"), (None, words[2]), (9, words[2] + " end"), (1, ""), (2, "")]
    kept = jaccard_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text[:1], r.doc_id or 0) for r in kept) == [("", 1), ("", 2), ("a", 0), ("b", 7), ("c", 9)]


def test_connected_components(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(40)] + [(7, 7), (None, 3)]
    nodes = sorted({n for e in edges if None not in e for n in e})
    both = {e for e in edges if None not in e}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == _components(nodes, lambda a, b: (a, b) in both)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vector_search(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-200, 200, (8, 12))
    vectors = [(i, [float(x) for x in centres[i % 8] + rng.integers(-9, 9, 12)]) for i in range(900)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(7)]  # ties
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 12), (None, vectors[1][1])]
    data = spark.createDataFrame(vectors + odd, "vec_id long, vector array<double>")
    got = {}
    for r in vector_search.top_k(data.where("vec_id % 50 = 0"), data.union(data), 5).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for i, v in (x for x in vectors if x[0] % 50 == 0):
        scores = sorted((-int(np.dot(v, w)), j) for j, w in vectors if j != i)[:5]
        assert got[i] == [(j, -s) for s, j in scores]
    assert set(got) == {i for i, _ in vectors if i % 50 == 0}


def test_vectors_of_one_id_take_one_place():
    ids, data = np.array([5] * 5 + [6, 7, 8, 9]), np.array([[float(x)] for x in (90, 91, 92, 93, 94, 4, 3, 2, 1)])
    score, found = vector_search.search(np.array([1]), np.array([[1.0]]), ids, data, 4)
    assert found.tolist() == [[5, 6, 7, 8]] and score.tolist() == [[94, 4, 3, 2]]


def test_clustered_vectors_are_mostly_skipped(monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.integers(-2000, 2000, (20, 16))
    data = (centres[np.arange(4000) % 20] + rng.integers(-9, 9, (4000, 16))).astype(float)
    scored, offer = [], vector_search._Best.offer
    monkeypatch.setattr(vector_search._Best, "offer", lambda best, q, scores, ids: (scored.append(scores.size), offer(best, q, scores, ids)))
    ids = np.arange(4000)
    score, _ = vector_search.search(ids[::4], data[::4], ids, data, 5)
    full = data[::4] @ data.T
    full[np.arange(1000), ids[::4]] = -np.inf
    assert (score == -np.sort(-full, axis=1)[:, :5]).all()
    assert sum(scored) < 0.5 * full.size, sum(scored) / full.size


def test_url_rules(spark):
    link = '<html><LINK rel="canonical" href="{}"></html>'.format
    pages = [
        (1, "http://A.example.com/en/x?q=1", None),
        (2, "https://www.example.com/en/x", ""),
        (3, "http://spam.net/fr/1", ""),
        (4, "http://mirror.org/1", link("http://spam.net/fr/1")),
        (5, "http://other.org/2", '<meta http-equiv="refresh" content="0; url=http://mirror.org/1">'),
        (6, "http://shop.com/a", ""),
        (7, "http://both.org/3", link("http://spam.net/es/9")),
        (8, "http://both.org/3", link("http://shop.com/b")),
        (9, None, link("http://spam.net/es/9")),
        (10, "no scheme", ""),
        (11, "http://spam.net", ""),
    ]
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block"),
        2: ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        3: ("spam.net", "/fr/1", "net/fr/", "block"),
        4: ("mirror.org", "/1", None, "block"),
        5: ("other.org", "/2", None, "block"),
        6: ("shop.com", "/a", "com/", "allow"),
        7: ("both.org", "/3", None, "allow"),
        8: ("both.org", "/3", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("", "", None, "allow"),
        11: ("spam.net", "", None, "allow"),
    }
