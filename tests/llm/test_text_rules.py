"""Repetition rules, secret scans and the quality model against plain versions. All texts are made up for the tests."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tracktally.llm import quality_model, repetition, secret_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE = "one two three four five six seven eight nine ten"
TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "é ß 漢字 x | # <>",
    "\n".join([LINE, "other words", LINE, "", "", LINE]),
    " ".join(f"w{i}" for i in range(60)),
    " ".join(f"w{i % 9}" for i in range(60)),
    " ".join(f"w{i}" for i in range(30_000)) + " " + LINE + " x " + LINE,
]


def _plain(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = set()
    for i in range(len(words) - 7):
        if windows[tuple(words[i : i + 8])] > 1:
            inside.update(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside), failed


def test_repetition_measures(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, kept string")
    rows = docs.select("doc_id", repetition.repetition(F.col("text")).alias("m")).select("doc_id", "m.*").collect()
    for r in rows:
        assert _plain(TEXTS[r.doc_id]) == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert not (r.base_failed and r.kept)
    assert repetition.drop_repetitive(docs).columns == docs.columns
    assert {r.doc_id for r in repetition.drop_repetitive(docs).collect()} == {6, 8}
    assert repetition.drop_repetitive(docs.limit(0)).count() == 0


def test_secrets(spark):
    # Credentials invented for this test.
    random = "Zk9Qw3Lx7Vb2Nm5Rt8Yp1Gh4"
    texts = [None, "", 'é Password = "hunter22" x', "secret=token: abcdef", "AKIA" + "A1" * 9, "f0" * 12, f"see {random} here", "see InternationalisationOfWords/and/more here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.m for r in docs.select("doc_id", secret_spans.secrets(F.col("text")).alias("m")).collect()}
    assert [rows[i].spans for i in range(8)] == ["", "", "assign:2:22", "", "access:0:22", "hex:0:24", "entropy:4:28", ""]
    assert rows[0].base_sha256 == rows[6].base_sha256
    clean = {r.doc_id: r for r in secret_spans.redact_secrets(docs.withColumn("n_chars", F.lit(0).cast("long"))).collect()}
    assert clean[6].text == "see [entropy removed] here" and clean[6].n_chars == 26
    assert clean[0].text is None and clean[7].text == texts[7]


def test_short_keys_with_separators_are_measured():
    # Keys invented for this test: no letters and digits in a row reach 20.
    allowed = re.compile("|".join(f"(?:{p})" for p in secret_spans.ALLOWED))
    for key in ("Zk9Qw3Lx7V-2Nm5Rt8Yp", "Zk9Qw3Lx7V_2Nm5Rt8Yp1", "Zk9Qw3L-7Vb2Nm_Rt8Yp1G", "Zk9Qw3Lx7Vb+Nm5Rt8/p1Gh"):
        assert secret_spans.find_spans(f"see {key} here", allowed) == [(4, 4 + len(key), "entropy")]
    for words in ("_remove_unsupported_archs", "/modules/source/connection"):
        assert secret_spans.find_spans(f"see {words} here", allowed) == []


def test_what_known_forms_leave_is_measured_and_names_are_left_alone():
    # Keys and names invented for this test.
    allowed = re.compile("|".join(f"(?:{p})" for p in secret_spans.ALLOWED))
    key = "Zk9Qw3Lx7Vb2Nm5Rt8Yp1Gh4"
    text = f"https://x.org/blob/{key}/token=abcdef/{key}"
    found = secret_spans.find_spans(text, allowed)
    covered = {i for start, end, _ in found for i in range(start, end)}
    assert [kind for _, _, kind in found] == ["entropy", "assign"]
    assert all(i in covered for at in (m.start() for m in re.finditer(key, text)) for i in range(at, at + len(key)))
    for name in (
        "AbstractSingletonProxyFactoryBean",
        "ThisIsALongHeadingInCamelCase",
        "src/main/java/com/example/UserAccountServiceImpl",
        "wp-content/uploads/IMG20190512_WA0003",
        "Donaudampfschifffahrtsgesellschaft",
    ):
        assert secret_spans.find_spans(name, allowed) == [], name
    assert secret_spans.find_spans("qzjxkvwpbmtrhgfdncls", allowed) == [(0, 20, "entropy")]
    for hard in ("aB" * 50_000 + "!", "ab" * 50_000 + "1-", "a-" * 50_000 + "+.", "A1" * 50_000):  # no pattern may take long on these
        secret_spans.find_spans(hard, allowed)


def test_base_spans_of_random_texts():
    rng = np.random.default_rng(6)
    allowed = re.compile("|".join(f"(?:{p})" for p in secret_spans.ALLOWED))
    parts = ["password", "Api_Key", "token", '"', "'", " ", "=", ":", "abcdef", "x1", "AKIA", "A1B2" * 4, "f0" * 12, "é", "\n", "-"]
    base = (
        ("assign", r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]|[Tt][Oo][Kk][Ee][Nn])[\"']?[ ]*[:=][ ]*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
        ("access", r"(AKIA[A-Z0-9]+)", 20),
        ("hex", r"([0-9a-f]+)", 24),
    )
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(1, 12)))
        want = [(m.start(), kind, m.end()) for kind, form, least in base for m in re.finditer(form, text) if len(m[1]) >= least]
        got = [(start, kind, end) for start, end, kind in secret_spans.find_spans(text, allowed) if kind != "entropy"]
        assert sorted(got) == sorted(want), text


def test_window_entropy_by_counts():
    text = "aaaaaaaaaabcdefghijklmnop"
    for window in (4, 10, 16):
        parts = [text[i : i + window] for i in range(len(text) - window + 1)]
        best = max(-sum(c / window * np.log2(c / window) for c in Counter(p).values()) for p in parts)
        assert secret_spans.window_entropy_reaches(text, window, best - 1e-6)
        assert not secret_spans.window_entropy_reaches(text, window, best + 1e-3)


def test_quality_model_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = quality_model.fit(docs, labels)
    known = docs.join(labels, "doc_id").where(quality_model.held_out(F.col("doc_id")))
    right = (quality_model.quality_score(spark, model, F.col("text")) >= 0.7) == (F.col("quality") == 1)
    assert known.agg(F.avg(right.cast("int"))).first()[0] > 0.95


def test_quality_score_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000), (4, "x" * 200_000)], "doc_id long, text string")
    model = quality_model.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scores = [r[0] for r in docs.orderBy("doc_id").select(quality_model.quality_score(spark, model, F.col("text"))).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and scores[2] == scores[3]
