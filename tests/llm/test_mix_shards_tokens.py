"""Mixing, sharding, token files and piece encoding: laws and exact round trips on small made-up rows."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tracktally.llm import mixing, piece_lattice, sharding, token_store
from tracktally.llm.words import WORD_PATTERN
from tracktally.session import work_root

ODD = [(None, "no id", "b"), (3, None, None), (3, "", "a"), (3, "again", "a"), (3, "again", "a"), (-5, "x" * 70 + " ﬁ　é  y\n\n z ", "é")]


def _docs(spark, n=400):
    rng = random.Random(1)
    rows = [(100 + i, " ".join("Tionti, and the 12 <|endoftext|>".split() * rng.randrange(1, 30)), rng.choice("aaaab")) for i in range(n)]
    return spark.createDataFrame(ODD + rows, "doc_id long, text string, source string").withColumn("shard", F.lit("clash"))


def test_mix(spark):
    docs = _docs(spark)
    rows = mixing.with_copies(docs).collect()
    assert len(rows) == docs.count()
    by = defaultdict(list)
    for r in rows:
        assert r.copies <= 2 and r.size == len(re.findall(WORD_PATTERN, r.text or ""))
        by[r.source].append(r)
    total = sum(r.size for r in rows)
    assert abs(sum(g[0].target for g in by.values()) - 1.5 * total) < 1e-6 * total
    for group in by.values():
        assert group[0].target <= 2 * group[0].source_size
        assert abs(sum(r.size * r.copies for r in group) - group[0].target) <= 2 * max(r.size for r in group)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.with_copies(docs).collect()))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.with_copies(docs.limit(0)).count() == 0


def test_mix_leaves_documents_in_place_and_keeps_their_columns(spark, capsys):
    docs = _docs(spark).withColumns({c: F.lit("own") for c in ("_size", "_copies", "_class", "_copy", "copies", "size", "_doc")})
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.where("_size = 'own' and copies = 'own' and _doc = 'own'").count() == mixed.count() > 0
    capsys.readouterr()
    mixed.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_shards(spark):
    docs = _docs(spark, 3000)
    rows = sharding.assign_shards(docs, 6).collect()
    slots, size, where = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert len(rows) == docs.count() and set(slots) == set(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) < 1.1 * min(size.values())
    assert sharding.assign_shards(docs.limit(0), 6).count() == 0


def test_best_fit_decreasing():
    rng = random.Random(2)
    sizes = [rng.randrange(1, 60) for _ in range(300)]
    free, want = [], {}
    for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
        fits = [(room, b) for b, room in enumerate(free) if room >= sizes[i]]
        if not fits:
            free.append(100)
            fits = [(100, len(free) - 1)]
        want[i] = min(fits)[1]
        free[want[i]] -= sizes[i]
    assert sharding.best_fit_decreasing(sizes, 100) == [want[i] for i in range(300)]


def test_elias_fano():
    rng = np.random.default_rng(4)
    for values in ([], [0], [0, 0, 0], [5, 5, 2**40], rng.integers(0, 10**7, 3000)):
        values = np.sort(np.array(values, np.int64))
        code = token_store.elias_fano(values)
        assert token_store.select_all(code).tolist() == values.tolist()
        assert [token_store.select(code, i) for i in range(0, len(values), 7)] == values[::7].tolist()
    assert len(code) < 3000 * 16 / 8 + 200  # 14 bits a value and the directory


def test_token_files(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs, path = _docs(spark), f"{work_root(spark)}/test-{tmp_path.name}-{random.random()}"
    token_store.write_tokens(docs, path, file, 2)
    got = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    tokenizer, place = Tokenizer.from_file(file), 0
    want = defaultdict(list)
    for r in docs.collect():
        want[r.doc_id].append([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2])
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        want[r.doc_id].remove(ids)
        assert (r.start, r.n_tokens) == (place, len(ids))
        place += len(ids)
    assert not any(want.values())
    known = [r.doc_id for r in got if r.doc_id is not None]
    assert known == sorted(known)


def test_words_cut_by_the_pattern_get_the_tokenizers_ids():
    from tokenizers import Tokenizer

    rng = random.Random(6)
    parts = ["'s", "'RE", "'", "LL", "a", "B", "é", "É", "w\u030a", "9", "²", "-", "?..", "<|endoftext|>", " ", "\n", "\v", "\x1f", "\xa0", "中", "İ", "Ⱥ", "ſ", "\u0301", "🙂"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(5000))]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            definition = file.read()
        encoder, library = token_store._Encoder(definition), Tokenizer.from_str(definition)
        if name.startswith("byte"):  # keeps white space, so only its words can be compared
            assert not encoder.latin
            texts = ["".join(t.split()) for t in texts if t]
        ids, bounds = encoder.encode(pa.array(texts), 2)
        for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]


def test_piece_encoding_equals_the_library(spark):
    import sentencepiece

    pieces = piece_lattice.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.model)
    spaces = [(1, t, "a") for t in (" ", "a  ", " b" + " " * 90 + "c", "\n", " \n\n x\ty ", "日本語 と 😀😀", "Q9z" * 40, "\x00 end")]
    docs = _docs(spark, 20).drop("shard").union(spark.createDataFrame(spaces))
    coded = piece_lattice.encode(docs, pieces)
    rows = coded.withColumn("again", piece_lattice.decode(spark, pieces, F.col("piece_ids"))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.piece_ids == library.encode(r.text or "") and r.again == (r.text or "")
    bars = spark.createDataFrame([("a▁b ▁ c",), ("▁",)], "text string")  # the model's own sign for a space
    assert all(r.piece_ids == library.encode(r.text) for r in piece_lattice.encode(bars, pieces).collect())
    assert piece_lattice.encode(docs.limit(0), pieces).count() == 0


def test_best_scoring_path(spark):
    pieces = object.__new__(piece_lattice.Pieces)
    names = {"a": -2.5, "b": -2.0, "c": -3.0, "ab": -3.5, "bc": -2.2, "abc": -6.1, "ca": -4.0}
    pieces.rows = [(p, i + 1, s) for i, (p, s) in enumerate(names.items())]
    pieces.merges, pieces.first_byte, pieces.unknown = False, None, 0
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("abcx") for _ in range(rng.randrange(1, 9))) for _ in range(60)})

    def best(word):
        if not word:
            return 0.0, []
        edges = [(len(p), s, i) for p, i, s in pieces.rows if word.startswith(p)]
        edges += [(1, -6.1 - piece_lattice.UNKNOWN, 0)] if word[0] not in names else []
        return max((s + best(word[n:])[0], [i, *best(word[n:])[1]]) for n, s, i in edges)

    score = {i: s for _, i, s in pieces.rows} | {0: -6.1 - piece_lattice.UNKNOWN}
    frame = spark.createDataFrame([(0, w) for w in words], "bucket int, word string")
    for r in piece_lattice.encode_words(frame, pieces).collect():
        assert abs(sum(score[i] for i in r.ids) - best(r.word)[0]) < 1e-9
