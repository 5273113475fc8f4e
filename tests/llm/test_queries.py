"""Published corpus queries over a small folder, against plain versions of what they count."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tracktally.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Credentials made up for these tests.
PARTS = ["password = hunter22", "API_KEY: 'abc'", "Secret=\"q/9+x_Z.\"", "token=token=abcdef", "AKIA" + "Q7" * 9, "AKIAQ7", "0a1b" * 7, "xx" + "f0" * 12 + "G", "é", "#tag", "<b>", "\n", "\n\n", "\t", "same line\n", "one two three four five six seven eight nine"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    texts = [None, "", " \n", *(" ".join(rng.choices(PARTS, k=rng.randrange(1, 25))) for _ in range(300))]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path, {i: t or "" for i, t in enumerate(texts)}


def test_repetition_rules(spark, folder):
    path, texts = folder
    rows = queries.repetition_rules(spark, path).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_secrets(spark, folder):
    path, texts = folder
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rows = queries.secrets(spark, path).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        text = texts[r.doc_id]
        found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds, spans = Counter(k for _, k, _ in found), [s for _, _, s in sorted(found)]
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds[0], kinds[1], kinds[2])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r.spans.split(",")) | {""}


def test_token_files(spark, folder):
    from tokenizers import Tokenizer

    path, texts = folder
    tokenizer, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    rows = {r.doc_id: r for r in queries.token_files(spark, path).collect()}
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, queries.END_ID]
        r = rows[doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
