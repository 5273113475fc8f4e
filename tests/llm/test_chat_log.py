"""Chat logs replayed and rendered, against a plain replay. All events and texts are made up for the tests."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from tracktally.llm import chat_log

PARTS = ["</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|turn|>", "<|text|>", "<|end|>", "<s>", "\\", "<", "[", "|>", "ok", " ", "\n", "é漢", "<\\s>", "<\\\\|end|>", "$1"]


def _text(rng):
    return "".join(rng.choice(PARTS) for _ in range(rng.randrange(9)))


def test_escaped_texts_hold_no_control_token_and_read_back(spark):
    rng = random.Random(4)
    texts = sorted({_text(rng) for _ in range(4000)})
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat_log.escape(F.col("t")).alias("e")).withColumn("u", chat_log.unescape(F.col("e"))).collect()
    assert all(r.t == r.u for r in rows)
    assert len({r.e for r in rows}) == len(texts)
    assert not any(p in r.e for r in rows for p in PARTS[:9])


def test_final_messages_and_their_training_text(spark):
    rng = random.Random(5)
    events = []
    for conv in [None, *range(30)]:
        for message in range(rng.randrange(1, 7)):
            role = rng.choice(["user", "assistant", "system", None, "a<|text|>b"])
            for seq in range(rng.randrange(1, 8)):
                events.append((conv, message, seq, rng.choice(["delta", "delta", "delta", "edit", "regenerate", None]), role if seq != 1 else None, rng.choice([None, _text(rng), _text(rng)])))
    events.append((99, 0, 0, "delta", "assistant", "long " * 100_000))
    want = {}
    for conv, log in groupby(events, key=lambda e: e[0]):
        turns, learnt = "", ""
        for _, part in groupby(log, key=lambda e: e[1]):
            text, role = "", None
            for _, _, _, kind, by, piece in part:
                role = by if role is None else role
                text = (piece or "") if kind in ("edit", "regenerate") else text + (piece or "")
            turns += f"{role or ''}\n{text}\n"
            learnt += text if role == "assistant" else ""
        want[conv] = (hashlib.sha256(turns.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    rng.shuffle(events)
    log = spark.createDataFrame([(*e, "clash") for e in events + events[:40]], "conv_id long, message int, seq int, kind string, role string, text string, formatted string")
    rendered = chat_log.render(chat_log.replay(log))
    got = {r.conv_id: r for r in chat_log.digests(rendered).collect()}
    assert {c: (r.turns_sha256, r.loss_chars, r.loss_sha256) for c, r in got.items()} == want
    parts = {}
    for r in rendered.orderBy("conv_id", "message").collect():
        parts[r.conv_id] = parts.get(r.conv_id, "") + r.formatted
    assert {c: (len(t), t.count("<|turn|>")) for c, t in parts.items()} == {c: (r.formatted_chars, r.n_turns) for c, r in got.items()}
    assert chat_log.digests(chat_log.render(chat_log.replay(log.limit(0)))).count() == 0
