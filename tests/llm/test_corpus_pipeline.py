"""All stages of the corpus pipeline over a small folder of made-up documents."""

import os
import random

import pyarrow as pa
import sentencepiece

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice(("ba", "ke", "li", "mo", "nu", "ter", "san")) for _ in range(rng.randrange(1, 5)))
    clean = {i: " ".join(word() for _ in range(120)) for i in range(40)}
    key = "password = hunter2222"  # made up for this test
    clean[3] += f" {key} end"
    copies = {100 + i: clean[i] + " more" for i in range(5)}
    repetitive = {200: "buy this now and save a lot today " * 40}
    texts = clean | copies | repetitive
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert {r.doc_id for r in out} == set(clean)
    for r in out:
        assert r.piece_ids == library.encode(r.text)
        assert r.text == clean[r.doc_id] if r.doc_id != 3 else "hunter2222" not in r.text


def test_stages_send_texts_to_python_in_small_batches(spark, tmp_path, monkeypatch):
    spark.range(0, 3000, 1, 1).selectExpr("id doc_id", "'made up' text").write.parquet(f"{tmp_path}/documents.parquet")
    rows = lambda batches: (pa.record_batch({"rows": pa.array([b.num_rows])}) for b in batches)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("batches", lambda spark, docs, folder: docs.mapInArrow(rows, "rows long"))])
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    sizes = [r.rows for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 1000
    assert spark.conf.get(setting) == before
