"""A byte-level convolutional network that scores a text's quality, in numpy.

A text is cut into chunks that cover all of it; each filter looks at eight
bytes at a time, also across the end of a chunk. A filter's strongest response
in each chunk is kept, the chunks' responses are averaged, and a logistic
function of them is the probability of good quality.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tracktally.llm.words import pieces

#: Bytes that a filter sees, filters, bytes between two looks, and bytes in a chunk.
WIDTH, FILTERS, STRIDE, CHUNK = 8, 16, 2, 256
#: Most labelled documents of each class to learn from, and their longest text in bytes.
SAMPLE = 1500
SAMPLE_BYTES = 32_768
EPOCHS = 12

Model = dict[str, np.ndarray]


def chunks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of some texts, one a row with the bytes a filter sees beyond its end, and each chunk's text.

    Bytes after a text's end are 0. An empty text is one chunk.
    """
    length = np.diff(bounds)
    count = np.maximum(1, -(-length // CHUNK))
    owner = np.repeat(np.arange(len(length)), count)
    first = np.cumsum(count) - count
    start = bounds[owner] + (np.arange(len(owner)) - first[owner]) * CHUNK
    padded = np.concatenate([data, np.zeros(CHUNK + WIDTH, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH)[start]
    left = (bounds[owner + 1] - start)[:, None]
    return np.where(np.arange(CHUNK + WIDTH) < left, rows, 0), owner


def _responses(model: Model, rows: np.ndarray) -> np.ndarray:
    """Response of every filter at every look: chunk x look x filter."""
    total = np.take(model["filters"][0], rows[:, 0:CHUNK:STRIDE], axis=0)
    for k in range(1, WIDTH):
        total += np.take(model["filters"][k], rows[:, k : k + CHUNK : STRIDE], axis=0)
    return total


def score(model: Model, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probability of good quality of each text."""
    rows, owner = chunks(data, bounds)
    pooled = np.concatenate([np.maximum(0, _responses(model, rows[i : i + 512]).max(axis=1)) for i in range(0, len(rows), 512)])
    count = np.bincount(owner)
    mean = np.add.reduceat(pooled, np.cumsum(count) - count) / count[:, None]
    return 1 / (1 + np.exp(-(mean @ model["weights"] + model["bias"]).astype(float)))


def train(texts: list[bytes], labels: np.ndarray, share: float, seed: int = 0) -> Model:
    """Fits the filters by Adam on the logistic loss.

    ``share`` is the part of good texts among all labelled ones; the sample may hold another.
    """
    random = np.random.default_rng(seed)
    model = {
        "filters": random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        "weights": random.normal(0, 0.3, FILTERS).astype(np.float32),
        "bias": np.zeros(1, np.float32),
    }
    if not texts or labels.min() == labels.max():
        # One class alone teaches nothing but its share.
        model["weights"] *= 0
        model["bias"] += np.float32(np.log((share + 0.01) / (1.01 - share)))
        return model
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(texts))
        for i in range(0, len(order), 32):
            some = order[i : i + 32]
            step += 1
            gradient = _gradient(model, [texts[j] for j in some], labels[some])
            for k, g in gradient.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                model[k] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    good = labels.mean()
    model["bias"] += np.float32(np.log((share + 1e-6) / (1 - share + 1e-6)) - np.log(good / (1 - good)))
    return model


def _gradient(model: Model, texts: list[bytes], labels: np.ndarray) -> Model:
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    rows, owner = chunks(np.frombuffer(b"".join(texts), np.uint8), bounds)
    responses = _responses(model, rows)
    at = responses.argmax(axis=1)
    pooled = np.take_along_axis(responses, at[:, None], 1)[:, 0]
    count = np.bincount(owner)
    mean = np.add.reduceat(np.maximum(0, pooled), np.cumsum(count) - count) / count[:, None]
    error = (1 / (1 + np.exp(-(mean @ model["weights"] + model["bias"]))) - labels) / len(texts)
    back = (error / count)[owner][:, None] * model["weights"] * (pooled > 0)
    filters = np.zeros_like(model["filters"])
    for k in range(WIDTH):
        seen = np.take_along_axis(rows, at * STRIDE + k, 1)
        np.add.at(filters[k], (seen, np.arange(FILTERS)), back)
    return {"filters": filters, "weights": (error @ mean).astype(np.float32), "bias": np.array([error.sum()], np.float32)}


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learns from labelled documents that are not held out.

    Of each class the first ``SAMPLE`` ids by their hash are taken; those of
    their texts that have at most ``SAMPLE_BYTES`` bytes come to the driver.
    Rows without an id or a label of 0 or 1, and ids with both labels, teach
    nothing. Without any labels the model gives every text the same score.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id")))
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most").drop("most")
    share = labels.agg(F.avg("quality")).first()[0]
    bad, good = (labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(SAMPLE) for q in (0, 1))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= SAMPLE_BYTES)
    known = texts.join(F.broadcast(bad.union(good)), "doc_id").dropDuplicates(["doc_id"])  # at most 2 * SAMPLE ids
    rows = sorted(known.collect(), key=lambda r: r["doc_id"])
    return train([r["text"].encode() for r in rows], np.array([r["quality"] for r in rows], np.float32), 0.5 if share is None else share)


def quality_score(spark: SparkSession, model: Model, text: Column) -> Column:
    """The model's score of each text, from 0 to 1. A null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        scores = [score(shared.value, p.data, p.bounds) for p in pieces(texts)]
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return arrow_udf(run, "double")(text)
