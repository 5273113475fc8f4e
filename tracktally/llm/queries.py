"""Corpus jobs over a delivery folder: each takes (spark, folder) and covers its whole tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally.llm import jaccard_join, lexical_search, mixing, piece_lattice, quality_model, repetition, secret_spans, sharding, token_store, url_rules, vector_search
from tracktally.session import work_root

#: The id that ends a document in written token files.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", repetition.repetition(F.col("text")).alias("m")).select("doc_id", "m.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "dup_line_share", *[f"dup_{n}_gram_share" for n in repetition.MAX_COVERAGE]
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", secret_spans.secrets(F.col("text")).alias("m")).select("doc_id", "m.*")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_entropy")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product of whole numbers, of every fiftieth vector."""
    vector = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double")))
    data = _table(spark, folder, "embeddings").select("vec_id", vector.alias("vector"))
    return vector_search.top_k(data.where("vec_id % 50 = 0"), data, k=5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learnt quality of every document, and whether its label was held out from learning."""
    docs = _table(spark, folder, "documents")
    model = quality_model.fit(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), quality_model.quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by nine tenths or more."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"), size=3, percent=90).drop("row", "group")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by its own rule or an alias's."""
    return url_rules.judge_urls(_table(spark, folder, "pages"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    mix = mixing.with_copies(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to a new store and returns each one's place and checksum from it."""
    path = f"{work_root(spark)}/tracktally/tokens/{uuid.uuid4().hex}"
    token_store.write_tokens(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document; ``piece_lattice.decode`` turns them back into its text."""
    pieces = piece_lattice.Pieces(_tokenizer("piece_bpe_32k.model"))
    coded = piece_lattice.encode(_table(spark, folder, "documents").select("doc_id", "text"), pieces)
    return coded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their words."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)
