"""Mixing sources to target weights by Pareto order sampling.

A source's target is spread over its documents as an expected number of
copies. The whole part of it is certain. For the fraction, a document's
inclusion probability, documents are ranked by random odds divided by their
inclusion odds, and the lowest ranks are taken until the source's remaining
words are reached: a sample of fixed size with unequal probabilities.

Only sums by source, size class and rank range are gathered. The last rank
taken is found exactly in two steps, first its range, then its place within
it, so no task sees all documents of a large source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracktally.llm.words import WORD_PATTERN

#: Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (5, 2, 1)
#: Words in the mix as a share of all words, and the most copies of a document.
SHARE = 1.5
MOST_COPIES = 2
#: Documents are grouped by the number of binary digits of their size, up to this many.
CLASSES = 63
#: Ranges of ranks per source.
RANGES = 4096
#: Most sources whose plans, of about a kilobyte each, are sent to every task. With more, documents are dealt by source.
SENT_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _filled(table: DataFrame, by: list[str], amount: str, weight: str, cap: str, budget: str) -> DataFrame:
    """Adds ``amount``: the budget of each group shared by weight, where no row exceeds its cap.

    The excess of capped rows is shared among the others by weight, until none is above.
    """
    rows = Window.partitionBy(*by).orderBy(F.try_divide(cap, weight), cap)
    before = F.coalesce(F.sum(cap).over(rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum(weight).over(rows.rowsBetween(0, Window.unboundedFollowing))
    full = (F.col(weight) == 0) | (before + rest * F.try_divide(cap, weight) <= F.col(budget))
    table = table.withColumn("_full", full)
    group = Window.partitionBy(*by)
    left = F.col(budget) - F.sum(F.when(F.col("_full"), F.col(cap)).otherwise(0)).over(group)
    level = F.try_divide(left, F.sum(F.when(F.col("_full"), 0).otherwise(F.col(weight))).over(group))
    return table.withColumn(amount, F.when(F.col("_full"), F.col(cap)).otherwise(level * F.col(weight))).drop("_full")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``."""
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    table = table.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int")))
    table = table.withColumn("_cap", F.col("source_size") * float(most)).withColumn("_all", F.lit(0))
    table = table.withColumn("_budget", F.sum("source_size").over(Window.partitionBy("_all")) * float(share))
    return _filled(table, ["_all"], "target", "_weight", "_cap", "_budget").select("source", "source_size", "target")


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    """Adds each document's size, size class and random odds."""
    digits = F.length(F.bin("_size")).cast("int")
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    docs = docs.withColumn("_size", word_count(F.col("text")))
    return docs.withColumn("_class", F.least(digits, F.lit(CLASSES))).withColumn("_odds", chance / (1 - chance))


def _rank(copies: str) -> Column:
    """Random odds over inclusion odds; null where nothing is left to chance."""
    part = F.col(copies) - F.floor(copies)
    return F.try_divide(F.col("_odds") * (1 - part), part)


def _plan(sized: DataFrame, weights: tuple, share: float, most: int) -> DataFrame:
    """For each source: its target, the copies expected of each size class, and the last rank taken."""
    targets = source_targets(sized.select("source", F.col("_size").alias("size")), weights, share, most)
    classes = sized.groupBy("source", "_class").agg(F.sum("_size").cast("double").alias("_sum"))
    classes = classes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    classes = classes.withColumn("_cap", F.col("_sum") * most).withColumn("_weight", F.col("_sum") * (1 + F.col("_class") / 8))
    classes = _filled(classes, ["source"], "_amount", "_weight", "_cap", "target")
    classes = classes.withColumn("_copies", F.least(F.coalesce(F.try_divide("_amount", "_sum"), F.lit(0.0)), F.lit(float(most))))
    part = F.col("_copies") - F.floor("_copies")
    by_class = F.map_from_entries(F.collect_list(F.struct("_class", "_copies")))
    plan = classes.groupBy("source", "source_size", "target").agg(by_class.alias("_copies_of"), F.sum(F.col("_sum") * part).alias("_extra"))
    plan = _sent(plan.withColumnRenamed("source", "_source"))

    ranked = sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_copies", F.col("_copies_of")[F.col("_class")])
    ranked = ranked.withColumn("_rank", _rank("_copies")).where("_rank is not null and _size > 0").withColumn("_range", F.floor(F.col("_rank") / (1 + F.col("_rank")) * RANGES))
    ranked = ranked.select("source", "_range", "_rank", "_size", "_extra")
    ranges = ranked.groupBy("source", "_range", "_extra").agg(F.sum("_size").alias("_sum"))
    upto = F.sum("_sum").over(Window.partitionBy("source").orderBy("_range"))
    last = ranges.withColumn("_before", upto - F.col("_sum")).where("_before <= _extra and _extra < _before + _sum").select(F.col("source").alias("_s"), F.col("_range").alias("_r"), "_before")
    inside = ranked.join(last, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
    upto = F.sum("_size").over(Window.partitionBy("source").orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0))
    # A document is taken if more than half of it fits.
    taken = F.when(F.col("_before") + upto - F.col("_size") / 2 <= F.col("_extra"), F.col("_rank"))
    cut = inside.withColumn("_taken", taken).groupBy("source", "_r").agg(F.max("_taken").alias("_taken"))
    cut = cut.select(F.col("source").alias("_s"), F.coalesce("_taken", F.col("_r") / (RANGES - F.col("_r")) * (1 - 1e-12)).alias("_last"))
    return _sent(plan.join(cut, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s", "_extra"))


def _sent(plan: DataFrame) -> DataFrame:
    """The stored plan, marked for broadcast if its size allows; documents then stay where they are."""
    plan = plan.checkpoint()
    return F.broadcast(plan) if plan.count() <= SENT_SOURCES else plan


def _with_plan(docs: DataFrame, weights: tuple, share: float, most: int, seed: int) -> DataFrame:
    """Each document as ``_doc``, with its size, its source's size and target, and its copies."""
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("_doc")  # apart from the columns of the plan
    measured = _measured(docs.select(whole, "doc_id", "text", "source"), seed).drop("doc_id", "text")
    plan = _plan(measured.select("source", "_size", "_class", "_odds").checkpoint(), weights, share, most)
    out = measured.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
    out = out.withColumn("_copies", F.col("_copies_of")[F.col("_class")])
    extra = F.coalesce(_rank("_copies") <= F.coalesce(F.col("_last"), F.lit(float("inf"))), F.lit(False))
    copies = F.when(F.col("_size") > 0, F.floor("_copies") + extra.cast("int")).otherwise(0).cast("int")
    return out.select("_doc", F.col("_size").alias("size"), "source_size", "target", copies.alias("copies"))


def with_copies(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """The documents with ``size`` (words), ``source_size``, ``target`` and ``copies``, the times the mix takes each.

    Together the sources get ``share`` of all words, by ``weights``, but none
    more than ``most`` times its own; what a capped source cannot take goes to
    the others. The choice depends on seed, id and text alone, so reruns agree,
    and rows with equal id and text share one fate. A null source is a source
    of its own; a null or empty text has no words and is never taken. Other
    columns are kept; own columns of the names above are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    return _with_plan(docs, weights, share, most, seed).select("_doc.*", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with all its own columns."""
    taken = _with_plan(docs, weights, share, most, seed)
    return taken.select("_doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("_doc.*")
