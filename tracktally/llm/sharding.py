"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Documents with equal texts form a group and stay in one shard. Groups sorted
by size enter the shard with the tightest remaining capacity that holds them,
found in a balanced tree; the capacity is the smallest for which the given
number of shards is enough.

Packing is sequential, so it sees a bounded number of items at any input size:
groups larger than a small part of a shard by themselves, all others in
parcels made by hash. Only a group larger than a whole shard is divided.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parcels of small groups a shard, and as many of an eighth of their size to fill gaps.
#: A group is packed by itself if it is larger than a shard divided by this.
PARCELS = 256
#: Parts in which the rows of one item are numbered.
PARTS = 64


class _Bins:
    """A treap of (remaining capacity, bin), to find the tightest fit."""

    def __init__(self) -> None:
        self.root = None
        self.random = random.Random(1)

    def add(self, key: tuple[int, int]) -> None:
        low, high = self._split(self.root, key)
        self.root = self._merge(self._merge(low, (self.random.random(), key, None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the bin with the least remaining capacity of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            return None
        node = high
        while node[2]:
            node = node[2]
        _, high = self._split(high, (node[1][0], node[1][1] + 1))
        self.root = self._merge(low, high)
        return node[1]

    def _split(self, node, key):
        if node is None:
            return None, None
        weight, own, low, high = node
        if own < key:
            a, b = self._split(high, key)
            return (weight, own, low, a), b
        a, b = self._split(low, key)
        return a, (weight, own, b, high)

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[0] > b[0]:
            return (a[0], a[1], a[2], self._merge(a[3], b))
        return (b[0], b[1], self._merge(a, b[2]), b[3])


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item, in the order given; a bin is opened when none has room."""
    bins, opened, out = _Bins(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = bins.take_tightest(sizes[i])
        if found is None:
            found, opened = (capacity, opened), opened + 1
        out[i] = found[1]
        bins.add((found[0] - sizes[i], found[1]))
    return out


def pack(sizes: list[int], shards: int) -> list[int]:
    """Bins of the smallest capacity, to about a thousandth, for which ``shards`` are enough."""
    if not sizes:
        return []
    low, high = max(max(sizes), -(-sum(sizes) // shards)), max(sizes) + -(-sum(sizes) // shards)
    found = best_fit_decreasing(sizes, low)
    if max(found) < shards:
        return found
    while high - low > max(1, low // 2000):
        middle = (low + high) // 2
        bins = best_fit_decreasing(sizes, middle)
        low, high = (low, middle) if max(bins) < shards else (middle, high)
    return best_fit_decreasing(sizes, high)


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``size`` is the text's UTF-8 length plus 8 for its offset. Shards get
    nearly equal sizes; ``slot`` numbers a shard's documents from 0 without
    gaps, and ``text_crc32`` lets a reader verify them. A null text counts as
    empty. Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(1, total // shards)

    groups = rows.groupBy("group", "text_crc32").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > share // PARCELS)
    groups = groups.select("group", "text_crc32", (F.col("bytes") <= share).alias("whole"))  # at most shards * PARCELS rows
    rows = rows.join(F.broadcast(groups), ["group", "text_crc32"], "left")
    key = F.when(F.col("whole").isNull(), F.xxhash64("group", "text_crc32")).otherwise(F.xxhash64("doc_id", "group"))
    cells = shards * PARCELS
    parcel = F.pmod(key, F.lit(cells)) + F.when(F.pmod(F.shiftrightunsigned(key, 40), F.lit(9)) == 0, cells).otherwise(0)
    rows = rows.withColumn("item", F.when(F.col("whole"), F.struct("group", "text_crc32")).otherwise(F.struct(parcel.alias("group"), F.lit(-1).cast("long").alias("text_crc32"))))
    rows = rows.withColumn("part", F.when(F.col("whole"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).otherwise(0).cast("int"))

    parts = rows.groupBy("item", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).checkpoint()
    items = parts.groupBy("item").agg(F.sum("bytes").alias("bytes")).orderBy("item").collect()
    bins = pack([r["bytes"] for r in items], shards)
    found = [(tuple(r["item"]), b) for r, b in zip(items, bins, strict=True)]
    placed = spark.createDataFrame(found, "item struct<group:bigint,text_crc32:bigint>, shard int")
    before = Window.partitionBy("shard").orderBy("item", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.join(F.broadcast(placed), "item").withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = rows.withColumn("place", F.row_number().over(Window.partitionBy("item", "part").orderBy("doc_id")) - 1)
    out = numbered.join(placed.select("item", "part", "shard", "first"), ["item", "part"])
    return out.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).cast("long").alias("slot"))
