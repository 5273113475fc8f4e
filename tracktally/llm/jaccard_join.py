"""Near-duplicate groups by an exact Jaccard join over word n-grams, partitioned vertically.

Every text becomes the set of its n-grams. All n-grams stand in one global
order, rare ones first, and that order is cut into fragments of about equal
mass. The overlap of a pair is the sum of the overlaps its two sets have in
each fragment, which are counted separately.

Candidates come from prefixes: two sets that are similar enough share one of
the rarest n-grams of each. Texts with equal sets are one *node*, whatever
their number. Within the list of an n-gram, nodes are first compared with one
hub only, the node whose rarest n-gram is the most common, which is the least
edited of a group of copies. What that links needs no further comparison, so a
group of copies costs about one comparison a member. Then all pairs that share
a prefix n-gram and lie in different groups so far are compared. No pair above
the threshold is lost: it is either compared or already in one group.

Nodes and n-grams are 64-bit hashes. Among n different texts about n**2 / 2**65
pairs would be merged by chance: none among a thousand million, about ten among
twenty thousand million.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tracktally.llm.columns import unused
from tracktally.llm.components import connected_components
from tracktally.llm.words import Piece, mix, pieces, windows
from tracktally.session import text_batches, work_root

#: Fragments of the global n-gram order.
FRAGMENTS = 16
#: The order is by how common an n-gram is. Its counts are kept in this many
#: cells, shared by n-grams whose hashes begin alike: 8 MB at any input size.
#: Any order gives the same result; only the number of candidates differs.
CELL_BITS = 21
_SLICE = 1 << 16
#: Marked hashes are kept as two bits each of a table of at most this size, 32 MB.
#: Some hashes share bits, so a few too many pass; the joins that follow are exact.
MARK_BITS = 28
_MARK_SHIFTS = (64 - MARK_BITS, 64 - 2 * MARK_BITS)
_BUCKET_BITS = 15  # as many bits as one of Spark's bitmaps has

_U = np.uint64
_LOW = _U(64 - CELL_BITS)


def _sets(piece: Piece, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, n-gram) of every text's set, ascending. A text of fewer words is one n-gram."""
    hashes, owner, words = piece.word_hashes(), piece.text_of_word, np.diff(piece.first)
    keys, at = windows(hashes, piece.first, size)
    texts = owner[at]
    short = np.flatnonzero((words > 0) & (words < size))
    if len(short):
        place = np.arange(len(hashes)) - piece.first[owner]
        total = np.concatenate([[_U(0)], np.cumsum(mix(hashes + place.astype(_U)))])
        whole = mix(total[piece.first[short + 1]] - total[piece.first[short]] + words[short].astype(_U))
        keys, texts = np.concatenate([keys, whole]), np.concatenate([texts, short])
    order = np.lexsort((keys, texts))
    keys, texts = keys[order], texts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
    return texts[new], keys[new]


def _order(cells: np.ndarray) -> dict[str, np.ndarray]:
    """The global n-gram order, rare first, and the cuts between its fragments."""
    cells = np.minimum(cells, (1 << CELL_BITS) - 1).astype(np.uint32)
    alike = np.bincount(cells)
    common = np.flatnonzero(alike).astype(_U)
    mass = np.cumsum(alike[alike > 0] * common.astype(float))
    share = np.arange(1, FRAGMENTS) / FRAGMENTS * mass[-1]
    at = np.interp(share, np.append(0, mass), np.append(common, common[-1] + _U(1)).astype(float))
    return {"cells": cells, "cuts": (at * 2.0 ** float(_LOW)).astype(_U)}


def _ranks(order: Broadcast, keys: np.ndarray) -> np.ndarray:
    """Places of n-grams in the global order."""
    return (order.value["cells"][keys >> _LOW].astype(_U) << _LOW) | (keys & ((_U(1) << _LOW) - _U(1)))


def _fragments(order: Broadcast, ranks: np.ndarray) -> np.ndarray:
    return np.searchsorted(order.value["cuts"], ranks, "right")


def _count_cells(text: str, size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for piece in pieces(batch[text], lower=True):
                np.add.at(cells, _sets(piece, size)[1] >> _LOW, 1)
        yield from _as_slices(cells.reshape(-1, _SLICE), range(len(cells) // _SLICE))

    return count


def _as_slices(counts, numbers) -> Iterator[pa.RecordBatch]:
    for number, part in zip(numbers, counts, strict=True):
        yield pa.record_batch({"slice": pa.array([number], pa.int32()), "counts": pa.array([zlib.compress(part.astype(np.int64).tobytes(), 1)], pa.binary())})


def _add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch["slice"].to_pylist(), batch["counts"], strict=True):
            total[number] = total.get(number, 0) + np.frombuffer(zlib.decompress(counts.as_buffer()), np.int64)
    yield from _as_slices(total.values(), total.keys())


def _global_order(docs: DataFrame, text: str, size: int) -> Broadcast:
    """Counts all n-grams of all texts into the cells; the driver gets the cells alone."""
    kind = "slice int, counts binary"
    parts = docs.select(text).mapInArrow(_count_cells(text, size), kind)
    cells = np.zeros((1 << CELL_BITS) // _SLICE * _SLICE, np.int64).reshape(-1, _SLICE)
    for row in parts.repartition(len(cells), "slice").mapInArrow(_add_slices, kind).collect():
        cells[row["slice"]] += np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    return docs.sparkSession.sparkContext.broadcast(_order(cells.ravel()))


def _marks(hashes: DataFrame) -> Broadcast:
    """Bits for each hash of the only column, to find their rows without a shuffle of all others.

    The table has 32 bits or more for each hash, up to its largest size, so the driver never gets more than is sent to the tasks.
    """
    hashes = hashes.checkpoint()
    size = min(MARK_BITS, max(_BUCKET_BITS, (32 * hashes.count()).bit_length()))
    slots = [F.shiftrightunsigned(hashes.columns[0], shift).bitwiseAND((1 << size) - 1) for shift in _MARK_SHIFTS]
    slots = hashes.select(F.explode(F.array(*slots)).alias("slot"))
    slots = slots.select(F.shiftright("slot", _BUCKET_BITS).alias("bucket"), F.col("slot").bitwiseAND((1 << _BUCKET_BITS) - 1).alias("bit"))
    bitmaps = slots.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    table = np.zeros((1 << (size - _BUCKET_BITS), 1 << (_BUCKET_BITS - 3)), np.uint8)
    for batch in bitmaps.toArrow().to_batches():
        for bucket, bits in zip(batch["bucket"].to_pylist(), batch["bits"], strict=True):
            table[bucket] = np.frombuffer(bits.as_buffer(), np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(table.ravel())


def _marked(marks: Broadcast, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for shift in _MARK_SHIFTS:
        slot = (hashes.view(_U) >> _U(shift)) & _U(8 * len(marks.value) - 1)
        found &= (marks.value[slot >> _U(3)] >> (slot & _U(7)).astype(np.uint8)) & 1 == 1
    return found


def _is_marked(marks: Broadcast, hashes: Column) -> Column:
    return arrow_udf(lambda column: pa.array(_marked(marks, column.to_numpy(zero_copy_only=False))), "boolean")(hashes)


def _fingerprints(texts: np.ndarray, keys: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and size of each text's set."""
    total = np.concatenate([[_U(0)], np.cumsum(mix(keys))])
    first = np.searchsorted(texts, np.arange(count + 1))
    size = np.diff(first)
    return mix(total[first[1:]] - total[first[:-1]] + size.astype(_U)).view(np.int64), size


def _sketches(texts: np.ndarray, keys: np.ndarray, n: np.ndarray) -> pa.Array:
    """Of each set, how many n-grams fall into each of equal ranges of hashes: a byte for four to eight n-grams, 32 bytes at least."""
    bits = np.maximum(5, np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64) - 3)
    first = np.concatenate([[0], np.cumsum(1 << bits)])
    counts = np.bincount(first[texts] + (keys >> (64 - bits[texts]).astype(_U)).astype(np.int64), minlength=first[-1])
    data = np.minimum(counts, 255).astype(np.uint8)
    return pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(first), pa.py_buffer(data)]).cast(pa.binary())


def _least_difference(a: bytes, b: bytes) -> int:
    """How many n-grams two sets with these sketches have at least that the other lacks."""
    ranges = min(len(a), len(b))
    a, b = (np.minimum(np.frombuffer(x, np.uint8).reshape(ranges, -1).sum(1, dtype=np.int64), 255) for x in (a, b))
    return int(np.abs(a - b).sum())


def _differ(a: str, b: str) -> Column:
    each = lambda a, b: pa.array([_least_difference(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.int64())
    return arrow_udf(each, "bigint")(a, b)


def _signature(text: Column, size: int) -> Column:
    """``node`` (null without words), ``n`` and the set's sketch."""

    def signature(column: pa.Array) -> pa.Array:
        nodes, sizes, sketches = [], [], []
        for piece in pieces(column, lower=True):
            texts, keys = _sets(piece, size)
            node, n = _fingerprints(texts, keys, piece.texts)
            nodes.append(pa.array(node, pa.int64(), mask=n == 0))
            sizes.append(pa.array(n, pa.int64()))
            sketches.append(_sketches(texts, keys, n))
        whole = [pa.chunked_array(parts, kind).combine_chunks() for parts, kind in ((nodes, pa.int64()), (sizes, pa.int64()), (sketches, pa.binary()))]
        return pa.StructArray.from_arrays(whole, names=["node", "n", "sketch"])

    return arrow_udf(signature, "struct<node:bigint,n:bigint,sketch:binary>")(text)


def _per_node(text: str, size: int, order: Broadcast, emit):
    """Calls ``emit`` with the sets of the texts whose set this task has not seen yet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for piece in pieces(batch[text], lower=True):
                texts, keys = _sets(piece, size)
                node, n = _fingerprints(texts, keys, piece.texts)
                fresh = np.zeros(piece.texts, bool)
                for i in np.flatnonzero(n):
                    fresh[i] = node[i] not in seen
                    seen.add(int(node[i]))
                keep = fresh[texts]
                texts, keys = texts[keep], keys[keep]
                rank = _ranks(order, keys)
                by = np.lexsort((rank, texts))
                texts, keys, rank = texts[by], keys[by], rank[by]
                if len(keys):
                    yield emit(node, n, texts, keys, rank)

    return run


def _prefix(n: np.ndarray, texts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of each n-gram in its set, and which are among the rarest: as many as a similar set cannot lack altogether."""
    place = np.arange(len(texts)) - np.searchsorted(texts, texts)
    longest = n - (percent * n + 99) // 100 + 1
    return place, place < longest[texts]


def _repeated_grams(docs: DataFrame, text: str, size: int, percent: int, order: Broadcast) -> DataFrame:
    """The n-grams that stand in the prefixes of several nodes. Most stand in one only, so they are found before anything else about them is sent."""

    def emit(node, n, texts, keys, rank):
        rare = _prefix(n, texts, percent)[1]
        return pa.record_batch({"gram": pa.array(keys[rare].view(np.int64)), "node": pa.array(node[texts[rare]])})

    grams = docs.select(text).mapInArrow(_per_node(text, size, order, emit), "gram bigint, node bigint")
    return grams.groupBy("gram").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").select("gram")


def _postings(docs: DataFrame, text: str, size: int, percent: int, order: Broadcast, repeated: Broadcast) -> DataFrame:
    """The prefix of each node, without n-grams that no other prefix has."""

    def emit(node, n, texts, keys, rank):
        place, rare = _prefix(n, texts, percent)
        rarest = rank[np.searchsorted(texts, texts)] >> _LOW
        at = np.flatnonzero(rare & _marked(repeated, keys))
        return pa.record_batch(
            {
                "gram": pa.array(keys[at].view(np.int64)),
                "node": pa.array(node[texts[at]]),
                "n": pa.array(n[texts[at]].astype(np.int32)),
                "place": pa.array(place[at].astype(np.int32)),
                "common": pa.array(rarest[at].astype(np.int32)),
            }
        )

    return docs.select(text).mapInArrow(_per_node(text, size, order, emit), "gram bigint, node bigint, n int, place int, common int")


def _segments(docs: DataFrame, text: str, size: int, order: Broadcast, wanted: Broadcast) -> DataFrame:
    """The set of each node whose ``row`` is marked, one row a fragment."""

    def emit(node, n, texts, keys, rank):
        cell = texts * FRAGMENTS + _fragments(order, rank)
        first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(cell)), pa.int32()), pa.array(keys.view(np.int64)))
        return pa.record_batch({"node": pa.array(node[texts[first]]), "fragment": pa.array((cell[first] % FRAGMENTS).astype(np.int32)), "grams": lists})

    sets = _per_node(text, size, order, emit)
    # Rows are picked here and not by a filter before, which would hold a second Python process for every task.
    chosen = lambda batch: batch.filter(pa.array(_marked(wanted, batch["row"].to_numpy())))
    return docs.select("row", text).mapInArrow(lambda batches: sets(map(chosen, batches)), "node bigint, fragment int, grams array<bigint>")


def _can_reach(percent: int, n1: str, place1: str, n2: str, place2: str) -> Column:
    """Whether two sets can be similar whose first common n-gram has these places."""
    return F.expr(f"""{percent} * greatest({n1}, {n2}) <= 100 * least({n1}, {n2})
        and {100 + percent} * least({n1} - {place1}, {n2} - {place2}) >= {percent} * ({n1} + {n2})""")


def _links(pairs: DataFrame, rows: DataFrame, docs: DataFrame, text: str, size: int, percent: int, order: Broadcast) -> DataFrame:
    """Of pairs of nodes (a, b), those at or above the threshold."""
    ends = _marks(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    nodes = rows.where("node is not null").where(_is_marked(ends, F.col("node"))).groupBy("node")
    nodes = nodes.agg(F.min("row").alias("row"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    side = lambda x: nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"), F.col("row").alias(f"row_{x}"))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("differ", _differ("sketch_a", "sketch_b"))
    pairs = pairs.where((100 + percent) * F.col("differ") <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
    pairs = pairs.drop("sketch_a", "sketch_b", "differ").checkpoint()
    ends.destroy()

    def segments(x: str) -> DataFrame:
        wanted = _marks(pairs.select(f"row_{x}").distinct())
        return _segments(docs.withColumn("row", _row_key(docs, text)), text, size, order, wanted).withColumnsRenamed({"node": x, "grams": f"grams_{x}"})

    common = F.size(F.array_intersect("grams_a", "grams_b"))
    partial = pairs.join(segments("a"), "a").join(segments("b"), ["b", "fragment"]).groupBy("a", "b", "n_a", "n_b", "fragment").agg(F.max(common).alias("common"))
    overlap = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return overlap.where((100 + percent) * F.col("common") >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _row_key(docs: DataFrame, text: str) -> Column:
    return F.xxhash64(*[c for c in ("doc_id", text) if c in docs.columns])


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component_id``, ``row`` and ``group``.

    Words are compared with A-Z in lower case. Two documents link when their
    sets of ``size``-word n-grams have a Jaccard similarity of ``percent`` / 100
    or more; a text of fewer words is one n-gram. ``component_id`` is the
    smallest id reachable by links. A null text or one without words has
    ``n_shingles`` 0 and links with nothing. Rows with a null or repeated id are
    rows like any other; a group of null ids alone has a null component.
    ``row`` is a hash of id and text; ``group`` tells groups apart whatever their
    ids, and is null for a text without words.
    """
    spark = docs.sparkSession
    work_root(spark)
    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    with text_batches(spark):
        order = _global_order(docs, "text", size)
        rows = docs.select("doc_id", _row_key(docs, "text").alias("row"), _signature(F.col("text"), size).alias("s")).select("doc_id", "row", "s.*").checkpoint()
        repeated = _marks(_repeated_grams(docs, "text", size, percent, order))
        listed = _postings(docs, "text", size, percent, order, repeated).checkpoint()
    repeated.destroy()

    hubs = listed.groupBy("gram").agg(F.max(F.struct("common", "node", "n", "place")).alias("hub"))
    near = listed.join(hubs, "gram").where("node != hub.node").where(_can_reach(percent, "n", "place", "hub.n", "hub.place"))
    near = near.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct().checkpoint()
    with text_batches(spark):
        found = _links(near, rows, docs, "text", size, percent, order).checkpoint()
    groups = connected_components(found).checkpoint()

    # Most nodes are in no group yet: only the others are sent to be looked up.
    linked = _marks(groups.select("node"))
    apart = listed.select("gram", "node", "n", "place", _is_marked(linked, F.col("node")).alias("linked")).checkpoint()
    linked.destroy()
    known = apart.where("linked").join(groups, "node", "left").select("gram", "node", "n", "place", F.coalesce("component", "node").alias("group"))
    apart = apart.where("not linked").select("gram", "node", "n", "place", F.col("node").alias("group")).union(known).checkpoint()
    mixed = apart.groupBy("gram").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most").select("gram")
    apart = apart.join(mixed, "gram", "left_semi").distinct()
    a, b = apart.alias("x"), apart.alias("y")
    rest = a.join(b, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.group") != F.col("y.group")) & _can_reach(percent, "x.n", "x.place", "y.n", "y.place"))
    rest = rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct().join(near, ["a", "b"], "left_anti").checkpoint()
    with text_batches(spark):
        found = found.union(_links(rest, rows, docs, "text", size, percent, order)).checkpoint()
    order.destroy()

    groups = connected_components(found)
    member = rows.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    named = member.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    out = member.select("doc_id", "n", "row", "group").join(named, "group", "left")
    return out.select(F.col("doc_id").alias(id), F.col("n").alias("n_shingles"), F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "row", "group")


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``, with all its columns.

    Of several with that id, or without any id, the one with the smallest hash stays. Rows with the same id and text are one document. Documents without words
    are no duplicates of each other.
    """
    found = near_duplicates(docs, size, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    alone = F.when(F.col("group").isNull(), F.col("row"))
    keep = found.groupBy("group", alone.alias("alone")).agg(first.alias("first"))
    keep = keep.select("first.row", F.lit(True).alias("kept")).checkpoint()
    doubtful = found.groupBy("row").count().join(keep, "row", "left").where("count > 1 or kept is null").select("row")
    row = unused(docs, "_row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    # Most documents stay and are there once: only the others are sent anywhere.
    marked = _is_marked(_marks(doubtful), F.col(row))
    sent = keyed.where(marked).join(keep.select(F.col("row").alias(row)), row, "left_semi").dropDuplicates([row])
    return keyed.where(~marked).unionByName(sent).drop(row)
