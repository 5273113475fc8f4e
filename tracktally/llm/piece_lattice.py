"""SentencePiece encoding as a relational lattice, and decoding.

Texts are cut where no piece has the two characters next to each other, so no
piece reaches from one part into the next. Every different part is exploded
into its substrings, which an equi-join with the piece table turns into the
edges of the part's lattice. The edges are grouped by part, and a fold with
Spark's higher-order functions picks the path:

* for a unigram model the path with the highest total score (Viterbi);
* for a BPE model the path that its merges lead to, best score first, leftmost
  among equals. Total scores say nothing there, since they are merge ranks.

Texts are dealt into blocks of bounded size. A block sends its different parts
once, packed by a hash, and gets their ids back, so parts are encoded once for
the whole corpus and texts move once, each compressed by itself. Blocks are
handled as Arrow and numpy arrays; no Python string is made for a part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tracktally.llm.columns import unused
from tracktally.llm.words import span_hashes

#: Text bytes in a block, on average.
BLOCK_BYTES = 4 << 20
#: Most lists that a block sends. The different parts of a corpus grow much more slowly than its texts.
MOST_BUCKETS = 10_000
#: Longest part, in code points, whose substrings become rows. Longer ones, such as
#: embedded data, are encoded where they stand by the library, to the same result.
LONGEST_PART = 48
#: What an unknown character costs below the worst piece.
UNKNOWN = 10.0
#: Bytes of text that are cut at a time.
_STEP = 1 << 20

_SPACE = "▁"


class Pieces:
    """The piece table of a model file, with plain spaces."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        with open(model_file, "rb") as file:
            self.model = file.read()
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        ids = range(processor.get_piece_size())
        plain = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
        self.rows = [(processor.id_to_piece(i).replace(_SPACE, " "), i, float(processor.get_score(i))) for i in plain]
        self.first_byte = next((i for i in ids if processor.is_byte(i)), None)
        self.unknown = processor.unk_id()
        if any("\n" in p for p, _, _ in self.rows):
            raise ValueError("pieces reach over line breaks")
        if processor.decode(processor.encode(" x  y ")) != " x  y ":
            raise ValueError("the model changes white space before it encodes")
        self.line_break = processor.encode("\n\n")[len(processor.encode("\n")) :]
        scores = [s for _, _, s in self.rows]
        self.merges = all(s == int(s) for s in scores)  # ranks of merges are whole numbers

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """A number for each code point, and whether two numbers are next to each other in a piece."""
        pairs = {p[i : i + 2] for p, _, _ in self.rows for i in range(len(p) - 1)}
        number = np.zeros(0x110000, np.uint16)
        points = sorted({ord(c) for pair in pairs for c in pair})
        number[points] = np.arange(1, len(points) + 1)
        together = np.zeros((len(points) + 1, len(points) + 1), bool)
        for a, b in pairs:
            together[number[ord(a)], number[ord(b)]] = True
        return number, together


def _compressed(texts: pa.Array) -> pa.Array:
    """Each text as a Zstandard frame; null stays null."""
    import zstandard

    compress = zstandard.ZstdCompressor().compress
    return pa.array([None if t is None else compress(t) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())


def _restored(frames: pa.ChunkedArray) -> pa.ChunkedArray:
    """The texts that :func:`_compressed` was given."""
    import zstandard

    restore = zstandard.ZstdDecompressor().decompress
    texts = pa.array([None if f is None else restore(f) for f in frames.to_pylist()], pa.binary())
    return pa.chunked_array([texts.cast(pa.string())])


def _parts(texts: pa.ChunkedArray, number: np.ndarray, together: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The parts of all texts in order, and the place of each text's first one, and the end."""
    text = pc.replace_substring(texts.combine_chunks().cast(pa.large_string()).fill_null(""), _SPACE, " ")
    lead = pc.if_else(pc.equal(text, ""), "", " ").cast(pa.large_string())
    text = pc.binary_join_element_wise(lead, text, pa.scalar("", pa.large_string()))
    _, offsets, data = text.buffers()
    bounds = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    begins = np.zeros(len(data) + 1, bool)
    begins[bounds] = True
    at, before = 0, 0
    while at < len(data):
        stop = min(at + _STEP, len(data))
        while stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop += 1
        step = data[at:stop]
        kind = number[np.frombuffer(step.tobytes().decode().encode("utf-32-le"), np.uint32)]
        apart = ~together[np.concatenate([[before], kind[:-1]]), kind]
        begins[at + np.flatnonzero((step & 0xC0) != 0x80)[apart]] = True
        at, before = stop, kind[-1]
    cuts = np.flatnonzero(begins)
    parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
    coded = parts.dictionary_encode()
    del text, parts
    pa.default_memory_pool().release_unused()  # an idle worker keeps no copy of its last block
    return coded, np.searchsorted(cuts, bounds)


def _packed(parts: pa.LargeStringArray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the parts that the lattice encodes, by bucket and then by text, and their buckets."""
    _, offsets, data = parts.buffers()
    cuts = np.frombuffer(offsets, np.int64)[parts.offset : parts.offset + len(parts) + 1]
    bucket = (span_hashes(np.frombuffer(data or b"", np.uint8), cuts[:-1], cuts[1:]) % np.uint64(buckets)).astype(np.int32)
    related = pc.and_(pc.less_equal(pc.utf8_length(parts), LONGEST_PART), pc.not_equal(parts, "\n")).to_numpy(zero_copy_only=False)
    order = pc.sort_indices(parts).to_numpy().astype(np.int64)
    order = order[related[order]]
    order = order[np.argsort(bucket[order], kind="stable")]
    return order, bucket[order]


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Adds ``ids`` to rows of ``bucket`` and ``word``, which must be distinct and at most ``LONGEST_PART`` long."""
    ranked = sorted(pieces.rows, key=lambda r: (-r[2], r[1]))
    table = [(p, (rank << 32) + i, s) for rank, (p, i, s) in enumerate(ranked)]
    table = words.sparkSession.createDataFrame(table, "piece string, code bigint, score double")
    longest = max(len(p) for p, _, _ in pieces.rows)
    # The explosion keeps the order of these numbers, so sorting its rows by them to group them is one pass.
    words = words.withColumn("number", F.monotonically_increasing_id())
    spans = words.select("*", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("s"))
    spans = spans.select("*", F.explode(F.expr(f"sequence(s + 1, least(s + {longest}, length(word)))")).alias("t"))
    spans = spans.withColumn("piece", F.expr("substring(word, s + 1, t - s)"))
    edges = spans.join(F.broadcast(table), "piece", "left").where("code is not null or t = s + 1")  # the table is as large as the model
    code = F.expr(f"coalesce(code, {_NO_PIECE}) + shiftleft(cast(s * 64 + t as bigint), 20)")
    if pieces.merges:
        lattice = edges.groupBy("number", "bucket").agg(F.first("word").alias("word"), F.collect_list(code).alias("edges"))
        path = f"transform(array({_BY_MERGES}), cuts -> {_EDGES_BETWEEN})[0]"
    else:
        cost = -F.coalesce("score", F.lit(ranked[-1][2] - UNKNOWN))
        edge = F.struct(cost.alias("cost"), F.col("s"), F.col("t"), code.alias("code"))
        lattice = edges.groupBy("number", "bucket").agg(F.first("word").alias("word"), F.collect_list(edge).alias("edges"))
        path = _BY_SCORE
    if pieces.first_byte is None:
        fallback = f"array({pieces.unknown})"
    else:
        text = f"hex(encode(substring(word, 1 + {_S}, 1), 'UTF-8'))"
        fallback = f"transform(sequence(1, length({text}), 2), p -> cast(conv(substring({text}, p, 2), 16, 10) as int) + {pieces.first_byte})"
    ids = f"flatten(transform(path, e -> if((e & {_NO_PIECE}) = {_NO_PIECE}, {fallback}, array(cast(e & {_NO_PIECE} as int)))))"
    return lattice.select("bucket", "word", F.expr(path).alias("path")).select("bucket", "word", F.expr(ids).alias("ids"))


# An edge is one number: its rank, then 6 bits each for the places where it begins and ends, then 20 bits for the piece.
_NO_PIECE = (1 << 20) - 1
_S = "cast(shiftright(e, 26) & 63 as int)"
_T = "cast(shiftright(e, 20) & 63 as int)"

#: Best path to every place, from left to right.
_BY_SCORE = """aggregate(
    sequence(1, length(word)),
    array(struct(0D as cost, cast(array() as array<bigint>) as path)),
    (best, i) -> concat(best, array(array_min(transform(
        filter(edges, e -> e.t = i),
        e -> struct(best[e.s].cost + e.cost as cost, concat(best[e.s].path, array(e.code)) as path))))),
    best -> element_at(best, -1).path)"""

# For merges the state is the list of places between pieces. An edge that joins two neighbours removes the place between them.
_JOINS = f"array_position(cuts, {_S}) > 0 and array_position(cuts, {_T}) = array_position(cuts, {_S}) + 2"
_JOINED = f"array_remove(cuts, cuts[cast(array_position(cuts, {_S}) as int)])"
# A merge is learnt after those that make its parts, so one pass over the edges by rank meets every merge in its turn.
_BY_MERGES = f"""aggregate(sort_array(filter(edges, e -> {_T} > {_S} + 1)), sequence(0, length(word)),
    (cuts, e) -> if({_JOINS}, {_JOINED}, cuts))"""
_EDGES_BETWEEN = f"transform(sequence(1, size(cuts) - 1), i -> filter(edges, e -> {_S} = cuts[i - 1] and {_T} = cuts[i])[0])"


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Adds ``piece_ids`` to the documents, the ids of their ``text``.

    The ids are those of the SentencePiece library for the same model. A null
    or empty text has none. Other columns are kept; an own ``piece_ids`` is replaced.
    """
    docs = docs.drop("piece_ids")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = total // BLOCK_BYTES + 1, min(total // BLOCK_BYTES + 8, MOST_BUCKETS)
    key = [c for c in ("doc_id", "text") if c in docs.columns]
    place = unused(docs, "_block")
    dealt = docs.withColumn(place, F.pmod(F.xxhash64(*key), F.lit(blocks)).cast("int"))
    dealt = dealt.withColumn("text", arrow_udf(_compressed, "binary")("text"))
    shared = docs.sparkSession.sparkContext.broadcast((pieces.model, *pieces.neighbours()))
    kind = np.dtype(np.uint16 if max(i for _, i, _ in pieces.rows) < 1 << 16 else np.uint32)
    fields, line_break = [f.name for f in docs.schema], pieces.line_break

    def send(table: pa.Table) -> pa.Table:
        """The different parts of a block, a line each, in a row for each bucket."""
        parts = _parts(_restored(table["text"]), *shared.value[1:])[0].dictionary
        order, bucket = _packed(parts, buckets)
        own, first = np.unique(bucket, return_index=True)
        words = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), parts.take(pa.array(order)).cast(pa.string()))
        lines = pc.binary_join(words, "\n")
        return pa.table({"block": pa.array(np.full(len(own), table[place][0].as_py(), np.int32)), "bucket": pa.array(own), "words": lines})

    def answer(lists: pa.Table, encoded: pa.Table) -> pa.Table:
        """For each row of parts, how many ids each part has, and all ids."""
        words = pc.split_pattern(lists["words"].combine_chunks(), "\n")
        found = pc.index_in(words.flatten(), value_set=encoded["word"].combine_chunks())
        ids = encoded["ids"].combine_chunks().take(found)
        bounds, ends = words.offsets.to_numpy(), ids.offsets.to_numpy()
        sizes, values = np.diff(ends).astype(np.uint8), ids.flatten().to_numpy().astype(kind)
        packed = [
            pa.BinaryArray.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
            for at, data in ((bounds, sizes), (ends[bounds] * kind.itemsize, values))
        ]
        return pa.table({"block": lists["block"], "bucket": lists["bucket"], "sizes": packed[0], "ids": packed[1]})

    def by_library(parts: list[str]) -> list[list[int]]:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=shared.value[0])
        lead = len(library.encode("\n"))
        return [library.encode("\n" + part)[lead:] for part in parts]

    def assemble(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts.select(fields)
        texts = texts.set_column(fields.index("text"), "text", _restored(texts["text"]))
        parts, first = _parts(texts["text"], *shared.value[1:])
        order, _ = _packed(parts.dictionary, buckets)
        answers = answers.sort_by("bucket")
        sizes = np.frombuffer(b"".join(answers["sizes"].to_pylist()), np.uint8)
        ids = np.frombuffer(b"".join(answers["ids"].to_pylist()), kind).astype(np.int32)

        rest = np.setdiff1d(np.arange(len(parts.dictionary)), order)
        others = parts.dictionary.take(pa.array(rest)).to_pylist()
        others = [line_break] if others == ["\n"] else by_library(others) if others else []

        ends = np.cumsum([0, *sizes, *map(len, others)], dtype=np.int32)
        coded = pa.ListArray.from_arrays(ends, np.concatenate([ids, *(np.array(x, np.int32) for x in others)]))
        found = np.empty(len(coded), np.int32)
        found[np.concatenate([order, rest])] = np.arange(len(coded))
        coded = coded.take(pa.array(found[parts.indices.to_numpy()]))
        rows = pa.ListArray.from_arrays(coded.offsets.take(pa.array(first)), coded.flatten())
        return texts.append_column("piece_ids", rows)

    lists = dealt.groupBy(place).applyInArrow(send, "block int, bucket int, words string").repartition(buckets, "bucket")
    words = lists.select(F.col("bucket").alias("bucket"), F.explode(F.split("words", "\n")).alias("word"), "block")
    # Asking for the block keeps this reader's columns equal to the other's, so Spark makes and deals the lists once.
    words = words.groupBy("bucket", "word").agg(F.min("block").alias("block")).where("block >= 0").select("bucket", "word")
    answers = lists.groupBy("bucket").cogroup(encode_words(words, pieces).groupBy("bucket")).applyInArrow(answer, "block int, bucket int, sizes binary, ids binary")
    schema = docs.withColumn("piece_ids", F.lit(None).cast("array<int>")).schema
    return dealt.groupBy(place).cogroup(answers.groupBy("block")).applyInArrow(assemble, schema)


def decode(spark: SparkSession, pieces: Pieces, ids: Column) -> Column:
    """The text of each list of ids; null stays null."""
    model = spark.sparkContext.broadcast(pieces.model)

    def run(column: pa.Array) -> pa.Array:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        return pa.array([None if i is None else library.decode(i) for i in column.to_pylist()], pa.string())

    return arrow_udf(run, "string")(ids)
