"""Token ids in files: one concatenated id array with Elias-Fano coded document boundaries.

The store is a Parquet dataset of blocks. A block holds the ids of some
consecutive documents as one array of 16- or 32-bit integers, and where each
document begins as an Elias-Fano sequence: about two bits a document more than
the logarithm of its mean length, instead of 64. The documents' own ids are
coded likewise. :func:`select` returns one entry without decoding the rest.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Text bytes in a block; a longer document is a block of its own.
BLOCK_BYTES = 8 << 20
#: Ones between two entries of a select directory.
_STEP = 256

_BLOCK = "part int, tokens_before bigint, n_tokens bigint, n_null int, first_id bigint, doc_ids binary, bounds binary, width int, ids binary"


def elias_fano(values: np.ndarray) -> bytes:
    """Codes ascending non-negative integers below 2**63.

    The low bits of each value are stored as they are; the high bits as a row
    of ones, each moved on by the value. A directory has the place of every
    256th one.
    """
    values = values.astype(np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    low = max(0, (top // max(1, n)).bit_length() - 1)
    at = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
    ones = np.zeros(int(at[-1]) + 1 if n else 0, bool)
    ones[at] = True
    rest = ((values[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)).astype(bool)
    upper = np.packbits(ones, bitorder="little").tobytes()
    directory = at[::_STEP].astype(np.uint32).tobytes()
    return struct.pack("<IBI", n, low, len(upper)) + directory + upper + np.packbits(rest, bitorder="little").tobytes()


def _parts(code: bytes) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    n, low, size = struct.unpack_from("<IBI", code)
    steps, at = -(-n // _STEP), struct.calcsize("<IBI")
    upper = at + 4 * steps
    return n, low, np.frombuffer(code, np.uint32, steps, at), np.frombuffer(code, np.uint8, size, upper), np.frombuffer(code, np.uint8, -1, upper + size)


def select(code: bytes, i: int) -> int:
    """The value at place ``i``, read from its neighbourhood only."""
    n, low, directory, upper, rest = _parts(code)
    if not 0 <= i < n:
        raise IndexError(i)
    begin = int(directory[i // _STEP])
    end = int(directory[i // _STEP + 1]) + 1 if i // _STEP + 1 < len(directory) else 8 * len(upper)
    ones = np.flatnonzero(np.unpackbits(upper[begin // 8 : -(-end // 8)], bitorder="little")[begin % 8 :])
    high = begin + int(ones[i % _STEP]) - i
    bits = np.unpackbits(rest[i * low // 8 : -(-(i + 1) * low // 8)], bitorder="little")[i * low % 8 :][:low]
    return (high << low) | sum(int(b) << k for k, b in enumerate(bits))


def select_all(code: bytes) -> np.ndarray:
    """All values in order."""
    n, low, _, upper, rest = _parts(code)
    high = np.flatnonzero(np.unpackbits(upper, bitorder="little"))[:n] - np.arange(n)
    bits = np.unpackbits(rest, count=n * low, bitorder="little").reshape(n, low).astype(np.int64)
    return (high << low) | (bits << np.arange(low)).sum(axis=1, dtype=np.int64)


class _Encoder:
    """Encodes columns of texts, each different word once.

    Valid for tokenizers that drop white space, which :func:`write_tokens` checks.
    Words in Latin script are cut in Arrow by the tokenizer's own pattern, so that
    only pieces not met before reach its model. Other words, and those that hold
    an added token, go to the tokenizer as they are.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, tuple[int, ...]] = {}
        self.met: dict[str, tuple[int, ...]] = {}
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = "(?i)" + "|".join(added) if added else None
        self.pattern = self._pattern(json.loads(definition))
        self.latin = self._latin() if self.pattern else {}
        self.plain = f"^[{re.escape(''.join(map(chr, self.latin)))}]*$"

    def _pattern(self, definition: dict) -> str | None:
        """The pattern of pieces, if nothing else cuts words."""
        steps = definition.get("pre_tokenizer") or {}
        steps = steps.get("pretokenizers", [steps])
        if [s.get("type") for s in steps] != ["Split", "ByteLevel"] or steps[1]["use_regex"] or steps[1]["add_prefix_space"]:
            return None
        kept = steps[0]["behavior"] == "Removed" and steps[0]["invert"]
        return steps[0]["pattern"].get("Regex") if kept else None

    def _latin(self) -> dict[int, str]:
        """How the model writes each Latin character that normalizing only puts in lower case.

        No combining marks are among them, so each is normalized by itself.
        """
        normal, written = self.tokenizer.normalizer, {}
        for point in (*range(0x21, 0x7F), *range(0xA1, 0x250)):
            lower = pc.utf8_lower(chr(point)).as_py()
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(lower)
            if normal and normal.normalize_str(chr(point)) == lower and len(lower) == len(pieces) == 1 and ord(lower) < 0x250:
                written[point] = pieces[0][0]
        return written

    def _whole(self, word: str) -> tuple[int, ...]:
        if word not in self.known:
            self.known[word] = tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return self.known[word]

    def _piece(self, piece: str) -> tuple[int, ...]:
        if piece not in self.met:
            written = piece if piece.isascii() else piece.translate(self.latin)
            self.met[piece] = tuple([t.id for t in self.tokenizer.model.tokenize(written)])
        return self.met[piece]

    def _words(self, words: pa.LargeStringArray) -> pa.ListArray:
        """The ids of each of some different words."""
        ids = pa.large_list(pa.uint32())
        if not self.latin:
            return pa.array([self._whole(w) for w in words.to_pylist()], ids)
        plain = pc.match_substring_regex(words, self.plain)
        if self.added:
            plain = pc.and_not(plain, pc.match_substring_regex(words, self.added))
        cut = pc.replace_substring_regex(pc.utf8_lower(words.filter(plain)), self.pattern, r"\0 ")
        cut = pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(cut))
        coded = cut.flatten().dictionary_encode()
        pieces = pa.array([self._piece(p) for p in coded.dictionary.to_pylist()], ids).take(coded.indices)
        begins = pieces.offsets.to_numpy()[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        cut = pa.LargeListArray.from_arrays(begins, pieces.flatten())
        rest = pa.array([self._whole(w) for w in words.filter(pc.invert(plain)).to_pylist()], ids)
        places = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        found = np.empty(len(words), np.int64)
        found[places] = np.arange(len(words))
        return pa.concat_arrays([cut, rest]).take(pa.array(found))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and where each text begins, and the end."""
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        first = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        which = coded.indices.to_numpy()
        lists = self._words(coded.dictionary)
        for cache in (self.known, self.met):
            if len(cache) > 1_000_000:
                cache.clear()
        ends, flat = lists.offsets.to_numpy(), lists.flatten().to_numpy()
        size, begin = np.diff(ends), ends[:-1] - ends[0]
        lengths = size[which]
        before = np.concatenate([[0], np.cumsum(lengths)])
        # The end id of text t moves everything behind it by one.
        bounds = before[first] + np.arange(len(first))
        out = np.full(int(bounds[-1]), end_id, np.uint32)
        inside = np.ones(len(out), bool)
        inside[bounds[1:] - 1] = False
        out[inside] = flat[np.repeat(begin[which] - before[:-1], lengths) + np.arange(before[-1])]
        return out, bounds


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Writes every document's ids to a new store at ``path``, in ascending order of ``doc_id``.

    A null text counts as empty and has the end id alone. Null ids come first;
    documents with one id are kept, in the order of a hash of their text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    encoder = _Encoder(definition)
    if tuple(encoder.tokenizer.encode(" a \n b ", add_special_tokens=False).ids) != encoder._whole("a") + encoder._whole("b"):
        raise ValueError("the tokenizer keeps white space, so words cannot be encoded by themselves")
    wide = encoder.tokenizer.get_vocab_size() > 1 << 16 or end_id >= 1 << 16
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, part = _Encoder(shared.value), 0, TaskContext.get().partitionId()
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
            row = 0
            while row < len(batch):
                limit = (sizes[row - 1] if row else 0) + BLOCK_BYTES
                stop = max(row + 1, int(np.searchsorted(sizes, limit, "right")))
                some = batch.slice(row, stop - row)
                ids, bounds = encoder.encode(some["text"], end_id)
                known = some["doc_id"].drop_null().to_numpy()
                first = int(known[0]) if len(known) else 0
                yield pa.record_batch(
                    {
                        "part": pa.array([part], pa.int32()),
                        "tokens_before": pa.array([before], pa.int64()),
                        "n_tokens": pa.array([len(ids)], pa.int64()),
                        "n_null": pa.array([some["doc_id"].null_count], pa.int32()),
                        "first_id": pa.array([first], pa.int64()),
                        "doc_ids": pa.array([elias_fano(known.astype(np.uint64) - np.uint64(first % (1 << 64)))], pa.binary()),
                        "bounds": pa.array([elias_fano(bounds)], pa.binary()),
                        "width": pa.array([4 if wide else 2], pa.int32()),
                        "ids": pa.array([ids.astype("<u4" if wide else "<u2").tobytes()], pa.binary()),
                    }
                )
                before, row = before + len(ids), stop

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("tie", F.xxhash64("text"))
    ordered = docs.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    ordered.mapInArrow(blocks, _BLOCK).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (binary, 32-bit little-endian) of every document in a store.

    ``start`` is the number of ids of all documents before.
    """
    blocks = spark.read.schema(_BLOCK).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each task that wrote
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds = select_all(row["bounds"])
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                known = select_all(row["doc_ids"]) + row["first_id"]
                starts = row["before"] + row["tokens_before"] + bounds[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array([None] * row["n_null"] + known.tolist(), pa.int64()),
                        "start": pa.array(starts, pa.int64()),
                        "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    }
                )

    return blocks.join(F.broadcast(parts), "part").mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
