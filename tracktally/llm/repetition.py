"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

Rolling hashes of several n-gram lengths are taken over the words of a text
in numpy. A word is covered at a length when a window of that length that
holds it already occurred earlier in the text; the coverage is the share of
the text's word characters in covered words, so overlapping windows count
once. Repeated lines are measured in the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tracktally.llm.words import Piece, code_points_before, pieces, span_hashes, windows

#: n-gram length: largest share of word characters in repeated windows of a text that is kept.
MAX_COVERAGE = {3: 0.30, 5: 0.25, 8: 0.20, 10: 0.18}
#: Largest share of characters in repeated lines, and of symbols among characters.
MAX_LINE_COVERAGE = 0.30
MAX_SYMBOLS = 0.10
#: Texts with fewer words, or with more of them in windows of eight words found twice, fail outright.
MIN_WORDS = 20
MAX_REPEAT_WORDS_PERCENT = 30
WINDOW = 8

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True

_LONGS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_FLAGS = ["base_failed", "kept"]
_SHARES = ["dup_line_share", *(f"dup_{n}_gram_share" for n in MAX_COVERAGE)]
_TYPE = "struct<" + ",".join([f"{c}:bigint" for c in _LONGS] + [f"{c}:boolean" for c in _FLAGS] + [f"{c}:double" for c in _SHARES]) + ">"


def _repeats(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys of texts: whether the key occurs again in its text, and whether it did earlier."""
    order = np.lexsort((keys, texts)) if len(keys) else np.zeros(0, np.int64)
    same = (keys[order][1:] == keys[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    twice, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same  # lexsort is stable, so the first of a run is the first in the text
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, earlier


def _covered(at: np.ndarray, size: int, words: int) -> np.ndarray:
    """Whether each word lies in one of the windows that begin at ``at``."""
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change[:-1]) > 0


def _measure(piece: Piece) -> dict[str, np.ndarray]:
    texts, words, owner = piece.texts, len(piece.start), piece.text_of_word
    points = code_points_before(piece.data)
    chars = points[piece.end] - points[piece.start]

    def total(weights: np.ndarray, of: np.ndarray = owner) -> np.ndarray:
        return np.bincount(of, weights, texts).astype(np.int64)

    out = {"n_words": np.diff(piece.first), "word_chars": total(chars)}
    symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[piece.data])])
    out["n_symbols"] = symbols[piece.bounds[1:]] - symbols[piece.bounds[:-1]]

    breaks = np.flatnonzero(piece.data == 10)
    line_start = np.union1d(breaks + 1, piece.bounds[:-1])
    line_start = line_start[line_start < len(piece.data)]
    line_end = np.append(line_start[1:], len(piece.data))[: len(line_start)]
    line_end -= piece.data[line_end - 1] == 10
    full = np.searchsorted(piece.start, line_end) > np.searchsorted(piece.start, line_start)
    line_start, line_end = line_start[full], line_end[full]
    line_owner = np.searchsorted(piece.bounds, line_start, "right") - 1
    _, again = _repeats(span_hashes(piece.data, line_start, line_end), line_owner)
    out["n_dup_lines"] = total(again, line_owner)
    text_chars = np.maximum(1, points[piece.bounds[1:]] - points[piece.bounds[:-1]])
    out["dup_line_share"] = total(again * (points[line_end] - points[line_start]), line_owner) / text_chars

    hashes = piece.word_hashes()
    for size in sorted({WINDOW, *MAX_COVERAGE}):
        keys, at = windows(hashes, piece.first, size)
        twice, earlier = _repeats(keys, owner[at])
        if size == WINDOW:
            out["n_repeat_words"] = total(_covered(at[twice], size, words))
        if size in MAX_COVERAGE:
            inside = total(_covered(at[earlier], size, words) * chars)
            out[f"dup_{size}_gram_share"] = inside / np.maximum(1, out["word_chars"])

    failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_WORDS_PERCENT * out["n_words"])
    worse = (out["dup_line_share"] > MAX_LINE_COVERAGE) | (out["n_symbols"] > MAX_SYMBOLS * text_chars)
    for size, most in MAX_COVERAGE.items():
        worse |= out[f"dup_{size}_gram_share"] > most
    return out | {"base_failed": failed, "kept": ~failed & ~worse}


def _repetition(text: pa.Array) -> pa.Array:
    parts = [_measure(p) for p in pieces(text)]
    names = [*_LONGS, *_FLAGS, *_SHARES]
    kinds = {**dict.fromkeys(_LONGS, pa.int64()), **dict.fromkeys(_FLAGS, pa.bool_()), **dict.fromkeys(_SHARES, pa.float64())}
    columns = [pa.array(np.concatenate([p[n] for p in parts]) if parts else [], kinds[n]) for n in names]
    return pa.StructArray.from_arrays(columns, names=names)


def repetition(text: Column) -> Column:
    """Repetition measures and verdict of each text, as a struct.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in windows of eight words found twice or more
    in the text), ``base_failed``, ``kept``, and the shares the verdict rests
    on. A null or empty text has no words: all counts are 0 and it fails.
    Every row is judged by its own text alone, so repeated rows agree.
    """
    return arrow_udf(_repetition, _TYPE)(text)


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The documents whose ``text`` passes the repetition rules, with all their columns."""
    return docs.where(repetition(docs["text"])["kept"])
