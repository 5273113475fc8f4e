"""Periodic runs: stretches of words that repeat themselves, such as looped phrases and boilerplate.

A run has a smallest period ``q`` (words ``q`` apart are equal), holds at
least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words, and cannot be extended.

Short periods are found by comparing the text with itself at each lag. Longer
ones are searched at several scales, each for periods from ``Q`` to ``2 * Q``.
Words are hashed in n-grams of ``Q / 4``, and an n-gram is a minimizer if its
hash is the least among the ``Q / 2`` that begin from it on. Inside a run the
minimizers repeat at the distance of the period, so two equal ones that lie so
far apart are the seed of a run, which is then extended word by word. An
n-gram that occurs again within half its length is a repeat of a shorter
period; only the first of such a chain may be a minimizer, which bounds the
number of seeds by the number of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tracktally.llm.words import Piece, mix, pieces

#: Least length of a run: this many words, and this many times its period.
MIN_WORDS = 24
MIN_REPEATS = 3
#: Periods below this are found by direct comparison at each lag. The scales double from here on.
FIRST_SCALE = 16

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_NONE = _U(0xFFFFFFFFFFFFFFFF)

_RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_TYPE = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _gaps(breaks: np.ndarray, end: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches of at least ``least`` places between ascending ``breaks``."""
    start, stop = np.concatenate([[0], breaks + 1]), np.append(breaks, end)
    long = stop - start >= least
    return start[long], stop[long]


class _Blocks:
    """Hashes of blocks of any length, from sums over the words before."""

    def __init__(self, words: np.ndarray) -> None:
        self.power = np.cumprod(np.concatenate([np.ones(1, _U), np.full(len(words), _BASE)]))
        self.inverse = np.cumprod(np.concatenate([np.ones(1, _U), np.full(len(words), _INVERSE)]))
        self.sums = np.concatenate([np.zeros(1, _U), np.cumsum(words * self.power[:-1])])

    def grams(self, size: int) -> np.ndarray:
        """One hash for each n-gram of ``size`` words."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size])

    def equal(self, at: np.ndarray, lag: np.ndarray) -> np.ndarray:
        """Whether the ``lag`` words from ``at`` on equal the ``lag`` words behind them."""
        inside = (at >= 0) & (at + 2 * lag < len(self.sums))
        a, size = np.where(inside, at, 0), np.where(inside, lag, 0)
        left, right = self.sums[a + size] - self.sums[a], self.sums[a + 2 * size] - self.sums[a + size]
        return inside & (left * self.power[size] == right)


def _equal_until(words: np.ndarray, at: int, lag: int) -> int:
    """The first place from ``at`` on where the word and that ``lag`` places later differ."""
    size = 64
    while at < len(words) - lag:
        stop = min(at + size, len(words) - lag)
        differ = np.flatnonzero(words[at:stop] != words[at + lag : stop + lag])
        if len(differ):
            return at + int(differ[0])
        at, size = stop, size * 2
    return at


def _seeds(blocks: _Blocks, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags, by lag, where a run with a period from ``scale`` to twice that may lie."""
    gram, span = scale // 4, scale // 2
    value = blocks.grams(gram)
    order = np.argsort(value, kind="stable")
    near = (value[order[1:]] == value[order[:-1]]) & (np.diff(order) <= gram // 2)
    value[order[1:][near]] = _NONE
    least, width = value.copy(), 1
    while width < span:
        least[:-width] = np.minimum(least[:-width], least[width:])
        width *= 2
    places = np.flatnonzero((value == least) & (value != _NONE))
    places = places[np.argsort(value[places], kind="stable")]
    found = []
    for step in range(1, 2 * scale // (gram // 2) + 1):  # equal minimizers lie more than half an n-gram apart
        a, b = places[:-step], places[step:]
        pair = (value[a] == value[b]) & (b - a >= scale) & (b - a < 2 * scale)
        found.append((a[pair], (b - a)[pair]))
    at, lag = (np.concatenate(part) for part in zip(*found, strict=True))
    whole = blocks.equal(at, lag) | blocks.equal(at - lag, lag)  # a run has a whole equal period on one side
    at, lag = at[whole], lag[whole]
    order = np.lexsort((at, lag))
    return at[order], lag[order]


def find_runs(words: np.ndarray) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every run, one row each, by start and then period.

    ``words`` are 64-bit hashes; equal ones count as equal words.
    """
    runs = []
    for lag in range(1, min(FIRST_SCALE, len(words))):
        least = max(MIN_WORDS, MIN_REPEATS * lag) - lag
        start, stop = _gaps(np.flatnonzero(words[lag:] != words[:-lag]), len(words) - lag, least)
        runs.append(np.stack([start, stop + lag - start, np.full(len(start), lag)], 1))
    if len(words) >= MIN_REPEATS * FIRST_SCALE:
        runs += _long_runs(words)
    if not runs:
        return np.zeros((0, 3), np.int64)
    runs = np.concatenate(runs)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The multiples of a period find the same stretch again; the smallest period comes first.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _long_runs(words: np.ndarray) -> list[np.ndarray]:
    # Every short n-gram of a run occurs again, so only stretches of such n-grams are searched.
    gram = FIRST_SCALE // 4
    value = _Blocks(words).grams(gram)
    order = np.argsort(value)
    same = value[order[1:]] == value[order[:-1]]
    again = np.zeros(len(value), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first, last = _gaps(np.flatnonzero(~again), len(value), MIN_REPEATS * FIRST_SCALE - gram + 1)
    if not len(first):
        return []
    size = last - first + gram - 1
    before = np.cumsum(size) - size
    place = np.arange(int(size.sum())) + np.repeat(first - before, size)
    words = mix(words[place] ^ np.repeat(mix(_NONE - np.arange(len(size), dtype=_U)), size))  # no run joins two stretches
    blocks, longest, scale, runs = _Blocks(words), int(size.max()), FIRST_SCALE, []
    back = words[::-1]
    while MIN_REPEATS * scale <= longest:
        done = (0, 0)  # lag and end of the last extended seed
        for at, lag in zip(*(part.tolist() for part in _seeds(blocks, scale)), strict=True):
            if lag == done[0] and at < done[1]:
                continue
            stop = _equal_until(words, at, lag)
            start = len(words) - lag - _equal_until(back, len(words) - lag - at, lag)
            done = (lag, stop)
            if stop + lag - start >= MIN_REPEATS * lag:
                runs.append((place[start], stop + lag - start, lag))
        scale *= 2
    return [np.array(runs, np.int64).reshape(-1, 3)]


def _collapse(piece: Piece, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the words that stay, joined by spaces, and the offset of each text in them."""
    stay = np.flatnonzero(~dropped)
    owner = piece.text_of_word[stay]
    joined = np.append(owner[1:] == owner[:-1], False)[: len(stay)]  # another word of the text follows
    data, change = piece.data.copy(), np.zeros(len(piece.data) + 2, np.int8)
    data[piece.end[stay[joined]]] = 32
    change[piece.start[stay]] += 1
    change[piece.end[stay] + joined] -= 1
    inside = np.cumsum(change[: len(data)], dtype=np.int8).astype(bool)
    return data[inside], np.concatenate([[0], np.cumsum(inside)])[piece.bounds]


def _measure(piece: Piece) -> pa.StructArray:
    texts = piece.text_of_word
    runs = find_runs(mix(piece.word_hashes() ^ mix(texts.astype(_U))))  # words of two texts always differ
    change = np.zeros(len(texts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    data, bounds = _collapse(piece, np.cumsum(change[:-1]) > 0)
    columns = [runs[:, 0] - piece.first[texts[runs[:, 0]]], runs[:, 1], runs[:, 2]]
    offsets = pa.array(np.searchsorted(runs[:, 0], piece.first), pa.int32())
    found = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(_RUN)))
    collapsed = pa.LargeStringArray.from_buffers(piece.texts, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data.tobytes()))
    return pa.StructArray.from_arrays([pa.array(np.diff(piece.first), pa.int64()), found, collapsed.cast(pa.string())], names=["n_words", "runs", "collapsed"])


def _periodic_runs(text: pa.Array) -> pa.Array:
    parts = [_measure(p) for p in pieces(text)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct({"n_words": pa.int64(), "runs": pa.list_(_RUN), "collapsed": pa.string()}))


def periodic_runs(text: Column) -> Column:
    """``n_words``, ``runs`` and ``collapsed`` of each text, as a struct.

    ``runs`` holds ``start`` (number of the first word, from 0), ``length`` and
    ``period`` in words of every run, by start and then period. ``collapsed``
    is the text without the words that some run holds after its first period,
    the others joined by one space. A null, empty or blank text has no words
    and no runs, and collapses to an empty text. Every row is measured by its
    own text alone and whole, however long, so repeated rows agree.
    """
    return arrow_udf(_periodic_runs, _TYPE)(text)
