"""Secret scans: credentials by their form, and random-looking strings by their entropy.

Known forms are found by pattern. Beyond them, every long string over the
characters of keys is a candidate: a window slides over each stretch of one
character class, its Shannon entropy is kept up to date from the counts of
the character that enters and the one that leaves, and the stretch is a
secret when a window reaches the class's threshold. An allow list suppresses
candidates that are known to be harmless.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Kinds of spans, in the order of their names at one start.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Fewest characters of a candidate.
SHORTEST = 20
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")

#: Character class: characters, window, and bits per character from which a window is random.
#: A window of n characters has at most log2(min(n, class size)) bits. The shortest candidate fills a window of base64;
#: the longer window also finds keys whose repeated characters stand close together.
CLASSES = {
    "hexadecimal": (re.compile(r"[0-9A-Fa-f]+"), 20, 3.0),
    "alphanumeric": (re.compile(r"[0-9A-Za-z]+"), 20, 3.7),
    "base64": (re.compile(r"[0-9A-Za-z+/_=-]+"), 20, 3.7),
    "long base64": (re.compile(r"[0-9A-Za-z+/_=-]+"), 24, 4.0),
}

#: Joined words as in identifiers and file names, with a number behind: ``UserAccountImpl``, ``IMG20190512``.
_SHORT = "(?:An|As|At|Be|By|Do|Go|Id|If|In|Is|It|Me|My|No|Of|On|Or|So|To|Up|We)(?![a-z])"
_NAME = rf"(?:(?:[A-Z]{{0,4}}+[a-z]{{2,}}+|{_SHORT}|[A-Z]{{2,}}+)++[0-9]{{0,8}}+|[A-Za-z]|[0-9]{{1,4}}+)"
#: Harmless strings: UUIDs, names and paths of names (if no eight consonants stand together), and plain numbers.
ALLOWED = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    rf"(?!.*(?i:[b-df-hj-np-tv-xz]{{8}}))[-_/=+]*+{_NAME}([-_/=+]++{_NAME})*+[-_/=+]*+",
    r"[-+_/=0-9]+",
)


def window_entropy_reaches(text: str, window: int, bits: float) -> bool:
    """Whether a window of the string has at least ``bits`` of entropy per character.

    With counts c over a window of n characters the entropy is
    log2(n) - sum(c * log2(c)) / n; each step changes two counts.
    """
    if len(text) < window:
        return False
    counts: dict[str, int] = {}
    total = 0.0  # sum of c * log2(c)
    most = (math.log2(window) - bits) * window + 1e-9
    part = [0.0, *(c * math.log2(c) for c in range(1, window + 2))]
    for i, char in enumerate(text):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += part[c + 1] - part[c]
        if i >= window:
            old = text[i - window]
            c = counts[old]
            counts[old] = c - 1
            total += part[c - 1] - part[c]
        if i >= window - 1 and total <= most:
            return True
    return False


def find_spans(text: str | None, allowed: re.Pattern) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in code points, by start and kind."""
    if not text:
        return []
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    known = sorted((start, end) for start, end, _ in found)
    first = 0
    for m in _CANDIDATE.finditer(text):
        while first < len(known) and known[first][1] <= m.start():
            first += 1
        at, parts = m.start(), []  # what known spans leave of the candidate
        for start, end in known[first:]:
            if start >= m.end():
                break
            parts.append((at, start))
            at = max(at, end)
        for start, end in [*parts, (at, m.end())]:
            part = text[start:end]
            if len(part) < SHORTEST or allowed.fullmatch(part):
                continue
            if any(window_entropy_reaches(run[0], window, bits) for chars, window, bits in CLASSES.values() for run in chars.finditer(part)):
                found.append((start, end, "entropy"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _joined(spans: Iterable[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind} removed]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secrets(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Secrets of each text, as a struct.

    ``n_assign``, ``n_access``, ``n_hex``, ``n_entropy``; ``base_sha256``, the
    digest of the spans found by form; and ``spans``, all spans as
    ``kind:start:end`` in code points, joined by commas. A null text counts as
    empty: no spans. ``allowed`` are patterns that a whole candidate must
    match to be suppressed; they do not touch the known forms. What a known
    form leaves of a longer string is measured by itself. Texts are scanned
    whole, however long, and every row by itself, so repeated rows agree.
    """
    names = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    pattern = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"

    @arrow_udf("struct<" + ",".join([f"n_{k}:bigint" for k in KINDS] + ["base_sha256:string", "spans:string"]) + ">")
    def scan(texts: pa.Array) -> pa.Array:
        allow = re.compile(pattern)
        rows = []
        for value in texts:
            spans = find_spans(value.as_py(), allow)
            kinds = [k for _, _, k in spans]
            base = _joined(s for s in spans if s[2] != "entropy")
            rows.append((*map(kinds.count, KINDS), hashlib.sha256(base.encode()).hexdigest(), _joined(spans)))
        types = [*[pa.int64()] * len(KINDS), pa.string(), pa.string()]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    return scan(text)


def redact_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The documents with each secret in ``text`` replaced by a note of its kind.

    No document is dropped. ``n_chars`` follows the new text; a null text stays
    null. Repeated rows stay, and an empty table gives an empty one.
    """
    pattern = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        allow = re.compile(pattern)
        values = (v.as_py() for v in texts)
        return pa.array([v and _redacted(v, find_spans(v, allow)) for v in values], pa.string())

    return docs.withColumn("text", redact(docs["text"])).withColumn("n_chars", F.length("text").cast("long"))
