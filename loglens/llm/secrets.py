"""Secrets in texts: known forms, and strings too random to be words.

Known forms are assignments to a name like ``password``, access key ids
and long hexadecimal strings.  Beyond these, a window slides over every
unbroken run of key-like characters.  The Shannon entropy of the window
is kept up to date from the counts of the characters that enter and
leave; windows above the limit of their character class are reported
unless they overlap a string that an allow-list knows.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGNED = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
#: Per character class: runs of its characters, kinds of character that a window must hold, entropy limit in bits.
CLASSES = [
    (re.compile(r"[0-9A-Fa-f]{20,}"), ("digit", "letter"), 3.0),
    (re.compile(r"[a-z0-9]{20,}"), ("digit", "lower"), 3.5),
    (re.compile(r"[A-Z0-9]{20,}"), ("digit", "upper"), 3.4),
    (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), ("digit", "lower", "upper"), 3.7),
]
#: Random-looking strings that are public: identifiers in UUID form, digests of empty input, alphabets and placeholders.
ALLOWED = re.compile(
    r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|d41d8cd98f00b204(?:e9800998ecf8427e)?"
    r"|da39a3ee5e6b4b0d(?:3255bfef95601890afd80709)?"
    r"|e3b0c44298fc1c14(?:9afbf4c8996fb92427ae41e4649b934ca495991b7852b855)?"
    r"|0123456789(?:abcdef)?|abcdefghij(?:klmnopqrstuvwxyz(?:234567)?)?"
    r"|wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY|example|placeholder",
    re.IGNORECASE,
)


def kinds_of(character: str) -> tuple[str, ...]:
    if character.isdigit():
        return ("digit",)
    if character.isalpha():
        return ("letter", "upper" if character.isupper() else "lower")
    return ()


def random_parts(run: str, needed: tuple[str, ...], limit: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Stretches of ``run`` made of windows whose entropy is at least ``limit`` bits a character."""
    bits = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: Counter[str] = Counter()
    kinds: Counter[str] = Counter()
    weight, parts = 0.0, []
    for end, character in enumerate(run, 1):
        if end > window:
            left = run[end - window - 1]
            weight += bits[counts[left] - 1] - bits[counts[left]]
            counts[left] -= 1
            kinds.subtract(kinds_of(left))
        weight += bits[counts[character] + 1] - bits[counts[character]]
        counts[character] += 1
        kinds.update(kinds_of(character))
        if end >= window and log2(window) - weight / window >= limit and all(kinds[k] for k in needed):
            if parts and end - window <= parts[-1][1]:
                parts[-1] = (parts[-1][0], end)
            else:
                parts.append((end - window, end))
    return parts


def unknown_parts(run: str) -> list[tuple[int, str]]:
    """Start and text of what lies between the allowed strings of ``run``."""
    parts, at = [], 0
    for m in ALLOWED.finditer(run):
        parts.append((at, run[at : m.start()]))
        at = m.end()
    return [*parts, (at, run[at:])]


def secrets_in(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret in ``text``, sorted; positions are code points."""
    if not text:
        return []
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGNED):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    runs = [(m.start(), m[0]) for m in CLASSES[-1][0].finditer(text)]
    found += [(at + m.start(), 2, at + m.end()) for at, run in runs for m in HEX.finditer(run)]
    taken, extra = bytearray(len(text)), []
    for start, _, end in found:
        taken[start:end] = b"\1" * (end - start)
    for at, run in [(at + start, part) for at, run in runs for start, part in unknown_parts(run)]:
        for pattern, needed, limit in CLASSES:
            for m in pattern.finditer(run):
                for start, end in random_parts(m[0], needed, limit):
                    begin, stop = at + m.start() + start, at + m.start() + end
                    if not any(taken[begin:stop]):
                        taken[begin:stop] = b"\1" * (stop - begin)
                        extra.append((begin, 3, stop))
    return sorted(found + extra)


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``spans``, an array of (start, end, kind) sorted by start, then kind.

    Works on each text alone, without a shuffle.  Null and empty texts
    have no spans; other columns of ``docs`` are ignored.
    """
    kind = pa.array(KINDS)

    @F.arrow_udf("array<struct<start:bigint,end:bigint,kind:string>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [secrets_in(t.as_py()) for t in texts]
        offsets = [0]
        for spans in found:
            offsets.append(offsets[-1] + len(spans))
        flat = [s for spans in found for s in spans]
        columns = [
            pa.array([s[0] for s in flat], pa.int64()),
            pa.array([s[2] for s in flat], pa.int64()),
            kind.take(pa.array([s[1] for s in flat], pa.int32())),
        ]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "end", "kind"]))

    return docs.select(key, scan(F.col(text)).alias("spans"))
