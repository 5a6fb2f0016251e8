"""Benchmark passages in training texts.

Every ten consecutive words of a benchmark item are a window.  The hashes
of all windows are broadcast as one sorted set; each text is turned into
word numbers, its own windows are hashed in one vectorised pass, and hits
are verified word by word.  A benchmark too large to broadcast stays in
Spark: its windows are joined to those of the texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import DataType

from loglens.llm.texts import PLAIN_WORD, ROW, ascii_lower, let, numbered, stored, words_of

WINDOW = 10
WORD = re.compile(PLAIN_WORD)
#: Characters of benchmark text up to which its windows are broadcast.
BROADCAST_CHARACTERS = 1 << 20
LOWER = {c: c + 32 for c in range(65, 91)}
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def result_type(item: pa.DataType) -> pa.DataType:
    """Arrow type of what a scan returns for each text."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(item))])


def rolling(numbers: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive word numbers."""
    count = len(numbers) - length + 1
    total = np.zeros(max(0, count), np.uint64)
    for k in range(length):
        total *= FACTOR
        total += numbers[k : k + count]
    return total


class Windows:
    """All windows of some benchmark items, by length, ready to be searched."""

    def __init__(self, items: list[tuple[object, str]], length: int = WINDOW):
        self.numbers: dict[str, int] = {}
        places: dict[tuple[int, ...], list] = defaultdict(list)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORD.findall(text.translate(LOWER))]
            size = min(length, len(words))
            for window in {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else ():
                places[window].append(item)
        by_size: dict[int, dict[int, dict[tuple[int, ...], list]]] = defaultdict(lambda: defaultdict(dict))
        for window, found in places.items():
            at = int(rolling(np.array(window, np.uint64), len(window))[0])
            by_size[len(window)][at][window] = found
        self.by_size = {size: (np.array(sorted(found), np.uint64), dict(found)) for size, found in by_size.items()}

    def hits(self, text: str | None) -> tuple[int, list[tuple[int, int, list]]]:
        """Number of words of ``text`` and (start, end, items) of each window found, in words."""
        words = WORD.findall((text or "").translate(LOWER))
        numbers = np.fromiter((self.numbers.get(w, 0) for w in words), np.uint64, len(words))
        found = []
        for size, (hashes, windows) in self.by_size.items():
            if len(numbers) < size:
                continue
            own = rolling(numbers, size)
            near = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            for start in np.flatnonzero(hashes[near] == own):
                items = windows[int(own[start])].get(tuple(numbers[start : start + size].tolist()))
                if items:
                    found.append((int(start), int(start) + size, items))
        return len(words), sorted(found, key=lambda f: f[:2])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ``spans`` with overlapping and touching ones joined."""
    joined: list[tuple[int, int]] = []
    for start, end in spans:
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in WORD.finditer(text.translate(LOWER))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def scanner(windows: Broadcast, item: DataType) -> Callable[[Column], Column]:
    """A function that finds ``windows``, a broadcast ``Windows``, in texts."""
    returned = result_type(to_arrow_type(item))

    @F.arrow_udf(from_arrow_type(returned))
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            count, hits = windows.value.hits(t.as_py())
            items = {i: None for h in hits for i in h[2] if i is not None}
            spans = [{"start": a, "end": b} for a, b in merged([h[:2] for h in hits])]
            out.append({"n_words": count, "spans": spans, "items": list(items)})
        return pa.array(out, returned)

    return scan


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    into: str = "hits",
) -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_hit, items and spans.

    ``n_hit`` counts the words inside any benchmark window and ``spans``
    lists them as word ranges, end exclusive.  ``items`` lists the distinct
    ids of the items they come from; an item without an id causes hits but
    is not listed.  Null and empty texts have no words; an empty benchmark
    hits nothing.  A column named ``into`` is replaced; all others stay.
    """
    known = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    if (known.agg(F.sum(F.length("text"))).first()[0] or 0) > BROADCAST_CHARACTERS:
        return joined_hits(docs, known, text, into)
    windows = docs.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in known.collect()]))
    found = docs.select(F.struct("*").alias("doc")).withColumn("found", scanner(windows, known.schema["item"].dataType)(F.col(f"doc.{text}")))
    return with_hits(found, docs.columns, into)


def with_hits(found: DataFrame, columns: list[str], into: str) -> DataFrame:
    """``columns`` of the struct ``doc`` and the struct ``into``, made from ``found`` (n_words, items, spans)."""
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    hits = F.struct("found.n_words", n_hit.alias("n_hit"), "found.items", "found.spans")
    return found.select(*[F.col(f"doc.{c}") for c in columns if c != into], hits.alias(into))


def windows_of(words: Column, sizes: Column) -> Column:
    """(start, size, at) of all groups of ``sizes`` consecutive words; ``at`` is their hash."""

    def of_size(n: Column) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), n.alias("size"), F.xxhash64(F.slice(words, i + 1, n)).alias("at")))

    return F.flatten(F.transform(sizes, of_size))


def joined_hits(docs: DataFrame, known: DataFrame, text: str, into: str) -> DataFrame:
    """As ``benchmark_hits``, for a benchmark of any size: windows of both sides are joined by hash, then word by word."""

    def words(of: str) -> Column:
        return words_of(ascii_lower(F.col(of)), PLAIN_WORD)

    items = known.select("item", words("text").alias("words")).where(F.size("words") > 0)
    sizes = F.array(F.least(F.lit(WINDOW), F.size("words")))
    windows = items.select("item", "words", F.explode(windows_of(F.col("words"), sizes)).alias("w"))
    windows = windows.groupBy("w.at", "w.size", F.slice("words", F.col("w.start") + 1, F.col("w.size")).alias("window"))
    windows = stored(windows.agg(F.collect_set("item").alias("items")), "leak-windows")
    lengths = F.array(*[F.lit(r[0]) for r in windows.select("size").distinct().collect()]).cast("array<int>")

    rows = numbered(docs.select(F.struct("*").alias("doc")), "leak-documents")
    own = words(f"doc.{text}")
    likely = rows.select(ROW, F.explode(let(own, lambda w: windows_of(w, lengths))).alias("w")).select(ROW, "w.*")
    likely = likely.join(windows.select("at"), "at", "left_semi").groupBy(ROW).agg(F.collect_list(F.struct("start", "size", "at")).alias("likely"))
    texts = F.transform("likely", lambda h: F.struct(h["start"].alias("start"), h["at"].alias("at"), F.slice("words", h["start"] + 1, h["size"]).alias("window")))
    sure = rows.select(ROW, own.alias("words")).join(likely, ROW).select(ROW, F.explode(texts).alias("h")).select(ROW, "h.*")
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    hits = sure.join(windows, ["at", "window"]).groupBy(ROW).agg(F.sort_array(F.collect_set(span)).alias("spans"), F.flatten(F.collect_set("items")).alias("items"))

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def joined(spans: pa.Array) -> pa.Array:
        kind = result_type(pa.int64()).field("spans").type
        return pa.array([[{"start": a, "end": b} for a, b in merged([(s["start"], s["end"]) for s in own])] for own in spans.to_pylist()], kind)

    hits = hits.select(ROW, joined("spans").alias("spans"), F.array_distinct("items").alias("items"))
    none = F.array()
    found = F.struct(
        F.size(own).cast("long").alias("n_words"),
        F.coalesce("items", none.cast(hits.schema["items"].dataType)).alias("items"),
        F.coalesce("spans", none.cast(hits.schema["spans"].dataType)).alias("spans"),
    )
    return with_hits(rows.join(hits, ROW, "left").select("doc", found.alias("found")), docs.columns, into)


def decontaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages, with the same columns.

    ``remove`` is "documents" to drop every document with a hit, or
    "spans" to cut only the words that were hit out of its text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError('remove must be "documents" or "spans"')
    found = benchmark_hits(docs.select(F.struct("*").alias("doc")), benchmark, f"doc.{text}")
    if remove == "documents":
        return found.where("hits.n_hit = 0").select("doc.*")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array([without_words(t, [(s["start"], s["end"]) for s in own]) if own else t for t, own in pairs], pa.string())

    clean = cut(F.col(f"doc.{text}"), F.col("hits.spans"))
    return found.select(*[clean.alias(c) if c == text else F.col(f"doc.{c}") for c in docs.columns])
