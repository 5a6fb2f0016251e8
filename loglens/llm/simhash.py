"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits: a bit is set if more than half of the hashes of
the text's word groups set it.  Texts whose fingerprints differ in few
bits are near copies.

Fingerprints within ``distance`` bits share at least ``8 - distance`` of
their 8 bytes at the same position.  An inverted index over that many
positional bytes at once therefore brings every such pair together:
a pair that no posting holds cannot reach the guaranteed minimum of
matches.  Postings over single bytes would hold a fixed share of the
corpus each, and their pairs would grow with its square.

Inside a posting no list of all pairs is made.  Starting from one
fingerprint, its neighbours are taken out of the posting, then theirs,
and so on; each fingerprint taken out is one link.  This keeps exactly
the connections that all pairs would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.texts import ROW, numbered, stored

BITS = 64
BYTES = 8
SEED = 42


def fingerprint(text: bytes | None, length: int) -> int:
    """SimHash of UTF-8 ``text`` over groups of ``length`` words, as an unsigned number.

    Words are parted by ASCII white space, A-Z count as a-z.  A shorter
    text is one group; without words the fingerprint is 0.
    """
    # For bytes, lower() and split() touch and part at ASCII characters only.
    words = (text or b"").lower().split()
    if not words:
        return 0
    groups = [b" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in groups), np.uint64, len(groups))
    votes = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 65536):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, length: int) -> Column:
    """SimHash of each text as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), length) for t in texts], np.uint64).view(np.int64))

    return scan(text.cast("binary"))


def postings(prints: DataFrame, distance: int) -> DataFrame:
    """(posting, print) for every choice of ``8 - distance`` positional bytes."""
    shared = BYTES - distance
    if not 1 <= shared <= BYTES:
        raise ValueError("distance must be 0 to 7 bits")
    keys = []
    for number, positions in enumerate(combinations(range(BYTES), shared)):
        mask = sum(0xFF << (8 * p) for p in positions)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(number), F.col("print").bitwiseAND(F.lit(signed).cast("long"))))
    return prints.select(F.explode(F.array(*keys)).alias("posting"), "print")


def links_within(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join the distinct ``prints`` as all pairs within ``distance`` bits would."""
    shared = BYTES - distance
    left, links = prints[1:], []
    queue = [prints[0]]
    while len(left):
        if not queue:
            queue.append(left[0])
            left = left[1:]
            continue
        at = queue.pop()
        differ = left ^ at
        # Count the shared positional bytes first, then verify the bit distance of those that reach the minimum.
        tally = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        near = tally >= shared
        near[near] = np.bitwise_count(differ[near]) <= distance
        queue.extend(left[near])
        links.extend((int(at), int(other)) for other in left[near])
        left = left[~near]
    return links


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect whatever lies within ``distance`` bits."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            edges = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.append(0, edges), np.append(edges, len(keys))
            links = []
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                links += links_within(np.unique(values[start:end]).view(np.uint64), distance)
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            if len(pairs):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema)

        keys, values = [], []
        for batch in batches:
            key, value = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(key):
                continue
            # The last posting of a batch may go on in the next.
            last = int(np.searchsorted(key, key[-1]))
            if last or (keys and keys[-1][-1] != key[0]):
                yield from found(np.concatenate([*keys, key[:last]]), np.concatenate([*values, value[:last]]))
                keys, values = [], []
            keys.append(key[last:])
            values.append(value[last:])
        if keys:
            yield from found(np.concatenate(keys), np.concatenate(values))

    dealt = postings(prints, distance).repartition("posting").sortWithinPartitions("posting")
    return dealt.mapInArrow(scan, "a bigint, b bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """(print, label) for all linked prints: the smallest print reachable.

    In each round a print takes the smallest label among its neighbours,
    then that label's own label, so long chains close in few rounds.
    """
    both = stored(links.union(links.select("b", "a")).toDF("print", "other"), "simhash-links")
    labels = both.select("print").distinct().withColumn("label", F.col("print"))
    while True:
        around = both.join(labels.withColumnRenamed("print", "other"), "other").groupBy("print").agg(F.min("label").alias("seen"))
        lower = labels.join(around, "print").select("print", F.least("label", "seen").alias("to"), F.col("label").alias("old"))
        lower = stored(lower, "simhash-round")
        own = lower.select(F.col("print").alias("to"), F.col("to").alias("next"))
        labels = stored(lower.join(own, "to").select("print", F.least("to", "next").alias("label"), "old"), "simhash-labels")
        changed = not labels.where("label < old").isEmpty()
        labels = labels.select("print", "label")
        if not changed:
            return labels


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 4, distance: int = 4, row: str | None = None
) -> DataFrame:
    """One row per row of ``docs``: ``_row``, ``key``, ``fingerprint``, ``label`` and ``component``.

    ``fingerprint`` is signed; ``component`` is the smallest ``key`` of all
    rows reachable over links of at most ``distance`` differing bits, and
    ``label`` the smallest fingerprint among them.
    Equal fingerprints are linked and handled once, however many texts
    share them.  Rows without words share fingerprint 0.  A null ``key``
    names a component only if none of its rows has one.  ``row``
    names a column with a unique number per row; without it, rows are
    numbered here.  Other columns are ignored.
    """
    own = [F.col(row).alias(ROW)] if row else []
    rows = docs.select(*own, F.col(key).alias(key.split(".")[-1]), fingerprints(F.col(text), length).alias("fingerprint"))
    rows = stored(rows, "simhash-prints") if row else numbered(rows, "simhash-prints")
    key = key.split(".")[-1]
    nodes = rows.groupBy(F.col("fingerprint").alias("print")).agg(F.min(key).alias("least"))
    nodes = stored(nodes, "simhash-nodes")
    labels = components(near_links(nodes.select("print"), distance))
    grouped = nodes.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print"))
    least = grouped.groupBy("label").agg(F.min("least").alias("component"))
    named = grouped.join(least, "label").select("print", "label", "component")
    return rows.join(named, rows["fingerprint"] == named["print"]).select(
        ROW, key, "fingerprint", "label", "component"
    )


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest ``key``; columns stay.

    Rows without a key come after all others.  Rows with the same key and
    text count as copies too.
    """
    rows = numbered(docs.select(F.struct("*").alias("doc")), "simhash-documents")
    groups = near_duplicates(rows, f"doc.{key}", f"doc.{text}", length, distance, ROW)
    kept = groups.groupBy("label").agg(F.min_by(ROW, F.struct(F.col(key).isNull(), key, ROW)).alias(ROW))
    return rows.join(kept.select(ROW), ROW, "left_semi").select("doc.*")
