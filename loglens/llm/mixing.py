"""A training mix in which each source has its target share of words.

The words of each source are packed into blocks of fixed length, across
document borders.  A source's target says how many block slots it gets in
the mix; a multinomial draw spreads them over the output shards.  Slots
are mapped to blocks by a pseudorandom permutation of the source's block
numbers, a new one for each pass over the source, so that every block is
used once before any is used again.  A join on the block numbers then
gives what each document contributes to which shard.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.texts import ROW, SPACED_WORD, numbered, running_starts, stored

BLOCK_WORDS = 128
SHARD_WORDS = 1 << 20
WORD = re.compile(SPACED_WORD)


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """``sizes`` (source, source_size, weight, ...) with ``target``: its words in the mix.

    The targets share the sum of all sizes by weight, but none is above
    ``most`` times its source's size; what is cut off there is shared
    again by weight.  The result is a common level per weight, found from
    the sources in the order in which they reach their limit.
    """
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), "source")
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    levels = sizes.withColumn("_level", (everything - full) / open_weight)
    level = F.max("_level").over(Window.partitionBy())
    return levels.withColumn("target", F.least(limit, level * F.col("weight"))).drop("_level")


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each ``index`` in a pseudorandom permutation of 0 to ``size - 1`` chosen by ``key``.

    Four Feistel rounds permute the next larger power of four; results
    beyond ``size`` are permuted again until they fall inside.
    """
    index, size, key = (np.asarray(a).astype(np.uint64) for a in (index, size, key))
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2).astype(np.float64)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_rows = index.copy(), np.arange(len(index))
    while len(open_rows):
        h, m, k = half[open_rows], mask[open_rows], key[open_rows]
        left, right = out[open_rows] >> h, out[open_rows] & m
        for turn in range(4):
            mixed = (right + k + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[open_rows] = (left << h) | right
        open_rows = open_rows[out[open_rows] >= size[open_rows]]
    return out.astype(np.int64)


def block_uses(targets: DataFrame, seed: int, block_words: int, shard_words: int) -> DataFrame:
    """(number, block, shard) for every slot of the mix; ``targets`` has number, source_size and target."""
    size, target = F.col("source_size"), F.col("target")
    passes = F.when(size > 0, F.floor(target / size + 1e-9)).otherwise(0)
    rest = F.greatest(target - passes * size, F.lit(0.0))
    blocks = F.ceil(size / block_words)
    slots = targets.select(
        "number",
        blocks.alias("blocks"),
        (passes * blocks + F.least(F.round(rest / block_words), blocks)).cast("long").alias("slots"),
        F.greatest(F.lit(1), F.ceil(F.sum("source_size").over(Window.partitionBy()) / shard_words)).cast("long").alias("shards"),
    ).where("slots > 0")

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                counts = np.random.default_rng([seed, row.number]).multinomial(row.slots, np.full(row.shards, 1 / row.shards))
                yield pd.DataFrame(
                    {"number": row.number, "blocks": row.blocks, "shard": np.arange(row.shards), "first": np.cumsum(counts) - counts, "n": counts}
                )

    @F.arrow_udf("bigint")
    def place(slot: pa.Array, size: pa.Array, number: pa.Array) -> pa.Array:
        slot, size, number = (a.to_numpy() for a in (slot, size, number))
        key = (number * 1_000_003 + slot // size) * 8191 + seed
        return pa.array(permuted(slot % size, size, key))

    drawn = slots.mapInPandas(draw, "number int, blocks bigint, shard bigint, first bigint, n bigint").where("n > 0")
    # A row stands for up to a shard of slots; deal the rows out before they unfold.
    every = drawn.repartition("number", "shard").select(
        "number", "blocks", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("slot")
    )
    return every.select("number", place("slot", "blocks", "number").alias("block"), "shard")


def mixed_pieces(
    docs: DataFrame,
    weight: Column,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    row: str | None = None,
) -> DataFrame:
    """What a mix takes of each row of ``docs``.

    ``weight`` gives a source's weight from the columns ``source`` and
    ``number`` (its place by code point from 0, null last).  Columns:
    ``_row``, key, source, size, source_size, target, taken and pieces,
    the taken word ranges (start, end, shards), with one output shard for
    each use.  ``row`` names a column with a unique number per row; without
    it, rows are numbered here.  Texts that are null or without words have size 0 and give
    nothing.  Repeated and null keys are told apart row by row.
    """
    own = [F.col(row).alias(ROW)] if row else []
    words = F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")
    sized = docs.select(*own, F.col(key).alias("key"), F.col(source).alias("source"), words.alias("size"), F.xxhash64(text).alias("hash"))
    sized = stored(sized, "mix-sizes") if row else numbered(sized, "mix-sizes")
    by_place = Window.orderBy(F.asc_nulls_last("source"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("number", F.row_number().over(by_place) - 1).withColumn("weight", weight.cast("double"))
    targets = stored(source_targets(sources), "mix-targets")

    known = targets.withColumnRenamed("source", "_source")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "weight")
    placed = stored(running_starts(rows, ["number"], ["key", "hash"], "size", "start"), "mix-rows")
    end = F.col("start") + F.col("size")
    first, last = F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)
    parts = placed.where("size > 0").select(ROW, "number", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    uses = block_uses(targets, seed, block_words, shard_words).groupBy("number", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    uses = stored(uses, "mix-blocks")  # its size is then known, so it is broadcast only if small
    piece = F.struct(
        F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)).alias("start"),
        F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")).alias("end"),
        "shards",
    )
    pieces = parts.join(uses, ["number", "block"]).groupBy(ROW).agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda a, p: a + (p["end"] - p["start"]) * F.size(p["shards"]))
    return placed.join(pieces, ROW, "left").select(
        ROW,
        "key",
        "source",
        "size",
        "source_size",
        "target",
        F.coalesce(taken, F.lit(0)).alias("taken"),
        "pieces",
    )


def parts_of(text: str, pieces: list[dict], by_shard: bool) -> list[tuple[int | None, str]]:
    """(shard, text) once for each use of ``text``, with only the pieces used that often.

    With ``by_shard``, uses are counted in each shard by itself; else the
    shard is None.  A piece reaches from its first word to the first word
    of the next piece, so that a text used in full stays as it was.
    """
    starts = [m.start() for m in WORD.finditer(text)]
    starts = [0, *starts[1:], len(text)]
    copies: dict[tuple[int | None, int], list[str]] = defaultdict(list)
    for piece in pieces:
        uses: Counter[int | None] = Counter()
        for shard in piece["shards"] if by_shard else [None] * len(piece["shards"]):
            copies[shard, uses[shard]].append(text[starts[piece["start"]] : starts[piece["end"]]])
            uses[shard] += 1
    return [(shard, "".join(parts)) for (shard, _), parts in copies.items()]


def mixed_documents(
    docs: DataFrame,
    weight: Column,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 0,
    shard: str | None = None,
) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    A document appears once for each time that any of its blocks is used,
    with the text of the blocks used that often.  With ``shard``, a column
    of this name says which output shard drew the blocks, and a document
    whose blocks went to several shards is divided among them.
    """
    rows = numbered(docs.select(F.struct("*").alias("doc")), "mix-documents")
    pieces = mixed_pieces(rows, weight, f"doc.{key}", f"doc.{source}", f"doc.{text}", seed, row=ROW)

    @F.arrow_udf("array<struct<shard:bigint,text:string>>")
    def cut(texts: pa.Array, pieces: pa.Array) -> pa.Array:
        parts = [[{"shard": s, "text": t} for s, t in parts_of(t.as_py(), p.as_py(), shard is not None)] for t, p in zip(texts, pieces)]
        return pa.array(parts, pa.list_(pa.struct([("shard", pa.int64()), ("text", pa.string())])))

    used = rows.join(pieces.where("taken > 0").select(ROW, "pieces"), ROW)
    parts = used.select("doc", F.explode(cut(F.col(f"doc.{text}"), F.col("pieces"))).alias("part"))
    columns = [F.col("part.text" if c == text else f"doc.{c}").alias(c) for c in docs.columns if c != shard]
    return parts.select(*columns, *([F.col("part.shard").alias(shard)] if shard else []))
