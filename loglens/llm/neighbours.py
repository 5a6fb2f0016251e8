"""Nearest neighbours of many vectors at once, exact, by cosine.

The queries and all vectors are dealt out as the rows and columns of a
block matrix.  Each task holds the queries of its tile and streams the
vectors past them.  Both sides are rounded to int8 codes, so that a
product of small whole numbers gives every cosine within a known error.
Only pairs that this error leaves in the running are worked out in double
precision, and a heap per query keeps the best of them.

Equal vectors are searched once, with the smallest of their ids, so that a
vector that many rows share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.texts import stored
from loglens.llm.vectors import is_complete, longest, matrix, padded

#: Queries that one task holds, and numbers in one product of codes.
TILE_QUERIES = 1 << 16
PRODUCT = 1 << 22
#: Pairs worked out in double precision at once.
PAIRS = 1 << 16
#: Longest vectors for which single precision adds up products of int8 codes exactly.
EXACT_SIZE = 1 << 10


class Codes:
    """Vectors of length one with their int8 codes; ``error`` is the length of what each code leaves out."""

    def __init__(self, vectors: np.ndarray):
        units = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.units = units / np.linalg.norm(units, axis=1, keepdims=True)
        self.scale = np.abs(self.units).max(axis=1, keepdims=True) / 127
        codes = np.rint(self.units / self.scale).astype(np.int8)
        self.error = np.linalg.norm(self.units - codes * self.scale, axis=1, keepdims=True)
        self.codes = codes.astype(np.float32 if codes.shape[1] <= EXACT_SIZE else np.float64)


class Tile:
    """The best ``count`` finds for each query of one tile."""

    def __init__(self, numbers: np.ndarray, vectors: np.ndarray, count: int):
        self.numbers, self.count, self.queries = numbers, count, Codes(vectors)
        self.heaps: list[list[tuple]] = [[] for _ in numbers]
        self.least = np.full((len(numbers), 1), -np.inf)

    def add(self, vectors: np.ndarray, ids: pa.ListArray) -> None:
        """Compare all queries with ``vectors``, which stand for ``ids``."""
        known = Codes(vectors)
        for start in range(0, len(self.numbers), max(1, PRODUCT // len(vectors))):
            rows = slice(start, start + max(1, PRODUCT // len(vectors)))
            product = self.queries.codes[rows] @ known.codes.T
            near = product * (self.queries.scale[rows] * known.scale.T).astype(product.dtype)
            # |ab - a'b'| <= |a - a'| |b| + |a'| |b - b'| for unit vectors a, b; the last term covers rounding.
            slack = self.queries.error[rows] + (1 + self.queries.error[rows]) * known.error.T + 1e-5
            limit = self.least[rows]
            if len(vectors) >= self.count and np.isneginf(limit).any():
                sure = np.partition(near - slack, -self.count, axis=1)[:, [-self.count]]
                limit = np.maximum(limit, sure)
            i, j = np.nonzero(near + slack >= limit)
            for part in range(0, len(i), PAIRS):
                self.keep(i[part : part + PAIRS] + start, j[part : part + PAIRS], known, ids)

    def keep(self, i: np.ndarray, j: np.ndarray, known: Codes, ids: pa.ListArray) -> None:
        cosines = np.einsum("ij,ij->i", self.queries.units[i], known.units[j])
        open_pairs = cosines >= self.least[i, 0]
        i, j, cosines = i[open_pairs], j[open_pairs], cosines[open_pairs]
        for query, cosine, own in zip(i.tolist(), cosines.tolist(), ids.take(pa.array(j)).to_pylist()):
            heap, find = self.heaps[query], (cosine, -own[0], own)
            if len(heap) < self.count:
                heappush(heap, find)
            else:
                heappushpop(heap, find)
            if len(heap) == self.count:
                self.least[query, 0] = heap[0][0]

    def finds(self) -> pa.RecordBatch:
        flat = [(number, cosine, own) for number, heap in zip(self.numbers.tolist(), self.heaps) for cosine, _, own in heap]
        columns = list(zip(*flat)) or [[], [], []]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.list_(pa.int64()))],
            ["query", "score", "ids"],
        )


def search(tiles: DataFrame, count: int) -> DataFrame:
    """(query, score, ids) for the best of each tile; ``tiles`` has tile, query (null for the vectors searched), vector and ids."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, tile, queries = None, None, []
        for batch in batches:
            numbers = batch.column("tile").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
            for part in [batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a]:
                if part.column("tile")[0].as_py() != at:
                    if tile:
                        yield tile.finds()
                    at, tile, queries = part.column("tile")[0].as_py(), None, []
                # The queries of a tile come first.
                asked = len(part) - part.column("query").null_count
                if asked:
                    own = part.slice(0, asked)
                    queries.append((own.column("query").to_numpy(), matrix(own.column("vector"))))
                if asked < len(part) and queries:
                    tile = tile or Tile(*(np.concatenate(side) for side in zip(*queries)), count)
                    known = part.slice(asked)
                    tile.add(matrix(known.column("vector")), known.column("ids"))
        if tile:
            yield tile.finds()

    return tiles.mapInArrow(scan, "query bigint, score double, ids array<bigint>")


def nearest_neighbours(
    rows: DataFrame, is_query: Column, count: int = 5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``count`` nearest other rows of each row for which ``is_query`` holds, out of all ``rows``.

    Columns: query_id, rank from 1, ``key`` and score, the cosine in double
    precision; equal scores are ranked by ``key``, a whole number.  Rows
    without a key or with a vector that is null, all zero or not finite
    throughout take no part.  Shorter vectors count as ending in zeros.
    Repeated rows count once, and all rows with the key of a query count as
    its own.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    entries = F.col(vector)
    usable = F.col(key).isNotNull() & is_complete(entries) & F.exists(entries, lambda c: c != 0)
    plain = rows.where(usable).select(F.col(key).cast("long").alias("id"), entries.alias("vector"), is_query.alias("asked"))
    plain = plain.withColumn("vector", padded(F.col("vector"), longest(plain, "vector")))

    # One more than asked for, as a query finds itself.
    first = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    known = plain.select("id", "vector").withColumn("_first", first).where(F.col("_first") <= count + 1)
    known = stored(known.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")), "neighbour-vectors")
    asked = plain.where("asked").select("id", "vector").distinct()
    queries = stored(asked.select("vector").distinct().withColumn("query", F.monotonically_increasing_id()), "neighbour-queries")

    # The queries are copied to each column and the vectors to each row.  With as many columns as there are vectors to
    # a query, the copies of the queries together are no larger than the vectors.
    n_queries, n_known = max(1, queries.count()), known.count()
    high = -(-n_queries // TILE_QUERIES)
    wide = max(1, n_known // n_queries, -(-spark.sparkContext.defaultParallelism // high))
    row = F.pmod(F.xxhash64("query"), F.lit(high))
    column = F.pmod(F.xxhash64("ids"), F.lit(wide))
    none = F.lit(None)
    tiles = queries.select(F.explode(F.sequence(row * wide, row * wide + wide - 1)).alias("tile"), "query", "vector", none.cast("array<bigint>").alias("ids")).union(
        known.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(high - 1)), lambda r: r * wide + column)).alias("tile"), none.cast("long"), "vector", "ids")
    )
    dealt = tiles.withColumn("tile", F.col("tile").cast("int")).repartitionById(high * wide, F.col("tile"))
    found = search(dealt.sortWithinPartitions("tile", F.col("query").isNull()), count + 1).select("query", "score", F.explode("ids").alias(key))

    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), key))
    found = found.withColumn("_best", best).where(F.col("_best") <= count + 1).groupBy("query").agg(F.collect_list(F.struct(key, "score")).alias("finds"))
    named = asked.join(queries, "vector").select(F.col("id").alias("query_id"), "query")
    others = F.filter("finds", lambda f: f[key] != F.col("query_id"))
    ranked = F.slice(F.sort_array(F.transform(others, lambda f: F.struct((-f["score"]).alias("less"), f[key].alias("id")))), 1, count)
    return (
        named.join(found, "query")
        .select("query_id", F.posexplode(ranked).alias("rank", "find"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("find.id").alias(key), (-F.col("find.less")).alias("score"))
    )
