"""Shuffled training shards, made in two passes.

The first pass scatters documents by seeded hashes: to a shard, and there
to a bucket small enough for one task's memory.  The second pass puts
each bucket in a random order (Spark's ``shuffle`` function is a
Fisher-Yates shuffle) and writes it.  Uniform scattering and a uniform
order inside each bucket make a uniform order of the whole shard.

The shard is the one with the highest hash of document id and shard
number, so it depends on these alone, and a further shard takes documents
from the others without moving any between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.llm.texts import stored

BUCKET_BYTES = 32 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard with the highest hash for ``key``, 0 to ``shards - 1``."""
    scores = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(key, s, F.lit(seed)).alias("score"), s.alias("shard"))
    )
    return F.array_max(scores)["shard"]


def record_bytes(text: Column) -> Column:
    """Size of a record: its UTF-8 text (null: none) and 8 bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> None:
    """Write the rows of ``docs`` to the new folder ``path``, one sub-folder ``shard=<n>`` per shard.

    Files keep all columns of ``docs`` as one struct ``record``, in
    training order, with ``bucket`` and ``position`` before it, so columns
    of any name are kept.  An empty table leaves an empty folder.  Rows with
    the same ``key``, null included, share a shard; equal keys with
    different texts still spread over its buckets.  The same rows, seed
    and sizes give the same order on every run.
    """
    placed = docs.select(shard_of(F.col(key), shards, seed).alias("shard"), F.col(key).alias("key"), F.col(text).alias("text"), F.struct("*").alias("record"))
    sizes = placed.groupBy("shard").agg(F.sum(record_bytes(F.col("text"))).alias("bytes"))
    buckets = max(1, -(-(sizes.agg(F.max("bytes")).first()[0] or 0) // bucket_bytes))
    at = F.xxhash64(F.lit(seed), "key", "text")
    dealt = placed.select(
        (F.col("shard") * buckets + F.pmod(at, F.lit(buckets))).cast("int").alias("bucket"), F.struct(at.alias("at"), "record").alias("r")
    ).repartitionById(shards * buckets, F.col("bucket"))
    shuffled = dealt.groupBy("bucket").agg(F.shuffle(F.array_sort(F.collect_list("r")), F.lit(seed)).alias("rows"))
    rows = shuffled.select("bucket", F.posexplode("rows").alias("position", "r"))
    rows.select(
        F.floor(F.col("bucket") / buckets).cast("int").alias("shard"), "bucket", "position", "r.record"
    ).write.partitionBy("shard").parquet(path, compression="zstd")


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """(shard, slot, record) of all documents written to ``path``; ``schema`` is theirs.

    ``slot`` is the place in the shard, from 0 without gaps.
    """
    fields = StructType().add("bucket", "integer").add("position", "integer").add("record", schema).add("shard", "integer")
    rows = spark.read.schema(fields).parquet(path)
    counts = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket.  Stored, its size is known, so Spark broadcasts it if small and no document is shuffled.
    starts = stored(counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skip")), "shard-buckets")
    return rows.join(starts, "bucket").select(
        "shard", (F.col("skip") + F.col("position")).alias("slot"), "record"
    )
