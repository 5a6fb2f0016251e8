"""Shared column expressions and table helpers for document corpora."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import new_output_folder

#: A word of running text: anything between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: A word without punctuation, for text whose A-Z are in lower case: digits, letters and all non-ASCII.
#: It lists what a word holds: Java tests a character against "none of these ranges" many times slower.
PLAIN_WORD = "[0-9a-z\u0080-\U0010FFFF]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROW = "_row"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case; other letters stay."""
    return F.translate(text, UPPER, UPPER.lower())


def words_of(text: Column, word: str) -> Column:
    """All matches of the pattern ``word`` in order; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(word), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back.

    Cuts lineage, so later steps survive lost executors without repeating
    the work, and several steps can read the result.  These tables stay on
    disk while later steps run, so they are packed more tightly than
    Spark's default, which takes a third less room for text.
    """
    spark = df.sparkSession
    path = new_output_folder(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored with a unique number per row in ``_row``.

    Rows can then be told apart although ids repeat or are null.
    """
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), name)


def span_digest(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def spans_sha256(spans: Column, kinds: list[str]) -> Column:
    """SHA-256 of the digest of those spans whose kind is among ``kinds``."""
    return F.sha2(span_digest(F.filter(spans, lambda s: s["kind"].isin(kinds))), 256)


def running_starts(df: DataFrame, group: list[str], order: list[str], size: str, start: str, rows_per_bucket: int = 50_000) -> DataFrame:
    """``df`` with ``start``: the sum of ``size`` over the rows before it in its group.

    Rows are ordered by a hash of ``order``.  Each group is cut into
    buckets of hash ranges; sums run inside a bucket and the bucket totals
    are added, so that a group of any size is spread over many tasks.
    """
    buckets = max(1, -(-df.count() // rows_per_bucket))
    at = F.xxhash64(*order)
    cut = df.withColumn("_at", at).withColumn(
        "_bucket", F.floor((F.shiftrightunsigned("_at", 1).cast("double") / float(2**63)) * buckets).cast("long")
    )
    from pyspark.sql import Window

    totals = cut.groupBy(*group, "_bucket").agg(F.sum(size).alias("_total"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    inside = Window.partitionBy(*group, "_bucket").orderBy("_at", *order, size).rowsBetween(Window.unboundedPreceding, -1)
    cut = cut.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    same = [cut[c].eqNullSafe(totals[c]) for c in [*group, "_bucket"]]
    return cut.join(totals, same, "left").select(
        *[cut[c] for c in df.columns], (F.col("_inside") + F.col("_before")).alias(start)
    )
