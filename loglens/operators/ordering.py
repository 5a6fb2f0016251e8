"""Distributed row positions and positional zips.

A ``row_number`` over an unpartitioned window runs in one task.  Here the
rows are range-sorted across partitions, tagged with
``monotonically_increasing_id`` (partition number in the high bits,
position in partition in the low bits) and materialised in the shared
checkpoint folder.  Per-partition counts - one row per partition, so
bounded by the partition count - give each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import durable

_LOW_BITS = 33


def with_row_position(df: DataFrame, order: list[Column], out: str = "pos") -> DataFrame:
    """Add a 1-based position ``out`` in ``order``, which must be a total order."""
    tagged = durable(
        df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    )
    parts = tagged.select(F.shiftright("_mid", _LOW_BITS).alias("_part")).groupBy("_part").count()
    # One row per partition: a window over it is bounded by the partition count.
    offsets = parts.select(
        "_part",
        (F.coalesce(F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"),
    )
    low_mask = (1 << _LOW_BITS) - 1
    return (
        tagged.withColumn("_part", F.shiftright("_mid", _LOW_BITS))
        .join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(low_mask)) + 1).cast("bigint"))
        .drop("_part", "_offset", "_mid")
    )


def zip_rows(
    left: DataFrame,
    right: DataFrame,
    left_order: list[Column],
    right_order: list[Column],
    strict: bool = True,
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``.

    Columns are prefixed ``left_`` and ``right_``.  With ``strict`` the
    inputs must be equally long, else a ``ValueError`` is raised; without
    it the longer side's extra rows pair with nulls, so no row is lost.
    """
    lp = with_row_position(left, left_order, "pos")
    rp = with_row_position(right, right_order, "pos")
    if strict:
        n_left, n_right = lp.count(), rp.count()
        if n_left != n_right:
            raise ValueError(f"zip needs equally long inputs, got {n_left} and {n_right} rows")
    lp = lp.select("pos", *[F.col(c).alias(f"left_{c}") for c in left.columns])
    rp = rp.select("pos", *[F.col(c).alias(f"right_{c}") for c in right.columns])
    return lp.join(rp, "pos", "inner" if strict else "full")
