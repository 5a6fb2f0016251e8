"""Top-n per group and global rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n in ``order``.

    ``order`` must end in a tie-breaker so exactly one row holds each rank.
    ``row_number`` with a ``<= n`` filter lets Spark insert a partial
    per-partition limit before the shuffle, so a huge group sends at most
    ``n`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a global order, numbered from 1."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
