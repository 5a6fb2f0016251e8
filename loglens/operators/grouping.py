"""Grouping operators: cogroup, seeded sums, approximate distinct counts, side totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_cols: list[str],
    right_cols: list[str],
    left_name: str,
    right_name: str,
) -> DataFrame:
    """One row per key on either side, each side's rows as a sorted list.

    Both sides are tagged and united, then grouped once, so a single
    shuffle serves both lists.  A missing side gives an empty list.  Each
    key's lists are the result, so one key's rows must fit in one row.
    """
    l_struct = F.struct(*[F.col(c) for c in left_cols])
    r_struct = F.struct(*[F.col(c) for c in right_cols])
    tagged_l = left.select(F.col(key), F.lit(True).alias("_is_left"), l_struct.alias("_l"), F.lit(None).cast(_struct_ddl(right, right_cols)).alias("_r"))
    tagged_r = right.select(F.col(key), F.lit(False).alias("_is_left"), F.lit(None).cast(_struct_ddl(left, left_cols)).alias("_l"), r_struct.alias("_r"))
    both = tagged_l.unionByName(tagged_r)
    return both.groupBy(key).agg(
        F.sort_array(F.collect_list(F.col("_l"))).alias(left_name),
        F.sort_array(F.collect_list(F.col("_r"))).alias(right_name),
    )


def _struct_ddl(df: DataFrame, cols: list[str]) -> str:
    """DDL of a struct of ``cols`` with their types in ``df``."""
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return "struct<" + ",".join(f"{c}:{fields[c]}" for c in cols) + ">"


def seeded_sum(df: DataFrame, value: str, seed: int, shard: str) -> DataFrame:
    """Global sum plus ``seed`` once per non-empty shard and once for the merge.

    A shard is a logical column (such as the source file), so the result
    does not depend on how Spark partitions the data.
    """
    return df.agg(
        (F.coalesce(F.sum(value), F.lit(0)) + F.lit(seed) * (F.count_distinct(shard) + 1)).cast("bigint").alias("total")
    )


def seeded_sum_by_key(df: DataFrame, keys: list[str], value: str, seed: int, shard: str) -> DataFrame:
    """Per-key sum plus ``seed`` once per shard holding the key, none for the merge."""
    return df.groupBy(*keys).agg(
        (F.coalesce(F.sum(value), F.lit(0)) + F.lit(seed) * F.count_distinct(shard)).cast("bigint").alias("total")
    )


def approx_distinct(df: DataFrame, keys: list[str], value: str, out: str, lg_entries: int = 14) -> DataFrame:
    """Distinct count of ``value`` per key from one Theta sketch each.

    A sketch keeps up to ``2 ** lg_entries`` hashes: it counts exactly
    below that and within about 1% above.  Sketches are built per
    partition and merged, so a key with most rows costs no more than any
    other.
    """
    sketch = F.theta_sketch_agg(value, lg_entries)
    return df.groupBy(*keys).agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(out))


def observe_totals(df: DataFrame, observation: Observation, **metrics: Column) -> DataFrame:
    """Attach named side totals to ``df``; they fill in when ``df`` is computed."""
    return df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
