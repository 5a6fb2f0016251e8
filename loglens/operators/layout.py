"""Physical layout: rebalancing, key partitioning and per-partition code."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Shuffle rows evenly into ``n`` partitions (round robin)."""
    return df.repartition(n)


def with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    """Tag each row with the number of the partition that holds it."""
    return df.withColumn(name, F.spark_partition_id())


def partition_by_key(df: DataFrame, key: str, order: list[Column | str], partitions: int | None = None) -> DataFrame:
    """Lay rows out by ``key`` and sort them inside each partition.

    Range partitioning on ``(key, *order)`` keeps each key's rows in
    contiguous, ordered partitions, and a key too large for one partition
    is split across several instead of landing on one task.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(n, F.col(key), *order).sortWithinPartitions(F.col(key), *order)


def map_batches(
    df: DataFrame,
    fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``fn`` once per partition over an iterator of Arrow record batches.

    This is the vectorised form of per-partition user code: ``fn`` sees
    whole batches, so per-row Python is avoided.
    """
    return df.mapInArrow(fn, schema)
