"""Relational building blocks over the shared tables: unions, means, sorts and zips.

These jobs exercise operators on their own: union of batches, a keyed
mean, global sorts with a distributed rank, and a positional zip.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.ordering import with_row_position, zip_rows
from loglens.sources.raw import read_table


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def reading_batches(events: DataFrame, batches: int = 3) -> list[DataFrame]:
    """Readings ``(city, temperature)`` split into batches by ``event_id`` mod ``batches``."""
    readings = events.select(
        F.pmod("event_id", F.lit(batches)).alias("_batch"),
        F.col("event_type").alias("city"),
        F.col("value").alias("temperature"),
    )
    return [readings.where(F.col("_batch") == b).drop("_batch") for b in range(batches)]


def mean_reading_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per city over the union of three reading batches."""
    readings = union_all(*reading_batches(read_table(spark, tables_dir, "events")))
    return readings.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count("temperature").alias("readings"), F.avg("temperature").cast("double").alias("mean")
    )


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "part").select(
        "p_partkey",
        F.col("p_name").alias("name"),
        F.col("p_retailprice").alias("price"),
        F.col("p_size").alias("amount"),
    )


def products_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by price, highest first (nulls last), ranked 1..n."""
    order = [F.col("price").desc_nulls_last(), F.col("p_partkey").asc()]
    ranked = with_row_position(_products(spark, tables_dir), order, "rank")
    return ranked.select("rank", "p_partkey", "name", "price", "amount")


def products_by_price_then_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by price descending, then amount ascending (nulls last), ranked."""
    order = [F.col("price").desc_nulls_last(), F.col("amount").asc_nulls_last(), F.col("p_partkey").asc()]
    ranked = with_row_position(_products(spark, tables_dir), order, "rank")
    return ranked.select("rank", "p_partkey", "name", "price", "amount")


def zip_rows_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The i-th member line paired with the i-th viewing line, in (file, line_no) order.

    Past the end of the shorter input its line is null; no line is dropped.
    """
    left = read_table(spark, tables_dir, "members").select("file", "line_no", "line")
    right = read_table(spark, tables_dir, "watch_log").select("file", "line_no", "line")
    order = [F.col("file").asc(), F.col("line_no").asc()]
    zipped = zip_rows(left, right, order, order, strict=False)
    return zipped.select(
        F.col("pos").alias("position"), F.col("left_line").alias("member_line"), F.col("right_line").alias("viewing_line")
    )
