"""Streaming versions of the province, revenue, keyword and registration reports, and a watch for double orders.

Each returns, after all landed files are processed, the same rows as its
batch counterpart over the whole table.  Pass the same ``spec`` (source
folder, file pattern, state folder) to resume a stopped job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans.geo import locate
from loglens.sources.logs import (
    parse_access_hits,
    parse_ad_impressions,
    parse_game_events,
    parse_purchases,
    parse_timed_purchases,
)
from loglens.sources.raw import read_table
from loglens.streaming.incremental import StreamSpec, default_spec, once_per_line_stream, run_to_completion


def _schema(spark: SparkSession, tables_dir: str, table: str):
    return read_table(spark, tables_dir, table).schema


def streaming_province_hits(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, spec: StreamSpec | None = None
) -> DataFrame:
    """Hits per province kept current as access files land; unknown included."""
    spec = spec or default_spec(spark, tables_dir, "access_hits", "province-hits-stream", state_dir)
    rules = read_table(spark, tables_dir, "ip_ranges")

    def build(rows: DataFrame) -> DataFrame:
        hits = parse_access_hits(rows).where(F.col("reason").isNull()).select("file", "line_no", "ip_num")
        once = once_per_line_stream(hits)
        return locate(once, rules).select("province", F.lit(1).alias("hits"))

    return run_to_completion(spark, spec, _schema(spark, tables_dir, "access_hits"), build, ["province"])


def streaming_province_revenue(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, spec: StreamSpec | None = None
) -> DataFrame:
    """Revenue per province kept current as purchase files land; unknown included."""
    spec = spec or default_spec(spark, tables_dir, "purchase_log", "province-revenue-stream", state_dir)
    rules = read_table(spark, tables_dir, "ip_ranges")

    def build(rows: DataFrame) -> DataFrame:
        orders = parse_purchases(rows).where(F.col("reason").isNull()).select("file", "line_no", "ip_num", "price")
        once = once_per_line_stream(orders)
        return locate(once, rules).select("province", F.col("price").alias("revenue"))

    return run_to_completion(spark, spec, _schema(spark, tables_dir, "purchase_log"), build, ["province"])


def streaming_keyword_totals(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, spec: StreamSpec | None = None
) -> DataFrame:
    """Impressions and clicks per ad and keyword kept current as ad files land."""
    spec = spec or default_spec(spark, tables_dir, "ad_impressions", "keyword-totals-stream", state_dir)

    def build(rows: DataFrame) -> DataFrame:
        ads = parse_ad_impressions(rows).where(F.col("reason").isNull())
        ads = ads.select("file", "line_no", "ad_id", "keywords", "impressions", "clicks")
        once = once_per_line_stream(ads)
        return once.select("ad_id", F.explode("keywords").alias("keyword"), "impressions", "clicks")

    return run_to_completion(spark, spec, _schema(spark, tables_dir, "ad_impressions"), build, ["ad_id", "keyword"])


def streaming_daily_new_players(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, spec: StreamSpec | None = None
) -> DataFrame:
    """Registrations per event day kept current as game files land, late lines included."""
    spec = spec or default_spec(spark, tables_dir, "game_log", "daily-new-players-stream", state_dir)

    def build(rows: DataFrame) -> DataFrame:
        events = parse_game_events(rows).where(F.col("reason").isNull() & (F.col("log_type") == 1))
        once = once_per_line_stream(events.select("file", "line_no", "event_time"))
        return once.select(F.to_date("event_time").alias("day"), F.lit(1).alias("new_users"))

    return run_to_completion(spark, spec, _schema(spark, tables_dir, "game_log"), build, ["day"])


ORDER = ["ordered_at", "user_id", "ip_num", "category", "product", "price"]


def streaming_double_orders(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, spec: StreamSpec | None = None
) -> DataFrame:
    """Orders logged on more than one line, found as files land, so that customers get back what they paid twice.

    Lines are the same order when time, buyer, address, product and price
    are equal, in whatever files and however far apart they arrive.
    ``excess`` is what was charged too much.
    """
    spec = spec or default_spec(spark, tables_dir, "timed_purchases", "double-orders-stream", state_dir)

    def build(rows: DataFrame) -> DataFrame:
        orders = parse_timed_purchases(rows).where(F.col("reason").isNull()).withColumnRenamed("order_time", "ordered_at")
        return once_per_line_stream(orders.select("file", "line_no", *ORDER)).select(*ORDER, F.lit(1).alias("lines"))

    totals = run_to_completion(spark, spec, _schema(spark, tables_dir, "timed_purchases"), build, ORDER)
    return totals.where("lines > 1").withColumn("excess", (F.col("lines") - 1) * F.col("price"))
