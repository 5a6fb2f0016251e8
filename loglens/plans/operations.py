"""Jobs over several logs: a daily summary for management and a check of what has landed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.dates import file_day
from loglens.plans.ads import ad_lines
from loglens.plans.game import LOGIN, REGISTRATION, game_events
from loglens.plans.geo import valid_hits
from loglens.plans.orders import orders
from loglens.plans.visits import visits
from loglens.session import durable
from loglens.sources.raw import read_table
from loglens.sources.sinks import report_target

FIGURES = ["hits", "orders", "buyers", "revenue", "registrations", "players", "impressions", "clicks", "visits"]


def daily_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key figures of five logs per landing day; a log without lines that day gives 0."""

    def per_day(rows: DataFrame, **figures: Column) -> DataFrame:
        found = rows.groupBy(file_day(F.col("file")).alias("day")).agg(*[figure.alias(name) for name, figure in figures.items()])
        return found.select("day", *[F.col(f) if f in figures else F.lit(0).alias(f) for f in FIGURES])

    def raw(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    lines = F.count(F.lit(1))
    kind = F.col("log_type")
    parts = [
        per_day(valid_hits(raw("access_hits"), []), hits=lines),
        per_day(orders(raw("purchase_log"), ["user_id", "price"]), orders=lines, buyers=F.count_distinct("user_id"), revenue=F.sum("price")),
        per_day(
            game_events(raw("game_log"), ["log_type", "role_name"]),
            registrations=F.count_if(kind == REGISTRATION),
            players=F.count_distinct(F.when(kind == LOGIN, F.col("role_name"))),
        ),
        per_day(ad_lines(raw("ad_impressions"), ["impressions", "clicks"]), impressions=F.sum("impressions"), clicks=F.sum("clicks")),
        per_day(visits(raw("teacher_visits"), []), visits=lines),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("day").agg(*[F.sum(f).cast("bigint").alias(f) for f in FIGURES])


def daily_business_report(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Key figures of the access, purchase, game, ad and visit logs per landing day.

    They go to report table ``daily_business``, where the row of a day that
    is run again replaces the old one.
    """
    figures = durable(daily_figures(spark, tables_dir))
    types = ", ".join(["day DATE", *[f"{f} BIGINT" for f in FIGURES]])
    report_target(spark, target).replace(figures, "daily_business", "day", types)
    return figures


EVENT_LOGS = ["access_hits", "purchase_log", "timed_purchases", "game_log", "app_upgrades", "ad_impressions", "teacher_visits"]


def log_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed, repeated and missing lines of every log file.

    Rows are counted per line first, so one huge file is spread over many
    tasks.
    """
    landed = [read_table(spark, tables_dir, log).select(F.lit(log).alias("log"), "file", "line_no", "received_at") for log in EVENT_LOGS]
    per_line = reduce(DataFrame.unionByName, landed).groupBy("log", "file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.max("received_at").alias("received_at")
    )
    per_file = per_line.groupBy("log", "file").agg(
        F.sum("copies").alias("landed_rows"),
        F.count(F.lit(1)).alias("lines"),
        F.greatest(F.max("line_no") - F.count_if(F.col("line_no") >= 1), F.lit(0)).alias("missing_lines"),
        F.max("received_at").alias("last_received"),
    )
    repeated = (F.col("landed_rows") - F.col("lines")).alias("repeated_rows")
    return per_file.select("log", "file", "landed_rows", "lines", repeated, "missing_lines", "last_received")
