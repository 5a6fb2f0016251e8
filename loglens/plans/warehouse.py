"""The log warehouse: typed tables of all event logs by landing day, with rejected lines apart.

Every load writes new folders and then notes in the list of loads which
days it holds.  The newest load of a log's day is the valid one, so that
loading a day again replaces its rows in the typed table and in the
quarantine at once, and a load that fails halfway changes nothing.
Nothing is deleted; folders of replaced loads may be.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.dates import file_day
from loglens.session import path_exists, state_folder
from loglens.sources import logs
from loglens.sources.raw import once_per_line, read_table

TIMED_COLUMNS = ["file", "line_no", "order_time", "user_id", "ip_num", "category", "product", "price"]
#: Parser and columns of each typed table.
LOGS = {
    "access_hits": (logs.parse_access_hits, logs.ACCESS_HIT_COLUMNS),
    "purchase_log": (logs.parse_purchases, logs.PURCHASE_COLUMNS),
    "timed_purchases": (logs.parse_timed_purchases, TIMED_COLUMNS),
    "game_log": (logs.parse_game_events, logs.GAME_EVENT_COLUMNS),
    "app_upgrades": (logs.parse_app_upgrades, logs.APP_COLUMNS),
    "ad_impressions": (logs.parse_ad_impressions, logs.AD_COLUMNS),
    "teacher_visits": (logs.parse_teacher_visits, logs.VISIT_COLUMNS),
}
LOADS_SCHEMA = "seq int, load string, log string, day date, lines bigint, kept bigint, rejected bigint"


def _loads(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/loads"
    return spark.read.schema(LOADS_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOADS_SCHEMA)


def _table(spark: SparkSession, root: str, log: str) -> DataFrame:
    """All that was ever loaded of ``log``."""
    parse, columns = LOGS[log]
    raw = spark.createDataFrame([], "file string, line_no bigint, line string")
    schema = parse(raw).select(*columns, "reason").schema.add("load", "string").add("part", "string").add("file_day", "date")
    return spark.read.schema(schema).parquet(f"{root}/{log}")


def _written(spark: SparkSession, root: str, log: str, part: str) -> DataFrame:
    """The typed or rejected lines of ``log`` from the newest load of each day."""
    folders = _table(spark, root, log)
    newest = _loads(spark, root).where(F.col("log") == log).groupBy(F.col("day").alias("_day")).agg(F.max_by("load", "seq").alias("_load"))
    same = (F.col("load") == F.col("_load")) & F.col("file_day").eqNullSafe(F.col("_day"))
    return folders.where(F.col("part") == part).join(newest, same, "left_semi")


def typed_lines(spark: SparkSession, root: str, log: str) -> DataFrame:
    """The kept lines of ``log`` with their typed columns and ``file_day``, the day they landed."""
    return _written(spark, root.rstrip("/"), log, "rows").select(*LOGS[log][1], "file_day")


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: ``log``, ``file``, ``line_no``, ``reason`` and ``file_day`` of every rejected line."""
    parts = [
        _written(spark, root.rstrip("/"), log, "quarantine").select(F.lit(log).alias("log"), "file", "line_no", "reason", "file_day")
        for log in LOGS
    ]
    return reduce(DataFrame.unionByName, parts)


def load_logs(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Load all event logs of ``tables_dir`` into the warehouse ``root``; returns lines, kept and rejected per log and day.

    The counts are taken from the written tables.
    """
    root, load = root.rstrip("/"), uuid.uuid4().hex
    counts = []
    for log, (parse, columns) in LOGS.items():
        lines = once_per_line(parse(read_table(spark, tables_dir, log)).select(*columns, "reason"))
        part = F.when(F.col("reason").isNull(), "rows").otherwise("quarantine")
        placed = lines.withColumn("load", F.lit(load)).withColumn("part", part).withColumn("file_day", file_day(F.col("file")))
        # Gathers each day in few files; adaptive execution splits a large day over several tasks.
        placed.hint("rebalance", "part", "file_day").write.mode("append").partitionBy("load", "part", "file_day").parquet(f"{root}/{log}")
        written = _table(spark, root, log).where(F.col("load") == load)
        counts.append(
            written.groupBy(F.lit(log).alias("log"), F.col("file_day").alias("day")).agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if(F.col("part") == "rows").alias("kept"),
                F.count_if(F.col("part") == "quarantine").alias("rejected"),
            )
        )
    seq = (_loads(spark, root).agg(F.max("seq")).first()[0] or 0) + 1
    noted = reduce(DataFrame.unionByName, counts).select(F.lit(seq).alias("seq"), F.lit(load).alias("load"), "log", "day", "lines", "kept", "rejected")
    noted.coalesce(1).write.mode("append").parquet(f"{root}/loads")
    return _loads(spark, root).where(F.col("load") == load).select("log", "day", "lines", "kept", "rejected")


def log_warehouse_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all landed event logs into ``root``, by default a new folder under the checkpoint root, and reconcile the counts."""
    return load_logs(spark, tables_dir, root or state_folder(spark, f"log-warehouse-{uuid.uuid4().hex}"))
