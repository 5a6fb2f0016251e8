"""App-launch jobs: version spans, version changes, adoption, a latest-version table and a history.

Launch lines are ``day,user,app,channel,city,vX.Y`` with a numeric
version (``v1.10`` is 1.1, ``v2`` is 2.0, ``v1.2.3`` is rejected), once
per ``(file, line_no)``.  The log has no time of day, so line order
(file, then line number) is the launch order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import durable, new_output_folder, path_exists, state_folder
from loglens.sources.logs import APP_COLUMNS, kept, load, parse_app_upgrades
from loglens.sources.raw import read_table

GROUP = ["day", "user_name", "app", "channel"]


def launches(app_lines: DataFrame, columns: list[str], once: bool = True) -> DataFrame:
    """Kept launch lines with ``columns``; once per line unless repeats do no harm (``once=False``)."""
    return kept(parse_app_upgrades(app_lines), columns, once)


def _launches(spark: SparkSession, tables_dir: str, columns: list[str], once: bool = True) -> DataFrame:
    return launches(read_table(spark, tables_dir, "app_upgrades"), columns, once)


def load_app_upgrades(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed launch lines with a numeric version; rejects go to a quarantine."""
    loaded = load(parse_app_upgrades(read_table(spark, tables_dir, "app_upgrades")), APP_COLUMNS)
    return loaded.write(out_dir or new_output_folder(spark, "app-upgrades"))


def version_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest version per user, app, channel and day, where they differ."""
    rows = _launches(spark, tables_dir, [*GROUP, "version"], once=False)
    spans = rows.groupBy(*GROUP).agg(F.min("version").alias("min_version"), F.max("version").alias("max_version"))
    return spans.where(F.col("min_version") < F.col("max_version"))


def transitions(rows: DataFrame) -> DataFrame:
    """Adjacent changes between a group's distinct versions in first-seen order.

    Each (group, version) keeps its first position; a window per group then
    pairs each version with the next one first seen after it.
    """
    first_seen = rows.groupBy(*GROUP, "version").agg(F.min(F.struct("file", "line_no")).alias("_first"))
    w = Window.partitionBy(*GROUP).orderBy("_first")
    paired = first_seen.select(
        *GROUP,
        F.col("version").alias("from_version"),
        F.lead("version").over(w).alias("to_version"),
        F.row_number().over(w).cast("int").alias("step"),
    )
    return paired.where(F.col("to_version").isNotNull()).select(*GROUP, "step", "from_version", "to_version")


def version_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent version changes per user, app, channel and day; downgrades included."""
    return transitions(_launches(spark, tables_dir, [*GROUP, "version"], once=False))


def transitions_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upgrade and downgrade counts per app, channel and version pair."""
    pairs = version_transitions(spark, tables_dir)
    direction = F.when(F.col("to_version") > F.col("from_version"), "up").otherwise("down")
    return pairs.groupBy("app", "channel", "from_version", "to_version").agg(
        F.first(direction).alias("direction"), F.count(F.lit(1)).alias("moves")
    ).select("app", "channel", "from_version", "to_version", "direction", "moves")


def app_version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and launches per day, app and numeric version."""
    rows = _launches(spark, tables_dir, ["day", "user_name", "app", "version"])
    return rows.groupBy("day", "app", "version").agg(
        F.count_distinct("user_name").alias("users"), F.count(F.lit(1)).alias("launches")
    )


# --- latest-version table ----------------------------------------------------

LATEST_COLUMNS = ["user_name", "app", "channel", "version_text", "version", "last_day"]
LATEST_SCHEMA = (
    "user_name string, app string, channel string, version_text string, version double, last_day string, "
    "file string, line_no bigint"
)
MERGE_LOG_SCHEMA = "seq int, snapshot string, day string, lines bigint"


def merge_lines(latest: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert launch ``rows`` into ``latest`` by (user_name, app).

    A row gives way only to a later line, by day, file and line number, so
    lines can arrive in any order and merging them twice changes nothing.
    """
    both = latest.unionByName(rows.withColumnRenamed("day", "last_day"))
    last = both.groupBy("user_name", "app").agg(
        F.max_by(F.struct("channel", "version_text", "version"), F.struct("last_day", "file", "line_no")).alias("_l"),
        F.max(F.struct("last_day", "file", "line_no")).alias("_at"),
    )
    return last.select("user_name", "app", "_l.*", "_at.*")


def merge_new_days(
    spark: SparkSession, rows: DataFrame, state_dir: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Merge every day of ``rows`` that has new lines into the table of ``schema`` under ``state_dir``.

    ``merge`` takes the table and the lines of those days and returns the
    new table.  The merge log notes each merged day with its number of
    lines; a day is merged again when that number has grown.  All days due
    are merged in one go into a new snapshot, and logging them is the last
    step, so a stopped run leaves the table as it was and the next one does
    the same days.  Returns the newest snapshot; older ones may be deleted.
    """
    root = state_dir.rstrip("/")
    log_path = f"{root}/merged_days"
    log = spark.read.parquet(log_path) if path_exists(spark, log_path) else spark.createDataFrame([], MERGE_LOG_SCHEMA)
    newest = log.agg(F.max("seq"), F.max_by("snapshot", "seq")).first()
    table = spark.read.parquet(f"{root}/{newest[1]}") if newest[1] else spark.createDataFrame([], schema)
    merged = log.groupBy("day").agg(F.max("lines").alias("known"))
    found = rows.groupBy("day").agg(F.count(F.lit(1)).alias("lines"))
    due = durable(found.join(merged, "day", "left").where(F.col("lines") > F.coalesce("known", F.lit(0))).select("day", "lines"))
    if not due.isEmpty():
        snapshot = f"snapshots/{uuid.uuid4().hex}"
        merge(table, rows.join(due.select("day"), "day", "left_semi")).write.parquet(f"{root}/{snapshot}")
        table = spark.read.parquet(f"{root}/{snapshot}")
        done = due.select(F.lit((newest[0] or 0) + 1).alias("seq"), F.lit(snapshot).alias("snapshot"), "day", "lines")
        done.write.mode("append").parquet(log_path)
    return table


def merge_latest_versions(spark: SparkSession, rows: DataFrame, state_dir: str) -> DataFrame:
    """Merge new days of ``rows`` into the latest-version table under ``state_dir`` and return it."""
    return merge_new_days(spark, rows, state_dir, LATEST_SCHEMA, merge_lines).select(*LATEST_COLUMNS)


def latest_app_versions_merge(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each user's current version of each app, maintained by daily upserts.

    ``state_dir`` holds the table and its merge log; by default a new
    folder under the session's checkpoint root is used.
    """
    columns = ["day", "user_name", "app", "channel", "version_text", "version"]
    rows = _launches(spark, tables_dir, columns, once=False)
    folder = state_dir or state_folder(spark, f"latest-app-versions-{uuid.uuid4().hex}")
    return merge_latest_versions(spark, rows, folder)


# --- version history -----------------------------------------------------------

DAILY_SCHEMA = "user_name string, app string, day string, version double, file string, line_no bigint"


def merge_daily_versions(daily: DataFrame, rows: DataFrame) -> DataFrame:
    """``daily`` with launch ``rows`` merged in: each user's last version of each app on each day."""
    last = daily.unionByName(rows).groupBy("user_name", "app", "day").agg(
        F.max_by("version", F.struct("file", "line_no")).alias("version"), F.max(F.struct("file", "line_no")).alias("_at")
    )
    return last.select("user_name", "app", "day", "version", "_at.*")


def validity_periods(daily: DataFrame) -> DataFrame:
    """Unbroken runs of days with the same version; ``valid_to`` is the next run's first day, null for the latest."""
    by_day = Window.partitionBy("user_name", "app").orderBy("day")
    starts = daily.withColumn("_before", F.lag("version").over(by_day)).where(~F.col("_before").eqNullSafe(F.col("version")))
    return starts.select("user_name", "app", "version", F.col("day").alias("valid_from"), F.lead("day").over(by_day).alias("valid_to"))


def app_version_history(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Which version of each app a user had on any day, to trace crash reports to versions.

    The table under ``state_dir`` (by default a new folder under the
    session's checkpoint root) keeps one row per user, app and day, so that
    lines that arrive late can still split or join earlier periods.
    """
    rows = _launches(spark, tables_dir, ["day", "user_name", "app", "version"], once=False)
    folder = state_dir or state_folder(spark, f"app-version-history-{uuid.uuid4().hex}")
    return validity_periods(merge_new_days(spark, rows, folder, DAILY_SCHEMA, merge_daily_versions))
