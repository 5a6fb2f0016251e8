"""Reading landed raw-log tables.

Every raw table holds one row per landed line: ``file`` (source path),
``line_no`` (1-based) and ``line``.  Event logs also carry
``received_at``.  A whole file can land twice, so a line counts once per
``(file, line_no)``; copies are identical, so any copy will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType, TimestampType

from loglens.session import durable

LINE_KEY = ["file", "line_no"]
#: Types that a hash aggregation can carry as values.
FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan plain text files under ``path`` (day folders included) into rows ``(file, line_no, line)``.

    Line numbers are computed without gathering a file into one task:
    each input split's lines carry consecutive ids, a summary of one row
    per split (its first id and line count) gives each split's offset in
    its file, and the line number is offset plus position in the split.
    """
    text = durable(
        spark.read.option("recursiveFileLookup", "true").text(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
    )
    splits = text.groupBy("file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    # One row per split; the window per file runs over that file's splits only.
    before = F.sum("_lines").over(Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("file", "_start", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    numbered = text.join(offsets, ["file", "_start"])
    return numbered.select(
        "file", (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"), "line"
    )


def once_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per ``(file, line_no)``.

    Apply it after projections so the shuffle carries only the columns a
    job needs.  The key is unique per log line, so the shuffle has no hot
    key even when a single source dominates the log.

    Copies of a line are identical, so text columns join the grouping key;
    numbers, times and flags are carried as values.  With only such values
    left Spark groups by hash and sorts no line.  A later filter on a
    carried flag (such as whether the parse kept the line) stays behind the
    grouping, so the parse expressions are not evaluated a second time.
    """
    carried = [f.name for f in df.schema if f.name not in LINE_KEY and isinstance(f.dataType, FIXED_WIDTH)]
    if not carried:
        return df.distinct()
    keys = [c for c in df.columns if c not in carried]
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in carried]).select(*df.columns)
