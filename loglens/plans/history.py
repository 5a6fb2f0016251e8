"""Member and viewing jobs: joins, cogroups, rendered histories and top movies.

Members are ``id age name`` lines and viewings ``id year month movie``
lines, all fields kept as text.  Both files land each line once.
Histories pre-aggregate viewings per id before joining, so a member row
is joined to one history row rather than to every viewing; one id's
history must fit in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.grouping import cogroup
from loglens.operators.ranking import top_n_per_group
from loglens.sources.logs import MEMBER_COLUMNS, VIEWING_COLUMNS, load, parse_members, parse_viewings
from loglens.sources.raw import read_table

NO_VIEWING = "(null,null,null)"


def members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept member lines (a building block of the jobs below)."""
    return load(parse_members(read_table(spark, tables_dir, "members")), MEMBER_COLUMNS, dedup=False).rows


def viewings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept viewing lines (a building block of the jobs below)."""
    return load(parse_viewings(read_table(spark, tables_dir, "watch_log")), VIEWING_COLUMNS, dedup=False).rows


def load_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member lines as (id, age, name) text."""
    return members(spark, tables_dir)


def load_viewings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing lines as (id, year, month, movie) text."""
    return viewings(spark, tables_dir)


def members_join_viewings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner equi-join of members and viewings on id."""
    m = members(spark, tables_dir).select("id", "age", "name")
    v = viewings(spark, tables_dir).select("id", "year", "month", "movie")
    return m.join(v, "id", "inner")


def members_left_join_viewings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left outer equi-join of members to viewings on id."""
    m = members(spark, tables_dir).select("id", "age", "name")
    v = viewings(spark, tables_dir).select("id", "year", "month", "movie")
    return m.join(v, "id", "left")


def members_right_join_viewings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right outer equi-join of members to viewings on id; id is never null."""
    m = members(spark, tables_dir).select("id", "age", "name")
    v = viewings(spark, tables_dir).select("id", "year", "month", "movie")
    return m.join(v, "id", "right").select("id", "age", "name", "year", "month", "movie")


def members_viewings_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per id with its member rows and viewing rows as sorted lists."""
    return cogroup(
        members(spark, tables_dir),
        viewings(spark, tables_dir),
        "id",
        ["age", "name"],
        ["year", "month", "movie"],
        "members",
        "viewings",
    )


def user_viewing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct member with viewings rendered ``(year,month,movie)``, sorted by year as text."""
    per_id = viewings(spark, tables_dir).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("year", "file", "line_no", "month", "movie"))).alias("_v")
    )
    rendered = per_id.select(
        "id",
        F.array_join(
            F.transform("_v", lambda v: F.format_string("(%s,%s,%s)", v["year"], v["month"], v["movie"])), ", "
        ).alias("history"),
    )
    people = members(spark, tables_dir).select("id", "age", "name").distinct()
    joined = people.join(rendered, "id", "left")
    return joined.select("id", "age", "name", F.coalesce("history", F.lit(NO_VIEWING)).alias("history"))


def _cut_first_space(df: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), " ", 2)
    return df.where(F.col("line").contains(" ")).select(
        "file", "line_no", parts[0].alias("id"), parts[1].alias("rest")
    )


def user_viewing_history_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id on either side: member rests as a list and viewings sorted by numeric year.

    Each side is aggregated per id first, then the two per-id tables are
    full-outer joined, one row each.
    """
    m = _cut_first_space(read_table(spark, tables_dir, "members"))
    v = _cut_first_space(read_table(spark, tables_dir, "watch_log"))
    profiles = m.groupBy("id").agg(F.sort_array(F.collect_list("rest")).alias("profiles"))
    year = F.split(F.col("rest"), " ", 2)[0].try_cast("int")
    keyed = v.select("id", F.struct(F.when(year.isNull(), 1).otherwise(0).alias("_null"), year.alias("y"), "file", "line_no", "rest").alias("_k"))
    hist = keyed.groupBy("id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("_k")), lambda k: k["rest"]), " ").alias("history")
    )
    both = profiles.join(hist, "id", "full")
    return both.select(
        "id",
        F.coalesce("profiles", F.array().cast("array<string>")).alias("profiles"),
        F.coalesce("history", F.lit("null null null")).alias("history"),
    )


def top_movies_per_year(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most watched movies of each year (year as text), ties by movie."""
    counts = viewings(spark, tables_dir).groupBy("year", "movie").agg(F.count(F.lit(1)).alias("views"))
    top = top_n_per_group(counts, ["year"], [F.col("views").desc(), F.col("movie").asc()], n)
    return top.select("year", F.col("rank").cast("int"), "movie", "views")
