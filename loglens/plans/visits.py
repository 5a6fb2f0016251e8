"""Teacher-visit jobs: visit counts, rankings and per-subject output.

Visit lines are URLs ``http://<subject>.<domain>/<teacher>``; the
subject is the first host label and the teacher the first path segment,
both as written.  Lines count once per ``(file, line_no)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.dates import file_day
from loglens.operators.ordering import with_row_position
from loglens.operators.ranking import top_n_per_group
from loglens.session import durable, state_folder
from loglens.sources.logs import VISIT_COLUMNS, kept, load, parse_teacher_visits
from loglens.session import new_output_folder
from loglens.sources.raw import read_table
from loglens.sources.sinks import write_by_key


def visits(visit_lines: DataFrame, columns: list[str], subject: str | None = None) -> DataFrame:
    """Kept visits once per line, with ``columns``; of one ``subject`` only if given."""
    parsed = parse_teacher_visits(visit_lines)
    return kept(parsed if subject is None else parsed.where(F.col("subject") == subject), columns)


def _visits(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return visits(read_table(spark, tables_dir, "teacher_visits"), columns)


def load_teacher_visits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed visits (subject, teacher); lines without both are rejected."""
    loaded = load(parse_teacher_visits(read_table(spark, tables_dir, "teacher_visits")), VISIT_COLUMNS)
    return loaded.write(out_dir or new_output_folder(spark, "teacher-visits"))


def teacher_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per subject and teacher."""
    return _visits(spark, tables_dir, ["subject", "teacher"]).groupBy("subject", "teacher").agg(
        F.count(F.lit(1)).alias("visits")
    )


def top_teachers_per_subject(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` most visited teachers of every subject, ties by teacher."""
    counts = teacher_visit_counts(spark, tables_dir)
    top = top_n_per_group(counts, ["subject"], [F.col("visits").desc(), F.col("teacher").asc()], n)
    return top.select("subject", F.col("rank").cast("int"), "teacher", "visits")


def top_teachers_of_subject(spark: SparkSession, tables_dir: str, subject: str = "bigdata", n: int = 2) -> DataFrame:
    """The ``n`` most visited teachers of one subject (matched exactly)."""
    chosen = visits(read_table(spark, tables_dir, "teacher_visits"), ["teacher"], subject)
    counts = chosen.groupBy("teacher").agg(F.count(F.lit(1)).alias("visits"))
    top = counts.orderBy(F.col("visits").desc(), F.col("teacher").asc()).limit(n)
    # At most n rows: numbering them in one window is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("visits").desc(), F.col("teacher").asc())))
    return ranked.select(F.col("rank").cast("int"), "teacher", "visits")


def teacher_ranking_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (subject, teacher) ranked by visits, then subject, then teacher."""
    counts = teacher_visit_counts(spark, tables_dir)
    order = [F.col("visits").desc(), F.col("subject").asc(), F.col("teacher").asc()]
    ranked = with_row_position(counts, order, "rank")
    return ranked.select("rank", "subject", "teacher", "visits")


def visits_written_by_subject(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visit counts written with one folder per subject, sorted inside; returns the rows.

    Folders are named ``folder=subject-<subject>``, so that an empty subject
    has its own folder; the files hold all columns, subject included.
    ``out_dir`` must not exist; by default a new folder under the
    session's checkpoint root is used.
    """
    counts = durable(teacher_visit_counts(spark, tables_dir))
    target = out_dir or state_folder(spark, f"visits-by-subject-{uuid.uuid4().hex}")
    named = counts.withColumn("folder", F.concat(F.lit("subject-"), "subject"))
    write_by_key(named, target, "folder", [F.col("visits").desc(), F.col("teacher").asc()])
    return counts


def subject_visit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, distinct teachers and share of all visits per subject.

    The share divides by a total over the per-subject rows, one per
    subject, so the global window is bounded by the number of subjects.
    """
    per = _visits(spark, tables_dir, ["subject", "teacher"]).groupBy("subject").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("teacher").alias("teachers")
    )
    return per.withColumn("share", (F.col("visits") / F.sum("visits").over(Window.partitionBy())).cast("double"))


def daily_visits_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per landing day (from the file path) and subject."""
    rows = _visits(spark, tables_dir, ["subject"])
    return rows.groupBy(file_day(F.col("file")).alias("day"), "subject").agg(F.count(F.lit(1)).alias("visits"))
