"""Word counts over document text.

Each text is cut into lines at ``\\n``, ``\\r`` or ``\\r\\n`` (a break at
the very end starts no further line), and each line into words on single
spaces with trailing empty words dropped, the way the log tools split
lines.  Leading and inner empty words count as the empty word; an empty
line is one empty word, and a line of spaces has none.  Words compare
exactly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import durable, state_folder
from loglens.sources.raw import read_table
from loglens.sources.sinks import write_tuple_lines


def line_words(line: Column) -> Column:
    """The words of one line (see module notes)."""
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def text_lines(text: Column) -> Column:
    """The lines of a text; one final line break is not a line of its own."""
    breaks = F.replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    lines = F.split(breaks, "\n", -1)
    return F.when(F.endswith(breaks, F.lit("\n")), F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, cnts)`` over every line of every non-null text."""
    present = texts.where(F.col(text_col).isNotNull()).select(text_col)
    lines = present.select(F.explode(text_lines(F.col(text_col))).alias("line"))
    words = lines.select(F.explode(line_words(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnts"))


def word_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts of the documents, written as ``(word,count)`` text lines.

    ``out_dir`` must not exist (the write fails otherwise); by default a
    new folder under the session's checkpoint root is used.
    """
    counts = durable(word_counts(read_table(spark, tables_dir, "documents")))
    write_tuple_lines(counts, out_dir or state_folder(spark, f"word-counts-{uuid.uuid4().hex}"))
    return counts


def word_count_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts from most to least frequent, ties by word."""
    counts = word_counts(read_table(spark, tables_dir, "documents"))
    return counts.orderBy(F.col("cnts").desc(), F.col("word").asc())


def count_file_words(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Word counts of the text files under ``path``, written as ``(word,count)`` text lines.

    Lines end as the files have it: at a line feed, a carriage return or
    both.  ``out_dir`` must not exist; by default a new folder under the
    session's checkpoint root is used.
    """
    words = spark.read.text(path).select(F.explode(line_words(F.col("value"))).alias("word"))
    counts = durable(words.groupBy("word").agg(F.count(F.lit(1)).alias("cnts")))
    write_tuple_lines(counts, out_dir or state_folder(spark, f"word-counts-{uuid.uuid4().hex}"))
    return counts
