"""Repeated lines across a corpus, one changed word allowed.

A line repeats an earlier one if it is equal, or becomes equal when one
word is changed, added or left out.  To find such pairs, every line emits
its deletion neighbourhood: hashed keys of its versions with one word
left out.  All lines that share a key are one word apart, so a key needs
only its earliest line, never all pairs.  The edit distance is verified
on the words at the end.

Most lines have no near copy.  One changed word leaves the beginning or
the end of a line intact, so only lines that share one of these with a
different line take part.  Short lines are compared as a whole only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.texts import ROW, let, numbered, stored

#: In shorter lines one changed word is more than a fifth of the line; they repeat only lines equal to them.
LEAST_WORDS = 5


def lines_of(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, line_no, line, words, hash) of every line that is not blank; in lower case, outer white space cut."""
    each = docs.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n", -1)).alias("line_no", "raw"))
    lines = each.select("key", "line_no", F.lower(F.btrim("raw", F.lit(" \t\r\x0b\x0c"))).alias("line"))
    words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    return lines.withColumn("words", words).where("line <> ''").withColumn("hash", F.xxhash64("line"))


def end_hashes(line: Column, words: Column) -> Column:
    """Hashes of the beginning and the end of a line, of which one changed word leaves one intact.

    Both hold the same power of two of words, at most half of the line.
    Lines at a step to a larger power emit the smaller one too, so that
    they meet lines with a word less.  Lines of fewer than ``LEAST_WORDS``
    words have none.
    """

    def size(of: Column) -> Column:
        return F.pow(F.lit(2), F.length(F.bin(F.floor((of - 1) / 2))) - 1).cast("int")

    def ends(count: Column) -> Column:
        head = F.call_function("substring_index", line, F.lit(" "), count)
        tail = F.call_function("substring_index", line, F.lit(" "), -count)
        return F.array(F.xxhash64(F.lit("head"), count, head), F.xxhash64(F.lit("tail"), count, tail))

    fewer = F.greatest(words - 1, F.lit(LEAST_WORDS))
    both = F.flatten(F.transform(F.array_distinct(F.array(size(words), size(fewer))), ends))
    return F.when(words >= LEAST_WORDS, both).otherwise(F.array().cast("array<bigint>"))


def running_xor(hashes: Column, step: int = 32) -> Column:
    """Exclusive-or of the first i ``hashes``, for i from 0 to their number; in blocks, so that long arrays stay cheap."""

    def xor(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(h))

    def run(h: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(h) - 1) / step)), lambda b: xor(F.slice(h, b * step + 1, F.lit(step))))
        zero = F.array(F.lit(0).cast("long"))
        starts = F.aggregate(blocks, zero, lambda a, x: F.concat(a, F.array(F.element_at(a, -1).bitwiseXOR(x))))
        return let(
            starts,
            lambda s: F.transform(
                F.sequence(F.lit(0), F.size(h)),
                lambda i: F.get(s, F.floor(i / step)).bitwiseXOR(xor(F.slice(h, F.floor(i / step) * step + 1, i % step))),
            ),
        )

    return let(hashes, run)


def neighbourhood(line: Column) -> Column:
    """Hashes of a line without each of its words, and of the whole line with a gap at each place.

    A hash covers the place, the words before it counted from the start
    and the words after it counted from the end.  Two lines share one
    exactly if they differ by one word: changed if both leave a word out
    there, added if one has a gap.
    """

    def versions(words: Column) -> Column:
        n = F.size(words)
        before = F.transform(words, lambda w, i: F.xxhash64(w, i))
        after = F.transform(words, lambda w, i: F.xxhash64(w, i - n))

        def at_places(s: Column) -> Column:
            # What stands before place i counts from the start, all else from the end.
            gap = F.transform(s["before"], lambda h, i: h.bitwiseXOR(F.element_at(s["after"], -1)).bitwiseXOR(F.get(s["after"], i)))
            gaps = F.transform(gap, lambda h, i: F.xxhash64(h, i, n))
            own = F.transform(words, lambda w, i: F.xxhash64(w, i - n))
            cuts = F.zip_with(F.slice(gap, F.lit(1), n), own, lambda h, o: h.bitwiseXOR(o))
            return F.concat(gaps, F.transform(cuts, lambda h, i: F.xxhash64(h, i, n - 1)))

        return let(F.struct(running_xor(before).alias("before"), running_xor(after).alias("after")), at_places)

    return let(F.split(line, " ", -1), versions)


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two lines differ by at most one changed, added or missing word."""

    def common(x: Column, y: Column) -> Column:
        differ = F.array_position(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), False)
        return F.when(differ == 0, F.size(x)).otherwise(differ - 1)

    return let(
        F.struct(F.split(a, " ", -1).alias("a"), F.split(b, " ", -1).alias("b")),
        lambda s: common(s["a"], s["b"]) + common(F.reverse(s["a"]), F.reverse(s["b"]))
        >= F.greatest(F.size(s["a"]), F.size(s["b"])) - 1,
    )


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per ``key``: ``n_lines``, ``n_repeated`` and ``repeated``, the numbers of its repeated lines from 0.

    Lines are in order of ``key`` (null first), then line number; a line is
    repeated if any earlier line equals it or is one word away, whether or
    not that one is itself repeated.  Lines of fewer than ``LEAST_WORDS``
    words must be equal.  Blank lines are left alone and not counted.
    Null and empty texts have no lines; rows that share a key count as one document; other columns of
    ``docs`` are ignored.
    """
    lines = lines_of(docs, key, text)
    place = F.struct("key", "line_no").alias("place")
    ends = let(F.struct("line", "words"), lambda s: end_hashes(s["line"], s["words"]))
    slim = stored(lines.select("hash", place, ends.alias("ends")), "line-hashes")
    first = stored(slim.groupBy("hash").agg(F.min("place").alias("first"), F.any_value("ends").alias("ends")), "line-firsts")

    by_end = first.select("hash", F.explode("ends").alias("end"))
    shared = by_end.groupBy("end").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b").select("end")
    near = by_end.join(shared, "end", "left_semi").select("hash").distinct()
    near = stored(first.join(near, "hash", "left_semi").select("hash", "first"), "line-near")
    found = lines.select("hash", "line", place).join(near, "hash").where("place = first")
    # Numbered in line order, so that one number per version stands for its earliest line.
    found = found.groupBy("hash").agg(F.any_value("place").alias("first"), F.any_value("line").alias("line")).orderBy("first")
    found = numbered(found.select("hash", "line"), "line-texts")

    versions = stored(found.select(ROW, F.explode(neighbourhood(F.col("line"))).alias("version")), "line-versions")
    earliest = versions.groupBy("version").agg(F.min(ROW).alias("earlier"))
    pairs = versions.join(earliest, "version").where(F.col("earlier") < F.col(ROW)).select(ROW, "earlier").distinct()
    earlier = found.select(F.col(ROW).alias("earlier"), F.col("line").alias("earlier_line"))
    edited = pairs.join(found, ROW).join(earlier, "earlier").where(one_edit_apart(F.col("line"), F.col("earlier_line")))
    edited = stored(edited.select("hash").distinct().withColumn("edited", F.lit(True)), "line-edited")

    known = first.select("hash", "first").join(edited, "hash", "left")
    judged = slim.select("hash", "place").join(known, "hash")
    again = (F.col("place") > F.col("first")) | F.coalesce("edited", F.lit(False))
    by_key = judged.groupBy(F.col("place.key").alias("_key")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_list(F.when(again, F.col("place.line_no")))).alias("repeated")
    )
    keys = docs.select(key).distinct()
    return keys.join(by_key, F.col(key).eqNullSafe(F.col("_key")), "left").select(
        key,
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"),
    )


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated lines cut out of their texts; columns stay."""
    found = repeated_lines(docs, key, text).select(F.col(key).alias("_key"), F.col("repeated").alias("_repeated"))
    kept = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains("_repeated", i))
    joined = docs.join(found, F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.withColumn(text, F.when(F.size("_repeated") > 0, F.array_join(kept, "\n")).otherwise(F.col(text))).select(*docs.columns)
