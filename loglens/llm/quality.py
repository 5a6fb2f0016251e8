"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects documents whose share of something unwanted (symbols,
repeated lines, repeated passages, capitals) is above a cutoff.  The
cutoffs come from people's labels: all rules of a stratum are tightened
together along one path from the loosest to the strictest cutoffs, and
each point is tested on the stratum's good documents against the
hypothesis that it rejects more than the allowed share of them, with the
exact binomial tail.  The path ends at the first failure, so that its
tests need no correction among each other.  Only certified points can be
chosen, so that with the stated confidence the rules of no stratum reject
more good documents than allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.texts import SPACED_WORD, UPPER, let, stored, words_of

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
GRID = 50

#: Measured share by rule; a document above the rule's cutoff is rejected.
SHARES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}


def count_characters(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column, length: int = WINDOW_WORDS) -> Column:
    """Words inside windows of ``length`` words that occur twice or more in ``words``.

    Windows are compared by a 64-bit hash.  They are sorted only where a
    first look finds fewer distinct windows than windows.
    """
    last = F.size(words) - length
    windows = F.when(
        last >= 0,
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)])),
    )

    def covered(hashes: Column) -> Column:
        keyed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            keyed,
            lambda k: F.filter(
                F.transform(
                    k, lambda x, i: F.when((F.get(k, i - 1)["h"] == x["h"]) | (F.get(k, i + 1)["h"] == x["h"]), x["i"])
                ),
                lambda i: i.isNotNull(),
            ),
        )
        # Each window adds the words that the one before it has not covered.
        start = F.struct(F.lit(-length).alias("at"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            F.sort_array(repeated),
            start,
            lambda a, i: F.struct(i.alias("at"), (a["n"] + F.least(i - a["at"], F.lit(length))).alias("n")),
            lambda a: a["n"],
        )

    return F.coalesce(
        let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0).cast("long")
    )


def with_measures(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """``docs`` with a struct column ``into`` of counts over each whole text.

    Fields (long): n_words, word_chars, n_symbols, n_capitals, n_lines
    (lines with a word), n_dup_lines, n_repeat_words.  A null text counts
    as empty and gives zeros.  A column named ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(SPACED_WORD))
    space = " \t\n\x0b\x0c\r"
    measures = let(
        words_of(F.col(text), SPACED_WORD),
        lambda words: let(
            lines,
            lambda kept: F.struct(
                F.size(words).cast("long").alias("n_words"),
                (F.length(whole) - count_characters(whole, space)).cast("long").alias("word_chars"),
                count_characters(whole, SYMBOLS).cast("long").alias("n_symbols"),
                count_characters(whole, UPPER).cast("long").alias("n_capitals"),
                F.size(kept).cast("long").alias("n_lines"),
                (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
                repeated_words(words).alias("n_repeat_words"),
            ),
        ),
    )
    return docs.withColumn(into, measures)


def fails_basics(measures: Column) -> Column:
    """Whether a text is too short or repeats itself too much to be of any use."""
    return (measures["n_words"] < 10) | (100 * measures["n_repeat_words"] > 20 * measures["n_words"])


def grid_step(measures: Column, rule: str) -> Column:
    """The rule's share as a step of the grid, rounded up: 0 to ``GRID``."""
    part, whole = SHARES[rule]
    share = F.when(measures[whole] > 0, measures[part] / measures[whole]).otherwise(0.0)
    return F.least(F.ceil(share * GRID), F.lit(GRID)).cast("int")


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, exact to double precision (Stirling's series from 20 up)."""
    x = n.cast("double")
    series = x * F.log(x) - x + 0.5 * F.log(2 * F.pi() * x) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Chance of at most ``k`` successes in ``n`` trials of chance ``p``; 1 where ``k`` is at or above the mean.

    Sums the point chances downwards from ``k``.  They fall faster than a
    normal tail, so terms beyond 12 standard deviations (and 100 more) are
    below double precision and the work grows with the root of ``n``.
    """
    k, n = k.cast("long"), n.cast("long")
    top = log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    reach = F.least(k, F.ceil(12 * F.sqrt(n * (p * (1 - p)))) + 100)
    odds = (1 - p) / p
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    total = F.aggregate(
        F.when(reach >= 1, F.sequence(F.lit(1).cast("long"), reach)).otherwise(F.array().cast("array<bigint>")),
        start,
        lambda a, j: let(
            a["term"] * (k - j + 1) / (n - k + j) * odds,
            lambda term: F.struct(term.alias("term"), (a["sum"] + term).alias("sum")),
        ),
        lambda a: a["sum"],
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(top) * total)


def certified_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str,
    key: str = "doc_id",
    false_rejections: float = 0.02,
    confidence: float = 0.95,
    measures: str = "measures",
) -> DataFrame:
    """One row per stratum: ``stratum`` and ``cutoffs``, a map of rule to grid step.

    ``measured`` holds ``key``, ``stratum`` and ``measures``; ``labels``
    holds ``key`` and ``quality`` (1 good, 0 bad, null ignored).  All
    good documents that pass the basic checks are the holdout.  With
    chance ``confidence`` all chosen rules of all strata reject at most
    the share ``false_rejections`` of the good documents of each stratum.
    The order of the path comes from the other documents alone: cutoffs
    come first where most of what they reject is labelled bad.  Of the
    certified points, the one that rejects most bad documents is taken,
    each good one lost weighing ten bad ones.  Null is a stratum of its
    own.  A stratum without a certified point has no row: it has too few
    good labels (with four strata it takes 217) or no bad ones.
    """
    m = F.col(measures)
    marks = labels.where(F.col("quality").isNotNull()).select(F.col(key).alias("_key"), "quality").dropDuplicates()
    sound = measured.where(~fails_basics(m)).select(
        F.col(key).alias("_id"), F.col(stratum).alias("stratum"), F.array(*[grid_step(m, r) for r in SHARES]).alias("steps")
    )
    counts = stored(
        sound.join(marks, F.col("_id") == F.col("_key"), "left")
        .groupBy("stratum", "steps")
        .agg(
            F.count_if(F.col("quality") == 1).alias("good"),
            F.count_if(F.col("quality") == 0).alias("bad"),
            F.count_if(F.coalesce("quality", F.lit(0)) != 1).alias("others"),
        ),
        "quality-counts",
    )
    each = counts.select("*", F.posexplode("steps").alias("rule", "step"))

    # The strata times rules times grid steps are few; each step's row sums up what a cutoff just below it rejects.
    above = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    stricter = Window.partitionBy("stratum", "rule").orderBy("step")
    path = (
        each.groupBy("stratum", "rule", "step")
        .agg(F.sum("bad").alias("bad"), F.sum("others").alias("others"))
        .withColumn("purity", F.try_divide(F.sum("bad").over(above), F.sum("others").over(above)))
        .where("step > 0")
        # A cutoff comes as early as the best one that is at least as strict, so that each rule is only ever tightened.
        .withColumn("purity", F.max("purity").over(stricter))
        .where("purity > 0")
        .withColumn("at", F.row_number().over(Window.partitionBy("stratum").orderBy(F.desc("purity"), F.desc("step"), "rule")))
        .select(F.col("stratum").alias("_stratum"), F.col("rule").alias("_rule"), F.col("step").alias("_step"), "at")
    )
    path = stored(path, "quality-path")
    same = F.col("stratum").eqNullSafe(F.col("_stratum"))
    rejected = (
        each.join(path, same & (F.col("rule") == F.col("_rule")) & (F.col("step") == F.col("_step")))
        .groupBy("stratum", "steps")
        .agg(F.min("at").alias("at"), F.first("good").alias("good"), F.first("bad").alias("bad"))
        .groupBy("stratum", "at")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    sizes = stored(counts.groupBy("stratum").agg(F.sum("good").alias("n_good")).where("n_good > 0"), "quality-strata")
    share = (1 - confidence) / max(1, sizes.count())
    sizes = sizes.withColumnRenamed("stratum", "_stratum")
    so_far = Window.partitionBy("stratum").orderBy("at")
    chance = binomial_tail(F.col("good_lost"), F.col("n_good"), false_rejections)
    gain = F.col("bad_caught") - 10 * F.col("good_lost")
    certified = (
        rejected.join(sizes, same)
        .withColumn("good_lost", F.sum("good").over(so_far))
        .withColumn("bad_caught", F.sum("bad").over(so_far))
        .withColumn("chance", chance)
        .withColumn("worst", F.max("chance").over(so_far))
        .where((F.col("worst") <= share) & (gain > 0))
    )
    best = certified.groupBy("stratum").agg(F.max_by("at", F.struct(gain, -F.col("at"))).alias("last"))
    names = F.array(*map(F.lit, SHARES))
    chosen = best.join(path, same & (F.col("at") <= F.col("last"))).groupBy("stratum", "_rule").agg(F.min("_step").alias("step"))
    return chosen.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct(F.get(names, F.col("_rule")).alias("rule"), (F.col("step") - 1).alias("cutoff")))).alias(
            "cutoffs"
        )
    )


def with_verdict(
    measured: DataFrame, cutoffs: DataFrame, stratum: str, measures: str = "measures", into: str = "kept"
) -> DataFrame:
    """``measured`` with the boolean ``into``: false for documents that a check or a rule rejects.

    Documents of a stratum without certified cutoffs only face the basic checks.
    """
    # A row per stratum: small, and checked by Spark's size estimate before it is broadcast.
    found = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    judged = measured.join(found, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")

    def passes(known: Column) -> Column:
        rejected = fails_basics(known["m"])
        for rule in SHARES:
            rejected = rejected | F.coalesce(grid_step(known["m"], rule) > known["cutoffs"][rule], F.lit(False))
        return ~rejected

    # One expression, so that a filter on it cannot be taken apart and measure the texts once for each part.
    verdict = let(F.struct(F.col(measures).alias("m"), F.col("_cutoffs").alias("cutoffs")), passes)
    return judged.withColumn(into, verdict).drop("_stratum", "_cutoffs")


def good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    Each text is measured once and stored with its measures, which takes a
    copy of ``docs`` on disk; texts are never shuffled.  An empty table
    gives an empty table.
    """
    whole = stored(with_measures(docs.select(F.struct("*").alias("doc")), f"doc.{text}"), "quality-measures")
    measured = whole.select(f"doc.{key}", F.col(f"doc.{stratum}").alias("stratum"), "measures")
    cutoffs = stored(certified_cutoffs(measured, labels, "stratum", key), "quality-cutoffs")
    return with_verdict(whole, cutoffs, f"doc.{stratum}").where("kept").select("doc.*")
