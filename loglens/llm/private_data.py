"""Personal data in texts: fixed patterns, and contexts learned from them.

Four patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  What they find seeds a bootstrap: the last one, two and three
words before each find form its contexts, contexts and identifiers make
a graph, and a few rounds of scoring spread belief between them.  A context is trusted when
most of its places in the whole corpus introduce believed identifiers;
other identifier-like tokens at trusted contexts are then reported too,
though no fixed pattern knows their form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.texts import PLAIN_WORD, ROW, UPPER, let, numbered, stored, words_of

LOCAL = r"[A-Za-z0-9._%+-]"
#: Patterns by kind, in report order.  Possessive quantifiers and start
#: conditions keep matching linear in the text, with the same leftmost matches.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Tokens of letters and digits, perhaps hyphened, that hold a digit.
TOKEN = r"(?<![A-Za-z0-9-])(?=[A-Za-z-]*+[0-9])[A-Za-z0-9-]++"
LEARNED = "learned"
KINDS = [*PATTERNS, LEARNED]
#: What every match holds.  A text without it is not searched by the pattern, which would look around itself at each word.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", LEARNED: "[0-9]"}
#: Numbers of words before an identifier that form its contexts.
CONTEXTS = (1, 2, 3)
#: Matches of a text whose places are worked out together.
PART = 64
SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,value:string,before:string>"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of spans.

    Positions are code points, the end exclusive.  ``before`` keeps up to
    64 characters of the text before the match, earlier matches included.
    """

    def last(text: Column) -> Column:
        return F.right(text, F.lit(64))

    def part_length(found: Column, gaps: Column, part: Column) -> Column:
        """Characters that a part of the matches and the gaps before them take."""
        both = F.concat(F.slice(found, part * PART + 1, PART), F.slice(gaps, part * PART + 1, F.least(F.lit(PART), F.size(found) - part * PART)))
        return F.aggregate(both, F.lit(0).cast("long"), lambda n, piece: n + F.length(piece))

    def place(found: Column, gaps: Column) -> Column:
        # An array that grows match by match is copied each time, so only the starts of parts are gathered for the whole text.
        begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("starts"))
        starts = F.aggregate(
            F.sequence(F.lit(0), F.floor((F.size(found) - 1) / PART).cast("int")),
            begin,
            lambda a, part: F.struct((a["at"] + part_length(found, gaps, part)).alias("at"), F.concat(a["starts"], F.array(a["at"])).alias("starts")),
            lambda a: a["starts"],
        )
        return F.flatten(F.transform(starts, lambda at, part: place_part(found, gaps, at, part)))

    def place_part(found: Column, gaps: Column, at: Column, part: Column) -> Column:
        before = F.substr(text, F.greatest(at - 63, F.lit(1)).cast("int"), F.least(at, F.lit(64)).cast("int"))
        start = F.struct(at.alias("at"), before.alias("tail"), F.array().cast(f"array<{SPAN}>").alias("spans"))

        def step(a: Column, i: Column) -> Column:
            gap, value = F.get(gaps, i), F.get(found, i)
            begin = a["at"] + F.length(gap)
            end = begin + F.length(value)
            before = last(F.concat(a["tail"], last(gap)))
            span = F.struct(
                begin.alias("start"),
                F.lit(KINDS.index(kind)).alias("rank"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                value.alias("value"),
                before.alias("before"),
            )
            tail = last(F.concat(a["tail"], last(gap), last(value)))
            return F.struct(end.alias("at"), tail.alias("tail"), F.concat(a["spans"], F.array(span)).alias("spans"))

        return F.aggregate(
            F.sequence(part * PART, F.least(part * PART + PART, F.size(found)) - 1), start, step, lambda a: a["spans"]
        )

    every = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(
        F.when(text.rlike(HINTS[kind]), every) if kind in HINTS else every,
        lambda found: F.when(F.size(found) > 0, let(F.split(text, pattern, -1), lambda gaps: place(found, gaps))).otherwise(
            F.array().cast(f"array<{SPAN}>")
        ),
    )


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda a, i: a
        + let(
            F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int"),
            lambda d: F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d),
        ),
    )
    return total % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The check that a match of ``kind`` must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(n.between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def with_patterns(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_base``, the valid pattern matches, and ``_tokens``, other identifier-like tokens."""
    whole = F.coalesce(F.col(text), F.lit(""))

    def valid(kind: str) -> Column:
        return F.filter(matches(whole, PATTERNS[kind], kind), lambda s: is_valid(kind, s["value"]))

    base = F.flatten(F.array(*[valid(kind) for kind in PATTERNS]))
    tokens = F.filter(
        matches(whole, TOKEN, LEARNED),
        lambda s: (F.length(s["value"]) >= 6) & (F.length(F.regexp_replace(s["value"], "[^0-9]", "")) >= 4),
    )
    return docs.withColumn("_base", F.sort_array(base)).withColumn("_tokens", tokens)


def context_words(text: Column) -> Column:
    """Words of ``text`` in lower case, each digit as 0, so that one identifier can introduce the next in a list."""
    return words_of(F.translate(text, UPPER + "123456789", UPPER.lower() + "0" * 9), PLAIN_WORD)


def context_hash(words: Column, at: Column, length: int) -> Column:
    """Hash of ``length`` words from ``at`` on; the length is part of it."""
    return F.xxhash64(F.lit(length), *[F.get(words, at + k) for k in range(length)])


def contexts_of(before: Column) -> Column:
    """The contexts at the end of ``before``, as structs of length and hash; fewer where there are fewer words."""
    context = "struct<length:int,context:bigint>"

    def ends(w: Column) -> Column:
        each = [
            F.when(F.size(w) >= n, F.struct(F.lit(n).alias("length"), context_hash(w, F.size(w) - n, n).alias("context")).cast(context))
            for n in CONTEXTS
        ]
        return F.filter(F.array(*each), lambda c: c.isNotNull())

    return let(context_words(before), ends)


def context_places(texts: DataFrame, text: str, contexts: DataFrame) -> DataFrame:
    """How often each of ``contexts`` stands in ``texts``, as rows of ``context`` and ``places``."""

    # One row per word, with the words after it beside it: Spark compiles the hashing of columns, but not that of array elements.
    words = texts.select(context_words(F.col(text)).alias("words"))
    following = [F.slice("words", k + 1, F.size("words")).alias(f"w{k}") for k in range(max(CONTEXTS))]
    starts = words.select(F.inline(F.arrays_zip(*following)))
    found = starts.select(F.explode(F.array(*[F.xxhash64(F.lit(n), *starts.columns[:n]) for n in CONTEXTS])).alias("context"))
    return found.join(contexts, "context", "left_semi").groupBy("context").agg(F.count(F.lit(1)).alias("places"))


def reachable_contexts(edges: DataFrame, rounds: int, support: int) -> DataFrame:
    """Contexts that ``rounds`` of scoring can reach from the seeds, however well they score.

    All others end without a score, so their places need no counting.
    """
    hoped = edges.where("seed").select("value").distinct()
    for left in range(rounds, 0, -1):
        behind = edges.join(hoped, "value", "left_semi").groupBy("context").agg(F.count(F.lit(1)).alias("values"))
        reached = stored(behind.where(F.col("values") >= support).select("context"), "private-reached")
        if left > 1:
            through = edges.join(reached, "context", "left_semi").select("value")
            hoped = through.union(edges.where("seed").select("value")).distinct()
    return reached


def trusted_contexts(
    mentions: DataFrame, texts: DataFrame, text: str, rounds: int, support: int, confidence: float
) -> DataFrame:
    """Contexts that mostly introduce identifiers, as rows of ``context``.

    ``mentions`` holds (length, context, value, seed).  A context's score
    is the believed share of all its places in ``texts``; an identifier is
    believed as far as one of its contexts is right: 1 - prod(1 - score).
    Contexts of different length overlap and are no separate evidence, so
    the product is taken for each length and the best length counts.
    Seeds are believed from the start.  A context counts only once
    ``support`` different believed identifiers stand behind it.
    """
    edges = mentions.groupBy("length", "context", "value").agg(F.count(F.lit(1)).alias("n"), F.max("seed").alias("seed"))
    edges = stored(edges, "private-edges")
    places = context_places(texts, text, reachable_contexts(edges, rounds, support))
    edges = stored(edges.join(places, "context"), "private-graph")
    belief = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("belief"))
    for _ in range(rounds):
        scores = (
            edges.join(belief, "value")
            .groupBy("context")
            .agg(
                F.least(F.sum(F.col("n") * F.col("belief")) / F.max("places"), F.lit(0.999)).alias("score"),
                F.count_if(F.col("belief") >= confidence).alias("behind"),
            )
            .where(F.col("behind") >= support)
        )
        scores = stored(scores, "private-scores")
        belief = (
            edges.join(scores, "context", "left")
            .groupBy("value", "length")
            .agg(
                F.greatest(
                    F.max(F.col("seed").cast("double")),
                    1 - F.exp(F.sum(F.log(1 - F.coalesce("score", F.lit(0.0))))),
                ).alias("belief")
            )
            .groupBy("value")
            .agg(F.max("belief").alias("belief"))
        )
    return scores.where(F.col("score") >= confidence).select("context")


def private_spans(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rounds: int = 3,
    support: int = 3,
    confidence: float = 0.5,
) -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``spans``, sorted by start, then kind as in ``KINDS``.

    Spans have start, end, kind and value.  Matches of the fixed patterns
    are always kept; learned ones never overlap them.  A null or empty
    text has no spans, repeated ids and rows are reported row by row, and
    other columns of ``docs`` are ignored.
    """
    plain = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = numbered(with_patterns(plain).drop("text"), "private-found")
    marked = F.concat(
        F.transform("_base", lambda s: F.struct(s.alias("span"), F.lit(True).alias("seed"))),
        F.transform("_tokens", lambda s: F.struct(s.alias("span"), F.lit(False).alias("seed"))),
    )
    # A token is dropped if the last match before it or the first one after it overlaps it.
    # Both look backwards, the second one in reverse order, as Spark works a frame that grows ahead out anew for each row.
    text_rows = Window.partitionBy(ROW)
    reached = F.max(F.when(F.col("seed"), F.col("span.end"))).over(text_rows.orderBy("span.start").rangeBetween(Window.unboundedPreceding, 0))
    ahead = F.min(F.when(F.col("seed"), F.col("span.start"))).over(text_rows.orderBy(F.desc("span.start")).rangeBetween(Window.unboundedPreceding, 0))
    mentions = (
        found.select(ROW, F.explode(marked).alias("m"))
        .select(ROW, "m.span", "m.seed")
        .select("*", reached.alias("reached"), ahead.alias("ahead"))
        .where("seed or (coalesce(reached, 0) <= span.start and coalesce(ahead, span.end) >= span.end)")
        .select(ROW, "span", "seed", F.explode(contexts_of(F.col("span.before"))).alias("c"))
        .select(ROW, "span", "seed", "c.*", F.lower("span.value").alias("value"))
    )
    mentions = stored(mentions, "private-mentions")
    contexts = trusted_contexts(mentions, plain, "text", rounds, support, confidence)
    learned = (
        mentions.where("not seed").join(contexts, "context", "left_semi").groupBy(ROW).agg(F.collect_set("span").alias("_learned"))
    )
    every = F.sort_array(F.concat("_base", F.coalesce("_learned", F.array().cast(f"array<{SPAN}>"))))
    return found.join(learned, ROW, "left").select(
        F.col("key").alias(key),
        F.transform(every, lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"])).alias("spans"),
    )

