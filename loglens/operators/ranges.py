"""Range joins and interval-table operators for address ranges.

Spark plans ``point BETWEEN lo AND hi`` with no equality key as a nested
loop join.  Here each range is exploded into the fixed-width buckets it
spans (``sequence(lo >> bits, hi >> bits)``) and facts join on
``point >> bits`` plus the bounds test, so the join is an equi-join that
Spark can hash or broadcast.  A point has exactly one bucket, so no
deduplication is needed, and keeping the bounds test inside the join
condition lets a left join keep its misses.

Interval-table work that needs "the previous or next range" is done in
two levels: a window per coarse bucket, plus a per-bucket summary whose
size is bounded by the number of coarse buckets (``2^(key_bits -
coarse_bits)`` rows), never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import durable

DEFAULT_BUCKET_BITS = 16
DEFAULT_COARSE_BITS = 20
KEY_BITS = 32
MAX_ADDRESS = (1 << KEY_BITS) - 1

# Bucketed rule tables up to this many rows are broadcast; larger ones
# take a shuffled equi-join on the bucket with adaptive skew handling.
DEFAULT_BROADCAST_ROWS = 2_000_000


def explode_buckets(rules: DataFrame, lo: str = "lo", hi: str = "hi", bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """One row per (rule, bucket it spans), bucket in column ``_bucket``."""
    return rules.withColumn("_bucket", F.explode(F.sequence(F.shiftright(F.col(lo), bits), F.shiftright(F.col(hi), bits))))


def bucket_rows(rules: DataFrame, lo: str = "lo", hi: str = "hi", bits: int = DEFAULT_BUCKET_BITS) -> int:
    """Number of rows ``explode_buckets`` makes of ``rules``, by one aggregation."""
    spans = F.shiftright(F.col(hi), bits) - F.shiftright(F.col(lo), bits) + 1
    return int(rules.agg(F.coalesce(F.sum(spans), F.lit(0))).first()[0])


def _maybe_broadcast(bucketed: DataFrame, broadcast_rows: int, row_bound: int | None) -> DataFrame:
    """Broadcast the bucketed rules only when their row count is known to be small.

    ``row_bound`` is an upper bound on the bucketed rows the caller already
    knows (for example from a superset of the rules); without one the
    bucketed rules are materialised once and counted.  Above
    ``broadcast_rows`` the join is a shuffled equi-join on the bucket,
    where adaptive execution splits a hot bucket.
    """
    if broadcast_rows <= 0:
        return bucketed
    if row_bound is not None and row_bound <= broadcast_rows:
        return F.broadcast(bucketed)
    saved = durable(bucketed)
    if saved.count() <= broadcast_rows:
        return F.broadcast(saved)
    return saved


def range_join(
    facts: DataFrame,
    rules: DataFrame,
    point: str,
    lo: str = "lo",
    hi: str = "hi",
    how: str = "inner",
    bits: int = DEFAULT_BUCKET_BITS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    row_bound: int | None = None,
) -> DataFrame:
    """Join facts to every rule with ``lo <= point <= hi`` (both inclusive).

    ``how`` is ``inner`` (uncovered facts vanish, overlapping rules
    multiply rows) or ``left`` (uncovered facts keep null rule columns).
    Facts with a null point never match.  The result has the facts'
    columns followed by the rules' columns.
    """
    bucketed = _maybe_broadcast(explode_buckets(rules, lo, hi, bits), broadcast_rows, row_bound)
    keyed = facts.withColumn("_point_bucket", F.shiftright(F.col(point), bits))
    cond = (
        (keyed["_point_bucket"] == bucketed["_bucket"])
        & (keyed[point] >= bucketed[lo])
        & (keyed[point] <= bucketed[hi])
    )
    joined = keyed.join(bucketed, cond, how)
    return joined.drop("_point_bucket", "_bucket")


def range_lookup(
    facts: DataFrame,
    rules: DataFrame,
    point: str,
    attrs: list[str],
    default: str = "unknown",
    bits: int = DEFAULT_BUCKET_BITS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    row_bound: int | None = None,
) -> DataFrame:
    """Give every fact the attributes of the one rule covering ``point``.

    Rules must be disjoint (see ``reject_overlaps``), so the row count is
    preserved.  Facts no rule covers get ``default`` in every attribute.
    """
    slim = rules.select(F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), *[F.col(a).alias(f"_r_{a}") for a in attrs])
    joined = range_join(facts, slim, point, "_lo", "_hi", "left", bits, broadcast_rows, row_bound)
    covered = F.col("_lo").isNotNull()
    out = joined
    for a in attrs:
        out = out.withColumn(a, F.when(covered, F.col(f"_r_{a}")).otherwise(F.lit(default)))
    return out.drop("_lo", "_hi", *[f"_r_{a}" for a in attrs])


def flag_overlaps(rules: DataFrame, order: list[str], bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``overlaps``: whether a rule shares an address with another rule.

    A rule is ``lo``, ``hi`` plus the ``order`` columns; repeated rows of
    one rule count as that rule once.  Within each bucket the rules are
    clipped to it and swept in order: a rule overlaps an earlier one when
    its start is at most the running maximum of earlier ends, and a later
    one when the next start is at most its end.  Every overlap shows in the
    bucket of a shared address, so a rule flagged in any bucket overlaps.
    """
    keys = ["lo", "hi", *order]
    # One exchange by bucket serves the per-bucket dedup and the window, so
    # ``rules`` may repeat a rule.
    b = explode_buckets(rules.select(*keys), bits=bits).repartition("_bucket").dropDuplicates(["_bucket", *keys])
    clip_lo = F.greatest(F.col("lo"), F.shiftleft(F.col("_bucket"), bits))
    clip_hi = F.least(F.col("hi"), F.shiftleft(F.col("_bucket") + 1, bits) - 1)
    b = b.withColumn("_clo", clip_lo).withColumn("_chi", clip_hi)
    w = Window.partitionBy("_bucket").orderBy("_clo", "_chi", *order)
    earlier_end = F.max("_chi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead("_clo").over(w)
    hit = F.coalesce(F.col("_clo") <= earlier_end, F.lit(False)) | F.coalesce(next_start <= F.col("_chi"), F.lit(False))
    flags = b.withColumn("_hit", hit).groupBy(*keys).agg(F.max("_hit").alias("overlaps"))
    return flags


def overlapping_pairs(rules: DataFrame, attrs: list[str], bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Every unordered pair of distinct rules whose ranges intersect.

    Rules are distinct ``(lo, hi, *attrs)`` tuples.  A pair is found in
    every bucket both rules span and kept only in the bucket holding the
    start of their intersection, so each pair appears once.  ``a`` is the
    rule that sorts first by ``(lo, hi, *attrs)``.
    """
    keys = ["lo", "hi", *attrs]
    b = explode_buckets(rules.select(*keys), bits=bits)
    a_side = b.select(F.col("_bucket"), *[F.col(k).alias(f"a_{k}") for k in keys])
    b_side = b.select(F.col("_bucket").alias("_bucket_b"), *[F.col(k).alias(f"b_{k}") for k in keys])
    a_key = F.struct(*[F.col(f"a_{k}") for k in keys])
    b_key = F.struct(*[F.col(f"b_{k}") for k in keys])
    overlap_lo = F.greatest(F.col("a_lo"), F.col("b_lo"))
    cond = (
        (F.col("_bucket") == F.col("_bucket_b"))
        & (a_key < b_key)
        & (F.col("a_lo") <= F.col("b_hi"))
        & (F.col("b_lo") <= F.col("a_hi"))
        & (F.shiftright(overlap_lo, bits) == F.col("_bucket"))
    )
    pairs = a_side.join(b_side, cond, "inner")
    return pairs.select(
        *[f"a_{k}" for k in keys],
        *[f"b_{k}" for k in keys],
        overlap_lo.alias("overlap_lo"),
        F.least(F.col("a_hi"), F.col("b_hi")).alias("overlap_hi"),
    )


def with_neighbours(
    df: DataFrame,
    key: str,
    cols: list[str],
    coarse_bits: int = DEFAULT_COARSE_BITS,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for rows ordered by a unique ``key``.

    ``key`` is a non-negative bigint below ``2^key_bits``.  Neighbours come
    from a window per coarse bucket ``key >> coarse_bits``; the first and
    last rows of a bucket take theirs from a summary of at most
    ``2^(key_bits - coarse_bits)`` rows, which is broadcast.  The result
    has ``prev_present`` and ``next_present`` flags for the ends.
    """
    coarse = F.shiftright(F.col(key), coarse_bits)
    data = df.withColumn("_coarse", coarse)
    w = Window.partitionBy("_coarse").orderBy(key)
    packed = F.struct(*[F.col(c) for c in [key, *cols]])
    summary = data.groupBy("_coarse").agg(
        F.min_by(packed, F.col(key)).alias("_first"),
        F.max_by(packed, F.col(key)).alias("_last"),
    )
    # At most 2^(key_bits - coarse_bits) rows: one window task is bounded.
    ws = Window.orderBy("_coarse")
    edges = summary.select(
        "_coarse",
        F.lag("_last").over(ws).alias("_before"),
        F.lead("_first").over(ws).alias("_after"),
    )
    out = data.join(F.broadcast(edges), "_coarse", "left")
    has_prev = F.lag(key).over(w).isNotNull()
    has_next = F.lead(key).over(w).isNotNull()
    selected = [F.col(c) for c in df.columns]
    for c in cols:
        selected.append(F.when(has_prev, F.lag(c).over(w)).otherwise(F.col(f"_before.{c}")).alias(f"prev_{c}"))
        selected.append(F.when(has_next, F.lead(c).over(w)).otherwise(F.col(f"_after.{c}")).alias(f"next_{c}"))
    selected.append((has_prev | F.col("_before").isNotNull()).alias("prev_present"))
    selected.append((has_next | F.col("_after").isNotNull()).alias("next_present"))
    return out.select(*selected)


def running_max(
    df: DataFrame,
    key: str,
    value: str,
    out: str,
    coarse_bits: int = DEFAULT_COARSE_BITS,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows with key at most this row's.

    Same two-level scheme as ``with_neighbours``: a running max within each
    coarse bucket, then the max of all earlier buckets from a bounded
    summary.  Nulls in ``value`` are ignored.
    """
    data = df.withColumn("_coarse", F.shiftright(F.col(key), coarse_bits))
    w = Window.partitionBy("_coarse").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = data.groupBy("_coarse").agg(F.max(value).alias("_bmax"))
    ws = Window.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select("_coarse", F.max("_bmax").over(ws).alias("_prefix"))
    joined = data.join(F.broadcast(prefix), "_coarse", "left")
    return joined.withColumn(out, F.greatest(F.max(value).over(w), F.col("_prefix"))).drop("_coarse", "_prefix")


def range_gaps(rules: DataFrame, max_value: int = MAX_ADDRESS) -> DataFrame:
    """Maximal runs of ``0..max_value`` that no (disjoint) rule covers.

    A sentinel rule ending at -1 makes the run before the first rule a gap
    after the sentinel, so one neighbour pass finds every gap.
    """
    spine = rules.select("lo", "hi")
    sentinel = spine.sparkSession.range(1).select(F.lit(-1).cast("bigint").alias("lo"), F.lit(-1).cast("bigint").alias("hi"))
    shifted = spine.unionByName(sentinel).withColumn("_k", F.col("lo") + 1)
    nb = with_neighbours(shifted, "_k", ["lo"], key_bits=KEY_BITS + 1)
    gap_lo = F.col("hi") + 1
    gap_hi = F.when(F.col("next_present"), F.col("next_lo") - 1).otherwise(F.lit(max_value))
    gaps = nb.select(gap_lo.alias("gap_lo"), gap_hi.cast("bigint").alias("gap_hi")).where(F.col("gap_lo") <= F.col("gap_hi"))
    return gaps.withColumn("size", F.col("gap_hi") - F.col("gap_lo") + 1)


def merge_adjacent(rules: DataFrame, attrs: list[str], coarse_bits: int = DEFAULT_COARSE_BITS) -> DataFrame:
    """Merge chains of touching (disjoint) rules that have equal ``attrs``.

    A rule starts a chain unless its predecessor ends right before it with
    the same attributes.  Each rule's chain is the latest start at or
    before it (a two-level running max), and chains are then aggregated.
    """
    nb = with_neighbours(rules.select("lo", "hi", *attrs), "lo", ["hi", *attrs], coarse_bits)
    continues = (F.col("prev_hi") + 1 == F.col("lo"))
    for a in attrs:
        continues = continues & F.col(f"prev_{a}").eqNullSafe(F.col(a))
    starts = nb.withColumn("_start", F.when(F.coalesce(continues, F.lit(False)), F.lit(None)).otherwise(F.col("lo")))
    chained = running_max(starts, "lo", "_start", "_chain", coarse_bits)
    return chained.groupBy("_chain", *attrs).agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.count(F.lit(1)).alias("rules")
    ).select("lo", "hi", *attrs, "rules")
