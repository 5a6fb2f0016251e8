"""Looking back in time: the latest event before a row, and the row before it, of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.dates import full_hour


def last_event(facts: DataFrame, events: DataFrame, key: str, time: str, at: str, into: str = "last") -> DataFrame:
    """``facts`` with the struct ``into``: the latest of ``events`` with equal ``key`` and ``time`` not after ``at``.

    ``into`` has the columns of ``events`` but ``key``, ``time`` first; of
    events at the same time, the one that is largest by these columns is
    taken.  It is null where there is none.

    Both sides meet in windows of one key and hour, so that a key with a
    large share of all events is spread over many tasks.  What was last
    before an hour comes from a summary of one row per key and hour.

    Events of keys without facts are dropped first.  They stream past the
    hashed keys of the facts, because a sort would hold all events of a
    frequent key in the memory of one task.  The others are dealt by key
    and hour before anything sorts them.
    """
    rest = [c for c in events.columns if c not in (key, time)]
    wanted = events.join(facts.select(key).distinct().hint("shuffle_hash"), key, "left_semi")
    event = wanted.select(key, full_hour(F.col(time)).alias("_hour"), F.struct(time, *rest).alias("_event")).repartition(key, "_hour")
    event = event.withColumn("_at", F.col(f"_event.{time}"))
    fact = facts.select(key, full_hour(F.col(at)).alias("_hour"), F.col(at).alias("_at"), F.struct(*facts.columns).alias("_fact"))
    both = event.unionByName(fact.repartition(key, "_hour"), allowMissingColumns=True)

    so_far = Window.partitionBy(key, "_hour").orderBy("_at", F.col("_fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = both.withColumn("_same_hour", F.max("_event").over(so_far)).where(F.col("_fact").isNotNull())
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy(key, "_hour").agg(F.max("_event").alias("_event"))
    hours = hours.select(F.col(key).alias("_key"), F.col("_hour").alias("_of"), F.max("_event").over(earlier).alias("_before"))
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_hour").eqNullSafe(F.col("_of"))
    return met.join(hours, same, "left").select("_fact.*", F.coalesce("_same_hour", "_before").alias(into))


def with_previous(rows: DataFrame, key: str, order: list[str], values: list[str], into: str = "previous") -> DataFrame:
    """``rows`` with the struct ``into`` of ``values`` of the row before it with equal ``key``; null for the first.

    ``order`` starts with a time and must tell the rows of a key apart.
    ``rows`` is read twice, so store it first if it is costly.

    Rows meet in windows of one key and hour.  The first row of an hour
    takes the last one of the hours before from a summary of one row per
    key and hour, so that a key with a large share of all rows is spread
    over many tasks.
    """
    hourly = rows.withColumn("_hour", full_hour(F.col(order[0])))
    value = F.struct(*values)
    inside = hourly.withColumn("_same_hour", F.lag(value).over(Window.partitionBy(key, "_hour").orderBy(*order)))
    hours = hourly.groupBy(key, "_hour").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(key).orderBy("_hour"))
    hours = hours.select(F.col(key).alias("_key"), F.col("_hour").alias("_of"), before.alias("_before"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_hour") == F.col("_of"))
    return inside.join(hours, same, "left").select(*rows.columns, F.coalesce("_same_hour", "_before").alias(into))
