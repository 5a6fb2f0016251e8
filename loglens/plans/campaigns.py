"""Jobs that bring sales, web traffic and play together: attribution, totals, alerts, stolen accounts and a funnel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.dates import file_day, full_hour
from loglens.operators.asof import last_event, with_previous
from loglens.plans.game import LOGIN, PURCHASE, REGISTRATION, game_events
from loglens.plans.geo import locate, valid_hits, with_coordinates
from loglens.plans.orders import orders
from loglens.session import durable
from loglens.sources.logs import kept, parse_timed_purchases
from loglens.sources.raw import read_table


def timed_orders(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Well-formed orders of the shops that log the time, once per line."""
    return kept(parse_timed_purchases(read_table(spark, tables_dir, "timed_purchases")), columns)


def purchase_last_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last website hit from the buyer's address before each timed order.

    There is no limit on how long ago the hit was.  Hits in the same second
    count; of several, the last by file and line is taken.
    """
    bought = timed_orders(spark, tables_dir, ["order_time", "ip_num", "price"])
    columns = ["ip_num", "hit_time", "host", "path", "referrer"]
    hits = valid_hits(read_table(spark, tables_dir, "access_hits"), columns, once=False).where("hit_time is not null")
    hits = hits.select("ip_num", "hit_time", "file", "line_no", "host", "path", "referrer")
    found = last_event(bought, hits, "ip_num", "hit_time", "order_time")
    return found.select(
        "file",
        "line_no",
        F.col("order_time").alias("ordered_at"),
        F.col("price").cast("bigint").alias("price"),
        "last.hit_time",
        "last.host",
        F.col("last.path").alias("page"),
        "last.referrer",
    )


EARTH_RADIUS_KM = 6371


def distance_km(longitude: Column, latitude: Column, other_longitude: Column, other_latitude: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    east, north = F.radians(other_longitude - longitude), F.radians(other_latitude - latitude)
    half = F.sin(north / 2) ** 2 + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * F.sin(east / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def impossible_travel_orders(spark: SparkSession, tables_dir: str, least_km: int = 100, km_per_hour: int = 1000) -> DataFrame:
    """Orders too far from the same user's order before them for the time in between, a sign of stolen accounts.

    Orders from addresses without a known place are passed over.
    """
    bought = timed_orders(spark, tables_dir, ["order_time", "user_id", "ip_num"])
    placed = durable(with_coordinates(bought, read_table(spark, tables_dir, "ip_ranges")))
    pairs = with_previous(placed, "user_id", ["order_time", "file", "line_no"], ["order_time", "longitude", "latitude"])
    here, before = [F.col(c) for c in ("longitude", "latitude")], [F.col(f"previous.{c}") for c in ("longitude", "latitude")]
    # An interval between wall-clock times has no daylight saving.
    seconds = (F.col("order_time") - F.col("previous.order_time")).cast("interval second").cast("bigint")
    found = pairs.where("previous is not null").withColumn("km", distance_km(*here, *before))
    return found.where((F.col("km") > least_km) & (F.col("km") > km_per_hour * seconds / 3600)).select(
        "file",
        "line_no",
        "user_id",
        F.col("order_time").alias("ordered_at"),
        F.col("previous.order_time").alias("previous_at"),
        "km",
    )


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, buyers and revenue of all shops by day, province and category, with every subtotal.

    Orders are first summed up per buyer and cell.  These sums, not the
    orders, are copied to the eight groupings.
    """
    columns = ["user_id", "ip_num", "category", "price"]
    logged = orders(read_table(spark, tables_dir, "purchase_log"), columns).withColumn("day", file_day(F.col("file")))
    timed = timed_orders(spark, tables_dir, ["order_time", *columns]).withColumn("day", F.to_date("order_time"))
    every = logged.select("day", *columns).unionByName(timed.select("day", *columns))
    cells = ["day", "province", "category"]
    bought = locate(every, read_table(spark, tables_dir, "ip_ranges")).groupBy(*cells, "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("spent")
    )
    totals = [F.grouping(c).cast("boolean").alias(name) for c, name in zip(cells, ["all_days", "all_provinces", "all_categories"])]
    figures = [F.sum("n").alias("orders"), F.count_distinct("user_id").alias("buyers"), F.sum("spent").cast("bigint").alias("revenue")]
    return bought.cube(*cells).agg(*totals, *figures)


def traffic_alerts(spark: SparkSession, tables_dir: str, least_score: float = 5.0) -> DataFrame:
    """Hours in which a province's traffic was far from its usual level at that time of day.

    The usual level is the median over all days, and the distance is
    measured in median deviations, so that the unusual hours themselves
    hardly move either.  An hour without hits counts as 0.
    """
    hits = valid_hits(read_table(spark, tables_dir, "access_hits"), ["ip_num", "hit_time"]).where("hit_time is not null")
    located = locate(hits.withColumn("hour", full_hour(F.col("hit_time"))), read_table(spark, tables_dir, "ip_ranges"))
    counts = durable(located.groupBy("province", "hour").agg(F.count(F.lit(1)).alias("hits")))
    days = [F.lit(r[0]) for r in counts.select(F.to_date("hour").alias("day")).distinct().orderBy("day").collect()]
    every = counts.select("province").distinct().withColumn("day", F.explode(F.array(*days).cast("array<date>")))
    every = every.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(23))))
    hour = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("at"))
    known = every.select("province", "at", hour.alias("hour")).join(counts, ["province", "hour"], "left").fillna(0, ["hits"])
    usual = known.groupBy("province", "at").agg(F.median("hits").alias("expected"))
    apart = known.join(usual, ["province", "at"])
    spread = apart.groupBy("province", "at").agg(F.greatest(F.median(F.abs(F.col("hits") - F.col("expected"))), F.lit(1.0)).alias("spread"))
    scored = apart.join(spread, ["province", "at"]).withColumn("score", (F.col("hits") - F.col("expected")) / F.col("spread"))
    return scored.where(F.abs("score") > least_score).select("province", "hour", "hits", "expected", "spread", "score")


QUEST = 9
#: Log types that a new player passes through after registering, in order.
FUNNEL = (LOGIN, QUEST, PURCHASE)


def new_player_funnel(spark: SparkSession, tables_dir: str, within_hours: int = 168) -> DataFrame:
    """How many new players of each day log in, take on a quest and then pay within a week.

    A stage is reached at the first fitting event after the stage before.
    Each stage is one join of its events to the players still in the funnel.
    """
    lines = read_table(spark, tables_dir, "game_log")
    events = game_events(lines, ["log_type", "event_time", "role_name"], [REGISTRATION, *FUNNEL], once=False)
    events = durable(events.where("role_name is not null").select("role_name", "log_type", "event_time").distinct())
    players = events.where(F.col("log_type") == REGISTRATION).groupBy("role_name").agg(F.min("event_time").alias("start"))
    reached = players.withColumn("at", F.col("start"))
    stages = [reached.select(F.to_date("start").alias("cohort_day"), F.lit(1).alias("stage"))]
    for stage, log_type in enumerate(FUNNEL, 2):
        later = events.where(F.col("log_type") == log_type).select("role_name", "event_time").join(reached, "role_name")
        in_time = F.col("event_time") < F.col("start") + F.make_dt_interval(hours=F.lit(within_hours))
        later = later.where((F.col("event_time") >= F.col("at")) & in_time)
        reached = durable(later.groupBy("role_name", "start").agg(F.min("event_time").alias("at")))
        stages.append(reached.select(F.to_date("start").alias("cohort_day"), F.lit(stage).alias("stage")))
    numbers = range(1, len(stages) + 1)
    passed = stages[0].unionByName(stages[1]).unionByName(stages[2]).unionByName(stages[3])
    per_day = passed.groupBy("cohort_day").agg(*[F.count_if(F.col("stage") == n).alias(f"_{n}") for n in numbers])
    rows = F.array(*[F.struct(F.lit(n).alias("stage"), F.col(f"_{n}").alias("players")) for n in numbers])
    share = F.col("row.players") / F.col("_1")
    return per_day.select("cohort_day", "_1", F.explode(rows).alias("row")).select("cohort_day", "row.*", share.alias("share"))
