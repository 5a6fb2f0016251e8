"""Game-server log jobs: registrations, retention, activity and account sharing.

Events are ``game_log`` lines with exactly nine ``|`` fields, a decimal
log type and a valid wall-clock time, once per ``(file, line_no)``.  Log
type 1 is a registration and 2 a login.  Days are calendar days of the
event's own time, so a late line counts on its own day; ``file_day`` is
the day folder it landed in.

Retention joins per-name-per-day activity to itself shifted by one (or
N) days.  Both sides are distinct ``(name, day)`` pairs, so the shuffle
is bounded by players times days, never by raw log volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.dates import file_day
from loglens.functions.net import is_ipv4
from loglens.operators.graph import connected_components
from loglens.operators.grouping import approx_distinct
from loglens.sources.logs import GAME_EVENT_COLUMNS, kept, load, parse_game_events
from loglens.session import durable, new_output_folder
from loglens.sources.raw import once_per_line, read_table

REGISTRATION = 1
LOGIN = 2
ADMIN_LOGIN = 0
PURCHASE = 12


def game_events(
    game_lines: DataFrame, columns: list[str], log_types: list[int] | None = None, once: bool = True
) -> DataFrame:
    """Kept events with ``columns``, optionally of some log types only.

    Once per line, unless repeats cannot change the result (``once=False``).
    """
    parsed = parse_game_events(game_lines)
    if log_types is not None:
        parsed = parsed.where(F.col("log_type").isin(log_types))
    return kept(parsed, columns, once)


def _events(
    spark: SparkSession, tables_dir: str, columns: list[str], log_types: list[int] | None = None, once: bool = True
) -> DataFrame:
    return game_events(read_table(spark, tables_dir, "game_log"), columns, log_types, once)


def _daily(spark: SparkSession, tables_dir: str, identity: list[str], once: bool = True) -> DataFrame:
    """Per identity and day: registration rows, and whether it registered / logged in."""
    events = _events(spark, tables_dir, ["log_type", "event_time", *identity], [REGISTRATION, LOGIN], once)
    return events.groupBy(*identity, F.to_date("event_time").alias("day")).agg(
        F.count_if(F.col("log_type") == REGISTRATION).alias("registrations"),
        F.max(F.col("log_type") == LOGIN).alias("logged_in"),
    )


def load_game_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed game events; dropped lines go to a quarantine with their reason."""
    loaded = load(parse_game_events(read_table(spark, tables_dir, "game_log")), GAME_EVENT_COLUMNS)
    return loaded.write(out_dir or new_output_folder(spark, "game-events"))


def game_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped lines per landing day and first failing rule."""
    loaded = load(parse_game_events(read_table(spark, tables_dir, "game_log")), GAME_EVENT_COLUMNS)
    return loaded.rejects.groupBy(file_day(F.col("file")).alias("file_day"), "reason").agg(
        F.count(F.lit(1)).alias("lines")
    )


def daily_new_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration rows per calendar day of the event time."""
    regs = _events(spark, tables_dir, ["event_time"], [REGISTRATION])
    return regs.groupBy(F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))


def _retention(spark: SparkSession, tables_dir: str, identity: list[str]) -> DataFrame:
    daily = _daily(spark, tables_dir, identity)
    cohort = daily.where(F.col("registrations") > 0).select(*identity, "day", "registrations")
    next_day = daily.where(F.col("logged_in")).select(*identity, F.date_sub("day", 1).alias("day"), F.lit(1).alias("_back"))
    joined = cohort.join(next_day, [*identity, "day"], "left")
    per_day = joined.groupBy("day").agg(
        F.sum("registrations").cast("bigint").alias("new_users"),
        F.count("_back").alias("retained"),
    )
    return per_day.withColumn("rate", (F.col("retained") / F.col("new_users")).cast("double"))


def next_day_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration day: registration rows, names seen logging in the next day, rate."""
    return _retention(spark, tables_dir, ["role_name"])


def retention_by_role_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day retention where a player is the pair (role name, class)."""
    return _retention(spark, tables_dir, ["role_name", "role_class"])


def retained_player_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role names registered on a day and logging in on the next.

    The set of (day, name) registrations intersected with the set of
    (day before, name) logins; Spark runs the intersection as a semi join.
    """
    daily = _daily(spark, tables_dir, ["role_name"], once=False)
    cohort = daily.where(F.col("registrations") > 0).select("day", "role_name")
    next_day = daily.where(F.col("logged_in")).select(F.date_sub("day", 1).alias("day"), "role_name")
    return cohort.intersect(next_day)


def retention_curve(spark: SparkSession, tables_dir: str, max_days: int = 7) -> DataFrame:
    """Day-N retention of each registration cohort for N = 1..max_days.

    Each cohort member is expanded to its ``max_days`` target days and
    equi-joined to the (name, day) logins, so the join emits only matching
    pairs rather than every login day of the name.
    """
    # Three parts of the curve read these rows, one per name and day.
    daily = durable(_daily(spark, tables_dir, ["role_name"], once=False))
    cohort = daily.where(F.col("registrations") > 0).select("role_name", F.col("day").alias("cohort_day"))
    logins = daily.where(F.col("logged_in")).select("role_name", F.col("day").alias("target_day"))
    targets = cohort.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(max_days)))).withColumn(
        "target_day", F.date_add("cohort_day", F.col("n"))
    )
    returns = targets.join(logins, ["role_name", "target_day"]).groupBy("cohort_day", "n").agg(
        F.count(F.lit(1)).alias("retained")
    )
    sizes = cohort.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(max_days))))
    curve = grid.join(returns, ["cohort_day", "n"], "left").fillna(0, ["retained"])
    return curve.select(
        "cohort_day",
        F.col("n").cast("int"),
        "cohort_size",
        F.col("retained").cast("bigint"),
        (F.col("retained") / F.col("cohort_size")).cast("double").alias("rate"),
    )


def events_between(events: DataFrame, log_type: int, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Events of one type with ``start <= event_time < end`` (wall clock)."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return events.where((F.col("log_type") == log_type) & (F.col("event_time") >= lo) & (F.col("event_time") < hi))


def player_events_between(
    spark: SparkSession,
    tables_dir: str,
    log_type: int = PURCHASE,
    start: dt.datetime = dt.datetime(2024, 3, 1),
    end: dt.datetime = dt.datetime(2024, 3, 8),
) -> DataFrame:
    """Events of ``log_type`` in ``[start, end)``; by default purchases in the first week."""
    parsed = parse_game_events(read_table(spark, tables_dir, "game_log")).where(F.col("reason").isNull())
    chosen = events_between(parsed, log_type, start, end)
    return once_per_line(chosen.select("file", "line_no", "event_time", "role_name", "role_class", "ingots"))


def daily_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct role names logging in per day, and the number of logins."""
    logins = _events(spark, tables_dir, ["event_time", "role_name"], [LOGIN])
    return logins.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count_distinct("role_name").alias("active_players"), F.count(F.lit(1)).alias("logins")
    )


def approx_daily_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct players logging in per day (exact below 1000)."""
    logins = _events(spark, tables_dir, ["event_time", "role_name"], [LOGIN], once=False)
    logins = logins.withColumn("day", F.to_date("event_time"))
    return approx_distinct(logins, ["day"], "role_name", "active_players")


def late_game_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that landed in the file of a later day than their own time."""
    parsed = parse_game_events(read_table(spark, tables_dir, "game_log"))
    landed = parsed.withColumn("file_day", file_day(F.col("file")))
    late = landed.where(F.col("reason").isNull() & (F.to_date("event_time") < F.col("file_day")))
    return once_per_line(late.select("file", "line_no", "event_time", "file_day")).select(
        "file", "line_no", "event_time", "file_day", F.datediff("file_day", F.to_date("event_time")).cast("int").alias("lag_days")
    )


def role_ip_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per role name, its distinct client addresses (sorted) and event count."""
    events = _events(spark, tables_dir, ["role_name", "ip"])
    return events.groupBy("role_name").agg(
        F.sort_array(F.collect_set("ip")).alias("ips"), F.count(F.lit(1)).alias("events")
    )


def shared_ip_player_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role names grouped transitively through shared client addresses."""
    events = _events(spark, tables_dir, ["log_type", "role_name", "ip"], once=False)
    links = events.where((F.col("log_type") != ADMIN_LOGIN) & is_ipv4(F.col("ip")) & F.col("role_name").isNotNull())
    groups = connected_components(links.select("role_name", "ip"), "role_name", "ip")
    return groups.select("role_name", F.col("component").alias("group_id"), F.col("component_size").alias("group_size"))


def ingots_by_class_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and ingots spent per class and day."""
    buys = _events(spark, tables_dir, ["event_time", "role_class", "ingots"], [PURCHASE])
    return buys.groupBy(F.to_date("event_time").alias("day"), "role_class").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("ingots").cast("bigint").alias("ingots")
    )


LOGOUT = 3


def player_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play sessions: each login followed directly by a logout of the same role.

    Events of types 2 and 3 are ordered per role by time, then file and
    line.  A login whose next event is a logout makes one session with its
    length in seconds; a login followed by another login, or by nothing,
    is left open and not reported.  The next event comes from a window per
    (role, day); the last event of a day takes the first event of the
    role's next active day from a summary of one row per (role, day), so
    no role's whole history is gathered into one task.
    """
    events = _events(spark, tables_dir, ["log_type", "event_time", "role_name"], [LOGIN, LOGOUT]).where(
        F.col("role_name").isNotNull()
    )
    events = events.withColumn("day", F.to_date("event_time"))
    position = F.struct("event_time", "file", "line_no")
    w = Window.partitionBy("role_name", "day").orderBy("event_time", "file", "line_no")
    firsts = events.groupBy("role_name", "day").agg(
        F.min_by(F.struct("log_type", "event_time"), position).alias("_first")
    )
    # One row per (role, active day): a window per role over its days.
    next_day_first = firsts.select(
        "role_name", "day", F.lead("_first").over(Window.partitionBy("role_name").orderBy("day")).alias("_after")
    )
    with_next = events.join(next_day_first, ["role_name", "day"], "left")
    has_next = F.lead("event_time").over(w).isNotNull()
    paired = with_next.select(
        "role_name",
        "log_type",
        F.col("event_time").alias("login_time"),
        F.when(has_next, F.lead("log_type").over(w)).otherwise(F.col("_after.log_type")).alias("next_type"),
        F.when(has_next, F.lead("event_time").over(w)).otherwise(F.col("_after.event_time")).alias("logout_time"),
    )
    sessions = paired.where((F.col("log_type") == LOGIN) & (F.col("next_type") == LOGOUT))
    return sessions.select(
        "role_name",
        "login_time",
        "logout_time",
        F.timestamp_diff("SECOND", F.col("login_time"), F.col("logout_time")).cast("bigint").alias("seconds"),
    )


def daily_events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per calendar day of their own time and log type."""
    events = _events(spark, tables_dir, ["event_time", "log_type"])
    return events.groupBy(F.to_date("event_time").alias("day"), "log_type").agg(F.count(F.lit(1)).alias("events"))


def player_value_by_cohort(spark: SparkSession, tables_dir: str, max_days: int = 7) -> DataFrame:
    """Paying players and ingots spent by each registration cohort up to day N, for N = 0..max_days.

    Purchases are summed per name and day first and then matched with the
    days after a registration, so a busy name adds one row a day.
    """
    events = _events(spark, tables_dir, ["log_type", "event_time", "role_name", "ingots"], [REGISTRATION, PURCHASE])
    bought = F.col("log_type") == PURCHASE
    daily = durable(
        events.groupBy("role_name", F.to_date("event_time").alias("day")).agg(
            F.max(~bought).alias("registered"),
            F.max(bought).alias("paid"),
            F.coalesce(F.sum(F.when(bought, F.col("ingots"))), F.lit(0)).cast("bigint").alias("ingots"),
        )
    )
    cohort = daily.where("registered").select("role_name", F.col("day").alias("cohort_day"))
    after = cohort.withColumn("after", F.explode(F.sequence(F.lit(0), F.lit(max_days)))).withColumn("day", F.date_add("cohort_day", F.col("after")))
    spent = after.join(daily.where("paid").select("role_name", "day", "ingots"), ["role_name", "day"])
    # What was spent on day N counts for N and all later days.
    value = spent.withColumn("n", F.explode(F.sequence("after", F.lit(max_days)))).groupBy("cohort_day", "n").agg(
        F.count_distinct("role_name").alias("payers"), F.sum("ingots").alias("ingots")
    )
    sizes = cohort.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(max_days))))
    filled = grid.join(value, ["cohort_day", "n"], "left").fillna(0, ["payers", "ingots"])
    per_player = (F.col("ingots") / F.col("cohort_size")).alias("ingots_per_player")
    return filled.select("cohort_day", "n", "cohort_size", "payers", "ingots", per_player)
