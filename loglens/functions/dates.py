"""Date and time expressions for the log layouts.

Game servers write local wall-clock times such as
``2024年3月5日,星期二,23:02:41``: numbers may or may not be zero-padded and
the weekday in the middle is redundant.  Spark cannot parse a weekday
pattern, so the numbers are pulled out with a regular expression and
assembled with ``try_make_timestamp_ntz``, which returns null for a date
or time that does not exist (30 February, hour 24).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAME_TIME_PATTERN = (
    "\\A([0-9]{1,4})年([0-9]{1,2})月([0-9]{1,2})日,.*,([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\\z"
)
FILE_DAY_PATTERN = "(?:\\A|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|\\z)"


def parse_game_time(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a game time, null when invalid."""
    parts = [F.regexp_extract(text, GAME_TIME_PATTERN, i).try_cast("int") for i in range(1, 7)]
    shaped = F.coalesce(text.rlike(GAME_TIME_PATTERN), F.lit(False))
    # make_timestamp rolls second 60 into the next minute; such a time does not exist.
    return F.when(shaped & (parts[5] < 60), F.try_make_timestamp_ntz(*parts))


def file_day(path: Column) -> Column:
    """The ``yyyy-MM-dd`` folder of a landed file's path as a date."""
    return F.try_to_date(F.nullif(F.regexp_extract(path, FILE_DAY_PATTERN, 1), F.lit("")), "yyyy-MM-dd")


def compact_time_prefix(text: Column) -> Column:
    """The first 14 characters ``yyyyMMddHHmmss`` as wall-clock time, else null."""
    head = F.substring(text, 1, 14)
    ok = F.coalesce(head.rlike("\\A[0-9]{14}\\z"), F.lit(False))
    parts = [
        F.substring(head, 1, 4).try_cast("int"),
        F.substring(head, 5, 2).try_cast("int"),
        F.substring(head, 7, 2).try_cast("int"),
        F.substring(head, 9, 2).try_cast("int"),
        F.substring(head, 11, 2).try_cast("int"),
        F.substring(head, 13, 2).try_cast("int"),
    ]
    return F.when(ok & (parts[5] < 60), F.try_make_timestamp_ntz(*parts))


def iso_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` as wall-clock time; null for another shape or a time that does not exist."""
    shaped = text.rlike("\\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\z")
    return F.when(shaped, compact_time_prefix(F.translate(text, "-T:", "")))


def full_hour(time: Column) -> Column:
    """Wall-clock ``time`` cut to the hour, without passing through a session time zone."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.dayofmonth(time), F.hour(time), F.lit(0), F.lit(0))
