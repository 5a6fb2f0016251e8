"""Game-log jobs against reference SQL, plus time-parsing and retention edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.plans import game, game_sql
from loglens.sources.logs import parse_game_events
from tests.oracle import assert_same_rows, spark_rows

CASES = [
    (game.load_game_events, game_sql.LOAD_GAME_EVENTS_SQL),
    (game.game_quarantine_report, game_sql.GAME_QUARANTINE_REPORT_SQL),
    (game.daily_events_by_type, game_sql.DAILY_EVENTS_BY_TYPE_SQL),
    (game.player_value_by_cohort, game_sql.PLAYER_VALUE_BY_COHORT_SQL),
    (game.daily_new_players, game_sql.DAILY_NEW_PLAYERS_SQL),
    (game.next_day_retention, game_sql.NEXT_DAY_RETENTION_SQL),
    (game.retention_by_role_class, game_sql.RETENTION_BY_ROLE_CLASS_SQL),
    (game.retained_player_names, game_sql.RETAINED_PLAYER_NAMES_SQL),
    (game.retention_curve, game_sql.RETENTION_CURVE_SQL),
    (game.player_events_between, game_sql.PLAYER_EVENTS_BETWEEN_SQL),
    (game.daily_active_players, game_sql.DAILY_ACTIVE_PLAYERS_SQL),
    (game.late_game_events, game_sql.LATE_GAME_EVENTS_SQL),
    (game.role_ip_lists, game_sql.ROLE_IP_LISTS_SQL),
    (game.ingots_by_class_daily, game_sql.INGOTS_BY_CLASS_DAILY_SQL),
    (game.shared_ip_player_groups, game_sql.SHARED_IP_PLAYER_GROUPS_SQL),
    (game.player_sessions, game_sql.PLAYER_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def test_approx_active_players_within_error(spark, sf_mid):
    approx = dict(spark_rows(game.approx_daily_active_players(spark, sf_mid)))
    exact = {r[0]: r[1] for r in spark_rows(game.daily_active_players(spark, sf_mid))}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert approx[day] == n if n < 100 else abs(approx[day] - n) <= 0.05 * n


def _lines(spark, lines):
    return spark.createDataFrame([("game/2024-03-02/z.log", i + 1, l) for i, l in enumerate(lines)], "file string, line_no bigint, line string")


def test_time_parsing_and_field_rules(spark):
    # Made-up log lines for the test, malformed ones included on purpose.
    lines = [
        "1|2024年3月1日,星期五,00:00:00|1.2.3.4|a|c|m|1|0|0/8",
        "2|2024年03月02日,星期六,23:59:59|1.2.3.4|a|c|m||x|0/8",
        "2|2024年2月30日,星期五,01:00:00|1.2.3.4|a|c|m|1|0|0/8",
        "2|2024年3月2日,星期六,24:00:00|1.2.3.4|a|c|m|1|0|0/8",
        "2|--|1.2.3.4|a|c|m|1|0|0/8",
        "x|2024年3月2日,星期六,01:00:00|1.2.3.4|a|c|m|1|0|0/8",
        "2|2024年3月2日,星期六,01:00:00|1.2.3.4|a|c|m|1|0",
        "2|2024年3月2日,星期六,01:00:00|1.2.3.4|a|c|m|1|0|0/8||",
        "2|2024年3月2日,星期六,01:00:00|1.2.3.4|a|c|m|1|0|0/8|extra",
    ]
    rows = parse_game_events(_lines(spark, lines)).orderBy("line_no").collect()
    assert [r.reason for r in rows] == [None, None, "time", "time", "time", "log_type", "field_count", None, "field_count"]
    assert rows[0].event_time == dt.datetime(2024, 3, 1, 0, 0, 0)
    assert rows[1].event_time == dt.datetime(2024, 3, 2, 23, 59, 59)
    assert rows[1].level is None and rows[1].ingots is None


def test_midnight_belongs_to_its_own_day(spark, scratch_dir):
    # Made-up log lines for the test, malformed ones included on purpose.
    lines = [
        "1|2024年3月1日,星期五,23:59:59|1.2.3.4|a|c|m|1|0|0/8",
        "1|2024年3月1日,星期五,23:59:59|1.2.3.4|a|c|m|1|0|0/8",
        "1|2024年3月1日,星期五,10:00:00|1.2.3.4|b|c|m|1|0|0/8",
        "2|2024年3月2日,星期六,00:00:00|1.2.3.4|a|d|m|1|0|0/8",
        "2|2024年3月3日,星期日,00:00:00|1.2.3.4|b|c|m|1|0|0/8",
    ]
    _lines(spark, lines).write.parquet(f"{scratch_dir}/game_log.parquet")
    ret = game.next_day_retention(spark, scratch_dir).collect()
    assert [(r.day, r.new_users, r.retained) for r in ret] == [(dt.date(2024, 3, 1), 3, 1)]
    assert ret[0].rate == pytest.approx(1 / 3)
    by_class = game.retention_by_role_class(spark, scratch_dir).collect()
    assert [(r.new_users, r.retained) for r in by_class] == [(3, 0)]
    curve = {(r.n): r.retained for r in game.retention_curve(spark, scratch_dir).collect()}
    assert curve == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0}


def test_sessions_cross_midnight_and_skip_open_logins(spark, scratch_dir):
    # Made-up log lines for the test, malformed ones included on purpose.
    lines = [
        "2|2024年3月1日,星期五,23:50:00|1.2.3.4|a|c|m|1|0|0/8",
        "3|2024年3月2日,星期六,00:10:00|1.2.3.4|a|c|m|1|0|0/8",
        "2|2024年3月2日,星期六,08:00:00|1.2.3.4|a|c|m|1|0|0/8",
        "2|2024年3月2日,星期六,09:00:00|1.2.3.4|a|c|m|1|0|0/8",
        "3|2024年3月4日,星期一,09:30:00|1.2.3.4|a|c|m|1|0|0/8",
        "2|2024年3月4日,星期一,10:00:00|1.2.3.4|b|c|m|1|0|0/8",
    ]
    _lines(spark, lines).write.parquet(f"{scratch_dir}/game_log.parquet")
    got = sorted((r.role_name, r.seconds) for r in game.player_sessions(spark, scratch_dir).collect())
    assert got == [("a", 1200), ("a", 2 * 86400 + 1800)]
