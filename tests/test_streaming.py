"""Streaming reports equal their batch counterparts, across restarts and repeated landings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loglens.plans import ads, campaigns_sql, game, geo, orders
from loglens.streaming import jobs
from loglens.streaming.incremental import StreamSpec
from tests.oracle import assert_same_rows, spark_rows

STREAMS = [
    ("access_hits", jobs.streaming_province_hits, geo.province_hits_report),
    ("purchase_log", jobs.streaming_province_revenue, orders.province_revenue_report),
    ("ad_impressions", jobs.streaming_keyword_totals, ads.keyword_totals),
    ("game_log", jobs.streaming_daily_new_players, game.daily_new_players),
]


def _land(spark, source, table, landing, part, day_lo, day_hi):
    """Copy the rows of files whose day folder is in [day_lo, day_hi) as one landed file."""
    rows = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    chunk = rows.where((F.regexp_extract("file", "([0-9]{4}-[0-9]{2}-[0-9]{2})", 1) >= day_lo) & (F.regexp_extract("file", "([0-9]{4}-[0-9]{2}-[0-9]{2})", 1) < day_hi))
    chunk.coalesce(1).write.parquet(os.path.join(landing, f"part{part:02d}"))
    src = os.path.join(landing, f"part{part:02d}")
    name = next(f for f in os.listdir(src) if f.endswith(".parquet"))
    os.rename(os.path.join(src, name), os.path.join(landing, f"{table}-{part:02d}.parquet"))


@pytest.mark.parametrize("table,stream_job,batch_job", STREAMS, ids=[s[0] for s in STREAMS])
def test_stream_matches_batch_across_restart(spark, sf_small, scratch_dir, table, stream_job, batch_job):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for name in os.listdir(sf_small):
        if name in ("ip_ranges.parquet",):
            os.symlink(os.path.join(sf_small, name), os.path.join(landing, name))
    _land(spark, sf_small, table, landing, 1, "2024-03-01", "2024-03-15")
    spec = StreamSpec(landing, f"{table}-*.parquet", os.path.join(scratch_dir, "state"))
    stream_job(spark, sf_small, spec=spec)
    # a repeated landing of the first half, then the rest
    _land(spark, sf_small, table, landing, 2, "2024-03-01", "2024-03-15")
    _land(spark, sf_small, table, landing, 3, "2024-03-15", "2024-04-01")
    result = stream_job(spark, sf_small, spec=spec)
    assert sorted(spark_rows(result)) == sorted(spark_rows(batch_job(spark, sf_small)))


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_double_orders_match_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(jobs.streaming_double_orders(spark, tables), tables, campaigns_sql.DOUBLE_ORDERS_SQL)


def test_double_orders_across_files_and_restarts(spark, scratch_dir):
    """Made-up orders: the second line of an order lands in another file, in a later run; a file lands twice."""
    order = "2024-03-01T10:00:00 ann 10.0.0.1 books atlas 30"
    found = []
    for file, line in [("a", order), ("a", order), ("b", order.replace("10.0.0.1", "10.0.0.01")), ("c", order + "1")]:
        rows = spark.createDataFrame([(file, 1, line)], "file string, line_no long, line string")
        rows.write.mode("append").parquet(os.path.join(scratch_dir, "timed_purchases.parquet"))
        result = jobs.streaming_double_orders(spark, scratch_dir, os.path.join(scratch_dir, "state"))
        found.append([(r.user_id, r.lines, r.excess) for r in result.collect()])
    assert found == [[], [], [("ann", 2, 30)], [("ann", 2, 30)]]


def test_default_stream_reads_whole_table(spark, sf_small):
    got = sorted(spark_rows(jobs.streaming_province_hits(spark, sf_small)))
    assert got == sorted(spark_rows(geo.province_hits_report(spark, sf_small)))


def test_stream_reads_folder_tables_and_very_late_lines(spark, sf_small, scratch_dir):
    for table in ("ip_ranges", "game_log"):
        spark.read.parquet(os.path.join(sf_small, f"{table}.parquet")).repartition(3).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    state = os.path.join(scratch_dir, "state")
    jobs.streaming_daily_new_players(spark, scratch_dir, state)
    # Made-up registrations: one far in the future, then one long before it.
    for n, day in enumerate(("2204年3月5日", "2024年2月1日")):
        line = f"1|{day},星期二,10:00:00|10.0.0.1|late{n}|c|f|1|0|0/800000000"
        row = spark.createDataFrame([(f"game/late/{n}.log", 1, line)], "file string, line_no long, line string")
        landed = row.withColumn("received_at", F.lit(None).cast("timestamp"))
        landed.write.mode("append").parquet(os.path.join(scratch_dir, "game_log.parquet"))
        got = spark_rows(jobs.streaming_daily_new_players(spark, scratch_dir, state))
    assert len(got) > 2 and sorted(got) == sorted(spark_rows(game.daily_new_players(spark, scratch_dir)))
