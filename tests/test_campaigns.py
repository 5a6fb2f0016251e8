"""Attribution, sales totals, alerts and the funnel against reference SQL; exports with receipts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.operators.asof import last_event, with_previous
from loglens.plans import campaigns, campaigns_sql, orders, partitions
from tests.oracle import assert_same_rows

CASES = [
    (campaigns.purchase_last_hit, campaigns_sql.PURCHASE_LAST_HIT_SQL),
    (campaigns.impossible_travel_orders, campaigns_sql.IMPOSSIBLE_TRAVEL_ORDERS_SQL),
    (campaigns.sales_cube, campaigns_sql.SALES_CUBE_SQL),
    (campaigns.traffic_alerts, campaigns_sql.TRAFFIC_ALERTS_SQL),
    (campaigns.new_player_funnel, campaigns_sql.NEW_PLAYER_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def test_last_event_over_hours(spark):
    events = spark.createDataFrame([(1, "2024-03-01 10:59:59", "a"), (1, "2024-03-01 12:00:00", "b"), (1, "2024-03-01 12:00:00", "c")], "k int, t string, v string")
    facts = spark.createDataFrame([(1, "2024-03-01 10:00:00"), (1, "2024-03-05 00:00:00"), (1, "2024-03-01 11:00:00"), (1, "2024-03-01 12:00:00"), (2, "2024-03-05 00:00:00")], "k int, at string")
    events, facts = events.withColumn("t", F.col("t").cast("timestamp_ntz")), facts.withColumn("at", F.col("at").cast("timestamp_ntz"))
    found = {(r.k, r.at.strftime("%d %H")): r.last and r.last.v for r in last_event(facts, events, "k", "t", "at").collect()}
    assert found == {(1, "01 10"): None, (1, "05 00"): "c", (1, "01 11"): "a", (1, "01 12"): "c", (2, "05 00"): None}


def test_previous_row_over_hours(spark):
    rows = [("a", "2024-03-01 10:59:59", 1), ("a", "2024-03-01 10:59:59", 2), ("a", "2024-03-01 13:00:00", 3), ("b", "2024-03-01 14:00:00", 4), (None, "2024-03-01 14:00:00", 5), (None, "2024-03-02 14:00:00", 6)]
    timed = spark.createDataFrame(rows, "k string, t string, n int").withColumn("t", F.col("t").cast("timestamp_ntz"))
    found = {r.n: r.previous and r.previous.n for r in with_previous(timed, "k", ["t", "n"], ["n"]).collect()}
    assert found == {1: None, 2: 1, 3: 2, 4: None, 5: None, 6: 5}


def test_receipts_agree_with_the_sink(spark, sf_mid):
    count, revenue = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)

    def sink(rows):
        for row in rows:
            count.add(1)
            revenue.add(row["price"])

    receipts = partitions.order_export_receipt(spark, sf_mid, sink).collect()
    known = orders.load_purchases(spark, sf_mid).agg(F.count(F.lit(1)), F.sum("price")).first()
    assert [r.connection for r in sorted(receipts)] == [0, 1, 2, 3]
    assert (sum(r.orders for r in receipts), sum(r.revenue for r in receipts)) == tuple(known) == (count.value, revenue.value)
    assert max(r.orders for r in receipts) <= 0.3 * known[0]


def test_a_failing_sink_fails_the_export(spark, sf_small):
    def broken(rows):
        raise OSError("store is down")

    with pytest.raises(Exception, match="store is down"):
        partitions.order_export_receipt(spark, sf_small, broken)
