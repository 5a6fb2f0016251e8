"""Jobs on tables with no rows: empty results, never failures."""

from __future__ import annotations

import glob
import os

import pytest

from loglens.plans import campaigns, demos, game, geo, models, orders, partitions, versions, warehouse
from loglens.streaming import jobs as streams


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory, sf_small):
    folder = str(tmp_path_factory.mktemp("empty"))
    for path in glob.glob(os.path.join(sf_small, "*.parquet")):
        spark.read.parquet(path).limit(0).coalesce(1).write.parquet(os.path.join(folder, os.path.basename(path)))
    return folder


JOBS = [
    streams.streaming_province_hits,
    streams.streaming_daily_new_players,
    models.ad_click_model,
    models.next_day_return_model,
    partitions.per_partition_transform,
    game.shared_ip_player_groups,
    game.retention_curve,
    game.player_sessions,
    streams.streaming_double_orders,
    versions.latest_app_versions_merge,
    versions.app_version_history,
    campaigns.impossible_travel_orders,
    orders.frequent_baskets,
    warehouse.log_warehouse_load,
    demos.products_by_price,
    demos.zip_rows_by_position,
    geo.province_hits_report,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_on_empty_tables_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


def test_no_rules_leave_one_gap(spark, empty_tables):
    rows = [tuple(r) for r in geo.ip_range_gaps(spark, empty_tables).collect()]
    assert rows == [(0, 4294967295, 4294967296)]
