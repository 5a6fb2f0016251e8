"""Physical plans: equi-joins for ranges, Python only where intended, pruned scans, stable results."""

from __future__ import annotations

import re

import pytest

from loglens.plans import ads, campaigns, game, geo, orders, versions, visits
from tests.oracle import spark_rows

RANGE_JOBS = [geo.hit_province_lookup, geo.hits_range_join, geo.province_hits_sql, geo.top_hosts_by_province, orders.province_revenue]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RANGE_JOBS, ids=[j.__name__ for j in RANGE_JOBS])
def test_range_jobs_plan_equi_joins_without_python(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "MapInArrow" not in plan and "MapInPandas" not in plan


def test_hit_scan_reads_only_needed_columns(spark, sf_small):
    plan = geo.hit_province_lookup(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan


def test_repeated_lines_are_dropped_without_sorting(spark, sf_small):
    assert "SortAggregate" not in _plan(geo.hit_province_lookup(spark, sf_small))


def test_last_hits_are_dealt_by_hour_before_sorting(spark, sf_small):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(campaigns.purchase_last_hit(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    # A sort by address alone holds all hits of a frequent address in one task.
    assert re.search(r"ShuffledHashJoin .*LeftSemi", plan) and not re.search(r"SortMergeJoin .*LeftSemi", plan)


@pytest.mark.parametrize("job", [game.retention_curve, versions.version_span, game.approx_daily_active_players], ids=lambda j: j.__name__)
def test_jobs_that_repeats_cannot_change_shuffle_no_lines(spark, sf_small, job):
    assert not re.search(r"hashpartitioning\([^)]*line_no", _plan(job(spark, sf_small)))


def test_top_n_limits_rows_before_the_shuffle(spark, sf_small):
    plan = _plan(visits.top_teachers_per_subject(spark, sf_small))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "job", [geo.hit_province_lookup, game.next_day_retention, ads.keyword_totals, visits.teacher_ranking_overall],
    ids=lambda j: j.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, sf_small, job):
    first = sorted(spark_rows(job(spark, sf_small)))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        second = sorted(spark_rows(job(spark, sf_small)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert first == second
