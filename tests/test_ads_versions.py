"""Ad and app-launch jobs against reference SQL, plus merge and split edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Observation

from loglens.plans import ads, ads_sql, versions, versions_sql
from loglens.sources.logs import parse_ad_impressions, parse_app_upgrades
from loglens.sources.sinks import FolderTarget
from tests.oracle import assert_same_rows, spark_rows

CASES = [
    (ads.load_ad_impressions, ads_sql.LOAD_AD_IMPRESSIONS_SQL),
    (ads.ad_keyword_rows, ads_sql.AD_KEYWORD_ROWS_SQL),
    (ads.keyword_totals, ads_sql.KEYWORD_TOTALS_SQL),
    (ads.ad_totals, ads_sql.AD_TOTALS_SQL),
    (ads.keyword_ctr, ads_sql.KEYWORD_CTR_SQL),
    (ads.top_keywords_by_clicks, ads_sql.TOP_KEYWORDS_BY_CLICKS_SQL),
    (ads.seeded_total, ads_sql.SEEDED_TOTAL_SQL),
    (ads.seeded_total_by_ad, ads_sql.SEEDED_TOTAL_BY_AD_SQL),
    (ads.ad_load_metrics, ads_sql.AD_LOAD_METRICS_SQL),
    (versions.load_app_upgrades, versions_sql.LOAD_APP_UPGRADES_SQL),
    (versions.version_span, versions_sql.VERSION_SPAN_SQL),
    (versions.version_transitions, versions_sql.VERSION_TRANSITIONS_SQL),
    (versions.transitions_by_channel, versions_sql.TRANSITIONS_BY_CHANNEL_SQL),
    (versions.app_version_adoption, versions_sql.APP_VERSION_ADOPTION_SQL),
    (versions.latest_app_versions_merge, versions_sql.LATEST_APP_VERSIONS_MERGE_SQL),
    (versions.app_version_history, versions_sql.APP_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def _lines(spark, lines, prefix="ads/2024-03-01/a.log"):
    return spark.createDataFrame([(prefix, i + 1, l) for i, l in enumerate(lines)], "file string, line_no bigint, line string")


def test_ad_line_rules(spark):
    # Made-up log lines for the test, malformed ones included on purpose.
    lines = ["1010,a|b|a,1,0", "1010, a||b|,5,2", "1010,a,NaN,1", "1010,a,3", "x1,a,1,1", "1010,HD|hd,1,1,", "7,,2,2"]
    rows = parse_ad_impressions(_lines(spark, lines)).orderBy("line_no").collect()
    assert [r.reason for r in rows] == [None, None, "bad_counts", "field_count", "bad_ad_id", None, None]
    assert rows[0].keywords == ["a", "b", "a"]
    assert rows[1].keywords == [" a", "b"]
    assert rows[5].keywords == ["HD", "hd"]
    assert rows[6].keywords == []


def test_load_metrics_are_side_results(spark, sf_small):
    obs = Observation("metrics")
    rows = ads.ad_load_metrics(spark, sf_small, obs)
    kept = rows.collect()
    m = obs.get
    assert m["lines_kept"] == len(kept)
    assert m["lines_read"] == m["lines_kept"] + m["lines_rejected"]
    assert m["impressions"] == sum(r.impressions for r in kept)


def test_load_metrics_reach_the_report_table(spark, sf_small, scratch_dir):
    rows = ads.ad_load_metrics(spark, sf_small, target=FolderTarget(scratch_dir))
    (record,) = spark.read.parquet(f"{scratch_dir}/ad_load_metrics").collect()
    assert record.lines_kept == rows.count() and record.lines_read == record.lines_kept + record.lines_rejected


def test_version_rules_and_transitions(spark, scratch_dir):
    # Made-up log lines for the test, malformed ones included on purpose.
    lines = [
        "2024-03-01,u,app,ch,c,v1.0",
        "2024-03-01,u,app,ch,c,v2.0",
        "2024-03-01,u,app,ch,,v1.0",
        "2024-03-01,u,app,ch,c,V1.5",
        "2024-03-01,u,app,ch,c,v1.2.3",
        "2024-03-01,u,app,ch,c,v1.10",
        "2024-03-01,u,app,ch,c,",
        "2024-03-01,w,app,ch,c,v2",
    ]
    parsed = parse_app_upgrades(_lines(spark, lines, "app/2024-03-01/c.log")).orderBy("line_no").collect()
    assert [r.reason for r in parsed] == [None, None, None, None, "bad_version", None, "field_count", None]
    assert parsed[5].version == 1.1 and parsed[7].version == 2.0
    _lines(spark, lines, "app/2024-03-01/c.log").write.parquet(f"{scratch_dir}/app_upgrades.parquet")
    steps = [(r.step, r.from_version, r.to_version) for r in versions.version_transitions(spark, scratch_dir).orderBy("step").collect()]
    assert steps == [(1, 1.0, 2.0), (2, 2.0, 1.5), (3, 1.5, 1.1)]


def test_latest_versions_merge_takes_late_lines_and_is_idempotent(spark, scratch_dir):
    def land(day, number, text):
        row = spark.createDataFrame([(f"app/{day}/c.log", number, text)], "file string, line_no long, line string")
        row.write.mode("append").parquet(f"{scratch_dir}/app_upgrades.parquet")
        return sorted(spark_rows(versions.latest_app_versions_merge(spark, scratch_dir, state)))

    # Made-up launches; the last two lines arrive after a later day was merged.
    state = f"{scratch_dir}/latest"
    assert land("2024-03-01", 1, "2024-03-01,u,app,ch,c,v1.0") == [("u", "app", "ch", "v1.0", 1, "2024-03-01")]
    newest = ("u", "app", "ch", "v3.0", 3, "2024-03-03")
    assert land("2024-03-03", 1, "2024-03-03,u,app,ch,c,v3.0") == [newest]
    assert land("2024-03-02", 1, "2024-03-02,u,app,ch,c,v2.0") == [newest]
    both = [newest, ("w", "app", "ch", "v1.0", 1, "2024-03-01")]
    assert land("2024-03-01", 2, "2024-03-01,w,app,ch,c,v1.0") == both
    merged = spark.read.parquet(f"{state}/merged_days").count()
    assert sorted(spark_rows(versions.latest_app_versions_merge(spark, scratch_dir, state))) == both
    assert spark.read.parquet(f"{state}/merged_days").count() == merged


def test_version_history_takes_late_days(spark, scratch_dir):
    """Made-up launches: a day between two others arrives last and splits their period."""
    state, schema = os.path.join(scratch_dir, "state"), "day string, user_name string, app string, version double, file string, line_no long"

    def periods(*lines):
        rows = spark.createDataFrame([(day, "ann", "maps", version, file, 1) for day, version, file in lines], schema)
        merged = versions.merge_new_days(spark, rows, state, versions.DAILY_SCHEMA, versions.merge_daily_versions)
        return sorted(versions.validity_periods(merged).select("valid_from", "version", "valid_to").collect())

    first = [("20240301", 1.1, "a"), ("20240303", 1.1, "c"), ("20240304", 1.0, "d")]
    assert periods(*first) == periods(*first) == [("20240301", 1.1, "20240304"), ("20240304", 1.0, None)]
    assert periods(*first, ("20240302", 2.0, "b")) == [
        ("20240301", 1.1, "20240302"), ("20240302", 2.0, "20240303"), ("20240303", 1.1, "20240304"), ("20240304", 1.0, None)
    ]
