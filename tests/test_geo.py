"""Geolocation jobs against reference SQL, plus range-join edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.operators.ranges import flag_overlaps, merge_adjacent, range_gaps, range_join, range_lookup
from loglens.plans import geo, geo_sql
from tests.oracle import assert_same_rows, spark_rows

CASES = [
    (geo.load_ip_ranges, geo_sql.LOAD_IP_RANGES_SQL, False),
    (geo.ip_range_overlaps, geo_sql.IP_RANGE_OVERLAPS_SQL, False),
    (geo.load_access_hits, geo_sql.LOAD_ACCESS_HITS_SQL, False),
    (geo.hit_province_lookup, geo_sql.HIT_PROVINCE_LOOKUP_SQL, False),
    (geo.hits_range_join, geo_sql.HITS_RANGE_JOIN_SQL, False),
    (geo.province_hits_report, geo_sql.PROVINCE_HITS_REPORT_SQL, False),
    (geo.province_hits_sql, geo_sql.PROVINCE_HITS_SQL_SQL, True),
    (geo.province_hits_by_function, geo_sql.PROVINCE_HITS_REPORT_SQL, False),
    (geo.hits_by_province_and_city, geo_sql.HITS_BY_PROVINCE_AND_CITY_SQL, False),
    (geo.hourly_hits_by_province, geo_sql.HOURLY_HITS_BY_PROVINCE_SQL, False),
    (geo.top_hosts_by_province, geo_sql.TOP_HOSTS_BY_PROVINCE_SQL, False),
    (geo.ip_range_gaps, geo_sql.IP_RANGE_GAPS_SQL, False),
    (geo.merged_ip_ranges, geo_sql.MERGED_IP_RANGES_SQL, False),
    (geo.dedup_access_hits, geo_sql.DEDUP_ACCESS_HITS_SQL, False),
    (geo.hits_by_client_platform, geo_sql.HITS_BY_CLIENT_PLATFORM_SQL, False),
    (geo.top_referrer_hosts_by_province, geo_sql.TOP_REFERRER_HOSTS_BY_PROVINCE_SQL, False),
    (geo.ip_rule_changes, geo_sql.IP_RULE_CHANGES_SQL, False),
    (geo.visitor_sessions, geo_sql.VISITOR_SESSIONS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql, ordered)


def test_distinct_ips_within_error(spark, sf_mid):
    approx = dict(spark_rows(geo.distinct_ips_by_province_approx(spark, sf_mid)))
    located = geo.hit_province_lookup(spark, sf_mid)
    exact = dict(spark_rows(located.groupBy("province").agg(F.count_distinct("ip_num"))))
    assert approx.keys() == exact.keys()
    for province, n in exact.items():
        if n < 100:
            assert approx[province] == n
        else:
            assert abs(approx[province] - n) <= 0.05 * n


def _rules(spark, rows):
    return spark.createDataFrame(rows, "lo bigint, hi bigint, province string, city string")


def test_lookup_bounds_are_inclusive(spark):
    # Made-up log lines for the test, malformed ones included on purpose.
    rules = _rules(spark, [(100, 200, "A", "a"), (0, 0, "Z", "z"), (4294967295, 4294967295, "M", "m"), (65530, 131080, "W", "w")])
    points = [99, 100, 200, 201, 0, 1, 4294967295, 4294967294, 65529, 65530, 65536, 131080, 131081, None]
    facts = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "id int, ip_num bigint")
    got = dict((r.id, r.province) for r in range_lookup(facts, rules, "ip_num", ["province", "city"]).collect())
    want = ["unknown", "A", "A", "unknown", "Z", "unknown", "M", "unknown", "unknown", "W", "W", "W", "unknown", "unknown"]
    assert [got[i] for i in range(len(points))] == want


def test_range_join_equals_between_join(spark):
    rules = _rules(spark, [(0, 70000, "A", "a"), (60000, 60010, "B", "b"), (200000, 900000, "C", "c")])
    facts = spark.range(0, 1_000_000, 997).withColumnRenamed("id", "ip_num")
    fast = range_join(facts, rules, "ip_num").select("ip_num", "province")
    slow = facts.join(rules, facts.ip_num.between(rules.lo, rules.hi)).select("ip_num", "province")
    assert sorted(fast.collect()) == sorted(slow.collect())
    plan = fast._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_overlap_flags_catch_wide_and_nested_rules(spark):
    rules = _rules(spark, [(0, 10, "A", "a"), (5, 5, "B", "b"), (11, 20, "C", "c"), (0, 4294967295, "D", "d")])
    flags = {r.province: r.overlaps for r in flag_overlaps(rules, ["province", "city"]).collect()}
    assert flags == {"A": True, "B": True, "C": True, "D": True}
    rules2 = _rules(spark, [(0, 10, "A", "a"), (11, 20, "C", "c"), (20, 30, "E", "e")])
    flags2 = {r.province: r.overlaps for r in flag_overlaps(rules2, ["province", "city"]).collect()}
    assert flags2 == {"A": False, "C": True, "E": True}


def test_gaps_and_merges_cover_the_space(spark):
    rules = _rules(spark, [(10, 19, "A", "a"), (20, 29, "A", "a"), (30, 30, "B", "b"), (1 << 21, (1 << 22) - 1, "A", "a"), ((1 << 22), 5 << 20, "A", "a")])
    gaps = range_gaps(rules).orderBy("gap_lo").collect()
    assert [(g.gap_lo, g.gap_hi) for g in gaps] == [(0, 9), (31, (1 << 21) - 1), ((5 << 20) + 1, 4294967295)]
    covered = sum(g.size for g in gaps) + sum(r.hi - r.lo + 1 for r in rules.collect())
    assert covered == 4294967296
    merged = sorted((r.lo, r.hi, r.province, r.rules) for r in merge_adjacent(rules, ["province", "city"]).collect())
    assert merged == [(10, 29, "A", 2), (30, 30, "B", 1), (1 << 21, 5 << 20, "A", 2)]
    assert [(g.gap_lo, g.gap_hi) for g in range_gaps(rules.limit(0)).collect()] == [(0, 4294967295)]


def test_report_appends_to_jdbc_table(spark, sf_small):
    from loglens.sources.sinks import JdbcTarget

    target = JdbcTarget("jdbc:derby:memory:reports;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    first = spark_rows(geo.province_hits_report(spark, sf_small, target))
    geo.province_hits_report(spark, sf_small, target)
    stored = spark.read.jdbc("jdbc:derby:memory:reports", "access_log", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert stored.columns == ["PROVINCE", "COUNTS"] or [c.lower() for c in stored.columns] == ["province", "counts"]
    assert stored.count() == 2 * len(first)


def test_report_raises_when_write_fails(spark, sf_small):
    from loglens.sources.sinks import JdbcTarget

    broken = JdbcTarget("jdbc:derby:memory:missing_db_no_create", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    with pytest.raises(Exception):
        geo.province_hits_report(spark, sf_small, broken)


def test_rule_loader_writes_rules_and_quarantine(spark, sf_mid, scratch_dir):
    out = f"{scratch_dir}/rules"
    rules = geo.load_ip_ranges(spark, sf_mid, out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert "overlap" in reasons and reasons <= {"overlap", "field_count", "bound_not_number", "bound_range"}
    lines = spark.read.parquet(f"{sf_mid}/ip_ranges.parquet").count()
    from loglens.sources.logs import parse_ip_rules

    kept_lines = (
        parse_ip_rules(spark.read.parquet(f"{sf_mid}/ip_ranges.parquet"))
        .join(rules, ["lo", "hi", "province", "city"])
        .count()
    )
    assert quarantine.count() + kept_lines == lines


def test_access_loader_quarantine_and_default_report(spark, sf_small, scratch_dir):
    out = f"{scratch_dir}/hits"
    rows = geo.load_access_hits(spark, sf_small, out)
    rejects = spark.read.parquet(f"{out}/part=quarantine")
    distinct_lines = spark.read.parquet(f"{sf_small}/access_hits.parquet").select("file", "line_no").distinct().count()
    assert rows.count() + rejects.count() == distinct_lines
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {"field_count", "bad_ip"}
    from loglens.session import checkpoint_root

    before = geo.province_hits_report(spark, sf_small).count()
    stored = spark.read.parquet(f"{checkpoint_root(spark)}/reports/access_log")
    assert stored.columns == ["province", "counts"] and stored.count() >= before


def test_ip2province_function_handles_nulls_and_misses(spark):
    rules = _rules(spark, [(100, 200, "A", "a"), (300, 300, "B", "b")])
    geo.register_ip2province(spark, rules, "ip2province_test")
    facts = spark.createDataFrame([(1, 150), (2, None), (3, 250), (4, 300), (5, 0)], "id int, ip_num bigint")
    facts.createOrReplaceTempView("facts_for_function")
    got = dict(spark.sql("SELECT id, ip2province_test(ip_num) AS p FROM facts_for_function").collect())
    assert got == {1: "A", 2: None, 3: "unknown", 4: "B", 5: "unknown"}
