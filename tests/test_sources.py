"""Reading plain text logs and sizing sessions."""

from __future__ import annotations

import os

from loglens.session import cluster_settings
from loglens.sources.raw import read_lines


def test_read_lines_numbers_every_file_from_one(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "logs")
    os.makedirs(folder)
    expected = {}
    for k, n in (("a.log", 5), ("b.log", 2000), ("c.log", 1)):
        lines = [f"{k} line {i}" for i in range(1, n + 1)]
        with open(os.path.join(folder, k), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        expected[k] = lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got: dict[str, dict[int, str]] = {}
    for r in rows:
        got.setdefault(os.path.basename(r.file), {})[r.line_no] = r.line
    for name, lines in expected.items():
        assert got[name] == {i + 1: line for i, line in enumerate(lines)}


def test_cluster_settings_scale_partitions_with_input():
    small = cluster_settings(1 << 30, 8)
    big = cluster_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_command_line_runs_a_job(spark, sf_small, scratch_dir):
    import pytest

    from loglens.__main__ import main, resolve

    out = os.path.join(scratch_dir, "cli")
    assert main(["visits.teacher_visit_counts", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        resolve("nomodule.job")
    with pytest.raises(SystemExit):
        resolve("geo.no_such_job")


def test_text_files_to_province_counts(spark, scratch_dir):
    from pyspark.sql import functions as F

    from loglens.plans.geo import accepted_rules, locate
    from loglens.sources.logs import kept, parse_access_hits

    # Made-up rule and access lines for the test, one malformed on purpose.
    rules_dir = os.path.join(scratch_dir, "ip")
    hits_dir = os.path.join(scratch_dir, "access", "2024-03-01")
    os.makedirs(rules_dir)
    os.makedirs(hits_dir)
    with open(os.path.join(rules_dir, "ip_rules.txt"), "w", encoding="utf-8") as out:
        out.write("1.0.0.0|1.0.0.255|16777216|16777471|亚洲|华域|甲省|甲市||net|1|x|x|1|1\r\n")
        out.write("2.0.0.0|2.0.0.255|33554432|33554687|亚洲|华域|乙省|乙市||net|1|x|x|1|1\n")
    with open(os.path.join(hits_dir, "node-1.log"), "w", encoding="utf-8") as out:
        out.write("20240301000000000000000|1.0.0.7|h.example.com|/|ua||\n")
        out.write("20240301000001000000000|2.0.0.255|h.example.com|/|ua||\n")
        out.write("20240301000002000000000|9.9.9.9|h.example.com|/|ua||\n")
        out.write("20240301000003000000000|300.1.1.1|h.example.com|/|ua||\n")
    rules = read_lines(spark, rules_dir)
    hits = kept(parse_access_hits(read_lines(spark, os.path.join(scratch_dir, "access"))), ["ip_num"])
    counts = dict(locate(hits, rules).groupBy("province").agg(F.count(F.lit(1))).collect())
    assert counts == {"甲省": 1, "乙省": 1, "unknown": 1}
    assert accepted_rules(rules).count() == 2
