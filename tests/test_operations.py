"""Jobs over several logs against reference SQL, and reports that are run again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.plans import operations, operations_sql
from loglens.plans.text import count_file_words
from loglens.sources.sinks import FolderTarget, JdbcTarget
from tests.oracle import assert_same_rows, spark_rows

CASES = [
    (operations.daily_business_report, operations_sql.DAILY_BUSINESS_REPORT_SQL),
    (operations.log_delivery_audit, operations_sql.LOG_DELIVERY_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def test_a_day_run_again_replaces_its_row(spark, sf_small, scratch_dir):
    target = FolderTarget(scratch_dir)
    operations.daily_business_report(spark, sf_small, target)
    rows = operations.daily_business_report(spark, sf_small, target)
    assert sorted(spark_rows(target.read(spark, "daily_business"))) == sorted(spark_rows(rows))
    some = rows.orderBy("day").limit(3).withColumn("hits", F.lit(-1).cast("bigint"))
    target.replace(some, "daily_business", "day")
    table = target.read(spark, "daily_business")
    assert table.count() == rows.count() and table.where("hits = -1").count() == 3


def test_words_of_text_files(spark, scratch_dir):
    with open(f"{scratch_dir}/a.txt", "w", newline="") as file:
        file.write("a b  b\r\n\n   \rA ")
    counts = count_file_words(spark, f"{scratch_dir}/a.txt", f"{scratch_dir}/out")
    assert {tuple(r) for r in counts.collect()} == {("a", 1), ("b", 2), ("", 2), ("A", 1)}
    assert {r.value for r in spark.read.text(f"{scratch_dir}/out").collect()} == {"(a,1)", "(b,2)", "(,2)", "(A,1)"}


def test_replacing_days_in_a_database(spark):
    driver = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    target = JdbcTarget("jdbc:derby:memory:daily;create=true", driver)
    rows = "day date, hits bigint"
    first = spark.sql("SELECT * FROM VALUES (DATE'2024-03-01', 1L), (DATE'2024-03-02', 2L), (NULL, 3L) AS t(day, hits)")
    target.replace(first, "daily", "day", rows)
    target.replace(spark.sql("SELECT * FROM VALUES (DATE'2024-03-02', 5L), (NULL, 6L) AS t(day, hits)"), "daily", "day", rows)
    stored = spark.read.jdbc("jdbc:derby:memory:daily", "daily", properties=driver)
    assert sorted(r.hits for r in stored.collect()) == [1, 5, 6]
