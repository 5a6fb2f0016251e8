"""The log warehouse: counts against reference SQL, repeated loads and days that change."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loglens.plans import warehouse, warehouse_sql
from tests.oracle import assert_same_rows, spark_rows


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_counts_match_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(warehouse.log_warehouse_load(spark, tables), tables, warehouse_sql.LOG_WAREHOUSE_LOAD_SQL)


def test_loading_again_replaces_days(spark, scratch_dir):
    tables, root = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "warehouse")

    def land(folder, visits):
        """Made-up landings: empty logs but for ``visits``."""
        for log in warehouse.LOGS:
            rows = spark.createDataFrame(visits if log == "teacher_visits" else [], "file string, line_no bigint, line string")
            rows.write.parquet(os.path.join(folder, f"{log}.parquet"))
        return folder

    def stored():
        typed = warehouse.typed_lines(spark, root, "teacher_visits").select("file", "line_no", "teacher")
        return sorted(spark_rows(typed)), sorted(spark_rows(warehouse.rejected_lines(spark, root).select("log", "line_no", "reason")))

    good, bad = "http://art.example.com/lee", "http://art.example.com/"
    first = land(tables + "1", [("v/2024-03-01/a", 1, good), ("v/2024-03-01/a", 1, good), ("v/2024-03-02/a", 1, good), ("v/a", 1, bad)])
    counts = sorted(map(str, spark_rows(warehouse.load_logs(spark, first, root))))
    before = stored()
    assert before == ([("v/2024-03-01/a", 1, "lee"), ("v/2024-03-02/a", 1, "lee")], [("teacher_visits", 1, "field_count")])
    assert sorted(map(str, spark_rows(warehouse.load_logs(spark, first, root)))) == counts and stored() == before
    # The second day lands again with nothing but a line to reject; the other days stay.
    second = land(tables + "2", [("v/2024-03-02/a", 1, bad)])
    assert spark_rows(warehouse.load_logs(spark, second, root).select("lines", "kept", "rejected")) == [(1, 0, 1)]
    assert stored() == ([("v/2024-03-01/a", 1, "lee")], [("teacher_visits", 1, "field_count")] * 2)
    days = {r[0] for r in warehouse.rejected_lines(spark, root).select(F.col("file_day").cast("string")).collect()}
    assert days == {None, "2024-03-02"}
