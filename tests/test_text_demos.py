"""Word counts, relational building blocks and per-partition jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loglens.plans import demos, demos_sql, geo_sql, partitions, text, text_sql
from loglens.operators.ordering import zip_rows
from tests.oracle import assert_same_rows, spark_rows

CASES = [
    (text.word_count_report, text_sql.WORD_COUNT_REPORT_SQL, False),
    (text.word_count_ranked, text_sql.WORD_COUNT_RANKED_SQL, True),
    (demos.mean_reading_by_city, demos_sql.MEAN_READING_BY_CITY_SQL, False),
    (demos.products_by_price, demos_sql.PRODUCTS_BY_PRICE_SQL, False),
    (demos.products_by_price_then_amount, demos_sql.PRODUCTS_BY_PRICE_THEN_AMOUNT_SQL, False),
    (demos.zip_rows_by_position, demos_sql.ZIP_ROWS_BY_POSITION_SQL, False),
    (partitions.per_partition_transform, demos_sql.PER_PARTITION_TRANSFORM_SQL, False),
    (partitions.partition_sink_export, geo_sql.HITS_BY_PROVINCE_AND_CITY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql, ordered)


def test_word_splitting_rules(spark):
    docs = spark.createDataFrame(
        [(1, "a b  b\r\nc "), (2, " x\n\nx\n"), (3, None), (4, "   \rHD hd"), (5, "")], "doc_id int, text string"
    )
    got = dict(spark_rows(text.word_counts(docs)))
    assert got == {"a": 1, "b": 2, "": 4, "c": 1, "x": 2, "HD": 1, "hd": 1}


def test_word_count_report_writes_tuples_and_refuses_existing_folder(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "wc")
    counts = dict(spark_rows(text.word_count_report(spark, sf_small, out)))
    lines = spark.read.text(out).collect()
    assert len(lines) == len(counts)
    assert all(l.value.startswith("(") and l.value.endswith(")") for l in lines)
    with pytest.raises(Exception):
        text.word_count_report(spark, sf_small, out)


def test_zip_strict_rejects_unequal_lengths(spark):
    left = spark.range(5).withColumnRenamed("id", "a")
    right = spark.range(4).withColumnRenamed("id", "b")
    with pytest.raises(ValueError):
        zip_rows(left, right, [F.col("a")], [F.col("b")], strict=True)
    pairs = zip_rows(left, right.union(spark.range(4, 5)), [F.col("a")], [F.col("b")]).orderBy("pos").collect()
    assert [(r.pos, r.left_a, r.right_b) for r in pairs] == [(i + 1, i, i) for i in range(5)]


def test_row_position_does_not_depend_on_partitioning(spark, sf_small):
    a = spark_rows(demos.products_by_price(spark, sf_small))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = spark_rows(demos.products_by_price(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a) == sorted(b)


def test_export_sink_sees_every_row(spark, sf_small):
    sink = partitions.CountingSink(spark)
    rows = spark_rows(partitions.partition_sink_export(spark, sf_small, sink))
    assert sink.rows.value == len(rows)
    assert sink.hits.value == sum(r[2] for r in rows)


def test_partition_sink_round_trip_through_a_folder(spark, sf_small, scratch_dir):
    import json

    folder = os.path.join(scratch_dir, "exported")
    os.makedirs(folder)

    def to_folder(rows):
        import uuid

        batch = [r.asDict() for r in rows]
        with open(os.path.join(folder, f"{uuid.uuid4().hex}.json"), "w", encoding="utf-8") as out:
            json.dump(batch, out, ensure_ascii=False)

    report = partitions.partition_sink_export(spark, sf_small, to_folder)
    exported = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            exported += [(d["province"], d["city"], d["hits"]) for d in json.load(f)]
    assert sorted(exported) == sorted(spark_rows(report))


def test_word_count_text_lines_parse_back(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "wc_lines")
    counts = dict(spark_rows(text.word_count_report(spark, sf_small, out)))
    parsed = {}
    for row in spark.read.text(out).collect():
        body = row.value[1:-1]
        word, _, n = body.rpartition(",")
        parsed[word] = int(n)
    assert parsed == counts
