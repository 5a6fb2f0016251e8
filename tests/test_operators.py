"""Generic operators: delimited loading, layout invariants, cogroup, seeded sums, top-n."""

from __future__ import annotations

from pyspark.sql import functions as F

from loglens.operators.grouping import cogroup, seeded_sum, seeded_sum_by_key
from loglens.operators.layout import partition_by_key, rebalance, with_partition_id
from loglens.operators.ranking import top_k, top_n_per_group
from loglens.plans.demos import union_all
from loglens.sources.logs import drop_malformed, load_delimited


def _lines(spark, lines):
    return spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file string, line_no bigint, line string")


def test_load_delimited_types_limits_and_rejects(spark):
    # Made-up log lines for the test, malformed ones included on purpose.
    rows = load_delimited(
        _lines(spark, ["lamp 45 7", "kettle 30 2 ", "x  26", "y abc 3", "z 1"]),
        " ",
        [("name", 0, "string"), ("price", 1, "int"), ("amount", 2, "int")],
        min_fields=3,
    ).orderBy("line_no").collect()
    assert [(r.name, r.price, r.amount, r.reason) for r in rows] == [
        ("lamp", 45, 7, None),
        ("kettle", 30, 2, None),
        ("x", None, 26, "bad_price"),
        ("y", None, 3, "bad_price"),
        ("z", 1, None, "field_count"),
    ]
    head_rest = load_delimited(_lines(spark, ["a b c d"]), " ", [("head", 0, "string"), ("rest", 1, "string")], limit=2)
    assert [(r.head, r.rest) for r in head_rest.collect()] == [("a", "b c d")]


def test_split_drops_only_trailing_empty_fields(spark):
    # Made-up log lines for the test, malformed ones included on purpose.
    lines = _lines(spark, ["x,y,,", "x,,y", ",z", ",,,", ""])
    got = [r.line for r in drop_malformed(lines, ",", 2, exact=True).orderBy("line_no").collect()]
    assert got == ["x,y,,", ",z"]
    assert [r.line for r in drop_malformed(lines, ",", 3, exact=False).collect()] == ["x,,y"]


def test_layout_invariants(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 7)
    assert rebalance(df, 5).rdd.getNumPartitions() == 5
    tagged = with_partition_id(rebalance(df, 4)).groupBy("partition_id").count().collect()
    assert sum(r["count"] for r in tagged) == 1000 and len(tagged) == 4
    laid = partition_by_key(df, "key", [F.col("id").desc()], partitions=4)
    parts = laid.rdd.glom().collect()
    for part in parts:
        keys = [r.key for r in part]
        assert keys == sorted(keys)
        for k in set(keys):
            ids = [r.id for r in part if r.key == k]
            assert ids == sorted(ids, reverse=True)
    assert sum(len(p) for p in parts) == 1000


def test_cogroup_keeps_both_sides(spark):
    left = spark.createDataFrame([("left", 7), ("both", 4), ("both", 3)], "k string, v int")
    right = spark.createDataFrame([("right", 50), ("both", 60)], "k string, w int")
    got = {r.k: ([x.v for x in r.l], [x.w for x in r.r]) for r in cogroup(left, right, "k", ["v"], ["w"], "l", "r").collect()}
    assert got == {"left": ([7], []), "both": ([3, 4], [60]), "right": ([], [50])}
    inner = left.join(right, "k")
    assert sorted(r.k for r in inner.collect()) == ["both", "both"]


def test_seeded_sums_follow_logical_shards(spark):
    # 100 and 200 in one shard, 300 in another: a seed for each shard and one for the merge.
    totals = spark.createDataFrame([(100, 0), (200, 0), (300, 1)], "v int, shard int")
    assert seeded_sum(totals, "v", 0, "shard").first().total == 600
    assert seeded_sum(totals, "v", 7, "shard").first().total == 600 + 7 * (2 + 1)
    # "wide" has rows in two shards and so gets two seeds, "narrow" one.
    keyed = spark.createDataFrame([("wide", 1, 0), ("wide", 1, 1), ("narrow", 5, 1), ("narrow", 5, 1)], "k string, v int, shard int")
    got = {r.k: r.total for r in seeded_sum_by_key(keyed, ["k"], "v", 1000, "shard").collect()}
    assert got == {"wide": 2002, "narrow": 1010}


def test_top_n_breaks_ties_and_keeps_small_groups(spark):
    df = spark.createDataFrame([("a", "x", 5), ("a", "y", 5), ("a", "z", 9), ("b", "w", 1)], "g string, item string, n int")
    got = sorted((r.g, r["rank"], r.item) for r in top_n_per_group(df, ["g"], [F.col("n").desc(), F.col("item")], 2).collect())
    assert got == [("a", 1, "z"), ("a", 2, "x"), ("b", 1, "w")]
    assert [r.item for r in top_k(df, [F.col("n").desc(), F.col("item")], 2).orderBy("rank").collect()] == ["z", "x"]


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([("bj", 27.8)], "city string, t double")
    assert union_all(a, a, a).count() == 3


def test_components_of_a_long_chain_and_a_hub(spark):
    from loglens.operators.graph import connected_components

    # A chain e0-e1-...-e199 through values v0..v198, a hub value shared by f0..f49, and a loner.
    chain = [(f"e{i:03d}", f"v{i}") for i in range(199)] + [(f"e{i + 1:03d}", f"v{i}") for i in range(199)]
    hub = [(f"f{i:02d}", "hub") for i in range(50)]
    edges = spark.createDataFrame(chain + hub + [("z", "alone")], "name string, ip string")
    got = {r.name: (r.component, r.component_size) for r in connected_components(edges, "name", "ip").collect()}
    assert all(got[f"e{i:03d}"] == ("e000", 200) for i in range(200))
    assert all(got[f"f{i:02d}"] == ("f00", 50) for i in range(50))
    assert got["z"] == ("z", 1)


def test_components_store_settled_entities_once(spark, monkeypatch):
    from loglens.operators import graph

    stored, durable = [], graph.durable

    def counted(df):
        kept = durable(df)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(graph, "durable", counted)
    # A chain that takes several rounds, beside many entities that share nothing.
    lone, chain = 4000, 100
    edges = spark.range(lone).selectExpr("concat('z', id) name", "concat('own', id) ip")
    linked = spark.range(chain).selectExpr("concat('e', 1000 + id) name", "explode(array(concat('v', id), concat('v', id + 1))) ip")
    groups = graph.connected_components(edges.union(linked), "name", "ip").groupBy("component_size").count().collect()
    assert {(r.component_size, r["count"]) for r in groups} == {(1, lone), (chain, chain)}
    assert sum(stored) < 5 * lone
