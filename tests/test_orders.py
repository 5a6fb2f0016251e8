"""Purchase-log jobs against reference SQL, plus ranking and sum edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loglens.plans import orders, orders_sql
from loglens.sources.sinks import FolderTarget
from tests.oracle import assert_same_rows

CASES = [
    (orders.load_purchases, orders_sql.LOAD_PURCHASES_SQL, False),
    (orders.province_revenue_report, orders_sql.PROVINCE_REVENUE_REPORT_SQL, False),
    (orders.top_city_per_province, orders_sql.TOP_CITY_PER_PROVINCE_SQL, False),
    (orders.product_revenue_report, orders_sql.PRODUCT_REVENUE_REPORT_SQL, True),
    (orders.load_product_tags, orders_sql.LOAD_PRODUCT_TAGS_SQL, False),
    (orders.labelled_purchases, orders_sql.LABELLED_PURCHASES_SQL, True),
    (orders.buyers_per_label, orders_sql.BUYERS_PER_LABEL_SQL, False),
    (orders.daily_revenue_by_province, orders_sql.DAILY_REVENUE_BY_PROVINCE_SQL, False),
    (orders.province_revenue_share, orders_sql.PROVINCE_REVENUE_SHARE_SQL, False),
    (orders.revenue_by_category, orders_sql.REVENUE_BY_CATEGORY_SQL, False),
    (orders.multi_address_buyers, orders_sql.MULTI_ADDRESS_BUYERS_SQL, False),
    (orders.hourly_revenue_by_category, orders_sql.HOURLY_REVENUE_BY_CATEGORY_SQL, False),
    (orders.buyer_profiles, orders_sql.BUYER_PROFILES_SQL, False),
    (orders.products_bought_together, orders_sql.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql, ordered)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_price_quantiles_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r.category: r for r in orders.price_quantiles_by_category_approx(spark, tables).collect()}
    prices = orders._orders(spark, tables, ["category", "price"]).groupBy("category").agg(
        F.sort_array(F.collect_list("price")).alias("p")
    )
    for row in prices.collect():
        n = len(row.p)
        assert got[row.category].orders == n
        for q, value in ((0.5, got[row.category].p50), (0.95, got[row.category].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(row.p) if v == value]
            assert ranks, "quantile must be a price of the category"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_orders_by_hand(spark, scratch_dir):
    # Made-up rules, labels and orders: A has two cities and a total past 2^31, B one order, one buyer is nowhere.
    def table(name, lines):
        rows = [(f"{name}/2024-03-01/a.log", n, line) for n, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(f"{scratch_dir}/{name}.parquet")

    table("ip_ranges", ["||1|9|||A|many||", "||10|19|||A|rich||", "||20|29|||B|only||"])
    table("product_tags", ["1 pen school", "2 pen office", "3 car rich"])
    table("purchase_log", [
        "u1 0.0.0.1 c1 pen 5", "u1 0.0.0.2 c1 pen 5", "u2 0.0.0.10 c2 car 2147483647", "u1 0.0.0.20 c2 cup 10", "u3 0.0.1.0 c1 cup 10",
    ])
    assert {tuple(r) for r in orders.province_revenue(spark, scratch_dir).collect()} == {("A", 2147483657), ("B", 10), ("unknown", 10)}
    cities = {tuple(r) for r in orders.top_city_per_province(spark, scratch_dir, FolderTarget(f"{scratch_dir}/out")).collect()}
    assert cities == {("A", "many"), ("B", "only"), ("unknown", "unknown")}
    ranks = {r.province: r["rank"] for r in orders.province_revenue_share(spark, scratch_dir).collect()}
    assert ranks == {"A": 1, "B": 2, "unknown": 2}
    assert {tuple(r) for r in orders.buyers_per_label(spark, scratch_dir).collect()} == {("school", 1, 2), ("office", 1, 2), ("rich", 1, 1)}
    profiles = {r.user_id: tuple(r)[1:] for r in orders.buyer_profiles(spark, scratch_dir).collect()}
    assert profiles["u1"] == (3, 20, "A", "c1", [("office", 2), ("school", 2)])
    assert profiles["u3"] == (1, 10, "unknown", "c1", [])
    together = {tuple(r) for r in orders.products_bought_together(spark, scratch_dir).collect()}
    assert together == {("cup", 1, "pen", 1, 0.5), ("pen", 1, "cup", 1, 1.0)}


def _plain_sets(baskets, least):
    """Every set of three or more products in ``least`` baskets, grown by one product at a time."""
    found, level = {}, {(p,) for b in baskets.values() for p in b}
    while level:
        counts = {s: sum(b.issuperset(s) for b in baskets.values()) for s in level}
        level = {s for s, n in counts.items() if n >= least}
        found |= {s: counts[s] for s in level if len(s) >= 3}
        singles = {s[-1] for s in level}
        level = {(*s, p) for s in level for p in singles if p > s[-1]}
    return found


def test_frequent_sets_equal_plain_search(spark):
    """Made-up baskets: three groups of buyers share four, three and two products; one buyer has them all."""
    groups = [("abcd", 6), ("cde", 5), ("xy", 9), ("abcdexyz", 1)]
    baskets = {f"{products}{n}": set(products) for products, times in groups for n in range(times)}
    rows = spark.createDataFrame([(u, p) for u, b in baskets.items() for p in b], "user_id string, product string")
    for least in (1, 6, 7, 30):
        got = {tuple(r.products): r.buyers for r in orders.frequent_sets(rows, least, 3).collect()}
        assert got == _plain_sets(baskets, least)


def test_frequent_baskets_of_all_orders(spark, sf_small):
    baskets = {}
    for row in orders.load_purchases(spark, sf_small).select("user_id", "product").distinct().collect():
        baskets.setdefault(row.user_id, set()).add(row.product)
    want = _plain_sets(baskets, max(2, -(-len(baskets) * 3 // 100)))
    got = orders.frequent_baskets(spark, sf_small, least_buyers=2, least_percent=3).collect()
    assert {tuple(r.products): r.buyers for r in got} == want
    assert all(r.share == r.buyers / len(baskets) for r in got)
