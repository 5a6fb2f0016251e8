"""Purchase-log jobs: revenue by place, product and category; product labels.

Orders are ``purchase_log`` lines with five space-separated fields, an
integer price below 2^31 and a valid buyer IPv4, once per ``(file,
line_no)``.  Sums are bigint so totals past 2^31 never wrap.  Orders are
located with the accepted IP rules exactly like access hits.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.dates import file_day, full_hour
from loglens.operators.ranking import top_n_per_group
from loglens.plans.geo import locate
from loglens.session import durable, new_output_folder
from loglens.sources.logs import PURCHASE_COLUMNS, kept, load, parse_purchases, parse_timed_purchases, product_labels
from loglens.sources.raw import read_table
from loglens.sources.sinks import publish, report_target


def orders(purchase_lines: DataFrame, columns: list[str]) -> DataFrame:
    """Well-formed orders once per line, with ``columns``."""
    return kept(parse_purchases(purchase_lines), columns)


def _orders(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return orders(read_table(spark, tables_dir, "purchase_log"), columns)


def _located_orders(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return locate(_orders(spark, tables_dir, ["ip_num", *columns]), read_table(spark, tables_dir, "ip_ranges"))


def _target(spark: SparkSession, target):
    return report_target(spark, target)


def load_purchases(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed orders with the buyer's address number; rejects go to a quarantine."""
    loaded = load(parse_purchases(read_table(spark, tables_dir, "purchase_log")), PURCHASE_COLUMNS)
    return loaded.write(out_dir or new_output_folder(spark, "purchases"))


def load_product_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(product, label)`` pairs with a non-empty label."""
    return product_labels(read_table(spark, tables_dir, "product_tags"))


def province_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per province of the buyer's address, unknown included."""
    located = _located_orders(spark, tables_dir, ["price"])
    return located.groupBy("province").agg(F.sum("price").cast("bigint").alias("revenue"))


def province_revenue_report(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Revenue per province, appended to report table ``order_1 (province, price)``."""
    return publish(
        province_revenue(spark, tables_dir),
        "order_1",
        ["province", "price"],
        _target(spark, target),
        "province VARCHAR(255), price BIGINT",
    )


def top_city_per_province(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Per province, the city with the most order lines (ties by city), to ``order_2``."""
    counts = _located_orders(spark, tables_dir, []).groupBy("province", "city").agg(F.count(F.lit(1)).alias("orders"))
    top = top_n_per_group(counts, ["province"], [F.col("orders").desc(), F.col("city").asc()], 1)
    return publish(
        top.select("province", "city"),
        "order_2",
        ["province", "city"],
        _target(spark, target),
        "province VARCHAR(255), city VARCHAR(255)",
    )


def product_revenue_report(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Revenue per product, largest first, appended to ``order_3 (pro, price)``."""
    revenue = _orders(spark, tables_dir, ["product", "price"]).groupBy("product").agg(
        F.sum("price").cast("bigint").alias("revenue")
    )
    ranked = revenue.orderBy(F.col("revenue").desc(), F.col("product").asc())
    return publish(ranked, "order_3", ["pro", "price"], _target(spark, target), "pro VARCHAR(255), price BIGINT")


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (order line, label of its product); unlabelled products drop out.

    The label table is joined by product; Spark broadcasts it when its
    estimated size is under the broadcast threshold, so hot products do not
    skew a shuffle.
    """
    labels = product_labels(read_table(spark, tables_dir, "product_tags"))
    bought = _orders(spark, tables_dir, ["user_id", "product"])
    return bought.join(labels, "product").select("user_id", "product", "label")


def labelled_purchases(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Purchases tagged with each product label, sorted, appended to ``order_4``.

    There are more of these rows than purchases, so they go straight to the
    table.  The returned rows are worked out anew if they are used.
    """
    rows = labelled_rows(spark, tables_dir)
    types = "id VARCHAR(255), pro VARCHAR(255), lable VARCHAR(255)"
    _target(spark, target).append(rows.toDF("id", "pro", "lable"), "order_4", types)
    return rows.orderBy("user_id", "product", "label")


def buyers_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers and purchase rows behind each product label."""
    return labelled_rows(spark, tables_dir).groupBy("label").agg(
        F.count_distinct("user_id").alias("buyers"), F.count(F.lit(1)).alias("purchases")
    )


def daily_revenue_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per landing day (from the file path) and province."""
    located = _located_orders(spark, tables_dir, ["price"]).withColumn("day", file_day(F.col("file")))
    return located.groupBy("day", "province").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("bigint").alias("revenue")
    )


def province_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each province's revenue, share of the total and rank (ties share a rank).

    Runs over the per-province totals, one row per province of the rule
    file, so the global window is bounded by the number of provinces.
    """
    revenue = province_revenue(spark, tables_dir)
    everything = Window.partitionBy()
    return revenue.select(
        "province",
        "revenue",
        F.try_divide(F.col("revenue"), F.sum("revenue").over(everything)).cast("double").alias("share"),
        F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int").alias("rank"),
    )


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines, distinct buyers and revenue per category."""
    return _orders(spark, tables_dir, ["user_id", "category", "price"]).groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("price").cast("bigint").alias("revenue"),
    )


def price_quantiles_by_category_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th-percentile price per category.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so
    rank error is at most ``n / accuracy`` and the shuffle carries sketches,
    not prices.
    """
    quantiles = F.percentile_approx("price", [0.5, 0.95], accuracy)
    per = _orders(spark, tables_dir, ["category", "price"]).groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), quantiles.alias("_q")
    )
    return per.select(
        "category", "orders", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p95")
    )


def multi_address_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers whose orders come from more than one address, for fraud review.

    Per user: distinct buyer addresses, order lines and revenue; only users
    with at least two addresses.  The distinct count is aggregated per
    (user, address) first, so a heavy buyer adds one row per address.
    """
    rows = _orders(spark, tables_dir, ["user_id", "ip_num", "price"])
    per_user = rows.groupBy("user_id").agg(
        F.count_distinct("ip_num").alias("addresses"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").cast("bigint").alias("revenue"),
    )
    return per_user.where(F.col("addresses") >= 2)


def hourly_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per hour of the order's own time and category."""
    rows = kept(parse_timed_purchases(read_table(spark, tables_dir, "timed_purchases")), ["order_time", "category", "price"])
    return rows.groupBy(full_hour(F.col("order_time")).alias("hour"), "category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("bigint").alias("revenue")
    )


def buyer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per customer: orders, revenue, usual province, favourite category and labels of bought products.

    Orders are first summed up per customer, province, category and
    product; all parts of a profile come from these sums.  Ties go to the
    smallest text.
    """
    located = _located_orders(spark, tables_dir, ["user_id", "category", "product", "price"])
    bought = durable(
        located.groupBy("user_id", "province", "category", "product").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("spent"))
    )

    def most_frequent(column: str) -> DataFrame:
        per = bought.groupBy("user_id", column).agg(F.sum("n").alias("n"))
        return per.groupBy("user_id").agg(F.min_by(column, F.struct(-F.col("n"), column)).alias(column))

    totals = bought.groupBy("user_id").agg(F.sum("n").alias("orders"), F.sum("spent").cast("bigint").alias("revenue"))
    labelled = bought.join(product_labels(read_table(spark, tables_dir, "product_tags")), "product")
    per_label = labelled.groupBy("user_id", "label").agg(F.sum("n").alias("n"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "label")))
    interests = per_label.groupBy("user_id").agg(
        F.transform(ranked, lambda r: F.struct(r["label"].alias("label"), (-r["less"]).alias("purchases"))).alias("labels")
    )
    joined = totals.join(most_frequent("province"), "user_id").join(most_frequent("category"), "user_id")
    labels = F.coalesce("labels", F.array().cast("array<struct<label:string,purchases:bigint>>"))
    return joined.join(interests, "user_id", "left").withColumn("labels", labels)


def products_bought_together(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """For each product, the ``n`` others that most of its buyers also bought.

    Each pair of products is counted once, in order of name, and then read
    from both sides.
    """
    bought = kept(parse_purchases(read_table(spark, tables_dir, "purchase_log")), ["user_id", "product"], dedup=False)
    baskets = durable(bought.select("user_id", "product").distinct())
    other = baskets.withColumnRenamed("product", "companion")
    pairs = baskets.join(other, "user_id").where(F.col("product") < F.col("companion"))
    counts = durable(pairs.groupBy("product", "companion").agg(F.count(F.lit(1)).alias("common_buyers")))
    both = counts.union(counts.select("companion", "product", "common_buyers"))
    top = top_n_per_group(both, ["product"], [F.col("common_buyers").desc(), F.col("companion").asc()], n)
    buyers = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    share = (F.col("common_buyers") / F.col("buyers")).alias("share")
    return top.join(buyers, "product").select("product", F.col("rank").cast("int"), "companion", "common_buyers", share)


def frequent_sets(baskets: DataFrame, least: int, size: int = 1) -> DataFrame:
    """Sets of ``size`` or more products that occur together in at least ``least`` baskets, with their ``buyers``.

    ``baskets`` has one row per buyer and product bought.  Products with
    too few buyers cannot be part of a set and are left out first.
    """
    common = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).select("product")
    items = durable(baskets.join(common, "product").groupBy("user_id").agg(F.collect_set("product").alias("items")))
    # Spark rounds the share times the number of baskets up; the half keeps that from passing ``least``.
    share = (least - 0.5) / max(items.count(), least)
    sets = FPGrowth(itemsCol="items", minSupport=share).fit(items).freqItemsets.where(F.size("items") >= size)
    return sets.select(F.sort_array("items").alias("products"), F.col("freq").alias("buyers"))


def frequent_baskets(spark: SparkSession, tables_dir: str, least_buyers: int = 10, least_percent: int = 1) -> DataFrame:
    """Groups of three or more products that many of the same customers bought, for bundle offers.

    They were bought by at least ``least_buyers`` and ``least_percent`` of
    a hundred buyers, in one order or several.
    """
    baskets = durable(_orders(spark, tables_dir, ["user_id", "product"]).select("user_id", "product").distinct())
    users = baskets.select("user_id").distinct().count()
    sets = frequent_sets(baskets, max(least_buyers, -(-users * least_percent // 100)), size=3)
    return sets.withColumn("share", F.col("buyers") / F.lit(users))
