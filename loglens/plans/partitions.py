"""Per-partition user code and per-partition export of results.

``per_partition_transform`` runs a vectorised function once per
partition over Arrow record batches of access lines.
``partition_sink_export`` hands each partition of a regional report to a
caller-supplied sink, the way results are pushed to an external store;
``order_export_receipt`` does so for all orders and accounts for them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loglens.operators.layout import map_batches, rebalance, with_partition_id
from loglens.plans.geo import hits_by_province_and_city
from loglens.plans.orders import orders
from loglens.session import durable
from loglens.sources.logs import PURCHASE_COLUMNS
from loglens.sources.raw import once_per_line, read_table
from loglens.sources.sinks import write_partitions

# The per-partition code below runs in Python workers; shipping this module
# by value means executors need only pyarrow, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Connections to an external store that an export keeps busy.
CONNECTIONS = 4
LINE_STATS_SCHEMA = "file string, line_no bigint, fields int, chars int, has_query boolean"


def line_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per access line: ``|`` field count (trailing empties dropped), length, query string present."""
    for batch in batches:
        line = batch.column("line")
        trimmed = pc.replace_substring_regex(line, pattern="\\|+$", replacement="")
        fields = pc.list_value_length(pc.split_pattern(trimmed, pattern="|"))
        query = pc.match_substring_regex(line, pattern="^(?:[^|]*\\|){3}[^|]*\\?")
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("file"),
                batch.column("line_no"),
                pc.cast(fields, pa.int32()),
                pc.cast(pc.utf8_length(line), pa.int32()),
                pc.fill_null(query, False),
            ],
            names=["file", "line_no", "fields", "chars", "has_query"],
        )


def per_partition_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line statistics of every access line, computed once per partition in Arrow batches."""
    lines = once_per_line(read_table(spark, tables_dir, "access_hits").select("file", "line_no", "line"))
    return map_batches(lines.where(F.col("line").isNotNull()), line_stats, LINE_STATS_SCHEMA)


class CountingSink:
    """A sink that counts rows and hits per partition into Spark accumulators.

    It stands in for an external store: each task receives its partition's
    rows, handles them in one pass and reports what it wrote.
    """

    def __init__(self, spark: SparkSession):
        self.rows = spark.sparkContext.accumulator(0)
        self.hits = spark.sparkContext.accumulator(0)

    def __call__(self, rows: Iterable[Row]) -> None:
        n = 0
        total = 0
        for row in rows:
            n += 1
            total += row["hits"]
        self.rows.add(n)
        self.hits.add(total)


def partition_sink_export(
    spark: SparkSession, tables_dir: str, sink: Callable[[Iterable[Row]], None] | None = None, connections: int = CONNECTIONS
) -> DataFrame:
    """Hits per province and city, handed to ``sink`` over evenly loaded ``connections``; returns the rows.

    The report is materialised once so the export and the caller see the
    same rows without recomputing them.
    """
    report = durable(hits_by_province_and_city(spark, tables_dir))
    write_partitions(rebalance(report, connections), sink or CountingSink(spark))
    return report


def read_all(rows: Iterable[Row]) -> None:
    """A sink that takes all rows and keeps none."""
    for _ in rows:
        pass


def order_export_receipt(
    spark: SparkSession, tables_dir: str, sink: Callable[[Iterable[Row]], None] = read_all, connections: int = CONNECTIONS
) -> DataFrame:
    """Hand all orders to ``sink`` over evenly loaded connections and return a receipt for each.

    Each connection is one partition.  Its receipt counts the orders and
    adds up the prices as the sink takes them, so both agree.  A failing
    sink fails the job; Spark retries a lost task, and its orders are then
    handed over again.
    """

    def hand_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = {}

        def rows() -> Iterator[Row]:
            for batch in batches:
                for order in batch.to_pylist():
                    count, revenue = taken.get(order["connection"], (0, 0))
                    taken[order["connection"]] = (count + 1, revenue + order["price"])
                    yield Row(**order)

        sink(rows())
        for connection, (count, revenue) in taken.items():
            yield pa.RecordBatch.from_pydict({"connection": [connection], "orders": [count], "revenue": [revenue]})

    bought = orders(read_table(spark, tables_dir, "purchase_log"), PURCHASE_COLUMNS)
    dealt = with_partition_id(rebalance(bought, connections), "connection").withColumn("connection", F.col("connection").cast("bigint"))
    receipts = durable(map_batches(dealt, hand_over, "connection bigint, orders bigint, revenue bigint"))
    each = spark.range(connections).withColumnRenamed("id", "connection").join(receipts, "connection", "left").fillna(0)
    return each.withColumn("connection", F.col("connection").cast("int"))
