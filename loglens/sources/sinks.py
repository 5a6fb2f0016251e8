"""Sinks: report tables, text part files, per-key folders and custom stores.

Report jobs append their rows to a named table.  The target is either a
JDBC database (the table is created with the given column types when
missing) or a folder of parquet tables.  A failing write raises; nothing
is swallowed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loglens.session import durable, path_exists


#: How a prepared statement takes values of a column type, with the type's SQL code.
SQL_SETTERS = {"bigint": ("setLong", -5), "int": ("setInt", 4), "double": ("setDouble", 8), "date": ("setDate", 91), "string": ("setString", 12)}


def _without(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The rows of ``old`` whose ``key``, null included, has no row in ``new``."""
    keys = new.select(F.col(key).alias("_key")).distinct()
    return old.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_anti")


@dataclass
class JdbcTarget:
    """A JDBC database that report tables are appended to."""

    url: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 1000
    num_partitions: int | None = None

    def append(self, df: DataFrame, table: str, column_types: str | None = None) -> None:
        writer = df.write.mode("append").option("batchsize", str(self.batch_size))
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        if self.num_partitions:
            writer = writer.option("numPartitions", str(self.num_partitions))
        writer.jdbc(self.url, table, properties=dict(self.properties))

    def replace(self, df: DataFrame, table: str, key: str, column_types: str | None = None) -> None:
        """Put ``df`` in place of the rows of ``table`` with the same ``key``, in one transaction.

        For reports of a few rows: all of them pass through one connection.
        """
        self.append(df.limit(0), table, column_types)
        jvm = df.sparkSession.sparkContext._jvm
        quote = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).quoteIdentifier
        options = jvm.java.util.Properties()
        for name, value in self.properties.items():
            options.setProperty(name, value)
        rows, kinds = df.collect(), dict(df.dtypes)

        def run(sql: str, *values: tuple[str, object]) -> None:
            statement = connection.prepareStatement(sql)
            for at, (column, value) in enumerate(values, 1):
                setter, code = SQL_SETTERS[kinds[column]]
                if value is None:
                    statement.setNull(at, code)
                else:
                    getattr(statement, setter)(at, jvm.java.sql.Date.valueOf(str(value)) if setter == "setDate" else value)
            statement.executeUpdate()
            statement.close()

        connection = jvm.java.sql.DriverManager.getConnection(self.url, options)
        try:
            connection.setAutoCommit(False)
            for value in {row[key] for row in rows}:
                if value is None:
                    run(f"DELETE FROM {table} WHERE {quote(key)} IS NULL")
                else:
                    run(f"DELETE FROM {table} WHERE {quote(key)} = ?", (key, value))
            columns, marks = ", ".join(map(quote, df.columns)), ", ".join("?" * len(df.columns))
            for row in rows:
                run(f"INSERT INTO {table} ({columns}) VALUES ({marks})", *row.asDict().items())
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@dataclass
class FolderTarget:
    """A folder of parquet tables, one sub-folder per report table."""

    root: str

    def append(self, df: DataFrame, table: str, column_types: str | None = None) -> None:
        df.write.mode("append").parquet(f"{self.root.rstrip('/')}/{table}")

    def replace(self, df: DataFrame, table: str, key: str, column_types: str | None = None) -> None:
        """Put ``df`` in place of the rows of ``table`` with the same ``key``.

        Writes a new version of the table, ``version=<n>``, so that a run
        that fails leaves the table as it was; ``read`` gives the newest.
        Nothing is deleted, older versions included.
        """
        version, old = self._newest(df.sparkSession, table)
        rows = df if old is None else df.unionByName(_without(old, df, key))
        rows.write.parquet(f"{self.root.rstrip('/')}/{table}/version={version + 1}")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The newest version of a table that ``replace`` keeps."""
        return self._newest(spark, table)[1]

    def _newest(self, spark: SparkSession, table: str) -> tuple[int, DataFrame | None]:
        path = f"{self.root.rstrip('/')}/{table}"
        version = 0
        while path_exists(spark, f"{path}/version={version + 1}/_SUCCESS"):
            version += 1
        return version, spark.read.parquet(f"{path}/version={version}") if version else None


def target_from_conf(spark: SparkSession) -> JdbcTarget | FolderTarget | None:
    """The report target named in the session conf, if any.

    ``loglens.report.jdbc.url`` (with optional ``.user`` and ``.password``)
    selects a database; ``loglens.report.dir`` a folder of tables.
    """
    url = spark.conf.get("loglens.report.jdbc.url", None)
    if url:
        props = {}
        for key in ("user", "password", "driver"):
            value = spark.conf.get(f"loglens.report.jdbc.{key}", None)
            if value:
                props[key] = value
        return JdbcTarget(url, props)
    folder = spark.conf.get("loglens.report.dir", None)
    if folder:
        return FolderTarget(folder)
    return None


def report_target(spark: SparkSession, target=None):
    """``target`` if given, else the one named in the session conf, else the
    folder of report tables ``reports`` under the checkpoint root."""
    if target is not None:
        return target
    configured = target_from_conf(spark)
    if configured is not None:
        return configured
    from loglens.session import checkpoint_root

    return FolderTarget(f"{checkpoint_root(spark).rstrip('/')}/reports")


def publish(
    df: DataFrame,
    table: str,
    columns: list[str],
    target: JdbcTarget | FolderTarget | None,
    column_types: str | None = None,
) -> DataFrame:
    """Append ``df`` (renamed to ``columns``) to ``table`` and return ``df``.

    The result is materialised once, so the sink and the caller share one
    computation.  With no target the rows are only returned.
    """
    if target is None:
        return df
    saved = durable(df)
    target.append(saved.toDF(*columns), table, column_types)
    return saved


def write_tuple_lines(df: DataFrame, path: str) -> None:
    """Write each row as a ``(a,b,...)`` text line; fail if ``path`` exists."""
    args = [F.col(c).cast("string") for c in df.columns]
    template = "(" + ",".join(["%s"] * len(args)) + ")"
    df.select(F.format_string(template, *args).alias("value")).write.mode("errorifexists").text(path)


def write_by_key(df: DataFrame, path: str, key: str, order: list) -> None:
    """Write one folder per distinct ``key``, rows sorted inside each folder.

    Rows are range-partitioned by the key and sorted within partitions, so
    every output file holds one key's rows in order; a key that holds a
    third of the data is split over several sorted files of its folder.
    """
    from loglens.operators.layout import partition_by_key

    laid_out = partition_by_key(df, key, order)
    laid_out.write.mode("errorifexists").partitionBy(key).parquet(path)


def write_partitions(df: DataFrame, sink: Callable[[Iterable[Row]], None]) -> None:
    """Hand each partition's rows to ``sink`` on the executors.

    ``sink`` is called once per partition with an iterator of rows and is
    expected to open its own connection, write in batches and close it.
    A failure fails the task, and Spark retries it.
    """
    df.foreachPartition(sink)
