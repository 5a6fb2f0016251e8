"""Running SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view of that name, then run ``query``.

    Catalyst plans the statement exactly like the equivalent DataFrame
    calls, so filters and column pruning reach the scans either way.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
