"""Incremental report jobs on Structured Streaming.

Landed rows are read as a file stream.  Each job parses them with the
same column expressions as the batch loaders, drops repeated landings of
a ``(file, line_no)`` in the state store, and after every micro-batch adds
the sums of its new lines to a table of totals.  Progress (offsets and
state) lives in a checkpoint folder, so a restarted job resumes where it
stopped; a replayed micro-batch finds its sums written, so nothing is
counted twice.

There is no watermark, so a line counts however late it lands; the keys of
counted lines stay in the state store, on disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.session import is_folder, state_folder

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class StreamSpec:
    """Where landed rows come from and where the job keeps its state."""

    source_dir: str
    glob: str
    state_dir: str
    files_per_batch: int = 1000
    # Deduplication state grows with the log; RocksDB keeps it on local disk instead of executor memory.  A state
    # folder keeps the provider it was created with.
    state_store: str = ROCKSDB_STATE_STORE


def landed_rows(spark: SparkSession, spec: StreamSpec, schema: StructType) -> DataFrame:
    """A stream of landed rows from ``spec.source_dir`` files matching ``spec.glob``."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", spec.glob)
        .option("maxFilesPerTrigger", str(spec.files_per_batch))
        .parquet(spec.source_dir)
    )


def once_per_line_stream(rows: DataFrame) -> DataFrame:
    """Drop repeated landings of a line, however late they or the line itself arrive.

    There is no watermark, so no line is ever too late; the keys of all
    counted lines stay in the state store, on disk.
    """
    return rows.dropDuplicates(["file", "line_no"])


def complete_batches(spark: SparkSession, totals_dir: str) -> dict[str, str]:
    """The folder of totals of every micro-batch that was written in full."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{totals_dir}/batch=*/attempt=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = [status.getPath().getParent() for status in found]
    return {folder.getParent().getName(): folder.toString() for folder in folders}


def run_to_completion(
    spark: SparkSession,
    spec: StreamSpec,
    schema: StructType,
    build: Callable[[DataFrame], DataFrame],
    keys: list[str],
) -> DataFrame:
    """Process every file landed so far, then return the current totals per ``keys``.

    ``build`` turns the stream of landed rows into rows of ``keys`` and
    numbers, each line once.  Each micro-batch adds the sums of its own new
    lines to the table of totals under ``spec.state_dir``, so its work does
    not grow with what was counted before.  A total is the sum over all
    batches.  A batch that is run again after a failure is not added twice.
    """
    totals_dir = f"{spec.state_dir.rstrip('/')}/totals"
    rows = build(landed_rows(spark, spec, schema))
    numbers = [c for c in rows.columns if c not in keys]

    def summed(part: DataFrame) -> DataFrame:
        return part.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in numbers])

    def add(batch: DataFrame, batch_id: int) -> None:
        if f"batch={batch_id}" not in complete_batches(spark, totals_dir):
            summed(batch).write.parquet(f"{totals_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    previous = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, spec.state_store)
    try:
        query = (
            rows.writeStream.outputMode("append")
            .option("checkpointLocation", f"{spec.state_dir.rstrip('/')}/progress")
            .foreachBatch(add)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(STATE_STORE_CONF, previous)
    query.awaitTermination()
    result = summed(spark.createDataFrame([], rows.schema))
    folders = complete_batches(spark, totals_dir).values()
    return summed(spark.read.schema(result.schema).parquet(*folders)) if folders else result


def default_spec(spark: SparkSession, tables_dir: str, table: str, name: str, state_dir: str | None) -> StreamSpec:
    """Stream ``<table>.parquet`` of ``tables_dir``, a file or a folder of files; state in ``state_dir`` or a new folder."""
    state = state_dir or state_folder(spark, f"{name}-{uuid.uuid4().hex}")
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    if is_folder(spark, path):
        return StreamSpec(path, "*.parquet", state)
    return StreamSpec(tables_dir, f"{table}.parquet", state)
