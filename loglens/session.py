"""Session-level helpers: the shared checkpoint folder and durable results.

Lineage is cut with reliable checkpoints in the folder the cluster names
in ``spark.checkpoint.dir``.  Only a local-mode session without that
setting gets a fresh scratch folder; on a cluster the setting is
required, because a machine-local folder would not survive the loss of
an executor.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="loglens-checkpoint-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the checkpoint folder and cut its lineage.

    Used before a result feeds both a sink and the caller, so the input
    is not scanned twice, and before iterative loops.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table written by Spark, and not a single file."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder ``outputs/<name>-<id>`` under the checkpoint root."""
    import uuid

    return f"{checkpoint_root(spark).rstrip('/')}/outputs/{name}-{uuid.uuid4().hex}"


def state_folder(spark: SparkSession, name: str) -> str:
    """A stable folder for a named job's state under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}"


def cluster_settings(input_bytes: int, cores: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` cores.

    Shuffle partitions start at about one per ``partition_bytes`` of input
    (at least two per core) and adaptive execution coalesces small ones and
    splits skewed ones at run time.  Streaming state lives in RocksDB, which
    keeps large deduplication state on disk.  Apply with
    ``SparkSession.builder.config(map=...)`` or ``spark.conf.set``.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
