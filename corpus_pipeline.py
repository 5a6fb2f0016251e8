"""From raw documents to shuffled training shards.

``STAGES`` are applied in order.  Each takes ``(spark, docs, sf_dir)``,
works on everything that the stage before it kept and returns a
DataFrame; ``run`` writes each result as Parquet and reads it back, so a
stage never repeats the work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, mixing, quality, sharding, simhash, texts
from loglens.llm.queries import source_weight, table
from loglens.session import new_output_folder

SHARDS = 24


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the basic checks or the certified quality rules of their language reject."""
    return quality.good_documents(docs, table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    return simhash.without_copies(docs, length=4, distance=4)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return decontamination.decontaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that each source reaches its target share of words."""
    mixed = mixing.mixed_documents(docs, source_weight())
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write shuffled shards and return their documents with shard and slot, which replace columns of these names."""
    path = new_output_folder(spark, "training-shards")
    sharding.write_shards(docs, path, SHARDS)
    own = [f"record.{c}" for c in docs.columns if c.lower() not in ("shard", "slot")]
    return sharding.read_shards(spark, path, docs.schema).select(*own, "shard", "slot")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmarks),
    ("source mix", mix_sources),
    ("sharding", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = texts.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
