"""The corpus operators applied to whole tables with production parameters.

Each function takes ``(spark, tables_dir)``, reads ``documents`` (and what
else its operator needs) and returns one compact row per document.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, licenses, lines, mixing, neighbours, quality, secrets, sharding, simhash, texts, token_files
from loglens.llm import private_data as personal
from loglens.session import new_output_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the certified quality rules of its language keep it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = texts.stored(quality.with_measures(docs).drop("text"), "quality-measures")
    cutoffs = quality.certified_cutoffs(measured, table(spark, tables_dir, "labels"), "lang")
    judged = quality.with_verdict(measured, cutoffs, "lang")
    return judged.select(
        "doc_id",
        *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality.fails_basics(F.col("measures")).alias("base_failed"),
        "kept",
    )


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and positions by kind."""
    found = personal.private_spans(table(spark, tables_dir, "documents"))
    spans = F.col("spans")
    return found.select(
        "doc_id",
        *[count_of(spans, kind).alias(f"n_{kind}") for kind in personal.PATTERNS],
        texts.spans_sha256(spans, list(personal.PATTERNS)).alias("base_sha256"),
        texts.span_digest(spans).alias("spans"),
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and positions by kind."""
    found = secrets.secret_spans(table(spark, tables_dir, "documents"))
    spans, base = F.col("spans"), ["assign", "access", "hex"]
    return found.select(
        "doc_id",
        *[count_of(spans, kind).alias(f"n_{kind}") for kind in base],
        texts.spans_sha256(spans, base).alias("base_sha256"),
        texts.span_digest(spans).alias("spans"),
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License of every document: named licenses, copied notices and how sure the finding is."""
    found = licenses.license_spans(table(spark, tables_dir, "documents").select("doc_id", "text"))
    named = F.transform("phrases", lambda p: p["label"])
    places = F.transform("phrases", lambda p: p["at"])
    copied = F.transform("spans", lambda s: s["label"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, copied)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.col("best")).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id in its group of near copies."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), length=4, distance=4)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, table(spark, tables_dir, "benchmark")).select("doc_id", "hits.*")
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_files_written(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as packed token ids, read the files back and sum up each document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default it is the
    environment variable TOKENIZER_DIR.
    """
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    path = new_output_folder(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), tokenizer, path, end_id=2)
    return token_files.read_token_counts(spark, path)


def training_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Write all documents as shuffled shards and list where each one stands."""
    path = new_output_folder(spark, "shards")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    sharding.write_shards(docs, path, shards)
    text = F.coalesce("record.text", F.lit(""))
    return sharding.read_shards(spark, path, docs.schema).select(
        "record.doc_id",
        sharding.record_bytes(F.col("record.text")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        sharding.shard_of(F.col("record.doc_id"), shards + 1).alias("grown_shard"),
    )


#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def source_weight() -> Column:
    return F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), F.col("number") % len(SOURCE_WEIGHTS) + 1)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with weighted sources takes of every document."""
    found = mixing.mixed_pieces(table(spark, tables_dir, "documents"), source_weight())
    return found.select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus, one changed word allowed."""
    return lines.repeated_lines(table(spark, tables_dir, "documents"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
