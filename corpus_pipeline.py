"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept, and returns documents with the same columns; the last returns
packed token pieces.  ``run`` writes every step's result before the next reads
it, so a failed run never repeats finished work in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm import decontaminate, packing, quality, secret_scan, simhash_dedup
from commentflow.session import read_table, run_folder, ship_package


def _rows(docs: DataFrame) -> DataFrame:
    """Each document whole, as ``row``, beside its text, so that no result
    column can replace one of the document's own."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, keeps."""
    ship_package(spark)
    model = quality.learn(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    scored = quality.score(_rows(docs), model)
    return scored.where(F.col("score") >= 0.5).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id."""
    ship_package(spark)
    return simhash_dedup.one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str, brief: bool = False) -> DataFrame:
    """Documents without any passage of ``benchmark``.

    Items of fewer than five words, such as "true", stand in many clean texts;
    they drop a document only if ``brief`` is true.
    """
    ship_package(spark)
    found = decontaminate.with_passages(_rows(docs), read_table(spark, sf_dir, "benchmark"), brief)
    return found.where(F.size("passages") == 0).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mark."""
    ship_package(spark)
    clean = secret_scan.redact(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in full sequences."""
    ship_package(spark)
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; return the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
