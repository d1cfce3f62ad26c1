"""Turn raw documents into a training corpus.

Each stage works on what the one before it kept and is written as Parquet before the next one
starts, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import boilerplate, decontamination, mixture, quality, simhash
from quotelake.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels))
    return scored.where(F.col("quality_scores.score") >= quality.KEEP_SCORE).select(*docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out lines that stand on many sites."""
    return boilerplate.remove_spread_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.find_benchmark_text(docs, benchmark).where("benchmark_text.n_hit = 0").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that a source counts by the square root of its size, in random order."""
    return mixture.mix_sources(docs, mixture.target_rates(docs))


STAGES = [
    ("quality classifier", keep_good),
    ("line deduplication", cut_boilerplate),
    ("near-duplicate removal", drop_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the corpus."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
