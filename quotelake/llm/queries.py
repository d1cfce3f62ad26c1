"""Corpus reports over a folder of tables: documents, labels, pages, benchmark and embeddings.

Each function takes a session and the folder and covers every row of the table that it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import (
    alignment,
    boilerplate,
    decontamination,
    language,
    licenses,
    manifest,
    mixture,
    neighbours,
    quality,
    secrets,
    simhash,
    toxicity,
    warc,
)
from quotelake.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and of which items."""
    found = decontamination.find_benchmark_text(
        _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "benchmark_text.*").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document mentions."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"), licenses.license_templates(spark))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as a deduplicated web archive, and describe the records read back from it."""
    path = new_work_dir(spark, "warc")
    warc.archive_pages(_table(spark, tables_dir, "pages"), path)
    return warc.resolve_archive(warc.read_archive(spark, path))


#: Exactly what ``archived_pages`` returns.
ARCHIVED_PAGES_SQL = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest
    from pages
), firsts as (
    select *, min(page_id) over (partition by payload_digest) as original from payloads
)
select page_id, payload_bytes, payload_digest,
       case when payload_bytes >= 100 and page_id <> original then 'revisit' else 'response' end as record_type,
       case when payload_bytes >= 100 and page_id <> original then original end as refers_to
from firsts
"""


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), "id % 100 = 0")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is good, by its content, by its metadata and by both, and whether to keep it."""
    docs = _table(spark, tables_dir, "documents")
    scored = quality.score_quality(docs, quality.learn_quality(docs, _table(spark, tables_dir, "labels")))
    return scored.select("doc_id", "quality_scores.*").withColumn("keep", F.col("score") >= quality.KEEP_SCORE)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand on many sites."""
    return boilerplate.remove_spread_lines(_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated so that a source counts by the square root of its size, in random order."""
    docs = _table(spark, tables_dir, "documents")
    return mixture.mix_sources(docs, mixture.target_rates(docs))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["first"].cast("string"), s["last"].cast("string"))), ",")
    return found.select("doc_id", *[count(kind) for kind, *_ in secrets.FORMS],
                        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    kept_aside = language.held_out(F.col("doc_id"))
    model = language.learn_languages(docs.where(~kept_aside))
    return language.identify_languages(docs.drop("lang"), model).select(
        "doc_id", kept_aside.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned from four fifths of the labelled ones, and its toxic passages."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept_aside = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.learn_toxicity(docs.where(~kept_aside), _table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", kept_aside.alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.passages")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, and which of them would fail its check once half of them lose their line ends."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = _table(spark, tables_dir, "documents").select(*fields)
    joined = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(
        F.col("text"))
    rows = docs.select("doc_id", "source", manifest.row_digest(*map(F.col, fields)).alias("digest"),
                       manifest.row_digest(*map(F.col, fields[:-1]), joined).alias("found"))
    return manifest.check_rows(rows, "source", "doc_id").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in each document, and how usual these links are.

    The tokenizers' files are in the folder that TOKENIZER_DIR names.
    """
    files = os.environ["TOKENIZER_DIR"]
    aligned, _ = alignment.align_corpus(_table(spark, tables_dir, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                                        os.path.join(files, "piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
