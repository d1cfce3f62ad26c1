"""Move the hash ledger from MD5 to SHA-256 without promoting any payload a second time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.hashing import canonical_json
from quotelake.operators import landing as L
from quotelake.plans import storage

LEDGER_COLUMNS = ("hash", "base_object_name", "landing_id", "run_id")


def content_hashes(responses: DataFrame) -> DataFrame:
    """(response_id, hash, new_hash) of every valid response: MD5 and SHA-256 of its canonical JSON text."""
    text = responses.select("response_id", canonical_json(F.col("body")).alias("text")).where("text IS NOT NULL")
    return text.select("response_id", F.md5("text").alias("hash"), F.sha2("text", 256).alias("new_hash"))


def with_new_hash(ledger: DataFrame, hashes: DataFrame) -> DataFrame:
    """Each ledger row with the new hash of the content it names; NULL if no response has that content."""
    by_content = hashes.groupBy("hash").agg(F.min("new_hash").alias("new_hash"))
    return ledger.select(*LEDGER_COLUMNS).join(by_content, "hash", "left").select(*LEDGER_COLUMNS, "new_hash")


def rehash_ledger(ledger: DataFrame, responses: DataFrame, landed: DataFrame, object_name: str, folder: str) -> DataFrame:
    """Write the new ledger (``ledger``) and the rows whose response is gone (``without_response``) under ``folder``.

    ``landed`` (landing_id, _landing_timestamp, _run_id) holds the landed responses of ``object_name``. An error is
    raised if promoting them against the new ledger would stage other payloads than against the old one. The old
    ledger is only read; a stopped job can be run again. Returns the old rows with ``new_hash``.
    """
    spark = ledger.sparkSession
    storage.overwrite(content_hashes(responses), f"{folder}/hashes")
    hashes = spark.read.parquet(f"{folder}/hashes")
    storage.overwrite(with_new_hash(ledger, hashes), f"{folder}/rehashed")
    rehashed = spark.read.parquet(f"{folder}/rehashed")
    storage.overwrite(rehashed.where("new_hash IS NULL").drop("new_hash"), f"{folder}/without_response")
    storage.overwrite(rehashed.where("new_hash IS NOT NULL").withColumn("hash", F.col("new_hash")).drop("new_hash"),
                      f"{folder}/ledger")

    rows = landed.select("landing_id", "_landing_timestamp", "_run_id").join(
        hashes.withColumnRenamed("response_id", "landing_id"), "landing_id")

    def staged(rule: str, seen: DataFrame) -> DataFrame:
        hashed = rows.withColumn("_hash", F.col(rule))
        return L.first_per_hash(hashed, hashed.select("landing_id"), L.ledger_hashes(seen, object_name)).select("landing_id")

    before, after = staged("hash", ledger), staged("new_hash", spark.read.parquet(f"{folder}/ledger"))
    changed = before.withColumn("old", F.lit(1)).join(after.withColumn("new", F.lit(1)), "landing_id", "full").where(
        "old IS NULL OR new IS NULL")
    if not changed.isEmpty():
        raise ValueError(f"the ledger in {folder} would stage other payloads than the old one")
    return rehashed
