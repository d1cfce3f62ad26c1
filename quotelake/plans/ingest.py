"""Landing and ingestion jobs that append to tables and set rejects apart.

Appends are keyed: rows whose id the table already holds are skipped, so
running a job again over the same input adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import landing as L
from quotelake.operators import runs as R
from quotelake.plans import storage
from quotelake.session import checkpoint_root
from quotelake.sources import series as S


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows whose ``key`` the table at ``path`` lacks; return the table.

    Rows that a stopped append left behind count as present.
    """
    if storage.has_data(spark, path):
        rows = rows.join(spark.read.parquet(path).select(key).distinct(), key, "left_anti")
    storage.append(rows, path)
    return spark.read.parquet(path)


def land(responses: DataFrame, objects: DataFrame, runs: DataFrame, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """Land valid responses with an open run; quarantine the rest with their reason.

    Hash, run and reason are decided on narrow rows and checkpointed; bodies are fetched once, for the
    responses that land now. Returns the landing table and the rejects, as read back.
    """
    spark = responses.sparkSession
    root = warehouse.rstrip("/")
    checkpoint_root(spark)
    decided = L.landing_candidates(responses, R.stamp_lineage(responses, objects, runs)).drop(
        "body", "requested_symbol", "source_path").checkpoint()
    accepted = decided.where(F.col("reason").isNull()).select("response_id", "_hash", "_run_id")
    if storage.has_data(spark, f"{root}/landing"):
        known = spark.read.parquet(f"{root}/landing").select(F.col("landing_id").alias("response_id"))
        accepted = accepted.join(known, "response_id", "left_anti")
    rows = responses.select("response_id", "body", "received_at").join(accepted, "response_id")
    storage.append(L.land_payloads(rows.withColumn("reason", F.lit(None))), f"{root}/landing")
    storage.overwrite(L.reject_invalid_payloads(decided), f"{root}/rejects")
    return spark.read.parquet(f"{root}/landing"), spark.read.parquet(f"{root}/rejects")


def ingest_series(responses: DataFrame, warehouse: str) -> DataFrame:
    """Append flattened series rows to the daily quotes table and list bodies with no series."""
    spark = responses.sparkSession
    root = warehouse.rstrip("/")
    rows = S.flatten_series(responses)
    storage.overwrite(S.bodies_without_series(responses).select("response_id", "symbol", "received_at"),
                      f"{root}/series_without_data")
    return append_new(spark, rows, f"{root}/daily_quotes", "response_id")
