"""Archive of the latest response per symbol, one folder per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.files import read_files, write_files


def latest_response_per_symbol(responses: DataFrame) -> DataFrame:
    """Per requested symbol (case kept): the body of the latest response by received_at, then id."""
    best = F.max_by("response_id", F.struct("received_at", "response_id"))
    latest = responses.groupBy("requested_symbol").agg(best.alias("response_id")).select("response_id")
    return responses.join(latest, "response_id", "left_semi").select(F.col("requested_symbol").alias("symbol"), "body")


def write_payload_archive(responses: DataFrame, path: str) -> None:
    """Write each symbol's latest body, as received, to ``{path}/{symbol}/{symbol}_1D.json``.

    A later run replaces only the files of the symbols that it writes.
    """
    write_files(latest_response_per_symbol(responses).select(
        F.col("symbol").alias("name"), F.col("body").cast("binary").alias("content")), path)


def read_payload_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive back as ``(symbol, body)``."""
    return read_files(spark, path).select(F.col("name").alias("symbol"), F.col("content").cast("string").alias("body"))
