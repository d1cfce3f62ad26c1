"""Load response files as they were saved, one response per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.hashing import payload_hash
from quotelake.operators.bars import flatten_payload
from quotelake.plans.ingest import append_new
from quotelake.sources.files import read_files


def read_saved_responses(spark: SparkSession, folder: str, object_name: str) -> DataFrame:
    """Every ``<name>_1D.json`` file below ``folder`` as a row of the responses table.

    ``response_id`` is the file's name as a number, and ``received_at`` the time it was saved.
    Texts are kept byte for byte, those of empty files and of files that aren't JSON too.
    """
    body = F.col("content").cast("string")
    return read_files(spark, folder).select(
        F.col("name").try_cast("bigint").alias("response_id"), F.lit(object_name).alias("object_name"),
        flatten_payload(body)[0].alias("requested_symbol"), F.col("path").alias("source_path"),
        F.col("modified").cast("timestamp_ntz").alias("received_at"), body.alias("body"))


def load_saved_responses(spark: SparkSession, folder: str, table: str, object_name: str) -> DataFrame:
    """Append the files that ``table`` lacks to it; return all its responses with their hash and number of bars.

    A NULL ``hash`` marks a file that isn't JSON. Loading a folder again adds only new files.
    """
    loaded = append_new(spark, read_saved_responses(spark, folder, object_name), table, "response_id")
    content = payload_hash("body")
    return loaded.select("response_id", "body", content.alias("hash"), F.when(
        content.isNotNull(), F.coalesce(F.size(flatten_payload(F.col("body"))[1]), F.lit(0))).otherwise(0).cast(
        "bigint").alias("bars"))
