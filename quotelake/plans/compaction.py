"""Split the landing data into responses that current bars come from, and an archive of all others.

A rebuild that reads only the compacted table gives the same bars from far fewer bodies. The landing data itself
is only read, so a job stopped at any point loses nothing, and running it again overwrites what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.hashing import is_json
from quotelake.operators import bars as B
from quotelake.plans import storage


def used_responses(responses: DataFrame) -> DataFrame:
    """(response_id, used): how many of the latest bars come from each response; those without any have no row."""
    days = B.flatten_quotes(responses.select("response_id", "body")).where("symbol IS NOT NULL AND date IS NOT NULL")
    latest = days.groupBy("symbol", "date").agg(F.max("response_id").alias("response_id"))
    return latest.groupBy("response_id").agg(F.count("*").alias("used"))


def response_usage(responses: DataFrame) -> DataFrame:
    """Per response: its bar elements (``bars``), the latest bars taken from it (``used``), and whether it is kept."""
    elements = F.when(is_json(F.col("body")), F.size(B.flatten_payload(F.col("body"))[1]))
    # The size of a missing array is NULL or -1, depending on a session setting.
    bars = F.greatest(F.coalesce(elements, F.lit(0)), F.lit(0)).cast("bigint")
    used = F.coalesce("used", F.lit(0)).cast("bigint")
    return (responses.select("response_id", bars.alias("bars"))
            .join(used_responses(responses), "response_id", "left")
            .select("response_id", "bars", used.alias("used"), (used > 0).alias("kept")))


class CompactedLanding:
    """The usage report, the compacted table and the archive under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _part(self, kept: bool, schema) -> DataFrame:
        path = f"{self.folder}/responses/kept={str(kept).lower()}"
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def compacted(self, schema) -> DataFrame:
        """The responses that current bars come from, unchanged."""
        return self._part(True, schema)

    def archive(self, schema) -> DataFrame:
        """All other responses, unchanged."""
        return self._part(False, schema)

    def write(self, responses: DataFrame) -> DataFrame:
        """Write both tables and return the usage of every response.

        Both are partitions of one write, so they are committed together. An error is raised if the compacted
        table doesn't give every bar from the same response as before, or if the two don't hold each response once.
        """
        storage.overwrite(response_usage(responses), f"{self.folder}/usage")
        usage = self.spark.read.parquet(f"{self.folder}/usage")
        (responses.join(usage.select("response_id", "kept"), "response_id")
         .select(*responses.columns, "kept")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("kept")
         .parquet(f"{self.folder}/responses"))
        self._check(usage, responses)
        return usage

    def _check(self, usage: DataFrame, responses: DataFrame) -> None:
        kept, archived = self.compacted(responses.schema), self.archive(responses.schema)
        # A bar can only move to an earlier response, so equal counts per response mean equal sources for all bars.
        again = used_responses(kept).withColumnRenamed("used", "again")
        moved = (usage.where("kept").join(again, "response_id", "full")
                 .where("NOT used <=> again").count())
        if moved or kept.count() + archived.count() != responses.count():
            raise ValueError(f"the compacted landing data in {self.folder} gives other bars or lacks responses")
