"""Undo faulty runs: withdraw what they landed and promoted, and restore the bars that it had replaced.

An undo adds the withdrawn runs to a small table of their own, which the landing table and the ledger are read
without; neither is rewritten. That is its last step, so a stopped undo can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import bars as B
from quotelake.plans import storage
from quotelake.plans.upsert import VALUE_COLUMNS


class Warehouse:
    """Landing table (``landing``), hash ledger (``ledger``) and bars (``bars``) under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _withdrawn(self) -> DataFrame:
        return storage.read_table(self.spark, f"{self.folder}/withdrawn", "run bigint, batch int").select("run").distinct()

    def landing(self) -> DataFrame:
        """The landed payloads without those of withdrawn runs."""
        rows = self.spark.read.parquet(f"{self.folder}/landing")
        return rows.join(self._withdrawn(), F.col("_run_id") == F.col("run"), "left_anti")

    def ledger(self) -> DataFrame:
        """The promoted hashes without those of withdrawn runs, whose content thus counts as new again."""
        rows = self.spark.read.parquet(f"{self.folder}/ledger")
        return rows.join(self._withdrawn(), F.col("run_id") == F.col("run"), "left_anti")

    def bars(self) -> DataFrame:
        """The bars as the last undo left them."""
        return self.spark.read.parquet(f"{self.folder}/bars")

    def undo(self, runs: DataFrame) -> DataFrame:
        """Withdraw everything that ``runs`` (column ``id``) brought in; return the bars that changed.

        ``change`` is ``removed`` if no other response carries the bar, else ``restored``, with the values that
        now hold. Bars whose values stay the same aren't listed. Undoing the same runs again changes nothing.
        """
        undo = len(storage.committed_partitions(self.spark, f"{self.folder}/withdrawn", "batch"))
        gone = runs.select(F.col("id").alias("run"), F.lit(True).alias("_gone")).distinct()
        marked = self.landing().join(gone, F.col("_run_id") == F.col("run"), "left").select(
            F.col("landing_id").alias("response_id"), F.col("raw_data").alias("body"),
            F.coalesce("_gone", F.lit(False)).alias("gone"))
        latest = F.struct("response_id", -F.col("position"))
        values = F.struct(*VALUE_COLUMNS)
        # One pass finds each bar's values with and without the withdrawn responses.
        both = B.cleanse_bars(B.flatten_quotes(marked, keep=("gone",), validated=True), keep=("gone",)).where(
            "symbol IS NOT NULL AND date IS NOT NULL").groupBy("symbol", "date").agg(
            F.max_by(values, latest).alias("was"), F.max_by(values, F.when(~F.col("gone"), latest)).alias("now"))
        change = F.when(F.col("now").isNull(), "removed").when(~F.col("was").eqNullSafe(F.col("now")), "restored")
        changes = f"{self.folder}/changes"
        storage.write_batch(both.select("symbol", "date", change.alias("change"), "now"), changes, undo)
        compared = self.spark.read.parquet(f"{changes}/batch={undo}")
        storage.overwrite(compared.where("now IS NOT NULL").select("symbol", "date", "now.*"), f"{self.folder}/bars")
        storage.write_batch(gone.select("run"), f"{self.folder}/withdrawn", undo)
        return compared.where("change IS NOT NULL").select("symbol", "date", "change", "now.*")
