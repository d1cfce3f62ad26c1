"""Promotion of never-seen landed payloads into staging batches, and the hash ledger.

Layout under a warehouse folder::

    staging/batch=<id>/   the payloads one promotion staged
    ledger/batch=<id>/    the hashes that promotion recorded

A promotion writes its staging folder first and its ledger folder last,
and compares against the ledger of every *other* batch. Replaying a batch
after a stop therefore recomputes the same rows; once its ledger folder is
committed, a replay is a no-op. Earlier batches are never emptied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators import landing as L
from quotelake.operators.runs import time_buckets
from quotelake.plans import storage
from quotelake.session import checkpoint_root
from quotelake.sources.tables import HASH_LEDGER

STAGING_SCHEMA = T.StructType([
    T.StructField("staging_id", T.LongType()),
    T.StructField("raw_data", T.StringType()),
    T.StructField("_landing_id", T.LongType()),
    T.StructField("_staging_timestamp", T.TimestampNTZType()),
    T.StructField("_landing_timestamp", T.TimestampNTZType()),
    T.StructField("_hash", T.StringType()),
    T.StructField("_run_id", T.LongType()),
])
STAGING_COLUMNS = tuple(f.name for f in STAGING_SCHEMA.fields)
LEDGER_COLUMNS = ("hash", "base_object_name", "landing_id", "run_id")


def object_rows(landed: DataFrame, responses: DataFrame, object_name: str) -> DataFrame:
    """Landed rows whose response names ``object_name`` in any letter case."""
    ids = (responses.where(F.lower("object_name") == F.lit(object_name.lower()))
           .select(F.col("response_id").alias("landing_id")))
    return landed.join(ids, "landing_id", "left_semi")


class Promotion:
    """Staging batches and ledger of one object in a warehouse folder."""

    def __init__(self, spark: SparkSession, warehouse: str, object_name: str,
                 base_ledger: DataFrame | None = None):
        self.spark = spark
        self.warehouse = warehouse.rstrip("/")
        self.object_name = object_name
        empty = spark.createDataFrame([], HASH_LEDGER)
        self.base_ledger = base_ledger if base_ledger is not None else empty

    def _staging_dir(self, batch: int | None = None) -> str:
        root = f"{self.warehouse}/staging/{self.object_name}"
        return root if batch is None else f"{root}/batch={batch}"

    def _ledger_dir(self, batch: int | None = None) -> str:
        root = f"{self.warehouse}/ledger/{self.object_name}"
        return root if batch is None else f"{root}/batch={batch}"

    def _batches(self, kind: str) -> list[int]:
        root = self._staging_dir() if kind == "staging" else self._ledger_dir()
        return sorted(int(b) for b in storage.committed_partitions(self.spark, root, "batch"))

    def written_ledger(self, exclude: int | None = None) -> DataFrame:
        """Ledger rows recorded by committed batches, other than ``exclude``."""
        batches = [b for b in self._batches("ledger") if b != exclude]
        schema = HASH_LEDGER
        if not batches:
            return self.spark.createDataFrame([], schema)
        paths = [self._ledger_dir(b) for b in batches]
        return self.spark.read.schema(schema).parquet(*paths)

    def ledger(self, exclude: int | None = None) -> DataFrame:
        """The whole ledger: the given base rows and every committed batch's rows."""
        return self.base_ledger.select(*LEDGER_COLUMNS).unionByName(self.written_ledger(exclude))

    def staged(self, batch: int) -> DataFrame:
        return self.spark.read.schema(STAGING_SCHEMA).parquet(self._staging_dir(batch))

    def promote(self, landed: DataFrame, batch: int, bodies: DataFrame | None = None) -> int:
        """Stage the never-seen payloads of ``landed`` as ``batch``; return how many were staged.

        ``landed`` must hold only this object's rows. ``bodies`` (``landing_id``, ``raw_data``) is where the
        payloads are read from; by default ``landed`` itself.
        """
        bodies = landed.select("landing_id", "raw_data") if bodies is None else bodies
        if storage.committed(self.spark, self._ledger_dir(batch)):
            return self.staged(batch).count()
        new = L.new_landing_records(landed, self.ledger(exclude=batch), self.object_name, bodies)
        staging = new.select(
            F.col("_landing_id").alias("staging_id"), "raw_data", "_landing_id",
            F.localtimestamp().alias("_staging_timestamp"), "_landing_timestamp", "_hash", "_run_id")
        storage.overwrite(staging, self._staging_dir(batch))
        staged = self.staged(batch)
        ledger_rows = staged.select(F.col("_hash").alias("hash"),
                                    F.lit(self.object_name).alias("base_object_name"),
                                    F.col("_landing_id").alias("landing_id"),
                                    F.col("_run_id").alias("run_id"))
        storage.overwrite(ledger_rows, self._ledger_dir(batch))
        return staged.count()


def promote_ranges(landed: DataFrame, runs: DataFrame, base_ledger: DataFrame, object_name: str, folder: str,
                   unit: str = "year") -> tuple[DataFrame, DataFrame]:
    """Replay promotion in run order, one range of run starts after another; return (contents, ledger).

    Within a range, the first run that landed a hash promotes it, which is what promoting run by run gives.
    ``contents`` holds each run's distinct hashes with the earliest landed copy, and ``ledger`` a row per
    promoted hash. A range's ledger rows are written before the next range starts, and a rerun in the same
    ``folder`` goes on at the first range that lacks them. ``unit`` (``year``, ``month``, ``day``) sets the ranges.
    """
    spark = landed.sparkSession
    contents_dir, ledger_dir = f"{folder}/contents", f"{folder}/ledger"
    if not storage.committed(spark, contents_dir):
        order = runs.select(F.col("id").alias("_run_id"), F.col("started").alias("_started"))
        contents = (landed.groupBy("_hash", "_run_id")
                    .agg(F.min(F.struct("_landing_timestamp", "landing_id"))["landing_id"].alias("landing_id"))
                    .join(order, "_run_id", "left")
                    .withColumn("range", F.date_format(F.date_trunc(unit, "_started"), "yyyy-MM-dd")))
        contents.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("range").parquet(contents_dir)
    contents = spark.read.schema("_hash string, _run_id bigint, landing_id bigint, _started timestamp_ntz, range string"
                                 ).parquet(contents_dir)
    seen = base_ledger.where(F.col("base_object_name") == F.lit(object_name)).select("hash")
    ledger = spark.createDataFrame([], HASH_LEDGER).select(*LEDGER_COLUMNS)
    # The ranges are bounded by the calendar.
    for start in sorted(n.removeprefix("range=") for n in storage.list_children(spark, contents_dir) if "=" in n):
        out = f"{ledger_dir}/{start}"
        if not storage.committed(spark, out):
            new = contents.where(F.col("range") == start).join(
                seen.union(ledger.select("hash")), F.col("_hash") == F.col("hash"), "left_anti").groupBy("_hash").agg(
                F.min(F.struct("_started", "_run_id", "landing_id")).alias("first"))
            storage.overwrite(new.select(F.col("_hash").alias("hash"), F.lit(object_name).alias("base_object_name"),
                                         "first.landing_id", F.col("first._run_id").alias("run_id")), out)
        ledger = ledger.union(spark.read.schema(HASH_LEDGER).parquet(out).select(*LEDGER_COLUMNS))
    return contents, ledger


def backfill_by_run(landed: DataFrame, runs: DataFrame, base_ledger: DataFrame, object_name: str,
                    folder: str) -> DataFrame:
    """Per run with landed rows, in run order: payloads staged and ledger size after the step.

    ``staged`` counts the hashes first promoted by the run; ``ledger_size`` is the base ledger's rows for the
    object plus all staged so far. The running total is taken per time bucket of the runs' starts and carried
    across buckets through a per-bucket summary, so no single task sees every run.
    """
    checkpoint_root(landed.sparkSession)
    base_rows = base_ledger.where(F.col("base_object_name") == F.lit(object_name)).count()
    contents, ledger = promote_ranges(landed, runs, base_ledger, object_name, folder)
    staged = ledger.groupBy(F.col("run_id").alias("_run_id")).agg(F.count("*").alias("staged"))
    steps = (contents.select("_run_id", "_started").distinct()
             .join(staged, "_run_id", "left")
             .withColumn("staged", F.coalesce("staged", F.lit(0)).cast("bigint"))
             .checkpoint())
    steps = time_buckets(steps, "_started")
    in_bucket = (Window.partitionBy("_b").orderBy("_started", "_run_id")
                 .rowsBetween(Window.unboundedPreceding, 0))
    steps = steps.withColumn("_in_bucket", F.sum("staged").over(in_bucket))
    per_bucket = steps.groupBy("_b").agg(F.sum("staged").alias("_bucket_total"))
    # One summary row per non-empty time bucket: bounded by the calendar.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_b", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_carry"))
    return (steps.join(carry, "_b", "left")
            .select(F.col("_run_id").alias("run_id"), "staged",
                    (F.lit(base_rows) + F.col("_carry") + F.col("_in_bucket")).cast("bigint").alias("ledger_size")))
