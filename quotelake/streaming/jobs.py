"""Streaming jobs over the response and run-event tables.

Every job reads its table as a file stream, runs until the available input
is consumed (``availableNow``) and keeps its progress in a checkpoint, so a
restart resumes after the last committed micro-batch.

Every micro-batch writes partitions of its own, named by its number. A batch replayed after a stop overwrites
them with the same rows, so a restart neither loses nor doubles a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import bars as B
from quotelake.operators import features as FT
from quotelake.operators import landing as L
from quotelake.operators import markov as M
from quotelake.operators import overlaps as O
from quotelake.operators import runs as R
from quotelake.plans import storage
from quotelake.plans.upsert import merge_bars, merged_bars, part_of
from quotelake.session import checkpoint_root
from quotelake.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, tables_dir: str, name: str, trigger_bytes: str | None = None) -> DataFrame:
    """One input table of ``tables_dir`` as a file stream with its declared schema.

    The table is ``<name>.parquet``: either a folder that files keep arriving
    in, or a single file. ``trigger_bytes`` (such as ``"50g"``) limits what one
    micro-batch reads; without it a batch takes all files that have arrived.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if trigger_bytes:
        reader = reader.option("maxBytesPerTrigger", trigger_bytes)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_until_consumed(stream: DataFrame, checkpoint: str,
                       batch: Callable[[DataFrame, int], None] | None = None,
                       sink_path: str | None = None) -> None:
    """Run a stream until the input available now is consumed, then stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch is not None:
        writer = writer.foreachBatch(batch)
    else:
        writer = writer.format("parquet").option("path", sink_path).outputMode("append")
    writer.start().awaitTermination()


class BarStream:
    """Bars merged from the response stream, with trend features and transition counts.

    Each micro-batch adds its bars as a partition. A late bar renumbers and refits every bar after it, so the
    derived tables are computed anew from the merged bars, for those parts whose symbols the batch touches, and
    these parts are overwritten. They follow from the bars alone: a replayed batch writes the same rows.
    """

    DERIVED = {
        "trend_features": lambda bars: FT.trend_features(bars),
        "transition_counts": lambda bars: M.transition_counts(
            M.label_states(FT.with_price_measures(bars), "relative_oc", M.RELATIVE_MOVE_STATES)),
    }

    def __init__(self, spark: SparkSession, root: str, derive: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.derive = derive

    def bars(self, where: str = "true") -> DataFrame:
        return merged_bars(self.spark, f"{self.root}/bars", where).select(*B.BAR_COLUMNS)

    def derived(self, name: str) -> DataFrame:
        """A derived table as the last batch left it."""
        schema = self.DERIVED[name](self.bars()).schema
        return storage.read_table(self.spark, f"{self.root}/{name}", schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        merge_bars(B.cleansed_bars(batch.select("response_id", "body")), f"{self.root}/bars", batch_id)
        written = storage.list_children(self.spark, f"{self.root}/bars/batch={batch_id}")
        parts = [name.removeprefix("part=") for name in written if name.startswith("part=")]
        for name in self.derive if parts else ():
            history = self.bars(f"part IN ({', '.join(parts)}) AND batch <= {batch_id}")
            storage.overwrite(self.DERIVED[name](history).withColumn("part", part_of()).hint("rebalance", "part"),
                              f"{self.root}/{name}", ("part",))


def stream_bars(spark: SparkSession, tables_dir: str, root: str, derive: tuple[str, ...] = (),
                restarts: int = 1, trigger_bytes: str | None = None) -> BarStream:
    """Consume the response stream into a ``BarStream`` under ``root``.

    The stream is started ``1 + restarts`` times on one checkpoint; later
    starts resume where the previous one stopped.
    """
    target = BarStream(spark, root, derive)
    for _ in range(1 + restarts):
        run_until_consumed(read_stream(spark, tables_dir, "quote_responses", trigger_bytes),
                           f"{target.root}/_checkpoint", target.process)
    return target


class RunStream:
    """The runs table maintained from the event log read as a stream.

    Both tables are logs: a batch adds its own events, and those runs that they changed. A late event can
    change only runs from the last one begun before it on. That run's start is known to count, so folding
    the events from there gives the same runs as folding the whole log.
    """

    EVENTS = "event_id bigint, pipeline_id bigint, action string, ts timestamp_ntz, batch int"
    CHANGES = "run_id bigint, pipeline_id bigint, started timestamp_ntz, finished timestamp_ntz, gone boolean, batch int"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def events(self) -> DataFrame:
        return storage.read_table(self.spark, f"{self.root}/events", self.EVENTS)

    def changes(self) -> DataFrame:
        return storage.read_table(self.spark, f"{self.root}/runs", self.CHANGES)

    def runs(self, where: str = "true") -> DataFrame:
        """The runs as the latest change of each left them."""
        last = F.max_by(F.struct("pipeline_id", "started", "finished", "gone"), "batch").alias("last")
        return self.changes().where(where).groupBy("run_id").agg(last).where(
            "NOT last.gone").select("run_id", "last.pipeline_id", "last.started", "last.finished")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(batch.sparkSession)
        storage.write_batch(batch.select("event_id", "pipeline_id", "action", "ts"), f"{self.root}/events", batch_id)
        incoming = self.events().where(F.col("batch") == batch_id)
        known = self.runs(f"batch < {batch_id}")
        since = incoming.groupBy("pipeline_id").agg(F.min(F.struct("ts", F.lit(None).cast("bigint").alias("id"))).alias("since"))
        begun = known.join(since, "pipeline_id").where(F.col("started") < F.col("since.ts")).groupBy("pipeline_id").agg(
            F.max(F.struct(F.col("started").alias("ts"), F.col("run_id").alias("id"))).alias("begun"))
        # One row per pipeline of the batch.
        since = since.join(begun, "pipeline_id", "left").select(
            "pipeline_id", F.coalesce("begun", "since").alias("since")).checkpoint()
        earliest = F.lit(since.agg(F.min("since.ts")).first()[0]).cast("timestamp_ntz")

        def affected(rows: DataFrame, ts: str, key: str) -> DataFrame:
            return rows.where(F.col(ts) >= earliest).join(since, "pipeline_id").where(
                F.struct(F.col(ts).alias("ts"), F.col(key).alias("id")) >= F.col("since")).drop("since")

        events = self.events().where(F.col("batch") <= batch_id).drop("batch")
        fresh = R.run_intervals(affected(events, "ts", "event_id"))
        old, new = (df.select("run_id", F.struct("pipeline_id", "started", "finished").alias(name))
                    for df, name in ((affected(known, "started", "run_id"), "old"), (fresh, "new")))
        changed = old.join(new, "run_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
        storage.write_batch(changed.select("run_id", F.coalesce("new", "old").alias("run"), F.col("new").isNull().alias(
            "gone")).select("run_id", "run.*", "gone"), f"{self.root}/runs", batch_id)


class OverdueRuns(RunStream):
    """Runs that stay open for too long, reported while the event log streams in.

    The newest time in the log is its clock. A batch looks only at runs that it changed and at those whose limit
    the clock has just passed, so a run is reported without an event of its own pipeline. Each batch writes the
    reports that it changes; a late event can withdraw one.
    """

    REPORTS = "run_id bigint, pipeline_id bigint, started timestamp_ntz, finished timestamp_ntz, overdue boolean, batch int"

    def __init__(self, spark: SparkSession, root: str, hours: int = 24):
        super().__init__(spark, root)
        self.limit = F.make_dt_interval(hours=F.lit(hours))

    def reports(self, where: str = "true") -> DataFrame:
        """The latest report on each run, withdrawn ones too."""
        last = F.max_by(F.struct("pipeline_id", "started", "finished", "overdue"), "batch").alias("last")
        return storage.read_table(self.spark, f"{self.root}/reports", self.REPORTS).where(where).groupBy("run_id").agg(
            last).select("run_id", "last.*")

    def overdue(self) -> DataFrame:
        return self.reports().where("overdue").select(
            "run_id", "pipeline_id", "started", "finished", (F.col("started") + self.limit).alias("overdue_at"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        storage.write_batch(batch.agg(F.max("ts").alias("ts")), f"{self.root}/clock", batch_id)
        clock = storage.read_table(self.spark, f"{self.root}/clock", "ts timestamp_ntz, batch int").where(f"batch <= {batch_id}")
        now, before = (F.lit(clock.where(c).agg(F.max("ts")).first()[0]).cast("timestamp_ntz")
                       for c in ("true", f"batch < {batch_id}"))
        latest = self.changes().where(f"batch <= {batch_id}")
        passed = (F.col("started") + self.limit).between(F.coalesce(before, F.col("started")), now)
        touched = latest.where(passed | (F.col("batch") == batch_id)).select("run_id").distinct()
        last = F.max_by(F.struct("pipeline_id", "started", "finished", "gone"), "batch").alias("last")
        # A run's start never changes, so its earlier states are all found among the rows of touched runs.
        state = latest.join(touched, "run_id", "left_semi").groupBy("run_id").agg(last).select(
            "run_id", "last.pipeline_id", "last.started", "last.finished",
            (~F.col("last.gone") & (F.coalesce("last.finished", now) > F.col("last.started") + self.limit)).alias("overdue"))
        known = self.reports(f"batch < {batch_id}").select("run_id", "overdue", F.col("finished").alias("reported"))
        fresh = state.join(known.withColumnRenamed("overdue", "was"), "run_id", "left").where(
            F.when(F.coalesce("was", F.lit(False)), ~F.col("overdue") | ~F.col("finished").eqNullSafe(F.col("reported"))).otherwise(
                F.col("overdue")))
        storage.write_batch(fresh.select("run_id", "pipeline_id", "started", "finished", "overdue"), f"{self.root}/reports", batch_id)


def overdue_runs_stream(spark: SparkSession, tables_dir: str, root: str, restarts: int = 1, trigger_bytes: str | None = None) -> DataFrame:
    """Consume the event stream and return the runs that were open for more than a day."""
    target = OverdueRuns(spark, root)
    for _ in range(1 + restarts):
        run_until_consumed(read_stream(spark, tables_dir, "run_events", trigger_bytes), f"{target.root}/_checkpoint",
                           target.process)
    return target.overdue()


def arrival_sessions(spark: SparkSession, tables_dir: str, root: str, objects: DataFrame, runs: DataFrame,
                     restarts: int = 1, trigger_bytes: str | None = None) -> DataFrame:
    """Consume the response stream and return the bursts in which responses arrived.

    Each micro-batch adds its sums over stretches of six hours as a partition. Bursts are read from the sums of all
    batches, so a late response can extend a burst or join two.
    """
    path = f"{root.rstrip('/')}/arrivals"

    def add(batch: DataFrame, batch_id: int) -> None:
        stamped = R.stamp_lineage(batch, objects, runs).select(F.col("landing_id").alias("response_id"), "_run_id")
        keyed = batch.select("response_id", F.lower("object_name").alias("object_key"), "received_at").join(stamped, "response_id")
        storage.write_batch(O.arrivals(keyed), path, batch_id)

    for _ in range(1 + restarts):
        run_until_consumed(read_stream(spark, tables_dir, "quote_responses", trigger_bytes), f"{root.rstrip('/')}/_checkpoint", add)
    return O.bursts(storage.read_table(spark, path, "object_key string, stretch bigint, started timestamp_ntz, "
                                       "ended timestamp_ntz, responses bigint, without_run bigint, batch int"))


def stream_run_intervals(spark: SparkSession, tables_dir: str, root: str, restarts: int = 1, trigger_bytes: str | None = None) -> DataFrame:
    """Consume the event stream and return the runs table."""
    target = RunStream(spark, root)
    for _ in range(1 + restarts):
        run_until_consumed(read_stream(spark, tables_dir, "run_events", trigger_bytes), f"{target.root}/_checkpoint",
                           target.process)
    return target.runs()


def stream_new_payloads(spark: SparkSession, tables_dir: str, root: str, objects: DataFrame,
                        runs: DataFrame, ledger: DataFrame, object_name: str,
                        restarts: int = 1, trigger_bytes: str | None = None) -> DataFrame:
    """Emit each distinct landed payload content once, across restarts.

    Stage one lands each micro-batch of responses (validity and the open
    run need batch operators) into ``landed/batch=<id>``. Stage two reads
    the landed rows as a stream, drops hashes the ledger already holds
    (stream-static anti-join) and keeps the first copy of every hash with
    ``dropDuplicates``, whose seen-hash state lives in the checkpoint.
    """
    root = root.rstrip("/")
    landed_dir = f"{root}/landed"

    def land(batch: DataFrame, batch_id: int) -> None:
        lineage = R.stamp_lineage(batch, objects, runs)
        responses = batch
        landed = L.land_payloads(L.landing_candidates(responses, lineage))
        landed.write.mode("overwrite").parquet(f"{landed_dir}/batch={batch_id}")

    seen = L.ledger_hashes(ledger, object_name)
    for _ in range(1 + restarts):
        run_until_consumed(read_stream(spark, tables_dir, "quote_responses", trigger_bytes), f"{root}/_land_checkpoint", land)
        landed_schema = "landing_id bigint, raw_data string, _landing_timestamp timestamp_ntz, " \
                        "_hash string, _run_id bigint, batch int"
        landed = spark.readStream.schema(landed_schema).parquet(landed_dir)
        fresh = (landed.join(seen, "_hash", "left_anti")
                 .dropDuplicates(["_hash"])
                 .select("_hash", "landing_id", "raw_data"))
        run_until_consumed(fresh, f"{root}/_emit_checkpoint", sink_path=f"{root}/emitted")
    return spark.read.schema("_hash string, landing_id bigint, raw_data string").parquet(f"{root}/emitted")
