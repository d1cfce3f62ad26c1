"""Pipeline run bookkeeping: runs from a start/finish log, latest runs, and
which run was open for an object when a response arrived.

Scale: runs and events grow with the data while pipelines do not, so one
pipeline may own nearly every run. Nothing here is windowed over a whole
pipeline. Sequences are cut into hours per pipeline (``time_buckets``).
Values that cross a bucket boundary are carried through one summary row per
bucket, so a pipeline's summary is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_ACTIONS = ("start", "finish")
BUCKET_SECONDS = 3600


def time_buckets(df: DataFrame, ts: str, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``_b``: the start of the row's time bucket, in seconds since 1970-01-01.

    It is read from the wall clock, so it does not depend on the session time zone.
    """
    t = F.col(ts)
    clock = F.unix_date(F.to_date(t)).cast("bigint") * 86_400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return df.withColumn("_b", clock - F.pmod(clock, F.lit(seconds)))


def run_intervals(events: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Fold a start/finish log into one row per pipeline run.

    Per pipeline, events with action ``start`` or ``finish`` are ordered by
    ``ts`` then ``event_id``. An event counts when its action differs from
    the previous event's (the first is compared with ``finish``); a counted
    start opens a run (``run_id`` = its event id) that the next counted
    event finishes. Rows with the same ``event_id`` are one event.

    Both neighbours are found inside (pipeline, time bucket) partitions; the
    first and last event of a bucket take their neighbour from the nearest
    earlier or later bucket through a per-bucket summary.
    """
    ev = (events
          .where(F.col("action").isin(*RUN_ACTIONS))
          .dropDuplicates(["event_id"])
          .select("event_id", "pipeline_id", "action", "ts"))
    ev = time_buckets(ev, "ts", seconds=bucket_seconds)
    order = [F.col("ts"), F.col("event_id")]
    in_bucket = Window.partitionBy("pipeline_id", "_b").orderBy(*order)
    by_bucket = Window.partitionBy("pipeline_id").orderBy("_b")
    ev = ev.withColumn("_prev_action", F.lag("action").over(in_bucket))

    # Last action of the nearest earlier bucket with events.
    bucket_last = (ev.groupBy("pipeline_id", "_b")
                   .agg(F.max_by("action", F.struct(*order)).alias("_last_action")))
    carry = bucket_last.select("pipeline_id", "_b", F.lag("_last_action").over(by_bucket).alias("_carry_action"))
    ev = (ev.join(carry, ["pipeline_id", "_b"], "left")
          .withColumn("_prev_action", F.coalesce("_prev_action", "_carry_action", F.lit("finish"))))
    counted = ev.where(F.col("action") != F.col("_prev_action")).drop("_prev_action", "_carry_action")

    # Time of the next counted event: inside the bucket, else the nearest later bucket's first.
    counted = counted.withColumn("_next_ts", F.lead("ts").over(in_bucket))
    bucket_first = (counted.groupBy("pipeline_id", "_b")
                    .agg(F.min_by("ts", F.struct(*order)).alias("_first_ts")))
    carry_next = bucket_first.select("pipeline_id", "_b", F.lead("_first_ts").over(by_bucket).alias("_carry_next"))
    starts = counted.where(F.col("action") == "start")
    return (starts.join(carry_next, ["pipeline_id", "_b"], "left")
            .select(F.col("event_id").alias("run_id"), "pipeline_id",
                    F.col("ts").alias("started"),
                    F.coalesce("_next_ts", "_carry_next").alias("finished")))


def latest_run(runs: DataFrame) -> DataFrame:
    """The most recently started run of each pipeline.

    A NULL ``started`` counts as later than any time; ties go to the greatest id.
    The top-1 per pipeline is a partial aggregate, so a pipeline with many
    runs is reduced on the map side.
    """
    rank = F.struct(F.col("started").isNull().alias("_open"), F.col("started"), F.col("id"))
    best = runs.groupBy("pipeline_id").agg(F.max_by(F.struct("id", "started", "finished"), rank).alias("r"))
    return best.select(F.col("r.id").alias("id"), "pipeline_id",
                       F.col("r.started").alias("started"), F.col("r.finished").alias("finished"))


def run_overview(pipelines: DataFrame, objects: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per pipeline with its sorted object names and its latest run.

    Pipelines with no objects or runs are kept with NULLs. Names are sorted
    by code point and joined with ','.
    """
    names = (objects.where(F.col("base_name").isNotNull())
             .groupBy("pipeline_id")
             .agg(F.array_join(F.array_sort(F.collect_list("base_name")), ",").alias("pipeline_objects")))
    latest = latest_run(runs)
    p = pipelines.select(F.col("id").alias("pipeline_id"), "name")
    return (p.join(names, "pipeline_id", "left")
            .join(latest.select("pipeline_id", F.col("id").alias("current_run_id"),
                                F.col("started").alias("current_started"),
                                F.col("finished").alias("current_finished")),
                  "pipeline_id", "left")
            .select("pipeline_id", "name", "pipeline_objects", "current_run_id",
                    "current_started", "current_finished"))


def owners(objects: DataFrame) -> DataFrame:
    """``(object_key, pipeline_id)``: object names in lower case and the pipelines owning them."""
    return (objects.where(F.col("base_name").isNotNull())
            .select(F.lower("base_name").alias("object_key"), "pipeline_id")
            .distinct())


def open_run_by_object(object_names: DataFrame, objects: DataFrame, runs: DataFrame) -> DataFrame:
    """For each object name, the open latest run of a pipeline owning it now.

    Names match whole ``base_name`` values ignoring case. When several
    owners have an open latest run, the greatest run id wins; NULL if none.
    """
    open_latest = latest_run(runs).where(F.col("finished").isNull()).select("pipeline_id", "id")
    candidates = (owners(objects).join(open_latest, "pipeline_id")
                  .groupBy("object_key").agg(F.max("id").alias("current_run_id")))
    names = object_names.select("object_name").distinct().withColumn("object_key", F.lower("object_name"))
    return names.join(candidates, "object_key", "left").select("object_name", "current_run_id")


def stamp_lineage(responses: DataFrame, objects: DataFrame, runs: DataFrame,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Landing id, landing time and the run open for the response's object when it arrived.

    An as-of join: among the runs of the pipelines owning ``object_name``
    (whole name, any case) with ``started <= received_at``, the latest by
    ``(started, id)``; its id if it had not finished by ``received_at``.

    Responses and runs are merged into one timeline per owner and cut into
    time buckets (``time_buckets``). A response takes the last run before
    it in its bucket, else the last run of the nearest earlier bucket,
    carried over a per-bucket summary. No response is paired with more than
    one run, and no bucket grows with the data.
    """
    own = F.broadcast(owners(objects))
    run_type = "struct<started:timestamp_ntz,id:bigint,finished:timestamp_ntz>"
    resp = (responses.select("response_id", F.lower("object_name").alias("object_key"), "received_at")
            .join(own, "object_key")
            .select("response_id", "pipeline_id", F.col("received_at").alias("_t"),
                    F.lit(1).alias("_kind"), F.lit(None).cast(run_type).alias("_run")))
    run_rows = (runs.where(F.col("started").isNotNull())
                .select(F.lit(None).cast("bigint").alias("response_id"), "pipeline_id",
                        F.col("started").alias("_t"), F.lit(0).alias("_kind"),
                        F.struct("started", "id", "finished").alias("_run")))
    timeline = time_buckets(resp.unionByName(run_rows), "_t", seconds=bucket_seconds)
    in_bucket = (Window.partitionBy("pipeline_id", "_b")
                 .orderBy("_t", "_kind", F.col("_run.id"))
                 .rowsBetween(Window.unboundedPreceding, 0))
    timeline = timeline.withColumn("_last_run", F.last("_run", ignorenulls=True).over(in_bucket))

    bucket_last = (timeline.where("_kind = 0")
                   .groupBy("pipeline_id", "_b")
                   .agg(F.max_by("_run", F.struct(F.col("_run.started"), F.col("_run.id"))).alias("_bucket_run")))
    buckets = timeline.select("pipeline_id", "_b").distinct()
    before = (Window.partitionBy("pipeline_id").orderBy("_b")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = (buckets.join(bucket_last, ["pipeline_id", "_b"], "left")
             .select("pipeline_id", "_b", F.last("_bucket_run", ignorenulls=True).over(before).alias("_carry")))
    hits = (timeline.where("_kind = 1")
            .join(carry, ["pipeline_id", "_b"], "left")
            .select("response_id", F.coalesce("_last_run", "_carry").alias("r"))
            .where(F.col("r").isNotNull())
            .groupBy("response_id")
            .agg(F.max_by("r", F.struct(F.col("r.started"), F.col("r.id"))).alias("r")))
    stamped = responses.select("response_id", "received_at").join(hits, "response_id", "left")
    open_then = F.col("r.finished").isNull() | (F.col("r.finished") > F.col("received_at"))
    return stamped.select(
        F.col("response_id").alias("landing_id"),
        F.col("received_at").alias("_landing_timestamp"),
        F.when(open_then, F.col("r.id")).alias("_run_id"))


def run_duration_stats(intervals: DataFrame) -> DataFrame:
    """Per pipeline: runs, open runs, and mean and maximum seconds of closed runs."""
    seconds = F.expr("timestampdiff(MICROSECOND, started, finished)") / F.lit(1_000_000.0)
    return intervals.groupBy("pipeline_id").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("finished").isNull()).alias("open_runs"),
        F.avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"))
