"""Runs of one object that were open at the same time, and bursts in which responses arrived.

Overlaps are counted, not listed: another run overlaps unless it ended before this one started or started after
this one ended. So each run needs only running totals at its two ends, however many runs it overlaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.runs import owners, time_buckets

#: Responses at most so many hours apart belong to one burst.
BURST_HOURS = 6


def running_totals(rows: DataFrame, key: str, time: str, **values: Column) -> DataFrame:
    """Add for each of ``values`` its total over all rows of the key up to and with this row's time.

    Needs one row per key and time. Totals run within an hour and are carried from hour to hour, so a key with
    many rows is spread over many tasks.
    """
    named = time_buckets(rows.withColumns(values), time)
    hour = named.groupBy(key, "_b").agg(*[F.sum(c).alias(f"_{c}") for c in values])
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = hour.select(key, "_b", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in values])
    inside = Window.partitionBy(key, "_b").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return named.join(carried, [key, "_b"]).withColumns(
        {c: F.col(f"_{c}") + F.sum(c).over(inside) for c in values}).drop("_b", *[f"_{c}" for c in values])


def overlapping_runs(responses: DataFrame, objects: DataFrame, runs: DataFrame) -> DataFrame:
    """(object_key, run_id, overlaps, shared_responses) for each run that overlaps another run of its object.

    A run is open from ``started`` up to ``finished``, without end if that is NULL, and never if it has no start or
    doesn't finish after it. ``shared_responses`` arrived for the object while this run and another one were open.
    """
    opened = runs.where("started IS NOT NULL AND (finished IS NULL OR finished > started)").join(
        F.broadcast(owners(objects)), "pipeline_id").select("object_key", F.col("id").alias("run_id"), "started", "finished")
    event = lambda rows, time, kind: rows.where(F.col(time).isNotNull()).select(
        "object_key", F.col(time).alias("at"), *[F.lit(int(kind == k)).alias(k) for k in ("begun", "ended", "arrived")])
    arrivals = responses.select(F.lower("object_name").alias("object_key"), "received_at")
    moments = event(opened, "started", "begun").unionByName(event(opened, "finished", "ended")).unionByName(
        event(arrivals, "received_at", "arrived")).groupBy("object_key", "at").agg(
        *[F.sum(k).alias(k) for k in ("begun", "ended", "arrived")])
    counted = running_totals(moments, "object_key", "at", all_begun=F.col("begun"), all_ended=F.col("ended"))
    shared = F.when(F.col("all_begun") - F.col("all_ended") >= 2, F.col("arrived")).otherwise(0)
    # Up to a moment itself: runs that ended; before it: runs that started and shared responses.
    totals = running_totals(counted.withColumn("shared", shared), "object_key", "at", all_shared=F.col("shared")).select(
        "object_key", "at", "all_ended", (F.col("all_begun") - F.col("begun")).alias("begun_before"),
        (F.col("all_shared") - F.col("shared")).alias("shared_before"), "begun", "shared")
    whole = totals.groupBy("object_key").agg(F.sum("begun").alias("runs"), F.sum("shared").alias("all_shared"))
    at_start = totals.select("object_key", F.col("at").alias("started"), "all_ended", F.col("shared_before").alias("from_shared"))
    at_end = totals.select("object_key", F.col("at").alias("finished"), "begun_before", F.col("shared_before").alias("to_shared"))
    return opened.join(at_start, ["object_key", "started"]).join(at_end, ["object_key", "finished"], "left").join(
        F.broadcast(whole), "object_key").select(
        "object_key", "run_id", (F.coalesce("begun_before", "runs") - F.col("all_ended") - 1).alias("overlaps"),
        (F.coalesce("to_shared", "all_shared") - F.col("from_shared")).alias("shared_responses")).where("overlaps > 0")


def arrivals(stamped: DataFrame, hours: int = BURST_HOURS) -> DataFrame:
    """Responses of (object_key, received_at, _run_id) summed up over stretches of ``hours``.

    Responses of one stretch always belong to one burst, so these sums are all that is needed to find bursts.
    """
    return time_buckets(stamped, "received_at", hours * 3600).groupBy("object_key", F.col("_b").alias("stretch")).agg(
        F.min("received_at").alias("started"), F.max("received_at").alias("ended"), F.count("*").alias("responses"),
        F.count_if(F.col("_run_id").isNull()).alias("without_run"))


def bursts(summed: DataFrame, hours: int = BURST_HOURS) -> DataFrame:
    """(object_key, started, ended, responses, without_run): runs of responses at most ``hours`` apart.

    Takes rows of ``arrivals``, any number for each stretch. An object has at most 24 / ``hours`` stretches a day.
    """
    totals = [F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("responses").alias("responses"),
              F.sum("without_run").alias("without_run")]
    in_order = Window.partitionBy("object_key").orderBy("stretch")
    new = F.coalesce(F.col("started") > F.lag("ended").over(in_order) + F.make_dt_interval(hours=F.lit(hours)), F.lit(True))
    return summed.groupBy("object_key", "stretch").agg(*totals).withColumn("new", new).withColumn(
        "burst", F.count_if("new").over(in_order)).groupBy("object_key", "burst").agg(*totals).drop("burst")
