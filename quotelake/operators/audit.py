"""Reports on what runs landed and promoted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.parsing import parse_bar_date
from quotelake.operators.bars import flatten_payload

MICROSECONDS_PER_DAY = 86_400_000_000


def run_lag_report(landed: DataFrame) -> DataFrame:
    """Per run, how many days the newest bar of each landed payload lies behind its arrival.

    Payloads without a dated bar count in ``payloads`` only. ``stalest_landing_id`` is the one furthest behind.
    """
    elements = flatten_payload(F.col("raw_data"))[1]
    newest = F.array_max(F.transform(elements, lambda e: parse_bar_date(e["date"]))).cast("timestamp_ntz")
    lag = F.timestamp_diff("MICROSECOND", F.col("newest"), F.col("_landing_timestamp")) / MICROSECONDS_PER_DAY
    return landed.select("_run_id", "landing_id", "_landing_timestamp", newest.alias("newest")).withColumn(
        "lag", lag).groupBy(F.col("_run_id").alias("run_id")).agg(
        F.count("*").alias("payloads"), F.count("lag").alias("dated"), F.min("lag").alias("min_lag_days"),
        F.avg("lag").alias("mean_lag_days"), F.max("lag").alias("max_lag_days"),
        F.max_by("landing_id", F.when(F.col("lag").isNotNull(), F.struct("lag", -F.col("landing_id")))).alias(
            "stalest_landing_id"))


def mark_orphans(ledger: DataFrame, responses: DataFrame) -> DataFrame:
    """Ledger rows with ``orphan``: whether no response has their landing id."""
    known = responses.select(F.col("response_id").alias("landing_id")).distinct().withColumn("_known", F.lit(True))
    return ledger.join(known, "landing_id", "left").withColumn("orphan", F.col("_known").isNull()).select(
        *ledger.columns, "orphan")


def orphans_per_run(marked: DataFrame) -> DataFrame:
    """Per run with orphans: its ledger rows, the orphans among them and their distinct hashes."""
    orphan = F.col("orphan")
    return marked.groupBy("run_id").agg(
        F.count("*").alias("promoted"), F.count_if(orphan).alias("orphans"),
        F.count_distinct(F.when(orphan, F.col("hash"))).alias("orphan_hashes")).where("orphans > 0")
