"""Bars of longer periods, and one daily history from both providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = ("week", "month", "year")
VALUES = ("open", "high", "low", "close", "volume")


def period_bars(bars: DataFrame) -> DataFrame:
    """Weekly (from Monday), monthly and yearly bars per symbol.

    NULL values are passed over: ``open`` is the earliest one there is and ``close`` the latest. ``start`` is the
    period's first calendar day and ``bars`` counts all its daily bars.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "date").cast("timestamp_ntz").alias("start"))
                        for p in PERIODS])
    return bars.select("*", F.inline(periods)).groupBy("symbol", "period", "start").agg(
        F.expr("min_by(open, date) FILTER (WHERE open IS NOT NULL)").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.expr("max_by(close, date) FILTER (WHERE close IS NOT NULL)").alias("close"),
        F.sum(F.col("volume").cast("decimal(38,0)")).cast("decimal(38,0)").alias("volume"), F.count("*").alias("bars"))


def merge_providers(bars: DataFrame, series: DataFrame) -> DataFrame:
    """One row per symbol and day of either provider: the values of ``bars``, gaps filled from ``series``.

    ``series`` may hold a day several times; the row of the latest response (``received_at``, then
    ``response_id``) counts. ``filled`` names the columns that came from it.
    """
    latest = series.where("date IS NOT NULL").groupBy("symbol", "date").agg(
        F.max_by(F.struct(*VALUES), F.struct("received_at", "response_id")).alias("s"))
    both = bars.select("symbol", "date", F.struct(*[
        F.col(c).cast("bigint" if c == "volume" else "double").alias(c) for c in VALUES]).alias("b")).join(
        latest, ["symbol", "date"], "full")
    from_series = F.array(*[F.when(F.col(f"b.{c}").isNull() & F.col(f"s.{c}").isNotNull(), c) for c in VALUES])
    return both.select("symbol", "date", *[F.coalesce(f"b.{c}", f"s.{c}").alias(c) for c in VALUES],
                       F.array_compact(from_series).alias("filled"))
