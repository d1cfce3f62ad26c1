"""Bar history scoped like a download request, and cross-provider reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import checkpoint_root

# Request parameters of the bar provider's history download.
HISTORY_FROM = "2014-02-10"
HISTORY_TO = "2024-02-10"
HISTORY_LIMIT = 9999


def scope_history(bars: DataFrame, symbols: DataFrame, date_from: str = HISTORY_FROM,
                  date_to: str = HISTORY_TO, limit: int = HISTORY_LIMIT) -> DataFrame:
    """Bars of listed symbols within ``[date_from, date_to]``, the newest ``limit`` per symbol.

    A symbol holds at most one bar per day, so the per-symbol top-k runs
    over a partition bounded by the date range.
    """
    lo = F.lit(date_from).cast("timestamp_ntz")
    hi = F.lit(date_to).cast("timestamp_ntz")
    scoped = (bars.join(symbols.select("symbol"), "symbol", "left_semi")
              .where(F.col("date").between(lo, hi)))
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    return scoped.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= limit).drop("_rank")


def latest_series_close(series: DataFrame) -> DataFrame:
    """Per (symbol, date) with a close: the close of the latest response (received_at, then id)."""
    best = F.max_by("close", F.struct("received_at", "response_id"))
    return (series.where(F.col("close").isNotNull())
            .groupBy("symbol", "date").agg(best.alias("close")))


def provider_reconciliation(bars: DataFrame, series_closes: DataFrame) -> DataFrame:
    """Closing prices of both providers for the same symbol and day, and their difference."""
    a = bars.where(F.col("close").isNotNull()).select("symbol", "date", F.col("close").alias("close_a"))
    b = series_closes.select("symbol", "date", F.col("close").alias("close_b"))
    return (a.join(b, ["symbol", "date"])
            .withColumn("diff", F.col("close_b") - F.col("close_a").cast("double")))


def provider_coverage_gaps(bars: DataFrame, series: DataFrame) -> DataFrame:
    """Days that only one provider has, for symbols both providers carry.

    ``present_in`` is ``bars_only`` or ``series_only``. Symbols compare
    exactly; a day counts for the series provider when any response holds it.
    """
    a = bars.select("symbol", "date").distinct().withColumn("_a", F.lit(True))
    b = series.where(F.col("date").isNotNull()).select("symbol", "date").distinct().withColumn("_b", F.lit(True))
    common = a.select("symbol").distinct().join(b.select("symbol").distinct(), "symbol")
    both = (a.join(common, "symbol", "left_semi")
            .join(b.join(common, "symbol", "left_semi"), ["symbol", "date"], "full"))
    present = F.when(F.col("_b").isNull(), F.lit("bars_only")).when(F.col("_a").isNull(), F.lit("series_only"))
    return both.select("symbol", "date", present.alias("present_in")).where(F.col("present_in").isNotNull())


def download_plan(bars: DataFrame, symbols: DataFrame, date_from: str = HISTORY_FROM,
                  date_to: str = HISTORY_TO) -> DataFrame:
    """The stretches of market days that each listed symbol lacks: what the next download has to request.

    ``bars`` needs only ``symbol`` and ``date`` and may repeat them. A market day is a date in the range on
    which any symbol has a bar, so weekends and holidays never split a stretch. Every symbol is given a bar
    before and one after the range; what lies between two neighbouring bars of a symbol is then a stretch.
    """
    checkpoint_root(bars.sparkSession)
    lo, hi = (F.lit(d).cast("timestamp_ntz") for d in (date_from, date_to))
    edges = F.array(*[F.lit(d).cast("timestamp_ntz") for d in ("0001-01-01", "9999-12-31")])
    held = (bars.where(F.col("symbol").isNotNull() & F.col("date").between(lo, hi))
            .select("symbol", "date").distinct().checkpoint())
    edge_rows = symbols.select("symbol").distinct().select("symbol", F.explode(edges).alias("date"))
    # One row per calendar day of the range at most, so neither the window nor the broadcast grows with the data.
    calendar = Window.orderBy("date")
    days = held.select("date").union(edge_rows.select("date")).distinct().select(
        "date", F.row_number().over(calendar).alias("n"),
        F.lag("date").over(calendar).alias("day_before"), F.lead("date").over(calendar).alias("day_after"))
    listed = held.join(symbols.select("symbol"), "symbol", "left_semi").union(edge_rows)
    w = Window.partitionBy("symbol").orderBy("n")
    return (listed.join(F.broadcast(days), "date")
            .select("symbol", F.lag("day_after").over(w).alias("from_date"), F.col("day_before").alias("to_date"),
                    (F.col("n") - F.lag("n").over(w) - 1).cast("bigint").alias("days"))
            .where("days > 0"))
