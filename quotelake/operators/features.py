"""Per-bar price measures, 14-row moving means and a rolling 14-row linear trend.

Every window is partitioned by symbol and ordered by date, so all of them
share one shuffle and one sort. A symbol's deduplicated history holds one
bar per trading day, so a window partition is bounded by the length of the
date range (about 2,520 bars for ten years), however large the data grows.

Prices stay ``decimal`` until the final ratios, so band limits such as
``relative_oc = 0.01`` are hit exactly. Sliding aggregates run on
primitive values (whole millionths, doubles) to stay off arbitrary
precision arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.bars import BAR_COLUMNS

FRAME_ROWS = 14

FEATURE_COLUMNS = (
    "olhc4", "oc_delta", "hl_delta", "relative_oc", "relative_hl", "ma_vol_14",
    "ma_olhc_14", "x", "slope_olhc_14", "intercept_olhc_14", "phi_slope_olhc_14",
)


def series_window(key: str = "symbol", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def typical_price_of(open_: Column, high: Column, low: Column, close: Column) -> Column:
    """Exact mean of the four prices as ``decimal(17,6)``; NULL if any is NULL."""
    return ((open_ + high + low + close) * F.lit(0.25).cast("decimal(2,2)")).cast("decimal(17,6)")


def with_price_measures(bars: DataFrame) -> DataFrame:
    """Add ``olhc4``, ``oc_delta``, ``hl_delta`` and the exact decimal ratios.

    ``relative_oc`` and ``relative_hl`` stay decimal here so that state bands
    compare exactly; ``trend_features`` gives them as double. A ratio is
    NULL when ``olhc4`` is 0 or NULL. A positive ``relative_oc`` is a day on
    which the price fell (open above close).
    """
    olhc4 = typical_price_of(F.col("open"), F.col("high"), F.col("low"), F.col("close"))
    return (bars
            .withColumn("olhc4", olhc4)
            .withColumn("oc_delta", (F.col("open") - F.col("close")).cast("decimal(14,4)"))
            .withColumn("hl_delta", (F.col("high") - F.col("low")).cast("decimal(14,4)"))
            .withColumn("relative_oc", F.try_divide("oc_delta", "olhc4"))
            .withColumn("relative_hl", F.try_divide("hl_delta", "olhc4")))


def with_bar_index(bars: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Add ``x``: 1 for the symbol's earliest bar, counting up without gaps."""
    return bars.withColumn("x", F.row_number().over(series_window(key, order)).cast("bigint"))


def with_moving_means(bars: DataFrame, frame: int = FRAME_ROWS, key: str = "symbol",
                      order: str = "date") -> DataFrame:
    """Add ``ma_vol_14`` and ``ma_olhc_14``: means of the non-NULL values over the bar
    and up to ``frame - 1`` preceding bars (rows, not days).

    The price mean is summed in whole millionths (``olhc4`` has six
    decimals), which keeps the sliding sum on primitive values.
    """
    w = series_window(key, order).rowsBetween(-(frame - 1), 0)
    units = (F.col("olhc4") * F.lit(1_000_000)).cast("bigint")
    return (bars
            .withColumn("ma_vol_14", F.avg("volume").over(w))
            .withColumn("ma_olhc_14", F.avg(units).over(w) / F.lit(1_000_000.0)))


def with_rolling_trend(bars: DataFrame, frame: int = FRAME_ROWS, key: str = "symbol",
                       order: str = "date") -> DataFrame:
    """Add the least-squares fit ``olhc4 = slope * x + intercept`` over the frame.

    Only frame rows with ``olhc4`` not NULL take part; fewer than two give
    NULL. ``x`` must already be present (``with_bar_index``); it is not
    restarted per frame, so the intercept is the fit at ``x = 0``. The fit
    uses Spark's co-moment aggregates in double precision.
    """
    w = series_window(key, order).rowsBetween(-(frame - 1), 0)
    y = F.col("olhc4").cast("double")
    x = F.col("x").cast("double")
    return (bars
            .withColumn("slope_olhc_14", F.regr_slope(y, x).over(w))
            .withColumn("intercept_olhc_14", F.regr_intercept(y, x).over(w))
            .withColumn("phi_slope_olhc_14", F.atan("slope_olhc_14")))


def trend_features(bars: DataFrame, frame: int = FRAME_ROWS, key: str = "symbol",
                   order: str = "date") -> DataFrame:
    """The bars' seven columns and the eleven trend features, one row per bar.

    Column order: symbol, date, open, high, low, close, volume, olhc4,
    oc_delta, hl_delta, relative_oc, relative_hl, ma_vol_14, ma_olhc_14, x,
    slope_olhc_14, intercept_olhc_14, phi_slope_olhc_14. An ``N/A`` volume
    was cleansed to 0 and counts in the mean.
    """
    df = with_price_measures(bars.select(*BAR_COLUMNS))
    df = with_bar_index(df, key, order)
    df = with_moving_means(df, frame, key, order)
    df = with_rolling_trend(df, frame, key, order)
    return df.select(
        *BAR_COLUMNS, "olhc4", "oc_delta", "hl_delta",
        F.col("relative_oc").cast("double").alias("relative_oc"),
        F.col("relative_hl").cast("double").alias("relative_hl"),
        "ma_vol_14", "ma_olhc_14", "x", "slope_olhc_14", "intercept_olhc_14", "phi_slope_olhc_14")


def trend_forecast_error(features: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """How well each bar's trend line predicts the next bar's ``olhc4``, per symbol.

    forecast = slope * (x + 1) + intercept; error = next olhc4 - forecast.
    Pairs with a NULL forecast or NULL next ``olhc4`` are skipped.
    """
    w = series_window(key, order)
    forecast = F.col("slope_olhc_14") * (F.col("x") + 1) + F.col("intercept_olhc_14")
    pairs = (features
             .select(key, order, forecast.alias("forecast"),
                     F.lead(F.col("olhc4").cast("double")).over(w).alias("next_olhc4"))
             .where(F.col("forecast").isNotNull() & F.col("next_olhc4").isNotNull())
             .withColumn("error", F.col("next_olhc4") - F.col("forecast")))
    return pairs.groupBy(key).agg(
        F.count("*").alias("pairs"),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"))


def rolling_volatility(bars: DataFrame, frame: int = FRAME_ROWS, key: str = "symbol",
                       order: str = "date") -> DataFrame:
    """Close-to-close return and the rolling spread of returns and relative moves.

    ``close_return`` = close / previous close - 1 (NULL for the first bar or
    a NULL or zero previous close). ``vol_return_14`` and
    ``vol_relative_oc_14`` are sample standard deviations over the bar and up
    to ``frame - 1`` preceding bars, of the non-NULL values; NULL with fewer
    than two.
    """
    w = series_window(key, order)
    frame_w = w.rowsBetween(-(frame - 1), 0)
    measured = with_price_measures(bars.select(*BAR_COLUMNS))
    ret = (F.try_divide(F.col("close"), F.lag("close").over(w)) - F.lit(1)).cast("double")
    with_ret = measured.select(key, order, ret.alias("close_return"),
                               F.col("relative_oc").cast("double").alias("_rel"))
    return with_ret.select(
        key, order, "close_return",
        F.stddev_samp("close_return").over(frame_w).alias("vol_return_14"),
        F.stddev_samp("_rel").over(frame_w).alias("vol_relative_oc_14"))
