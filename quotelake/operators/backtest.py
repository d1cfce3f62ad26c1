"""The rolling trend as a trading rule, against always holding the symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.features import FRAME_ROWS, series_window


def rising_trend(frame: int = FRAME_ROWS) -> Column:
    """Whether the least-squares line through the frame's typical prices rises, judged exactly.

    A slope in double precision can miss 0 on a flat price by a rounding error. Its sign is that of
    n * sum(x * y) - sum(x) * sum(y), which whole numbers give exactly; needs ``x`` and ``olhc4``.
    """
    w = series_window().rowsBetween(-(frame - 1), 0)
    y = (F.col("olhc4") * 1_000_000).cast("decimal(18,0)")
    x = F.when(y.isNotNull(), F.col("x")).cast("decimal(10,0)")
    total = lambda value: F.sum(value).over(w).cast("decimal(38,0)")
    return F.coalesce(F.count(y).over(w).cast("decimal(3,0)") * total(x * y).cast("decimal(34,0)")
                      > total(x).cast("decimal(14,0)") * total(y).cast("decimal(22,0)"), F.lit(False))


def trend_backtest(indexed: DataFrame) -> DataFrame:
    """Per symbol, the growth of always holding it and of holding it only after a rising trend.

    ``indexed`` are bars with ``olhc4`` and ``x``. Bars whose close isn't above 0 are skipped. A day is held
    if the trend of the bar before it rises. ``max_drawdown`` is the greatest fall of the rule's value below
    its highest so far, as a share of that. There are no trading costs.
    """
    w = series_window()
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    used = indexed.withColumn("rising", rising_trend()).where("close > 0").select(
        "symbol", "date", F.lag("rising").over(w).alias("held"),
        (F.ln(F.col("close").cast("double")) - F.ln(F.lag("close").over(w).cast("double"))).alias("growth"))
    days = used.where("held IS NOT NULL").withColumn(
        "kept", F.when(F.col("held"), F.col("growth")).otherwise(0.0)).withColumn(
        "value", F.sum("kept").over(so_far))
    fall = F.col("value") - F.greatest(F.max("value").over(so_far), F.lit(0.0))
    return days.withColumn("fall", fall).groupBy("symbol").agg(
        F.count("*").alias("days"), F.count_if("held").alias("days_held"),
        F.exp(F.sum("growth")).alias("hold_growth"), F.exp(F.sum("kept")).alias("rule_growth"),
        (1 - F.exp(F.min("fall"))).alias("max_drawdown"))
