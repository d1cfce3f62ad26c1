"""Daily index per sector of the constituent lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.sources.constituents import symbol_sectors

UNCLASSIFIED = "Unclassified"
BASE_LEVEL = 100.0


def sector_index(bars: DataFrame, files: DataFrame) -> DataFrame:
    """Members, mean return and index level per sector and day; each symbol of a sector counts the same.

    A return is close / previous close - 1; bars where it can't be formed take no part. Symbols that no list gives
    a sector belong to ``Unclassified``. The level starts from 100 before the sector's first day. Returns are
    summed per sector and day before they are shuffled, and a sector's window holds one row per trading day.
    """
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("date")).cast("double")
    returns = bars.select("symbol", "date", F.try_divide(F.col("close").cast("double"), previous).alias("ratio")).where(
        "ratio IS NOT NULL")
    daily = (returns.join(symbol_sectors(files), "symbol", "left")
             .groupBy(F.coalesce("sector", F.lit(UNCLASSIFIED)).alias("sector"), "date")
             .agg(F.count("*").alias("members"), F.avg(F.col("ratio") - 1).alias("mean_return")))
    so_far = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("level", BASE_LEVEL * F.product(1 + F.col("mean_return")).over(so_far))
