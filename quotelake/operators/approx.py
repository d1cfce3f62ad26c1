"""Per-group quantiles from sketches, and distinct counts.

Sketches merge on the map side, so a group of any size is summarised
without sorting or collecting its values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of 1/100000: well inside one percent of the group size,
# and exact ranks for groups smaller than that.
QUANTILE_ACCURACY = 100_000


def approx_quantiles(df: DataFrame, key: str, value: str, quantiles: Sequence[float],
                     out: str = "value", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per key and quantile ``q``: a value of ``value`` whose rank is near ``ceil(q * n)``.

    NULL values are ignored; values are ones that occur (no interpolation).
    """
    qs = list(quantiles)
    sketch = (df.where(F.col(value).isNotNull())
              .groupBy(key)
              .agg(F.percentile_approx(value, qs, accuracy).alias("_v")))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return (sketch.select(key, F.inline(pairs))
            .select(key, F.col("q").cast("double").alias("q"), F.col("v").alias(out)))


def distinct_values(df: DataFrame, key: str, value: str, out: str = "distinct_count") -> DataFrame:
    """Number of distinct non-NULL values of ``value`` per ``key``; keys without one are left out.

    Repeated pairs are dropped before and after the shuffle, which spreads the values of one key over
    all tasks, so a key that holds most rows is counted as fast as the others.
    """
    pairs = df.select(key, value).distinct()
    return pairs.groupBy(key).agg(F.count(value).alias(out)).where(F.col(out) > 0)
