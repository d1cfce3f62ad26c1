"""Whether a symbol's next state depends on its current one at all; if not, a transition matrix can't forecast."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.session import checkpoint_root


def chi_squared_tail(value: float, freedom: int) -> float:
    """Probability that a chi-squared variable with whole ``freedom`` is at least ``value``; 1 if freedom is 0.

    For whole degrees of freedom the tail is a finite sum of positive terms.
    """
    if freedom == 0 or value <= 0:
        return 1.0
    half = value / 2
    odd = freedom % 2
    terms = (math.exp(k * math.log(half) - half - math.lgamma(k + 1))
             for k in (i + odd / 2 for i in range(freedom // 2)))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if odd else 0.0))


@F.pandas_udf(T.DoubleType())
def _tail(value: pd.Series, freedom: pd.Series) -> pd.Series:
    return pd.Series([chi_squared_tail(v, int(k)) for v, k in zip(value, freedom)], dtype=float)


def with_q_values(tests: DataFrame, p: str = "p_value", q: str = "q_value") -> DataFrame:
    """Add Benjamini-Hochberg values: the least false-discovery rate at which each test would be reported.

    Equal p values get equal q values. The places in the order of p come from counts per narrow range of p, at
    most some 330,000 ranges whatever the number of tests, so no task sorts all tests. ``tests`` is read several
    times and should be stored.
    """
    # A p value of 0 has no logarithm and comes first.
    part = F.coalesce(F.floor(1000 * F.log10(p)), F.lit(-1_000_000))
    sizes = tests.groupBy(p).agg(F.count("*").alias("n")).withColumn("part", part)
    parts = Window.orderBy("part")
    before = sizes.groupBy("part").agg(F.sum("n").alias("size")).select(
        "part", (F.sum("size").over(parts) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("all"))
    place = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy(p))
    placed = sizes.join(before, "part").withColumn("rate", F.col("all") * F.col(p) / place)
    later = placed.groupBy("part").agg(F.min("rate").alias("least")).select(
        "part", F.min("least").over(Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)).alias("later"))
    here = F.min("rate").over(Window.partitionBy("part").orderBy(F.desc(p)))
    values = placed.withColumn("here", here).join(later, "part").select(p, F.least(F.lit(1.0), "here", "later").alias(q))
    return tests.join(values, p).select(*tests.columns, q)


def markov_dependence_test(counts: DataFrame) -> DataFrame:
    """Likelihood-ratio test per symbol that the next state is independent of the current one.

    ``counts`` are the transition counts. ``q_value`` corrects for testing all symbols at once. A symbol that
    shows only one current or one next state has no freedom and the p value 1.
    """
    n = F.col("count_per_event_tuple")
    arriving = F.sum(n).over(Window.partitionBy("symbol", "next_event"))
    # Products of counts are taken as doubles, which can't overflow.
    excess = n * F.log(n.cast("double") * F.col("count_per_symbol") / (F.col("count_per_event").cast("double") * F.col("arriving")))
    per_symbol = counts.withColumn("arriving", arriving).groupBy("symbol").agg(
        F.sum(n).alias("transitions"),
        # Rounding can take the statistic of independent states just below 0.
        F.greatest(F.lit(0.0), 2 * F.sum(excess)).alias("statistic"),
        ((F.count_distinct("event") - 1) * (F.count_distinct("next_event") - 1)).alias("freedom"))
    checkpoint_root(counts.sparkSession)
    return with_q_values(per_symbol.withColumn("p_value", _tail("statistic", "freedom")).checkpoint())
