"""Data-quality checks that report violations instead of failing a write.

Parquet enforces no constraints, so not-null, unique-key and foreign-key
rules, and the sanity rules of bars, are checked as queries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``failures`` (NULLs) and ``checked`` (all rows), in one pass."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    counted = df.agg(F.count("*").alias("_checked"), *aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counted.select(
        F.expr(f"stack({len(columns)}, {stack}) as (column, failures)"),
        F.col("_checked").alias("checked"))


def duplicate_keys(df: DataFrame, table_name: str, key_columns: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows; NULL keys are not checked.

    A composite key is written as its parts joined with ``|``.
    """
    present = F.lit(True)
    for c in key_columns:
        present = present & F.col(c).isNotNull()
    key_text = (F.col(key_columns[0]).cast("string") if len(key_columns) == 1
                else F.concat_ws("|", *[F.col(c).cast("string") for c in key_columns]))
    return (df.where(present)
            .groupBy(key_text.alias("key_value"))
            .agg(F.count("*").alias("occurrences"))
            .where("occurrences >= 2")
            .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences"))


def orphans(child: DataFrame, child_name: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL child references absent from the parent, with the number of child rows."""
    refs = (child.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows")))
    keys = parent.select(F.col(parent_key).alias("value")).where(F.col("value").isNotNull())
    return (refs.join(keys, "value", "left_anti")
            .select(F.lit(child_name).alias("child"), F.col("value").cast("bigint").alias("value"), "rows"))


def ohlc_violations(bars: DataFrame) -> DataFrame:
    """Bars whose four prices contradict each other: low <= open, close <= high, and low > 0."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    complete = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    sane = (lo <= o) & (o <= h) & (lo <= c) & (c <= h) & (lo > 0)
    return bars.where(complete & ~sane).select("symbol", "date", "open", "high", "low", "close")


def weekdays_between(start, end):
    """Monday-to-Friday dates strictly between two midnights, without a holiday calendar."""
    d0 = F.to_date(start)
    d1 = F.to_date(end)
    # Days since a Monday, so that weekday = days % 7 with 0 = Monday.
    epoch_monday = F.lit("1970-01-05").cast("date")

    def weekdays_before(d):
        days = F.datediff(d, epoch_monday)
        weeks = F.floor(days / 7)
        rest = days - weeks * 7
        return weeks * 5 + F.least(rest, F.lit(5))

    inside = weekdays_before(d1) - weekdays_before(F.date_add(d0, 1))
    return F.greatest(inside, F.lit(0)).cast("int")


def history_gaps(bars: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Consecutive bars of a symbol with one or more weekdays missing between them."""
    w = Window.partitionBy(key).orderBy(order)
    pairs = bars.select(key, F.lag(order).over(w).alias("prev_date"), F.col(order).alias("date"))
    return (pairs.where(F.col("prev_date").isNotNull())
            .withColumn("missing_weekdays", weekdays_between(F.col("prev_date"), F.col("date")))
            .where("missing_weekdays >= 1"))


def symbol_coverage(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Listed symbols against symbols with bars, with each one's bar count and span."""
    spans = bars.groupBy("symbol").agg(F.count("*").alias("bars"), F.min("date").alias("first_date"),
                                       F.max("date").alias("last_date"))
    listed = universe.select("symbol", F.lit(True).alias("listed"))
    return (listed.join(spans, "symbol", "full")
            .select("symbol", F.coalesce("listed", F.lit(False)).alias("listed"),
                    F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"), "first_date", "last_date"))
