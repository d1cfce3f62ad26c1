"""Keyed bar tables merged from newly received responses.

A bar table keeps, per ``(symbol, date)``, the row of the greatest ``response_id`` (then the lowest position), so
merges commute: arrival order and repeated merges do not change the result. Each batch of responses is therefore
stored as an ordinary partition of its own, and nothing written earlier is touched. A batch that is written again
after a stop replaces its own partition. Reading takes the latest row of each key.

Within a batch, bars are split by a hash of their symbol (``part``), so that some symbols' bars can be read alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators import bars as B
from quotelake.plans import storage

KEYED_SCHEMA = ("symbol string, date timestamp_ntz, response_id bigint, position int, open decimal(13,4), "
                "high decimal(13,4), low decimal(13,4), close decimal(13,4), volume bigint, batch int, part int")
KEYED_COLUMNS = ("symbol", "date", "response_id", "position", "open", "high", "low", "close", "volume")
VALUE_COLUMNS = ("open", "high", "low", "close", "volume")
PARTS = 64


def keyed_bars(cleansed: DataFrame) -> DataFrame:
    """Latest row per ``(symbol, date)``, keeping ``response_id`` and ``position`` for later merges."""
    w = Window.partitionBy("symbol", "date").orderBy(F.col("response_id").desc(), F.col("position").asc())
    return (cleansed.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
            .withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
            .select(*KEYED_COLUMNS))


def part_of(symbol: str = "symbol") -> Column:
    return F.pmod(F.xxhash64(symbol), F.lit(PARTS)).cast("int")


def merge_bars(cleansed: DataFrame, path: str, batch: int) -> None:
    """Merge cleansed bars into the table at ``path`` as batch number ``batch``."""
    # Rebalancing splits a large part over several tasks, so their number has no ceiling.
    parts = keyed_bars(cleansed).withColumn("part", part_of()).hint("rebalance", "part")
    storage.write_batch(parts, path, batch, ("part",))


def merged_bars(spark: SparkSession, path: str, where: str = "true") -> DataFrame:
    """The table's current bars, optionally only from rows that meet ``where`` (on ``batch`` or ``part``)."""
    return keyed_bars(storage.read_table(spark, path, KEYED_SCHEMA).where(where))


def change_report(initial: DataFrame, final: DataFrame) -> DataFrame:
    """Final rows with ``change``: inserted, updated (any value differs, NULL equal NULL) or unchanged."""
    old = initial.select("symbol", "date", *[F.col(c).alias(f"_old_{c}") for c in VALUE_COLUMNS],
                         F.lit(True).alias("_was"))
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = (F.when(F.col("_was").isNull(), F.lit("inserted"))
              .when(~same, F.lit("updated")).otherwise(F.lit("unchanged")))
    return (final.join(old, ["symbol", "date"], "left")
            .select(*B.BAR_COLUMNS, change.alias("change")))


def upsert_daily_bars(cleansed_before: DataFrame, cleansed_after: DataFrame, table_path: str) -> DataFrame:
    """Write the initial bars table, merge the later responses into it and report each row's change.

    Merging the same responses again yields the same rows. How many bars each change counts is written to
    ``<table_path>_counts`` (``change``, ``bars``).
    """
    spark = cleansed_before.sparkSession
    merge_bars(cleansed_before, table_path, 0)
    merge_bars(cleansed_after, table_path, 1)
    storage.overwrite(change_report(merged_bars(spark, table_path, "batch = 0"), merged_bars(spark, table_path)),
                      f"{table_path}_changes")
    report = spark.read.parquet(f"{table_path}_changes")
    storage.overwrite(report.groupBy("change").agg(F.count("*").alias("bars")), f"{table_path}_counts")
    return report
