"""Symbol lists that drive the downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The keys read of each constituent entry; others are ignored.
CONSTITUENT_ARRAY = "array<struct<Symbol:string>>"
SECTOR_ARRAY = "array<struct<Symbol:string, Sector:string>>"


def _symbol(text: Column) -> Column:
    return F.upper(F.regexp_replace(text, r"^\s+|\s+$", ""))


def symbol_universe(files: DataFrame) -> DataFrame:
    """Distinct symbols named in the lists, trimmed and upper-cased, with the number of files naming each.

    Missing, null or empty symbols are dropped; repeated entries in one file count once.
    """
    entries = files.select("file_id", F.explode(F.from_json("body", CONSTITUENT_ARRAY)).alias("e"))
    symbols = entries.select("file_id", _symbol(F.col("e.Symbol")).alias("symbol"))
    return (symbols.where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
            .groupBy("symbol").agg(F.count_distinct("file_id").alias("files")))


def read_symbol_file(spark, path: str) -> DataFrame:
    """Read a JSON array file of constituents (one or many files) as ``symbol`` rows."""
    raw = spark.read.text(path, wholetext=True).select(
        F.monotonically_increasing_id().alias("file_id"), F.col("value").alias("body"))
    return symbol_universe(raw)


def symbol_sectors(files: DataFrame) -> DataFrame:
    """(symbol, sector) from the newest list that gives the symbol a sector; within a list the first entry counts.

    Symbols are trimmed and upper-cased as in ``symbol_universe``; sectors stay as written.
    """
    entries = files.select("loaded_at", "file_id", F.posexplode(F.from_json("body", SECTOR_ARRAY)).alias("place", "e"))
    newest = F.struct("loaded_at", "file_id", -F.col("place"))
    return (entries.select(_symbol(F.col("e.Symbol")).alias("symbol"), F.col("e.Sector").alias("sector"), newest.alias("newest"))
            .where("symbol <> '' AND sector IS NOT NULL")
            .groupBy("symbol").agg(F.max_by("sector", "newest").alias("sector")))
