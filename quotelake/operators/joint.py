"""Groups of symbols that make large moves of their own on the same days.

A day's movers are sent once to each block of symbols that one of them is in. A task then looks for the groups
whose first symbol is in its block, and follows only groups that share enough days.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.peers import daily_returns
from quotelake.session import checkpoint_root

#: A move is large beyond so many times the symbol's usual one.
LARGE = 2
LEAST_DAYS = 8
BLOCK_SYMBOLS = 64


def large_moves(bars: DataFrame, large: float = LARGE) -> DataFrame:
    """(symbol, date) where a symbol's return lies unusually far from the median of all symbols on that day."""
    returns = daily_returns(bars)
    usual = returns.groupBy("date").agg(F.median("ret").alias("usual"))
    excess = returns.join(usual, "date").select("symbol", "date", (F.col("ret") - F.col("usual")).alias("excess"))
    spread = excess.groupBy("symbol").agg(F.sqrt(F.avg(F.col("excess") * F.col("excess"))).alias("spread"))
    return excess.join(spread, "symbol").where(F.abs("excess") > large * F.col("spread")).select("symbol", "date")


def largest_groups(days: np.ndarray, first: int, least: int = LEAST_DAYS) -> Iterator[tuple[list[int], int]]:
    """Groups that begin with row ``first``, share ``least`` days and aren't part of a larger such group.

    ``days`` has a row of packed bits for each symbol. Yields the rows of a group and its number of days.
    """
    open_ = [([first], days[first], np.arange(first + 1, len(days)))]
    while open_:
        group, shared, later = open_.pop()
        common = np.bitwise_count(days & shared).sum(1, dtype=np.int64)
        common[group] = 0
        later = later[common[later] >= least]
        always = np.flatnonzero(common == np.bitwise_count(shared).sum())
        if len(np.setdiff1d(always, later)):
            continue  # an earlier symbol could join every group from here on
        if len(always):
            open_.append((group + always.tolist(), shared, np.setdiff1d(later, always)))
        elif len(later):
            open_ += [(group + [row], shared & days[row], later[k + 1:]) for k, row in enumerate(later.tolist())]
        elif common.max(initial=0) < least and len(group) > 1:
            yield group, int(np.bitwise_count(shared).sum())


def joint_moves(bars: DataFrame, least: int = LEAST_DAYS, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """(symbols, size, days): groups of two or more symbols with at least ``least`` days on which all move largely.

    Only groups that aren't part of a larger one are listed. Names are joined by commas in the order of their code points.
    """
    checkpoint_root(bars.sparkSession)
    moves = large_moves(bars).checkpoint()
    often = moves.groupBy("symbol").count().where(F.col("count") >= least).select("symbol")
    blocks = max(1, -(-often.count() // block_symbols))
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).alias("block")
    daily = moves.join(often, "symbol").groupBy("date").agg(F.collect_list(F.struct("symbol", block)).alias("movers"))

    def search(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        movers = table["movers"].combine_chunks()
        names, row = np.unique(np.array(movers.flatten().field("symbol").to_pylist(), object), return_inverse=True)
        own = np.unique(row[movers.flatten().field("block").to_numpy() == key[0].as_py()])
        moved = np.zeros((len(names), len(movers)), bool)
        moved[row, np.repeat(np.arange(len(movers)), np.diff(movers.offsets.to_numpy()))] = True
        found = [x for first in own.tolist() for x in largest_groups(np.packbits(moved, 1), first, least)]
        return pa.table({"symbols": pa.array([",".join(names[sorted(group)]) for group, _ in found], pa.string()),
                         "size": pa.array([len(group) for group, _ in found], pa.int64()),
                         "days": pa.array([n for _, n in found], pa.int64())})

    return daily.withColumn("block", F.explode(F.array_distinct("movers.block"))).repartition(blocks, "block").groupBy(
        "block").applyInArrow(search, "symbols string, size bigint, days bigint")
