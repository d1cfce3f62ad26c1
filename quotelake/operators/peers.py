"""Symbols whose daily returns move together.

Symbols are dealt into blocks of about two thousand, and each task compares two blocks by matrix products. A
symbol's returns are thus sent once for each block, not once for each other symbol, and a task holds at most two blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.features import series_window
from quotelake.session import checkpoint_root

PEERS = 5
LEAST_DAYS = 60
# A task holds two blocks: of at most so many symbols, and of about so many returns (ten years of each).
BLOCK_SYMBOLS = 2048
BLOCK_RETURNS = BLOCK_SYMBOLS * 2520
ROWS_AT_ONCE = 256
DECIMALS = 6
# Below this share of variance in the mean square of returns, sums over them are too coarse.
LEAST_SPREAD = 1e-3


def daily_returns(bars: DataFrame) -> DataFrame:
    """(symbol, date, ret): close / previous close - 1, where both exist and the previous one isn't 0."""
    change = F.try_divide(F.col("close"), F.lag("close").over(series_window())) - F.lit(1)
    return bars.select("symbol", "date", change.cast("double").alias("ret")).where("ret IS NOT NULL")


def correlations(own: np.ndarray, others: np.ndarray, least_days: int = LEAST_DAYS) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of one series with each row of ``others``, and the days they share.

    NaN marks a day without a return. A pair with fewer than ``least_days``, or a side that doesn't vary
    over the shared days, has the correlation NaN.
    """
    shared = ~np.isnan(own) & ~np.isnan(others)
    days = shared.sum(1)
    usable = days >= max(1, least_days)
    out = np.full(len(others), np.nan)
    shared, n = shared[usable], days[usable][:, None]
    sides = []
    for side in (np.broadcast_to(own, shared.shape), others[usable]):
        varies = np.where(shared, side, -np.inf).max(1, initial=-np.inf) > np.where(shared, side, np.inf).min(1, initial=np.inf)
        zeroed = np.where(shared, side, 0)
        away = np.where(shared, zeroed - zeroed.sum(1, keepdims=True) / n, 0)
        sides.append((away, np.where(varies, (away * away).sum(1), np.nan)))
    (a, aa), (b, bb) = sides
    out[usable] = (a * b).sum(1) / (np.sqrt(aa) * np.sqrt(bb))
    return out, days


def block_correlations(left: np.ndarray, right: np.ndarray, least_days: int = LEAST_DAYS) -> tuple[np.ndarray, np.ndarray]:
    """``correlations`` of every row of ``left`` with every row of ``right``, by matrix products.

    The sums behind a correlation lose digits where returns hardly vary against their own size. Such pairs are
    computed one by one, from the returns less their mean.
    """
    def parts(side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        known = ~np.isnan(side)
        zeroed = np.where(known, side, 0)
        return known.astype(float), zeroed, zeroed * zeroed

    close, days = np.full((len(left), len(right)), np.nan), np.zeros((len(left), len(right)), np.int64)
    has_b, b, bb = (part.T for part in parts(right))
    for start in range(0, len(left), ROWS_AT_ONCE):
        some = left[start:start + ROWS_AT_ONCE]
        has_a, a, aa = parts(some)
        n = has_a @ has_b
        days[start:start + len(some)] = n
        usable, n = n >= max(1, least_days), np.maximum(n, 1)
        sum_a, sum_b, size_a, size_b = a @ has_b, has_a @ b, aa @ has_b, has_a @ bb
        spread_a, spread_b = size_a - sum_a * sum_a / n, size_b - sum_b * sum_b / n
        precise = usable & (spread_a > LEAST_SPREAD * size_a) & (spread_b > LEAST_SPREAD * size_b)
        np.divide(a @ b - sum_a * sum_b / n, np.sqrt(np.abs(spread_a)) * np.sqrt(np.abs(spread_b)),
                  out=close[start:start + len(some)], where=precise)
        # Returns that are all zero don't vary.
        unsure = usable & ~precise & (size_a > 0) & (size_b > 0)
        for row in np.flatnonzero(unsure.any(1)):
            close[start + row, unsure[row]] = correlations(some[row], right[unsure[row]], least_days)[0]
    return close, days


def _closest(close: np.ndarray, peers: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``peers`` greatest correlations, ties to the first column."""
    left = np.round(close, DECIMALS)
    left[np.isnan(left)] = -np.inf
    every = np.arange(len(left))
    found = [(every[:0], every[:0])]
    for _ in range(min(peers, left.shape[1])):
        best = left.argmax(1)
        known = left[every, best] > -np.inf
        found.append((every[known], best[known]))
        left[every, best] = -np.inf
    return tuple(np.concatenate(side) for side in zip(*found))


def _compare(least_days: int, peers: int):
    def compare(key: tuple, group: pa.Table) -> pa.Table:
        # By name, so that the first of equal peers is the one with the smaller name.
        order = pc.sort_indices(group["symbol"], null_placement="at_start").to_numpy()
        names = np.array(group["symbol"].to_pylist(), object)[order]
        block = group["block"].to_numpy()[order]
        row = np.empty(len(order), np.int64)
        row[order] = np.arange(len(order))
        calendar, day = np.unique(pc.list_flatten(group["days"]).to_numpy(), return_inverse=True)
        returns = np.full((len(names), len(calendar)), np.nan)
        returns[np.repeat(row, pc.list_value_length(group["days"]).to_numpy()), day] = pc.list_flatten(group["returns"]).to_numpy()
        left, right = (np.flatnonzero(block == k.as_py()) for k in key)
        close, days = block_correlations(returns[left], returns[right], least_days)
        sides = [(left, right, close, days), (right, left, close.T, days.T)]
        if key[0] == key[1]:
            above = np.triu(close, 1)
            close = above + above.T  # the same from both sides
            np.fill_diagonal(close, np.nan)
            sides = [(left, right, close, days)]
        found = []
        for a, b, corr, n in sides:
            i, j = _closest(corr, peers)
            found.append(pa.table({"symbol": pa.array(names[a[i]], pa.string()), "peer": pa.array(names[b[j]], pa.string()),
                                   "correlation": corr[i, j], "days": n[i, j]}))
        return pa.concat_tables(found)

    return compare


def peer_correlations(bars: DataFrame, peers: int = PEERS, least_days: int = LEAST_DAYS,
                      block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """For each symbol the others whose daily returns correlate most with its own, closest first.

    Two symbols are compared over the dates on which both have a return. Ranks go by the correlation rounded
    to six decimals, ties to the smaller name.
    """
    checkpoint_root(bars.sparkSession)
    # A symbol has one bar per day, so its lists are bounded by the calendar.
    day = F.unix_date(F.col("date").cast("date"))
    series = daily_returns(bars).groupBy("symbol").agg(
        F.collect_list(F.struct(day.alias("day"), "ret")).alias("all")).select(
        "symbol", F.col("all.day").alias("days"), F.col("all.ret").alias("returns")).checkpoint()
    symbols, returns = series.agg(F.count("*"), F.coalesce(F.sum(F.size("days")), F.lit(0))).first()
    blocks = max(1, math.ceil(symbols / block_symbols), math.ceil(returns / BLOCK_RETURNS))
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    paired = series.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns(
        {"a": F.least("block", "other"), "b": F.greatest("block", "other")})
    found = paired.groupBy("a", "b").applyInArrow(
        _compare(least_days, peers), "symbol string, peer string, correlation double, days bigint")
    closest = Window.partitionBy("symbol").orderBy(F.round("correlation", DECIMALS).desc(), "peer")
    return found.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= peers).select(
        "symbol", "rank", "peer", "correlation", "days")
