"""Divide each symbol's history into stretches of one price trend each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LEAST_BARS = 14
#: What each stretch costs, as a share of the symbol's squared deviations from its mean price.
STRETCH_COST = 0.01
#: Totals that differ by less than this share are equally good.
ROUNDING = 1e-10


def best_division(x: np.ndarray, y: np.ndarray, least: int = LEAST_BARS, cost: float = STRETCH_COST) -> list[int]:
    """Where stretches begin, and the end: those with the least squared residuals from a line each, plus their costs.

    Every last stretch that may be part of a best division is tried for each end.
    """
    n = len(x)
    if n < 2 * least:
        return [0, n]
    x, y = x - x.mean(), y - y.mean()
    scale = float(y @ y)
    sx, sy, sxx, sxy, syy = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, y, x * x, x * y, y * y))
    total, stretches, begin = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    total[0] = 0
    until = np.full(n + 1, n + 1)  # the end from which a start is no longer tried
    for end in range(least, n + 1):
        starts = np.flatnonzero(until[:end - least + 1] > end)
        count, dx, dy = end - starts, sx[end] - sx[starts], sy[end] - sy[starts]
        spread, joint = sxx[end] - sxx[starts] - dx * dx / count, sxy[end] - sxy[starts] - dx * dy / count
        value = total[starts] + np.maximum(syy[end] - syy[starts] - dy * dy / count - joint * joint / spread, 0)
        good = np.flatnonzero(value <= value.min() + ROUNDING * scale)
        best = good[np.argmin(stretches[starts[good]])]
        total[end], stretches[end], begin[end] = value[best] + cost * scale, stretches[starts[best]] + 1, starts[best]
        # Two lines never fit worse than one: a start that is worse than beginning anew here stays so.
        worse = starts[value > total[end] + ROUNDING * scale]
        until[worse] = np.minimum(until[worse], end + least)
    bounds = [n]
    while bounds[-1]:
        bounds.append(int(begin[bounds[-1]]))
    return bounds[::-1]


def trend_breaks(bars: DataFrame, least: int = LEAST_BARS, cost: float = STRETCH_COST) -> DataFrame:
    """One row for each stretch of a symbol: its first and last bar, number of bars and slope.

    Takes bars with ``olhc4`` and ``x``; those without a price are left out. Each stretch has at least ``least``
    bars, unless the symbol has fewer. A symbol has one bar per trading day, so a group is bounded by the calendar.
    """
    def divide(series: pa.Table) -> pa.Table:
        series = series.sort_by("x")
        x, y = series["x"].to_numpy().astype(float), series["price"].to_numpy()
        bounds = best_division(x, y - y[0], least, cost)
        first, last = np.array(bounds[:-1]), np.array(bounds[1:]) - 1
        slope = [float(np.polyfit(x[a:b + 1] - x[a], y[a:b + 1] - y[a], 1)[0]) if b > a else None for a, b in zip(first, last)]
        return pa.table({"symbol": series["symbol"].take(first), "from_date": series["date"].take(first),
                         "to_date": series["date"].take(last), "bars": last - first + 1, "slope": pa.array(slope, pa.float64())})

    known = bars.where("olhc4 IS NOT NULL").selectExpr("symbol", "date", "x", "CAST(olhc4 AS double) AS price")
    tasks = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return known.repartition(tasks, "symbol").groupBy("symbol").applyInArrow(
        divide, "symbol string, from_date timestamp_ntz, to_date timestamp_ntz, bars bigint, slope double")
