"""Trend features as they could be known when a bar first landed, for backtests without later knowledge."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.bars import bar_versions
from quotelake.operators.features import FRAME_ROWS, typical_price_of

KNOWN_COLUMNS = ("symbol string, date timestamp_ntz, first_response_id bigint, slope_then double, ma_vol_then double, "
                 "slope_now double, ma_vol_now double")


def known_frames(first: np.ndarray, frame: int) -> np.ndarray:
    """For each bar in date order, the latest ``frame`` bars up to it that had landed when it first landed.

    ``first`` is the landing number of each bar. Column 0 is the bar itself, -1 stands for none.
    """
    out = np.full((len(first), frame), -1)
    out[:, 0] = at = np.arange(len(first))
    for column in range(1, frame):
        at = np.maximum(at - 1, -1)
        late = np.flatnonzero((at >= 0) & (first[at] > first))
        while len(late):
            at[late] -= 1
            late = late[(at[late] >= 0) & (first[at[late]] > first[late])]
        out[:, column] = at
    return out


def frame_trend(prices: np.ndarray, volumes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares slope of the prices and mean volume per row; column 0 is the newest bar, NaN a missing value."""
    known = ~np.isnan(prices)
    n = known.sum(1)
    x = np.where(known, -np.arange(prices.shape[1], dtype=float), 0)
    y = np.where(known, prices, 0)
    with np.errstate(invalid="ignore", divide="ignore"):
        dx = np.where(known, x - x.sum(1, keepdims=True) / n[:, None], 0)
        dy = np.where(known, y - y.sum(1, keepdims=True) / n[:, None], 0)
        slope = np.where(n >= 2, (dx * dy).sum(1) / (dx * dx).sum(1), np.nan)
        return slope, np.nansum(volumes, 1) / (~np.isnan(volumes)).sum(1)


def _symbol_trends(versions: pd.DataFrame) -> pd.DataFrame:
    versions = versions.sort_values(["date", "from_response_id"], ignore_index=True)
    begins = np.flatnonzero(~versions["date"].duplicated())
    ends = np.append(begins[1:], len(versions)) - 1
    landings, landed = np.unique(versions["from_response_id"], return_inverse=True)
    bar = np.repeat(np.arange(len(begins)), ends - begins + 1)
    order = bar * len(landings) + landed
    first = landed[begins]
    then = known_frames(first, FRAME_ROWS)
    now = np.arange(len(begins))[:, None] - np.arange(FRAME_ROWS)
    # The version of each bar of a frame that held when the frame's newest bar first landed.
    held = np.searchsorted(order, then * len(landings) + first[:, None], "right") - 1
    values = {}
    for name, bars, rows in (("then", then, held), ("now", now, ends[np.maximum(now, 0)])):
        price, volume = (np.where(bars >= 0, versions[c].to_numpy(float)[rows], np.nan) for c in ("price", "volume"))
        values[f"slope_{name}"], values[f"ma_vol_{name}"] = frame_trend(price, volume)
    newest = versions.iloc[begins]
    return pd.DataFrame({"symbol": newest["symbol"].to_numpy(), "date": newest["date"].to_numpy(),
                         "first_response_id": newest["from_response_id"].to_numpy(), **values})


def features_as_first_known(cleansed: DataFrame) -> DataFrame:
    """Slope and mean volume of each bar's 14-row frame, when the bar first landed (``_then``) and today (``_now``).

    ``first_response_id`` is the first response that carries the bar. The ``_then`` values use only responses
    up to it: later revisions and days that landed later don't count, so further responses never change them.
    A task holds the versions of one symbol's bars, a row per revised value, not one per response.
    """
    price = typical_price_of(*[F.col(c) for c in ("open", "high", "low", "close")]).cast("double")
    versions = bar_versions(cleansed).select("symbol", "date", "from_response_id", price.alias("price"),
                                             F.col("volume").cast("double").alias("volume"))
    return versions.groupBy("symbol").applyInPandas(_symbol_trends, KNOWN_COLUMNS)
