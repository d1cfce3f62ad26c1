"""Tell calm from wild phases in each symbol's daily moves, by a hidden Markov model.

A phase can't be seen, only how much prices move in it. Expectation-maximisation estimates for each symbol how
wild its phases are and how long they last. A task fits many symbols side by side, day by day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 50
LEAST_VALUES = 60
STAYS = 0.95
LEAST_VARIANCE = 1e-8
BLOCK_SYMBOLS = 16


def chained(start: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Row vectors v[0] = start, v[t] = v[t - 1] @ steps[t], each scaled to the sum 1; axes are series, time, phases.

    Time is cut into about as many parts as a part has steps. All parts are multiplied up at once, then joined.
    """
    n, days = steps.shape[:2]
    size = int(np.ceil(np.sqrt(days)))
    parts = -(-days // size)
    padded = np.concatenate([steps, np.tile(np.eye(2), (n, parts * size - days, 1, 1))], 1).reshape(n, parts, size, 2, 2)
    padded[:, 0, 0] = np.eye(2)
    upto = padded.copy()
    for k in range(1, size):
        upto[:, :, k] = upto[:, :, k - 1] @ padded[:, :, k]
        upto[:, :, k] /= upto[:, :, k].sum((2, 3), keepdims=True)
    begin = np.empty((n, parts, 1, 2))
    begin[:, 0, 0] = start
    for part in range(1, parts):
        begin[:, part] = begin[:, part - 1] @ upto[:, part - 1, -1]
        begin[:, part] /= begin[:, part].sum(-1, keepdims=True)
    out = (begin[:, :, None] @ upto).reshape(n, parts * size, 2)[:, :days]
    return out / out.sum(2, keepdims=True)


def wild_probabilities(values: np.ndarray, length: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """The chance of the wild phase on each day, given the whole series.

    ``values`` has one row for each series, filled up with zeros after its ``length``. Values are normal around 0.
    Start: variances of half and twice the mean square, phases that continue with a chance of ``STAYS``.
    """
    n, days = values.shape
    inside = (np.arange(days) < length[:, None])[:, :, None]
    square = values[:, :, None]**2 * inside
    mean = square.sum(1) / length[:, None]
    variance = np.maximum(mean * [0.5, 2.0], LEAST_VARIANCE)
    first = np.full((n, 2), 0.5)
    move = np.tile(np.array([[STAYS, 1 - STAYS], [1 - STAYS, STAYS]]), (n, 1, 1))

    def phases() -> tuple[np.ndarray, np.ndarray]:
        """The chance of each phase by day, and that of each step from one phase to another, summed over days."""
        log = -square / (2 * variance[:, None]) - np.log(variance[:, None]) / 2
        seen = np.exp(log - log.max(2, keepdims=True))
        steps = np.where(inside[..., None], move[:, None] * seen[:, :, None], np.eye(2))
        start = first * seen[:, 0]
        before = chained(start / start.sum(1, keepdims=True), steps)
        back = np.roll(steps[:, ::-1].transpose(0, 1, 3, 2), 1, 1)
        after = chained(np.full((n, 2), 0.5), back)[:, ::-1]
        chance = before * after
        joint = before[:, :-1, :, None] * steps[:, 1:] * after[:, 1:, None]
        joint = joint / joint.sum((2, 3), keepdims=True) * inside[:, 1:, None]
        return chance / chance.sum(2, keepdims=True), joint.sum(1)

    for _ in range(rounds):
        chance, steps = phases()
        first, kept = chance[:, 0], chance * inside
        left, weight = steps.sum(2, keepdims=True), kept.sum(1)
        move = np.where(left > 0, steps / np.where(left > 0, left, 1), move)
        variance = np.maximum((kept * square).sum(1) / np.where(weight > 0, weight, 1), LEAST_VARIANCE)
    return phases()[0][:, :, 1]


def market_regimes(bars: DataFrame, rounds: int = ROUNDS, least_values: int = LEAST_VALUES,
                   block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """(symbol, date, wild_probability) for each bar with a ``relative_oc``; shorter series have no rows.

    A symbol's series is bounded by the calendar, and a task holds a block of about ``block_symbols`` of them.
    """
    value = F.col("relative_oc").cast("double")
    series = bars.where(value.isNotNull()).groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct("date", value.alias("value")))).alias("days")).where(F.size("days") >= least_values)
    # Blocks follow from the number of symbols, which is far smaller than that of bars.
    blocks = max(1, -(-bars.select("symbol").distinct().count() // block_symbols))

    def fit(block: pa.Table) -> pa.Table:
        names, days = block["symbol"].to_pylist(), block["days"].combine_chunks()
        length = np.diff(days.offsets.to_numpy())
        flat = days.flatten()
        filled = np.arange(length.max()) < length[:, None]
        values = np.zeros(filled.shape)
        values[filled] = flat.field("value").to_numpy()
        return pa.table({"symbol": np.repeat(np.array(names, object), length), "date": flat.field("date"),
                         "wild_probability": wild_probabilities(values, length, rounds)[filled]})

    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks))
    return series.withColumn("block", block).repartition(blocks, "block").groupBy("block").applyInArrow(
        fit, "symbol string, date timestamp_ntz, wild_probability double")
