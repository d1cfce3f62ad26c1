"""Splits, trend breaks, phases and joint moves against plain versions, on generated series."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from quotelake import jobs
from quotelake.operators import breaks, joint, regimes

BARS = "symbol string, date timestamp_ntz, open decimal(13,4), high decimal(13,4), low decimal(13,4), close decimal(13,4), volume bigint"
DAY = dt.datetime(2020, 1, 1)


def bars_of(spark, closes):
    """Bars of {symbol: [(open, close), ...]} on successive days."""
    rows = [(s, DAY + dt.timedelta(days=k), o, o, c, c, 100) for s, days in closes.items() for k, (o, c) in enumerate(days)]
    return spark.createDataFrame(rows, BARS)


def brute_total(x, y, bounds, cost):
    total = 0
    for a, b in itertools.pairwise(bounds):
        fit = np.polyfit(x[a:b], y[a:b], 1)
        total += float(((np.polyval(fit, x[a:b]) - y[a:b])**2).sum()) + cost
    return total


def test_best_division():
    rnd = np.random.default_rng(1)
    for n in (6, 7, 11, 14):
        for _ in range(6):
            x, y = np.cumsum(rnd.integers(1, 3, n)).astype(float), np.cumsum(rnd.normal(size=n)) * 10
            cost = 0.01 * float(((y - y.mean())**2).sum())
            divisions = [(0, *cuts, n) for k in range(n // 3) for cuts in itertools.combinations(range(3, n - 2), k)
                         if all(b - a >= 3 for a, b in itertools.pairwise((0, *cuts, n)))]
            best = min(brute_total(x, y, b, cost) for b in divisions)
            assert math.isclose(brute_total(x, y, breaks.best_division(x, y, least=3), cost), best, rel_tol=1e-7)
    x = np.arange(100.0)
    assert breaks.best_division(x, np.abs(x - 50)) in ([0, 50, 100], [0, 51, 100])
    assert breaks.best_division(x, np.zeros(100)) == breaks.best_division(x, 3 * x) == [0, 100]
    assert breaks.best_division(x[:9], x[:9]**2) == [0, 9] and breaks.best_division(x[:0], x[:0]) == [0, 0]


def plain_phases(values, rounds):
    """The same model for one series, one day after the other."""
    v = max(1e-300, float(np.mean(values**2)))
    var, first, move = np.maximum([v / 2, 2 * v], 1e-8), np.array([.5, .5]), np.array([[.95, .05], [.05, .95]])
    for turn in range(rounds + 1):
        seen = np.exp(-values[:, None]**2 / (2 * var)) / np.sqrt(var)
        a, b = np.zeros((len(values), 2)), np.ones((len(values), 2))
        for t in range(len(values)):
            a[t] = (first if t == 0 else a[t - 1] @ move) * seen[t]
            a[t] /= a[t].sum()
        for t in range(len(values) - 2, -1, -1):
            b[t] = move @ (seen[t + 1] * b[t + 1])
            b[t] /= b[t].sum()
        chance = a * b / (a * b).sum(1, keepdims=True)
        if turn < rounds:
            both = a[:-1, :, None] * move * (seen[1:] * b[1:])[:, None]
            both = (both / both.sum((1, 2), keepdims=True)).sum(0)
            first, move = chance[0], both / both.sum(1, keepdims=True)
            var = np.maximum((chance * values[:, None]**2).sum(0) / chance.sum(0), 1e-8)
    return chance[:, 1]


def test_phases(spark):
    rnd = np.random.default_rng(2)
    series = [rnd.normal(size=n) * np.where(np.arange(n) // 40 % 2, 0.05, 0.01) for n in (60, 61, 200, 333)]
    length = np.array([len(s) for s in series])
    filled = np.zeros((4, 333))
    for row, s in zip(filled, series):
        row[:len(s)] = s
    got = regimes.wild_probabilities(filled, length)
    for row, s in zip(got, series):
        assert np.allclose(row[:len(s)], plain_phases(s, regimes.ROUNDS), atol=1e-6)
    rows = [(f"s{k}", DAY + dt.timedelta(days=i), float(v)) for k, s in enumerate(series) for i, v in enumerate(s)]
    rows += [("flat", DAY + dt.timedelta(days=i), 0.0) for i in range(70)] + [("short", DAY, 1.0), ("s0", DAY - dt.timedelta(days=1), None)]
    df = spark.createDataFrame(rows, "symbol string, date timestamp_ntz, relative_oc double")
    found = regimes.market_regimes(df, block_symbols=2).toPandas()
    assert found.groupby("symbol").size().to_dict() == {"s0": 60, "s1": 61, "s2": 200, "s3": 333, "flat": 70}
    assert np.allclose(found[found.symbol == "s2"].sort_values("date").wild_probability, got[2][:200]) and found.wild_probability.between(0, 1).all()
    assert regimes.market_regimes(df.limit(0)).count() == 0


def test_joint_moves(spark):
    rnd = random.Random(3)
    names = [f"s{k:02}" for k in range(12)]
    for least, share in ((3, 0.3), (5, 0.5)):
        moved = {s: {d for d in range(40) if rnd.random() < share} for s in names}
        for s in names[:9]:  # nine symbols share some days exactly
            moved[s] |= {1, 2, 3, 5, 8}
        moved[names[3]] = moved[names[4]] = set(moved[names[5]])
        found = {g: set.intersection(*(moved[s] for s in g)) for k in range(2, 13) for g in itertools.combinations(names, k)}
        found = {g: len(d) for g, d in found.items() if len(d) >= least}
        want = {g: n for g, n in found.items() if not any(len(h) == len(g) + 1 and set(g) < set(h) for h in found)}
        bits = np.packbits([[d in moved[s] for d in range(40)] for s in names], 1)
        got = {tuple(names[k] for k in sorted(group)): n for first in range(12) for group, n in joint.largest_groups(bits, first, least)}
        assert got == want


def test_joint_moves_of_bars(spark, small):
    bars = jobs.dedupe_bars(spark, small).checkpoint()
    moves = defaultdict(set)
    for r in joint.large_moves(bars).collect():
        moves[r.symbol].add(r.date)
    got = {tuple(r.symbols.split(",")): r.days for r in joint.joint_moves(bars, least=3, block_symbols=2).collect()}
    pairs = {p: len(moves[p[0]] & moves[p[1]]) for p in itertools.combinations(sorted(moves), 2)}
    pairs = {p for p, n in pairs.items() if n >= 3}
    assert {p for g in got for p in itertools.combinations(g, 2)} == pairs and pairs
    assert all(len(set.intersection(*(moves[s] for s in g))) == n for g, n in got.items())
    assert joint.joint_moves(bars.limit(0)).count() == 0
    stretches = breaks.trend_breaks(jobs.FT.with_bar_index(jobs.FT.with_price_measures(bars)))
    assert stretches.agg(F.sum("bars")).first()[0] == bars.where("open + high + low + close IS NOT NULL").count()
