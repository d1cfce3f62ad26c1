"""Laws that hold for any input: generated bar series checked with hypothesis."""

import datetime as dt
import json
import math
import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute import canonical_hash
from quotelake.functions.hashing import payload_hash
from quotelake.operators import features as FT
from quotelake.operators import markov as M

SCHEMA = ("symbol string, date timestamp_ntz, open decimal(13,4), high decimal(13,4), "
          "low decimal(13,4), close decimal(13,4), volume bigint")

prices = st.integers(min_value=1, max_value=2000).map(lambda c: Decimal(c) / 100)
bar = st.tuples(prices, prices, prices, prices, st.one_of(st.none(), st.integers(0, 10**7)))
series = st.lists(bar, min_size=1, max_size=30)
symbols = st.dictionaries(st.sampled_from(["A", "B", "C"]), series, min_size=1, max_size=3)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(data):
    start = dt.datetime(2024, 1, 1)
    return [(sym, start + dt.timedelta(days=i), o, h, lo, c, v)
            for sym, bars in data.items() for i, (o, h, lo, c, v) in enumerate(bars)]


@SETTINGS
@given(symbols)
def test_matrix_probabilities_sum_to_one(spark, data):
    measured = FT.with_price_measures(spark.createDataFrame(_rows(data), SCHEMA))
    matrix = M.relative_move_matrix(measured)
    per_symbol = matrix.groupBy("symbol").agg(F.sum("tuple_p").alias("s")).collect()
    per_event = matrix.groupBy("symbol", "event").agg(F.sum("transition_p").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0) for r in per_symbol + per_event)
    multi = {s for s, bars in data.items() if len(bars) > 1}
    assert {r.symbol for r in per_symbol} == multi


@SETTINGS
@given(symbols, st.integers(0, 1000))
def test_input_order_and_partitioning_do_not_matter(spark, data, seed):
    rows = _rows(data)
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    a = M.open_gap_matrix(spark.createDataFrame(rows, SCHEMA))
    b = M.open_gap_matrix(spark.createDataFrame(shuffled, SCHEMA).repartition(3))
    assert sorted(a.collect()) == sorted(b.collect())
    fa = FT.trend_features(spark.createDataFrame(rows, SCHEMA))
    fb = FT.trend_features(spark.createDataFrame(shuffled, SCHEMA).repartition(5))
    assert sorted(fa.collect()) == sorted(fb.collect())


@SETTINGS
@given(st.integers(-50, 50), st.integers(1, 500), st.integers(2, 40))
def test_linear_series_returns_its_slope(spark, slope, intercept, n):
    start = dt.datetime(2024, 1, 1)
    rows = []
    for x in range(1, n + 1):
        y = Decimal(slope * x + intercept + 10_000)
        rows.append(("L", start + dt.timedelta(days=x), y, y, y, y, 1))
    got = FT.trend_features(spark.createDataFrame(rows, SCHEMA)).where("x >= 2").collect()
    assert all(math.isclose(r.slope_olhc_14, slope, abs_tol=1e-9) for r in got)
    assert all(math.isclose(r.intercept_olhc_14, intercept + 10_000, rel_tol=1e-9) for r in got)


# Keys and texts from below and above the surrogates, with signs that JSON escapes, and digits inside texts.
texts = st.lists(st.sampled_from(list('ab,:{["\\/\n 0～�😀𝒳é\u0001') + ["9" * 45]), max_size=6).map("".join)
values = st.recursive(st.one_of(texts, st.integers(-10**60, 10**60), st.integers(-9, 9), st.none(), st.booleans()),
                      lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(texts, inner, max_size=4)), max_leaves=9)


@settings(SETTINGS, max_examples=15)
@given(st.lists(values, min_size=20, max_size=40))
def test_hash_equals_canonical_json_in_any_writing(spark, bodies):
    written = [json.dumps(b, ensure_ascii=k % 2 == 0, indent=[None, 1][k % 3 == 0]) for k, b in enumerate(bodies * 2)]
    df = spark.createDataFrame(list(enumerate(written)), "id long, body string")
    got = [r.h for r in df.select("id", payload_hash("body").alias("h")).orderBy("id").collect()]
    assert got == [canonical_hash(w) for w in written]


def test_hash_of_rare_keys_and_numbers(spark):
    long = "1" * 39
    bodies = ['{"～":1,"😀":2}', '{"\\ud83d\\ude00":2, "～":1}', f'{{"a":{10**40}}}', f'["{long},{long}", -{long} ,{long}]',
              f'{{"b":0.5,"a":[{long}, "\\\\\\ud83d\\ude00"]}}', '"' + '\\"' * 50_000 + f'" ', f'[{"1," * 100_000}{long}]']
    df = spark.createDataFrame(list(enumerate(bodies)), "id long, body string")
    got = [r.h for r in df.select("id", payload_hash("body").alias("h")).orderBy("id").collect()]
    assert got == [canonical_hash(b) for b in bodies] and got[0] == got[1]
