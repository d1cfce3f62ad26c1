"""Hand-computed cases: first rows, frame edges, band limits and dirty values."""

import datetime as dt
import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotelake.operators import bars as B
from quotelake.operators import features as FT
from quotelake.operators import markov as M

D = Decimal


def _bars(spark, rows):
    schema = ("symbol string, date timestamp_ntz, open decimal(13,4), high decimal(13,4), "
              "low decimal(13,4), close decimal(13,4), volume bigint")
    return spark.createDataFrame(rows, schema)


# Made-up bars of an invented symbol, for these tests only.
SIX_BARS = [
    ("AAA", dt.datetime(2024, 1, 2), D("100"), D("102"), D("98"), D("101"), 1000),
    ("AAA", dt.datetime(2024, 1, 3), D("102"), D("104"), D("100"), D("100"), 2000),
    ("AAA", dt.datetime(2024, 1, 4), D("100"), D("105"), D("100"), D("101"), 0),
    ("AAA", dt.datetime(2024, 1, 5), D("103"), D("104"), D("102"), D("103"), 12345678),
    ("AAA", dt.datetime(2024, 1, 8), D("100.5"), D("101"), D("99"), D("99.5"), 4000),
    ("AAA", dt.datetime(2024, 1, 9), D("101"), D("103"), D("100"), D("102"), 5000),
]

EXPECTED_FEATURES = [
    # olhc4, relative_oc, relative_hl, ma_vol_14, ma_olhc_14, slope, intercept, angle
    (100.25, -0.009975, 0.0399, 1000, 100.25, None, None, None),
    (101.5, 0.019704, 0.039409, 1500, 100.875, 1.25, 99, 0.896055),
    (101.5, -0.009852, 0.049261, 1000, 101.083333, 0.625, 99.833333, 0.558599),
    (103, 0, 0.019417, 3087169.5, 101.5625, 0.825, 99.5, 0.6898),
    (100, 0.01, 0.02, 2470535.6, 101.25, 0.1, 100.95, 0.099669),
    (101.5, -0.009852, 0.029557, 2059613, 101.291667, 0.092857, 100.966667, 0.092592),
]


def _close(a, b, places=6):
    if a is None or b is None:
        return a is None and b is None
    return round(float(a), places) == round(float(b), places)


def test_six_bar_features(spark):
    rows = FT.trend_features(_bars(spark, SIX_BARS)).orderBy("date").collect()
    assert [r.x for r in rows] == [1, 2, 3, 4, 5, 6]
    for r, e in zip(rows, EXPECTED_FEATURES):
        got = (r.olhc4, r.relative_oc, r.relative_hl, r.ma_vol_14, r.ma_olhc_14,
               r.slope_olhc_14, r.intercept_olhc_14, r.phi_slope_olhc_14)
        assert all(_close(a, b) for a, b in zip(got, e)), (got, e)


def test_six_bar_states_and_matrices(spark):
    measured = FT.with_price_measures(_bars(spark, SIX_BARS))
    states = M.classify_states(measured).orderBy("date").collect()
    assert [s.open_gap_state for s in states] == ["down", "up", "level", "up", "down", "up"]
    assert [s.typical_price_state for s in states] == ["level", "up", "level", "up", "down", "up"]
    assert [s.relative_move_state for s in states] == [
        "down_b_0.01_0.005", "up_g_0.01", "down_b_0.01_0.005", "level", "up_b_0.01_0.005",
        "down_b_0.01_0.005"]
    m3 = {(r.event, r.next_event): (round(r.tuple_p, 6), round(r.transition_p, 6))
          for r in M.open_gap_matrix(_bars(spark, SIX_BARS)).collect()}
    assert m3 == {("down", "up"): (0.4, 1.0), ("level", "up"): (0.2, 1.0),
                  ("up", "down"): (0.2, 0.5), ("up", "level"): (0.2, 0.5)}
    m5 = {(r.event, r.next_event): (round(r.tuple_p, 6), round(r.transition_p, 6))
          for r in M.relative_move_matrix(measured).collect()}
    assert m5 == {("down_b_0.01_0.005", "level"): (0.2, 0.5),
                  ("down_b_0.01_0.005", "up_g_0.01"): (0.2, 0.5),
                  ("level", "up_b_0.01_0.005"): (0.2, 1.0),
                  ("up_b_0.01_0.005", "down_b_0.01_0.005"): (0.2, 1.0),
                  ("up_g_0.01", "down_b_0.01_0.005"): (0.2, 1.0)}


def test_one_bar_symbol_adds_no_matrix_rows(spark):
    # A made-up symbol with a single bar.
    rows = SIX_BARS + [("BBB", dt.datetime(2024, 1, 2), D("1"), D("1"), D("1"), D("1"), 1)]
    bars = _bars(spark, rows)
    assert FT.trend_features(bars).count() == 7
    assert M.open_gap_matrix(bars).where("symbol = 'BBB'").count() == 0


def test_frame_edge_of_squares(spark):
    # Made-up bars whose four prices all equal x squared.
    rows = [("SQ", dt.datetime(2024, 1, 1) + dt.timedelta(days=x), D(x * x), D(x * x), D(x * x), D(x * x), 1)
            for x in range(1, 17)]
    got = {r.x: r for r in FT.trend_features(_bars(spark, rows)).collect()}
    for x, ma, slope, intercept, angle in [(14, 72.5, 15, -40, 1.504228), (15, 88.5, 17, -56, 1.512041),
                                           (16, 106.5, 19, -74, 1.518213)]:
        r = got[x]
        assert _close(r.ma_olhc_14, ma) and _close(r.slope_olhc_14, slope)
        assert _close(r.intercept_olhc_14, intercept) and _close(r.phi_slope_olhc_14, angle)


@pytest.mark.parametrize("open_, close, state", [
    ("10.05", "9.95", "up_b_0.01_0.005"),
    ("10.025", "9.975", "up_b_0.005_0.0025"),
    ("10.0125", "9.9875", "level"),
    ("9.9875", "10.0125", "level"),
    ("9.975", "10.025", "down_b_0.005_0.0025"),
    ("9.95", "10.05", "down_b_0.01_0.005"),
])
def test_band_limits_are_exact(spark, open_, close, state):
    # A made-up bar whose typical price is 10.
    bars = _bars(spark, [("B", dt.datetime(2024, 1, 2), D(open_), D("11"), D("9"), D(close), 1)])
    row = M.classify_states(FT.with_price_measures(bars)).collect()[0]
    assert row.relative_move_state == state


def test_zero_prices_give_null_ratios_and_level(spark):
    # A made-up bar with all prices zero.
    bars = _bars(spark, [("Z", dt.datetime(2024, 1, 2), D(0), D(0), D(0), D(0), 1)])
    f = FT.trend_features(bars).collect()[0]
    assert f.relative_oc is None and f.relative_hl is None
    assert M.classify_states(FT.with_price_measures(bars)).collect()[0].relative_move_state == "level"


def test_dirty_values(spark):
    # Made-up provider payload with dirty values, for this test only.
    body = json.dumps({"data": {"symbol": "AAA", "tradesTable": {"rows": [
        {"date": "02/09/2024", "open": "$1,234.56", "high": "$1234.56", "low": "12.5", "close": "N/A",
         "volume": "12,345,678"},
        {"date": "02/30/2024", "open": "", "high": "$1,000,000,000.00", "low": "1.23456", "close": "1e3",
         "volume": "N/A"},
        {"date": "2024-02-08", "open": " 1.0", "high": "-2", "low": "1.23455", "close": "7.",
         "volume": "12.5"},
        {"date": "2/8/2024", "open": "1", "high": "1", "low": "1", "close": "1"},
    ]}}})
    responses = spark.createDataFrame(
        [(1, body), (2, '{"data":null}'), (3, '{"data":{"tradesTable":{"rows":[]}}}'), (4, "<html>")],
        "response_id bigint, body string")
    rows = {r.position: r for r in B.cleansed_bars(responses).collect()}
    assert len(rows) == 4 and {r.response_id for r in rows.values()} == {1}
    r0, r1, r2, r3 = rows[0], rows[1], rows[2], rows[3]
    assert r0.date == dt.datetime(2024, 2, 9)
    assert (r0.open, r0.high, r0.low, r0.close, r0.volume) == (D("1234.5600"), D("1234.5600"), D("12.5000"),
                                                                None, 12345678)
    assert r1.date is None and r1.open is None and r1.high is None and r1.close is None
    assert r1.low == D("1.2346") and r1.volume == 0
    assert r2.date == dt.datetime(2024, 2, 8) and r2.open is None and r2.high == D("-2.0000")
    assert r2.low == D("1.2346") and r2.close is None and r2.volume is None
    assert r3.date == dt.datetime(2024, 2, 8) and r3.volume is None


def test_latest_landed_bar_wins(spark):
    # Made-up responses that repeat one day with revised volumes.
    def body(vol):
        return json.dumps({"data": {"symbol": "AAA", "tradesTable": {"rows": [
            {"date": "01/02/2024", "open": "1", "high": "2", "low": "1", "close": "2", "volume": vol},
            {"date": "01/02/2024", "open": "1", "high": "2", "low": "1", "close": "2", "volume": "7"}]}}})
    responses = spark.createDataFrame([(1, body("5")), (3, body("9")), (2, body("8"))],
                                      "response_id bigint, body string")
    rows = B.latest_bars(B.cleansed_bars(responses)).collect()
    assert len(rows) == 1 and rows[0].volume == 9
    assert B.bar_revisions(B.cleansed_bars(responses)).collect()[0].versions == 4


def test_k_step_and_stationary_laws(spark):
    # Made-up chains: S has an absorbing state, T alternates between two states.
    matrix = spark.createDataFrame(
        [("S", "a", "b", 1.0), ("S", "b", "a", 0.5), ("S", "b", "c", 0.5),
         ("T", "x", "y", 1.0), ("T", "y", "x", 1.0)],
        "symbol string, event string, next_event string, transition_p double")
    k1 = {(r.symbol, r.event, r.state): r.probability for r in M.k_step_transition(matrix, 1).collect()}
    assert k1[("S", "c", "c")] == 1.0 and k1[("S", "a", "b")] == 1.0
    k5 = M.k_step_transition(matrix, 5).groupBy("symbol", "event").agg(F.sum("probability").alias("s"))
    assert all(math.isclose(r.s, 1.0) for r in k5.collect())
    pi = {(r.symbol, r.state): r.probability for r in M.stationary_distribution(matrix).collect()}
    # c is absorbing and reached from a and b with certainty; x and y alternate.
    assert math.isclose(pi[("S", "c")], 1.0) and abs(pi[("S", "a")]) < 1e-12
    assert math.isclose(pi[("T", "x")], 0.5) and math.isclose(pi[("T", "y")], 0.5)


def test_key_paths_of_mixed_and_nested_values(spark):
    from quotelake.operators.inventory import key_paths
    # Made-up bodies covering nulls, empty and mixed arrays, quoted and nested keys.
    bodies = ['{"a":null,"b":[{"x":1},{"y":"s"}],"1. open":{"k:v":2,"a`b":3},"e":[],"m":[1,"x",{"z":1}]}',
              '[{"q":1}]', '{"n":[[{"deep":1}]]}', "<html>"]
    df = spark.createDataFrame([(i, dt.datetime(2024, 1, i + 1), b) for i, b in enumerate(bodies)],
                               "response_id bigint, received_at timestamp_ntz, body string")
    got = {r.path: r.responses for r in key_paths(df).collect()}
    assert got == {"a": 1, "b[]": 1, "b[].x": 1, "b[].y": 1, "1. open": 1, "1. open.k:v": 1, "1. open.a`b": 1,
                   "e[]": 1, "m[]": 1, "m[].z": 1, "[].q": 1, "n[]": 1, "n[][].deep": 1}
