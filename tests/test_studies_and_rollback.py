"""Range forecasts, peers over several blocks, exact trends, and undone runs."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from quotelake import jobs
from quotelake.operators import backtest, peers
from quotelake.operators.features import with_bar_index, with_price_measures
from quotelake.plans import forecast, promotion
from quotelake.plans.rollback import Warehouse

BARS = "symbol string, date timestamp_ntz, open decimal(13,4), high decimal(13,4), low decimal(13,4), " \
       "close decimal(13,4), volume bigint"


def test_range_forecast_beats_the_last_range(spark, small):
    got = jobs.range_forecast(spark, small).toPandas()
    spans = jobs.relative_deltas(spark, small).select("symbol", "date", "relative_hl").toPandas().sort_values(
        ["symbol", "date"])
    spans["last"] = spans.groupby("symbol").relative_hl.shift()
    both = got.merge(spans, on=["symbol", "date"])
    assert len(both) == len(got) > 0 and got.forecast.notna().all()
    assert (both.actual == both.relative_hl).all() and got.date.min() >= datetime(2022, 1, 1)
    assert (both.forecast - both.actual).abs().mean() <= 0.8 * (both["last"] - both.actual).abs().mean()


def test_range_forecast_ignores_later_bars_and_needs_no_training_pairs(spark, small, tmp_path):
    measured = with_price_measures(jobs.dedupe_bars(spark, small))
    cut = F.lit("2023-01-01").cast("timestamp_ntz")
    rows = lambda df: {(r.symbol, r.date): r.forecast for r in df.collect()}
    whole = rows(forecast.range_forecast(measured, "2022-01-01", str(tmp_path / "whole")).where(F.col("date") < cut))
    short = rows(forecast.range_forecast(measured.where(F.col("date") < cut), "2022-01-01", str(tmp_path / "short")))
    assert whole.keys() == short.keys() and all(abs(whole[k] - short[k]) < 1e-6 for k in whole)
    untrained = forecast.range_forecast(measured, "1990-01-01", str(tmp_path / "untrained"))
    assert untrained.count() > 0 and untrained.where("forecast IS NULL OR isnan(forecast)").count() == 0


def test_peers_do_not_depend_on_blocks(spark, small):
    bars = jobs.dedupe_bars(spark, small)
    rows = lambda df: {(r.symbol, r["rank"]): (r.peer, round(r.correlation, 9), r.days) for r in df.collect()}
    assert rows(peers.peer_correlations(bars, block_symbols=2)) == rows(peers.peer_correlations(bars)) != {}
    assert peers.peer_correlations(bars.limit(0)).count() == 0


def test_blocks_of_returns_compare_as_single_series_do():
    rng = np.random.default_rng(1)
    returns = rng.normal(0, 0.02, (300, 200))
    returns[rng.random(returns.shape) < 0.4] = np.nan
    returns[0], returns[1], returns[2] = 0, 0.01, 0.01 + returns[3] * 1e-7  # flat, steady, and hardly varying
    returns[4, 100:] = 0
    close, days = peers.block_correlations(returns[:290], returns, 60)
    for row in range(290):
        want, shared = peers.correlations(returns[row], returns, 60)
        np.testing.assert_allclose(close[row], want, atol=1e-10)
        assert (days[row] == shared).all()
    assert np.isnan(close[:2]).all() and not np.isnan(close[2, 3])


def test_a_flat_price_is_no_rising_trend(spark):
    flat = [("A", datetime(2020, 1, 1) + timedelta(n), *["0.1"] * 4, 1) for n in range(40)]
    text = BARS.replace("decimal(13,4)", "string")
    bars = spark.createDataFrame(flat, text).select(*[F.col(c).cast(t) for c, t in [
        (p.split()[0], p.split()[1]) for p in BARS.split(", ")]])
    row = backtest.trend_backtest(with_bar_index(with_price_measures(bars))).first()
    assert (row.days, row.days_held, row.rule_growth, row.max_drawdown) == (39, 0, 1.0, 0.0)


def test_undone_runs_leave_nothing_behind_and_can_be_undone_again(spark, tmp_path):
    def body(*days):
        rows = ",".join(f'{{"date":"{d}","open":"{p}","high":"{p}","low":"{p}","close":"{p}","volume":"1"}}' for d, p in days)
        return f'{{"data":{{"symbol":"A","tradesTable":{{"rows":[{rows}]}}}}}}'

    at = datetime(2022, 1, 1)
    landed = [(1, body(("01/03/2022", 1), ("01/04/2022", 2)), at, "h1", 10),
              (2, body(("01/03/2022", 9), ("01/04/2022", 2), ("01/05/2022", 3)), at, "h2", 20)]
    house = Warehouse(spark, str(tmp_path))
    spark.createDataFrame(
        landed, "landing_id long, raw_data string, _landing_timestamp timestamp_ntz, _hash string, _run_id long").write.parquet(
        str(tmp_path / "landing"))
    spark.createDataFrame([("h1", "o", 1, 10), ("h2", "o", 2, 20)], "hash string, base_object_name string, landing_id long, run_id long"
                          ).write.parquet(str(tmp_path / "ledger"))
    runs = spark.createDataFrame([(20,)], "id long")
    for expected in ({(3, "restored", 1), (5, "removed", None)}, set()):
        assert {(r.date.day, r.change, r.close and int(r.close)) for r in house.undo(runs).collect()} == expected
        assert [r.landing_id for r in house.landing().collect()] == [1]
        assert [r.hash for r in house.ledger().collect()] == ["h1"]
        assert {(r.date.day, int(r.close)) for r in house.bars().collect()} == {(3, 1), (4, 2)}


def test_a_stopped_backfill_goes_on_at_the_first_unfinished_range(spark, tmp_path):
    at = lambda year, day: datetime(year, 1, day)
    landed = spark.createDataFrame([(1, at(2020, 2), "a", 10), (2, at(2021, 2), "a", 20), (3, at(2021, 2), "b", 20),
                                    (4, at(2021, 4), "b", 30), (5, at(2022, 2), "old", 40)],
                                   "landing_id long, _landing_timestamp timestamp_ntz, _hash string, _run_id long")
    runs = spark.createDataFrame([(10, at(2020, 1)), (20, at(2021, 1)), (30, at(2021, 3)), (40, at(2022, 1))],
                                 "id long, started timestamp_ntz")
    base = spark.createDataFrame([("old", "o", 0, 1), ("b", "other", 0, 1)],
                                 "hash string, base_object_name string, landing_id long, run_id long")
    run = lambda: sorted(map(tuple, promotion.backfill_by_run(landed, runs, base, "o", str(tmp_path)).collect()))
    want = [(10, 1, 2), (20, 1, 3), (30, 0, 3), (40, 0, 3)]
    assert run() == want
    files = lambda year: sorted(p.name for p in (tmp_path / "ledger" / f"{year}-01-01").glob("part-*"))
    before = {year: files(year) for year in (2020, 2021, 2022)}
    (tmp_path / "ledger" / "2021-01-01" / "_SUCCESS").unlink()
    assert run() == want
    assert files(2020) == before[2020] and files(2022) == before[2022] and files(2021) != before[2021]
