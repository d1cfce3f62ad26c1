"""Period bars, merged providers, run lag, ledger orphans, ordered tables and saved files."""

from datetime import datetime

from pyspark.sql import functions as F

from quotelake import jobs
from quotelake.sources import saved

DAY = datetime


def test_period_bars(spark, tiny):
    from quotelake.operators.rollup import period_bars
    rows = [("A", DAY(2020, 12, 31), None, 5.0, 1.0, 2.0, 10), ("A", DAY(2021, 1, 1), 3.0, 9.0, None, None, None),
            ("A", DAY(2021, 1, 4), 4.0, 4.0, 4.0, 4.0, 7)]
    bars = spark.createDataFrame(rows, "symbol string, date timestamp_ntz, open double, high double, low double, close double, "
                                       "volume long")
    got = {(r.period, r.start): (r.open, r.high, r.low, r.close, r.volume, r.bars) for r in period_bars(bars).collect()}
    assert got["week", DAY(2020, 12, 28)] == (3, 9, 1, 2, 10, 2)
    assert got["year", DAY(2021, 1, 1)] == (3, 9, 4, 4, 7, 2) and len(got) == 6
    totals = jobs.period_bars(spark, tiny).groupBy("symbol", "period").agg(F.sum("bars").alias("n"), F.sum("volume").alias("v"))
    assert totals.groupBy("symbol").agg(F.count_distinct("n", "v").alias("k")).where("k > 1").count() == 0


def test_merged_providers(spark, tiny):
    from quotelake.operators.rollup import merge_providers
    columns = "symbol string, date timestamp_ntz, open double, high double, low double, close double, volume long"
    bars = spark.createDataFrame([("A", DAY(2020, 1, 1), 1.0, None, 1.0, 1.0, 0)], columns)
    series = spark.createDataFrame([("A", DAY(2020, 1, 1), 9.0, 8.0, 9.0, 9.0, 9, 1, 1), ("A", DAY(2020, 1, 1), 7.0, 7.0, 7.0, 7.0, 7, 1, 2),
                                    ("B", DAY(2020, 1, 1), 2.0, None, 2.0, 2.0, 2, 1, 3)], columns + ", received_at int, response_id long")
    got = sorted(tuple(r)[2:] for r in merge_providers(bars, series).collect())
    assert got == [(1, 7, 1, 1, 0, ["high"]), (2, None, 2, 2, 2, ["open", "low", "close", "volume"])]
    merged = jobs.merged_provider_bars(spark, tiny)
    assert merged.count() == merged.select("symbol", "date").distinct().count()


def test_run_lag(spark):
    from quotelake.operators.audit import run_lag_report
    body = '{"data":{"symbol":"A","tradesTable":{"rows":[{"date":"01/02/2020"},{"date":"01/01/2020"},{"date":"02/30/2020"}]}}}'
    rows = [(1, body, DAY(2020, 1, 3, 12), 5), (2, body, DAY(2020, 1, 1), 5), (3, "{}", DAY(2020, 1, 1), 5), (4, "{}", DAY(2020, 1, 1), 6),
            (5, body, DAY(2020, 1, 3, 12), 5)]
    landed = spark.createDataFrame(rows, "landing_id long, raw_data string, _landing_timestamp timestamp_ntz, _run_id long")
    assert sorted(map(tuple, run_lag_report(landed).collect())) == [
        (5, 4, 3, -1.0, (1.5 + 1.5 - 1) / 3, 1.5, 1), (6, 1, 0, None, None, None, None)]


def test_ledger_orphans(spark, small):
    known = {r.response_id for r in spark.read.parquet(f"{small}/quote_responses.parquet").select("response_id").collect()}
    want = {}
    for r in spark.read.parquet(f"{small}/hash_ledger.parquet").collect():
        want.setdefault(r.run_id, []).append(r.hash if r.landing_id not in known else None)
    want = {(run, len(h), sum(x is not None for x in h), len(set(h) - {None})) for run, h in want.items() if any(h)}
    assert set(map(tuple, jobs.ledger_orphans(spark, small).collect())) == want


def test_ordered_models(spark, tiny):
    report = {r.model: r for r in jobs.publish_ordered_models(spark, tiny).collect()}
    assert len(report) == 4 and all(r.out_of_order == 0 and r.rows > 0 for r in report.values())
    assert report["trend_features"].rows == jobs.trend_features(spark, tiny).count()


def test_ordered_models_read_the_responses_once(spark, tiny, responses_read):
    assert jobs.publish_ordered_models(spark, tiny).count() == 4
    assert responses_read.value == spark.read.parquet(f"{tiny}/quote_responses.parquet").count()


def test_saved_responses(spark, tmp_path):
    texts = {1: " {\"a\": 1}\r\n", 2: "", 3: "<html>é\n\n", 4: '{"data":{"symbol":"S","tradesTable":{"rows":[{},{}]}}}'}

    def save(keys):
        for k in keys:
            (tmp_path / "in" / str(k)).mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / str(k) / f"{k}_1D.json").write_bytes(texts[k].encode())

    for keys in ((1, 2, 3), (1, 2, 3), (4,)):
        save(keys)
        got = saved.load_saved_responses(spark, str(tmp_path / "in"), str(tmp_path / "table"), "quotes").collect()
    assert {r.response_id: r.body for r in got} == texts and len(got) == 4
    assert {r.response_id: (r.hash is not None, r.bars) for r in got} == {1: (True, 0), 2: (False, 0), 3: (False, 0), 4: (True, 2)}
