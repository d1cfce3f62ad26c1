"""Compacted landing data, a rehashed ledger, trends as first known, and tests of dependence."""

import hashlib
import json
import math
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from brute import table
from quotelake import jobs
from quotelake.operators import bars as B
from quotelake.operators import dependence, known, sectors
from quotelake.plans import rehash
from quotelake.plans.compaction import CompactedLanding
from quotelake.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def body(symbol, *days):
    rows = [{"date": d, "open": str(p), "high": str(p), "low": str(p), "close": str(p), "volume": str(v)} for d, p, v in days]
    return json.dumps({"data": {"symbol": symbol, "tradesTable": {"rows": rows}}})


def responses(spark, *bodies):
    return spark.createDataFrame(list(enumerate(bodies, 1)), "response_id long, body string")


def test_compacted_landing_gives_the_same_bars_and_compacts_once(spark, tables_dir, tmp_path):
    landing = read_table(spark, tables_dir, "quote_responses")
    house = CompactedLanding(spark, str(tmp_path / "first"))
    usage = house.write(landing)
    kept, archive = house.compacted(landing.schema), house.archive(landing.schema)
    assert 0 < kept.count() < landing.count() == usage.count()
    together = kept.union(archive)
    assert together.exceptAll(landing).isEmpty() and landing.exceptAll(together).isEmpty()
    bars = lambda df: B.latest_bars(B.cleansed_bars(df))
    assert bars(kept).exceptAll(bars(landing)).isEmpty() and bars(landing).exceptAll(bars(kept)).isEmpty()
    again = CompactedLanding(spark, str(tmp_path / "second"))
    assert again.write(kept).where("NOT kept").isEmpty() and again.archive(landing.schema).isEmpty()


def test_compaction_can_run_again_and_takes_empty_tables(spark, tmp_path):
    landing = responses(spark, body("A", ("01/03/2022", 1, 1)), "no json", body("A", ("01/03/2022", 1, 1)), body("A"))
    house = CompactedLanding(spark, str(tmp_path))
    for _ in range(2):
        assert sorted(map(tuple, house.write(landing).collect())) == [
            (1, 1, 0, False), (2, 0, 0, False), (3, 1, 1, True), (4, 0, 0, False)]
    assert house.write(landing.limit(0)).isEmpty() and house.compacted(landing.schema).isEmpty()


def test_rehashed_ledger_keeps_every_row_and_hashes_the_same_text(spark, tables_dir):
    def hashes(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        plain = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False).encode()
        return hashlib.md5(plain).hexdigest(), hashlib.sha256(plain).hexdigest()

    new = dict(filter(None, (hashes(r["body"]) for r in table(tables_dir, "quote_responses"))))
    got = sorted(map(tuple, jobs.rehash_ledger(spark, tables_dir).collect()), key=str)
    want = [(r["hash"], r["base_object_name"], r["landing_id"], r["run_id"], new.get(r["hash"]))
            for r in table(tables_dir, "hash_ledger")]
    assert got == sorted(want, key=str) and any(r[4] for r in got)


def test_rehashing_writes_both_ledgers_and_refuses_one_that_stages_anew(spark, tmp_path, monkeypatch):
    landing = responses(spark, '{"a":1}', '{"b": 2}', '{ "a": 1 }')
    md5, sha = (getattr(hashlib, name)(b'{"a":1}').hexdigest() for name in ("md5", "sha256"))
    ledger = spark.createDataFrame([(md5, "o", 1, 5), ("gone", "o", 9, 5)],
                                   "hash string, base_object_name string, landing_id long, run_id long")
    landed = landing.select(F.col("response_id").alias("landing_id"), F.lit(datetime(2022, 1, 1)).alias("_landing_timestamp"),
                            F.lit(5).alias("_run_id"))
    rehash.rehash_ledger(ledger, landing, landed, "o", str(tmp_path / "good"))
    read = lambda name: [tuple(r) for r in spark.read.parquet(str(tmp_path / "good" / name)).collect()]
    assert read("ledger") == [(sha, "o", 1, 5)] and read("without_response") == [("gone", "o", 9, 5)]
    forgetful = lambda ledger, hashes: ledger.withColumn("new_hash", F.lit(None).cast("string"))
    monkeypatch.setattr(rehash, "with_new_hash", forgetful)
    with pytest.raises(ValueError, match="other payloads"):
        rehash.rehash_ledger(ledger, landing, landed, "o", str(tmp_path / "bad"))


def test_trends_as_first_known_ignore_later_revisions_and_later_days(spark):
    landing = responses(spark, body("A", ("01/05/2022", 3, 10), ("01/03/2022", 1, 30)),
                        body("A", ("01/06/2022", 4, 20)),
                        body("A", ("01/04/2022", 9, 50), ("01/05/2022", 5, 10)))
    trends = lambda df: {r.date.day: tuple(r)[2:] for r in known.features_as_first_known(B.cleansed_bars(df)).collect()}
    rounded = lambda rows: {d: tuple(None if v is None else round(v, 9) for v in r) for d, r in rows.items()}
    assert rounded(trends(landing)) == {
        3: (1, None, 30, None, 30), 4: (3, 8, 40, 8, 40), 5: (1, 2, 20, 2, 30), 6: (2, 1.5, 20, 0.5, 27.5)}
    early = trends(landing.where("response_id < 3"))
    assert {d: r[:3] for d, r in early.items()} == {d: r[:3] for d, r in trends(landing).items() if d != 4}
    assert trends(landing.limit(0)) == {}


def test_sector_index_takes_the_newest_sector_and_compounds(spark):
    landing = responses(spark, body("A", ("01/03/2022", 10, 1), ("01/04/2022", 11, 1), ("01/05/2022", 11, 1)),
                        body("B", ("01/03/2022", 10, 1), ("01/04/2022", 13, 1)),
                        body("c", ("01/03/2022", 0, 1), ("01/04/2022", 5, 1), ("01/05/2022", 10, 1)))
    lists = [(1, datetime(2022, 1, 1), '[{"Symbol":" a ","Sector":"Old"},{"Symbol":"B","Sector":"Tech"}]'),
             (2, datetime(2022, 1, 2), '[{"Symbol":"A","Sector":"Tech"},{"Symbol":"A","Sector":"Late"},{"Symbol":"B","Sector":null}]')]
    files = spark.createDataFrame(lists, "file_id long, loaded_at timestamp_ntz, body string")
    rows = sectors.sector_index(B.latest_bars(B.cleansed_bars(landing)), files).collect()
    assert sorted((r.sector, r.date.day, r.members, round(r.mean_return, 9), round(r.level, 9)) for r in rows) == [
        ("Tech", 4, 2, 0.2, 120.0), ("Tech", 5, 1, 0.0, 120.0), ("Unclassified", 5, 1, 1.0, 200.0)]


@pytest.mark.parametrize("value, freedom, tail", [
    (3.841459, 1, 0.05), (5.991465, 2, 0.05), (7.814728, 3, 0.05), (18.307038, 10, 0.05), (37.652484, 25, 0.05),
    (50.998460, 36, 0.05), (0.0, 4, 1.0), (12.0, 0, 1.0), (3000.0, 9, 0.0)])
def test_chi_squared_tail_matches_printed_tables(value, freedom, tail):
    assert dependence.chi_squared_tail(value, freedom) == pytest.approx(tail, abs=1e-7)


def test_q_values_match_a_plain_scan(spark):
    values = [0.0, 0.0, 1e-300, 0.01, 0.01, 0.0100001, 0.02, 0.5, 0.9, 1.0, 1.0]
    tests = spark.createDataFrame(list(enumerate(values)), "symbol long, p_value double")
    ordered = sorted(values)
    want = [min([1.0] + [len(values) * p / j for j, p in enumerate(ordered, 1) if p >= v]) for v in values]
    got = {r.symbol: r.q_value for r in dependence.with_q_values(tests).collect()}
    assert [got[i] for i in range(len(values))] == pytest.approx(want, rel=1e-12)
    assert dependence.with_q_values(tests.limit(0)).isEmpty()


def test_dependence_statistic_matches_the_counts(spark, tables_dir):
    counts = jobs.transition_counts(spark, tables_dir).toPandas()
    got = {r.symbol: r for r in jobs.markov_dependence_test(spark, tables_dir).collect()}
    assert got.keys() == set(counts.symbol) and len(got) > 0
    for symbol, own in counts.groupby("symbol"):
        n = own.pivot(index="event", columns="next_event", values="count_per_event_tuple").fillna(0).to_numpy()
        expected = n.sum(1, keepdims=True) * n.sum(0, keepdims=True) / n.sum()
        statistic = 2 * sum(a * math.log(a / b) for a, b in zip(n.ravel(), expected.ravel()) if a)
        row = got[symbol]
        assert row.statistic == pytest.approx(statistic, abs=1e-8) and row.transitions == n.sum()
        assert row.freedom == (n.shape[0] - 1) * (n.shape[1] - 1) and row.p_value <= row.q_value <= 1
