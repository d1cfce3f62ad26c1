"""Jobs without reference SQL, checked against plain-Python versions and their own laws."""

import json
import math
from datetime import datetime

import numpy as np
import pandas as pd

from pyspark.sql import functions as F

import brute
from quotelake import jobs


def test_payload_hash_matches_canonical_json(spark, small):
    got = {r.response_id: r.hash for r in jobs.payload_hash(spark, small).collect()}
    want = {r["response_id"]: brute.canonical_hash(r["body"]) for r in brute.table(small, "quote_responses")}
    assert got == want


def test_hash_ignores_key_order_and_space(spark):
    # Made-up payloads: the same content written two ways.
    a = '{"b": [1, {"y": null, "x": "s"}], "a": 2}'
    b = '{"a":2,"b":[1,{"x":"s","y":null}]}'
    df = spark.createDataFrame([(1, a), (2, b), (3, "<html>")], "response_id bigint, body string")
    from quotelake.operators.landing import hashed_responses
    rows = {r.response_id: r._hash for r in hashed_responses(df).collect()}
    assert rows[1] == rows[2] and rows[3] is None


def test_stamp_lineage_matches_scan(spark, small):
    responses = brute.table(small, "quote_responses")
    want = brute.stamp(responses, brute.table(small, "pipeline_objects"), brute.table(small, "pipeline_runs"))
    got = {r.landing_id: r._run_id for r in jobs.stamp_lineage(spark, small).collect()}
    assert got == want


def test_land_and_reject_partition_the_responses(spark, small):
    landed = jobs.land_payloads(spark, small).collect()
    rejected = jobs.reject_invalid_payloads(spark, small).collect()
    responses = brute.table(small, "quote_responses")
    runs = brute.stamp(responses, brute.table(small, "pipeline_objects"), brute.table(small, "pipeline_runs"))
    by_id = {r["response_id"]: r for r in responses}
    assert len(landed) + len(rejected) == len(responses)
    for row in landed:
        src = by_id[row.landing_id]
        assert row.raw_data == src["body"] and row._hash == brute.canonical_hash(src["body"])
        assert row._run_id == runs[row.landing_id] is not None
    for row in rejected:
        valid = brute.canonical_hash(by_id[row.response_id]["body"]) is not None
        assert row.reason == ("no_open_run" if valid else "invalid_json")


def test_promotion_backfill_equals_run_by_run_loop(spark, small):
    landed = [r.asDict() for r in jobs.land_payloads(spark, small).collect()]
    want = brute.backfill(landed, brute.table(small, "pipeline_runs"), brute.table(small, "hash_ledger"),
                          "historical_1d_quotes")
    got = {r.run_id: (r.staged, r.ledger_size) for r in jobs.backfill_promotions_by_run(spark, small).collect()}
    assert got == want


def test_promotion_stages_unseen_hashes_once(spark, small):
    staged = jobs.promote_to_staging(spark, small)
    new = jobs.new_landing_records(spark, small)
    assert staged.count() == new.count() == staged.select("_hash").distinct().count()
    ledger = jobs.ledger_after_promotion(spark, small)
    base = spark.read.parquet(f"{small}/hash_ledger.parquet")
    assert ledger.count() == base.count() + staged.count()
    assert staged.join(base.withColumnRenamed("hash", "_hash"), "_hash").count() == 0


def test_promotion_replay_is_a_no_op(spark, small, tmp_path):
    from quotelake.plans.promotion import Promotion
    landed = jobs._object_landed(jobs._tables(spark, small))
    p = Promotion(spark, str(tmp_path), "historical_1d_quotes",
                  base_ledger=spark.read.parquet(f"{small}/hash_ledger.parquet"))
    first = p.promote(landed, batch=1)
    again = p.promote(landed, batch=1)
    second = p.promote(landed, batch=2)
    assert first == again and first > 0 and second == 0


def test_streams_equal_batch(spark, tiny):
    def rows(df, cols):
        return sorted(tuple(r) for r in df.select(*cols).collect())
    bars = jobs.dedupe_bars(spark, tiny)
    assert rows(jobs.stream_bars_upsert(spark, tiny), bars.columns) == rows(bars, bars.columns)
    counts = jobs.transition_counts(spark, tiny)
    assert rows(jobs.stream_transition_counts(spark, tiny), counts.columns) == rows(counts, counts.columns)
    runs = jobs.run_intervals(spark, tiny)
    assert rows(jobs.stream_run_intervals(spark, tiny), runs.columns) == rows(runs, runs.columns)
    feats = jobs.trend_features(spark, tiny)
    cols = ["symbol", "date", "x", "olhc4", "ma_vol_14"]
    assert rows(jobs.stream_trend_features(spark, tiny), cols) == rows(feats, cols)
    payloads = jobs.stream_new_payloads(spark, tiny)
    new = jobs.new_landing_records(spark, tiny)
    assert sorted(r._hash for r in payloads.collect()) == sorted(r._hash for r in new.collect())


def test_key_paths_match_walker(spark, small):
    want = {}
    for r in brute.table(small, "quote_responses"):
        try:
            value = json.loads(r["body"])
        except ValueError:
            continue
        for p in brute.key_paths(value):
            n, lo, hi = want.get(p, (0, r["received_at"], r["received_at"]))
            want[p] = (n + 1, min(lo, r["received_at"]), max(hi, r["received_at"]))
    got = {r.path: (r.responses, r.first_seen, r.last_seen) for r in jobs.payload_key_paths(spark, small).collect()}
    assert got.keys() == want.keys()
    assert all(got[p][0] == want[p][0] for p in want)
    seen = lambda row: [pd.Timestamp(t) for t in row[1:]]
    assert all(seen(got[p]) == seen(want[p]) for p in want)


def test_quantiles_within_allowed_rank(spark, small):
    bars = jobs.dedupe_bars(spark, small).where("volume is not null").select("symbol", "volume").collect()
    values = {}
    for r in bars:
        values.setdefault(r.symbol, []).append(r.volume)
    for r in jobs.approx_volume_quantiles(spark, small).collect():
        vs = sorted(values[r.symbol])
        n = len(vs)
        target = max(1, math.ceil(r.q * n))
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.volume]
        assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_distinct_hashes_exact_when_small(spark, small):
    got = {r.object_key: r.distinct_hashes for r in jobs.approx_distinct_hashes(spark, small).collect()}
    want = {}
    for r in brute.table(small, "quote_responses"):
        h = brute.canonical_hash(r["body"])
        if h is not None:
            want.setdefault(r["object_name"].lower(), set()).add(h)
    for k, hs in want.items():
        assert abs(got[k] - len(hs)) <= (0 if len(hs) < 100 else 0.05 * len(hs))


def test_k_step_matches_matrix_power(spark, tiny):
    matrix = jobs.markov_relative_move(spark, tiny).collect()
    steps = {(r.symbol, r.event, r.state): r.probability for r in jobs.markov_k_step_transition(spark, tiny).collect()}
    for symbol in {r.symbol for r in matrix}:
        rows = [r for r in matrix if r.symbol == symbol]
        states = sorted({r.event for r in rows} | {r.next_event for r in rows})
        ix = {s: i for i, s in enumerate(states)}
        P = np.zeros((len(states), len(states)))
        for r in rows:
            P[ix[r.event], ix[r.next_event]] = r.transition_p
        for s in states:
            if P[ix[s]].sum() == 0:
                P[ix[s], ix[s]] = 1.0
        P5 = np.linalg.matrix_power(P, 5)
        for a in states:
            for b in states:
                got = steps.get((symbol, a, b), 0.0)
                assert abs(got - P5[ix[a], ix[b]]) < 1e-12


def test_stationary_distribution_laws(spark, tiny):
    pi = jobs.markov_stationary_distribution(spark, tiny)
    sums = pi.groupBy("symbol").agg(F.sum("probability").alias("s")).collect()
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)


def test_series_ingest_matches_parse(spark, small):
    want = 0
    for r in brute.table(small, "series_responses"):
        try:
            series = json.loads(r["body"]).get("Time Series (Daily)")
        except (ValueError, AttributeError):
            continue
        if isinstance(series, dict):
            want += len(series)
    assert jobs.daily_series_ingest(spark, small).count() == want


def test_archive_keeps_every_byte(spark, tmp_path):
    from quotelake.sources import archive
    rows = [(1, "", "a\nb\r\n", 1), (2, "X", "old", 1), (3, "X", "line\n\n", 2), (4, "x", "", 1)]
    responses = spark.createDataFrame(rows, "response_id long, requested_symbol string, body string, received_at int")
    archive.write_payload_archive(responses, str(tmp_path / "archive"))
    read = archive.read_payload_archive(spark, str(tmp_path / "archive")).collect()
    assert sorted(map(tuple, read)) == [("", "a\nb\r\n"), ("X", "line\n\n"), ("x", "")]
    assert (tmp_path / "archive/X/X_1D.json").read_bytes() == b"line\n\n"
    later = [(5, "X", "new", 3), (6, "../é/%2F", "odd", 3), (7, "..", "dots", 3)]
    archive.write_payload_archive(spark.createDataFrame(later, responses.schema), str(tmp_path / "archive"))
    read = {r.symbol: r.body for r in archive.read_payload_archive(spark, str(tmp_path / "archive")).collect()}
    assert read == {"": "a\nb\r\n", "X": "new", "x": "", "../é/%2F": "odd", "..": "dots"}
    assert not [f for f in tmp_path.rglob("*") if f.is_file() and not f.name.endswith("_1D.json") and "archive" not in f.parts]


def test_text_after_json_and_bad_elements(spark):
    from quotelake.functions.hashing import payload_hash
    from quotelake.operators.bars import flatten_quotes
    bad = ['{"a":1} garbage', '{"a":1}{"b":2}', '{"a":1}] x', '{"a":1}} x', '1,2', '1,"k":2', "", "{", None]
    good = ['{"a":1}', ' [1, 2] ', '"x"', "1", "null", "{}"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(good + bad)], "response_id long, body string")
    hashes = [r.h for r in df.orderBy("response_id").select(payload_hash("body").alias("h")).collect()]
    assert all(hashes[:len(good)]) and not any(hashes[len(good):])
    body = '{"data":{"symbol":"S","tradesTable":{"rows":[{"date":"01/02/2020","open":"$1"},"x",{"open":"$3"}]}}}'
    bars = flatten_quotes(spark.createDataFrame([(1, body), (2, body + "x")], "response_id long, body string"))
    assert [(r.response_id, r.position, r.symbol, r.open) for r in bars.orderBy("position").collect()] == [
        (1, 0, "S", "$1"), (1, 1, "S", None), (1, 2, "S", "$3")]


def test_append_after_a_stop_adds_no_row_twice(spark, tmp_path):
    from quotelake.plans.ingest import append_new
    path, rows = str(tmp_path / "table"), spark.range(50).withColumnRenamed("id", "key")
    rows.where("key < 30").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    assert not (tmp_path / "table" / "_SUCCESS").exists()
    assert append_new(spark, rows, path, "key").count() == append_new(spark, rows, path, "key").count() == 50


def test_archive_round_trip(spark, small):
    read = jobs.payload_archive(spark, small).collect()
    got = {r.symbol: r.body for r in read}
    assert len(got) == len(read)
    latest = {}
    for r in brute.table(small, "quote_responses"):
        k = (r["received_at"], r["response_id"])
        if r["requested_symbol"] not in latest or k > latest[r["requested_symbol"]][0]:
            latest[r["requested_symbol"]] = (k, r["body"])
    assert got == {s: b for s, (_, b) in latest.items()}


def test_materialized_model_equals_features(spark, tiny):
    a = jobs.materialize_model(spark, tiny)
    b = jobs.trend_features(spark, tiny)
    assert [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in b.schema]
    assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_model_written_twice_reads_the_responses_once(spark, tiny, responses_read):
    assert jobs.materialize_model(spark, tiny).count() > 0
    assert responses_read.value == spark.read.parquet(f"{tiny}/quote_responses.parquet").count()


def test_upsert_ends_at_dedupe(spark, small):
    merged = jobs.upsert_daily_bars(spark, small)
    bars = jobs.dedupe_bars(spark, small)
    assert merged.drop("change").exceptAll(bars).count() == 0 and bars.exceptAll(merged.drop("change")).count() == 0
    early = jobs.B.latest_bars(jobs._cleansed(jobs._tables(spark, small)).join(
        jobs._tables(spark, small).quote_responses.where("received_at < '2020-01-01'").select("response_id"), "response_id"))
    old = {(r.symbol, r.date): tuple(r) for r in early.collect()}
    label = lambda r: "inserted" if (r.symbol, r.date) not in old else \
        "unchanged" if tuple(r)[:-1] == old[r.symbol, r.date] else "updated"
    rows = merged.collect()
    assert all(r.change == label(r) for r in rows) and len({r.change for r in rows}) > 1


def test_merge_writes_its_counts(spark, tmp_path):
    from quotelake.plans.upsert import upsert_daily_bars
    columns = "response_id long, position int, symbol string, date timestamp_ntz, volume long"
    prices = {c: F.col("volume").cast("decimal(13,4)") for c in ("open", "high", "low", "close")}
    bars = lambda *rows: spark.createDataFrame([(i, 0, "A", datetime(2020, 1, d), v) for i, d, v in rows], columns).withColumns(prices)
    for _ in range(2):
        upsert_daily_bars(bars((1, 1, 1), (1, 2, 1), (1, 3, 1)), bars((2, 2, 5), (2, 3, 1), (2, 4, 1), (2, 5, 1)), str(tmp_path / "bars"))
        assert {r.change: r.bars for r in spark.read.parquet(str(tmp_path / "bars_counts")).collect()} == {
            "inserted": 2, "updated": 1, "unchanged": 2}


def test_refresh_restarts_to_the_same_row(spark, tiny, tmp_path):
    from quotelake.plans.refresh import daily_quote_refresh
    t = jobs._tables(spark, tiny)
    args = (t.quote_responses, t.pipeline_objects, t.pipeline_runs, t.hash_ledger)
    clean = daily_quote_refresh(*args, str(tmp_path / "a"), pass_id=1).collect()
    for step in ("land", "promote", "build"):
        assert daily_quote_refresh(*args, str(tmp_path / "b"), pass_id=1, stop_after=step) is None
    resumed = daily_quote_refresh(*args, str(tmp_path / "b"), pass_id=1).collect()
    assert clean == resumed
    row = clean[0]
    assert row.landed + row.rejected == t.quote_responses.count()


def test_typed_bars_keep_lineage_and_values(spark, small):
    typed = jobs.typed_bars_with_lineage(spark, small)
    landed = jobs.land_payloads(spark, small).select("landing_id", "_run_id", "_hash")
    prices = jobs.cleanse_prices(spark, small).withColumnRenamed("response_id", "landing_id")
    expected = (prices.join(landed, "landing_id")
                .select("landing_id", "position", F.col("open").cast("double").alias("open"), "_run_id", "_hash"))
    got = typed.select("landing_id", "position", "open", "_run_id", "_hash")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    summary = jobs.run_load_summary(spark, small)
    assert summary.agg(F.sum("bar_rows")).collect()[0][0] == typed.count()
    assert summary.agg(F.sum("payloads")).collect()[0][0] == landed.count()


def test_fine_time_buckets_give_the_same_runs_and_stamps(spark, small):
    from quotelake.operators import runs as R
    t = jobs._tables(spark, small)
    coarse = sorted(tuple(r) for r in R.run_intervals(t.run_events).collect())
    for seconds in (1, 60, 86_400):
        fine = sorted(tuple(r) for r in R.run_intervals(t.run_events, bucket_seconds=seconds).collect())
        assert fine == coarse
    responses = brute.table(small, "quote_responses")
    want = brute.stamp(responses, brute.table(small, "pipeline_objects"), brute.table(small, "pipeline_runs"))
    for seconds in (1, 86_400):
        got = {r.landing_id: r._run_id for r in
               R.stamp_lineage(t.quote_responses, t.pipeline_objects, t.pipeline_runs, bucket_seconds=seconds).collect()}
        assert got == want


def test_landing_reports_match_scan(spark, small):
    rows = brute.landed(small)
    first = brute.first_per_hash(rows)
    copies = {}
    for r in rows:
        copies[r["_hash"]] = copies.get(r["_hash"], 0) + 1
    got = {r._hash: (r.landing_id, r.copies) for r in jobs.dedupe_payloads(spark, small).collect()}
    assert got == {h: (r["landing_id"], copies[h]) for h, r in first.items()}

    ledger = {r["hash"] for r in brute.table(small, "hash_ledger") if r["base_object_name"] == "historical_1d_quotes"}
    own = [r for r in rows if r["object_name"].lower() == "historical_1d_quotes"]
    want_new = {h: r["landing_id"] for h, r in brute.first_per_hash(own).items() if h not in ledger}
    got_new = {r._hash: r._landing_id for r in jobs.new_landing_records(spark, small).collect()}
    assert got_new == want_new

    summary = {r.run_id: (r.payloads, r.distinct_hashes) for r in jobs.run_load_summary(spark, small).collect()}
    want = {}
    for r in rows:
        n, hs = want.get(r["_run_id"], (0, set()))
        want[r["_run_id"]] = (n + 1, hs | {r["_hash"]})
    assert summary == {k: (n, len(hs)) for k, (n, hs) in want.items()}


def test_landing_duplicates_match_scan(spark, small):
    groups = {}
    for r in brute.table(small, "quote_responses"):
        h = brute.canonical_hash(r["body"])
        if h is not None:
            groups.setdefault(h, []).append(r)
    want = {h: (len(g), len({x["body"] for x in g}), min(x["response_id"] for x in g),
                max(x["response_id"] for x in g)) for h, g in groups.items() if len(g) >= 2}
    got = {r.hash: (r.copies, r.texts, r.first_response_id, r.last_response_id)
           for r in jobs.landing_duplicates(spark, small).collect()}
    assert got == want


def test_open_run_by_object_matches_scan(spark, small):
    objects = brute.table(small, "pipeline_objects")
    latest = brute.latest_runs(brute.table(small, "pipeline_runs"))
    want = {}
    for r in brute.table(small, "quote_responses"):
        name = r["object_name"]
        owners = {o["pipeline_id"] for o in objects if o["base_name"] is not None
                  and o["base_name"].lower() == name.lower()}
        ids = [latest[p]["id"] for p in owners if p in latest and latest[p]["finished"] is None]
        want[name] = max(ids) if ids else None
    got = {r.object_name: r.current_run_id for r in jobs.open_run_by_object(spark, small).collect()}
    assert got == want


def test_model_build_report_matches_reference_counts(spark, small, tmp_path):
    import duckdb

    from compare import TABLES
    from quotelake.reference_sql import CLEANSED_BARS_CTE, CHECK_NOT_NULL_SQL
    staged_ids = [r["landing_id"] for r in brute.first_per_hash(brute.landed(small)).values()]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view all_{t} as select * from read_parquet('{small}/{t}.parquet')")
    con.execute("create table staged_ids as select unnest(?) as id", [staged_ids])
    con.execute("create view quote_responses as select * from all_quote_responses "
                "where response_id in (select id from staged_ids)")
    cleansed = {r[0]: r[1] for r in con.execute(CHECK_NOT_NULL_SQL).fetchall()}
    text_sql = ("with " + CLEANSED_BARS_CTE.strip() + "\n select " + ", ".join(
        f"count(*) filter (where {c} is null)" for c in ("symbol", "date", "open", "high", "low", "close", "volume"))
        + " from text_bars")
    text = dict(zip(("symbol", "date", "open", "high", "low", "close", "volume"), con.execute(text_sql).fetchone()))
    got = {(r.model, r.column): r.failures for r in jobs.build_quote_models(spark, small).collect()}
    assert {c: got[("historical_1d_quotes_cleansed", c)] for c in cleansed} == cleansed
    assert {c: got[("historical_1d_quotes", c)] for c in text} == text


def test_stationary_distribution_is_stationary(spark, small):
    matrix = jobs.markov_relative_move(spark, small).collect()
    pi = {}
    for r in jobs.markov_stationary_distribution(spark, small).collect():
        pi.setdefault(r.symbol, {})[r.state] = r.probability
    for symbol, dist in pi.items():
        rows = [r for r in matrix if r.symbol == symbol]
        states = sorted(dist)
        assert set(states) == {r.event for r in rows} | {r.next_event for r in rows}
        ix = {s: i for i, s in enumerate(states)}
        P = np.zeros((len(states), len(states)))
        for r in rows:
            P[ix[r.event], ix[r.next_event]] = r.transition_p
        for s in states:
            if P[ix[s]].sum() == 0:
                P[ix[s], ix[s]] = 1.0
        v = np.array([dist[s] for s in states])
        assert abs(v.sum() - 1) < 1e-9 and (v >= -1e-12).all()
        assert np.abs(v @ P - v).max() < 1e-9


def test_relative_move_quantiles_within_allowed_rank(spark, small):
    values = {}
    for r in jobs.relative_deltas(spark, small).where("relative_oc is not null").collect():
        values.setdefault(r.symbol, []).append(r.relative_oc)
    got = jobs.approx_relative_move_quantiles(spark, small).collect()
    assert {(r.symbol, r.q) for r in got} == {(s, q) for s in values for q in (0.1, 0.5, 0.9)}
    for r in got:
        vs = sorted(values[r.symbol])
        n = len(vs)
        target = max(1, math.ceil(r.q * n))
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_materialize_modes(spark, tiny, tmp_path):
    from quotelake.plans import models
    features = jobs.trend_features(spark, tiny)
    path = str(tmp_path / "features")
    models.materialize(features, path, mode="overwrite")
    models.materialize(features, path, mode="append")
    assert models.read_model(spark, path).count() == 2 * features.count()
    models.materialize(features, path, mode="overwrite")
    assert models.read_model(spark, path).count() == features.count()
    # Replaying one symbol leaves every other symbol as it was.
    one = features.select("symbol").distinct().orderBy("symbol").first().symbol
    models.materialize(features.where(F.col("symbol") == one).limit(3), path, mode="overwrite", buckets=64)
    table = models.read_model(spark, path)
    assert table.where(F.col("symbol") == one).count() == 3
    others = features.where(F.col("symbol") != one)
    assert table.where(F.col("symbol") != one).exceptAll(others.select(*table.columns)).count() == 0
    assert table.where(F.col("symbol") != one).count() == others.count()
