"""Streams fed file by file, out of time order, with a restart between arrivals."""

import os
import random
from datetime import datetime, timedelta

from quotelake import jobs
from quotelake.operators import runs as R
from quotelake.sources.tables import SCHEMAS, read_table
from quotelake.streaming import jobs as ST

SLICES = 3


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _copy_table(spark, src_dir, dst_dir, name):
    spark.read.parquet(f"{src_dir}/{name}.parquet").write.parquet(f"{dst_dir}/{name}.parquet")


def test_bar_stream_resumes_over_late_files(spark, tiny, tmp_path):
    src = str(tmp_path / "src")
    responses = read_table(spark, tiny, "quote_responses")
    # The newest responses arrive first and the oldest last.
    ids = sorted(r.response_id for r in responses.select("response_id").collect())
    bounds = [ids[len(ids) * k // SLICES] for k in range(SLICES)] + [ids[-1] + 1]
    slices = [responses.where((responses.response_id >= lo) & (responses.response_id < hi))
              for lo, hi in zip(bounds, bounds[1:])][::-1]
    root = str(tmp_path / "stream")
    for i, part in enumerate(slices):
        part.coalesce(1).write.mode("append").parquet(f"{src}/quote_responses.parquet")
        stream = ST.stream_bars(spark, src, root, derive=("trend_features", "transition_counts"), restarts=0)
        assert len(list((tmp_path / "stream" / "bars").glob("batch=*"))) == i + 1
    bars = jobs.dedupe_bars(spark, tiny)
    assert _rows(stream.bars(), bars.columns) == _rows(bars, bars.columns)
    counts = jobs.transition_counts(spark, tiny)
    assert _rows(stream.derived("transition_counts"), counts.columns) == _rows(counts, counts.columns)
    feats = jobs.trend_features(spark, tiny)
    cols = ["symbol", "date", "x", "olhc4", "ma_vol_14", "ma_olhc_14"]
    assert _rows(stream.derived("trend_features"), cols) == _rows(feats, cols)


def test_run_stream_resumes_over_late_files(spark, tiny, tmp_path):
    src = str(tmp_path / "src")
    events = read_table(spark, tiny, "run_events")
    ids = sorted(r.event_id for r in events.select("event_id").distinct().collect())
    middle = ids[len(ids) // 2]
    late_first = [events.where(events.event_id >= middle), events.where(events.event_id < middle)]
    root = str(tmp_path / "runs")
    for part in late_first:
        part.coalesce(1).write.mode("append").parquet(f"{src}/run_events.parquet")
        runs = ST.stream_run_intervals(spark, src, root, restarts=0)
    want = jobs.run_intervals(spark, tiny)
    assert _rows(runs, want.columns) == _rows(want, want.columns)
    assert os.path.isdir(str(tmp_path / "runs" / "_checkpoint"))


def test_each_event_batch_writes_only_the_runs_it_changes(spark, tmp_path):
    rnd = random.Random(5)
    moment = lambda n: datetime(2022, 1, 1) + timedelta(minutes=20 * n)
    events = [(n, rnd.randrange(2), rnd.choice(["start", "finish", "start", "note"]), moment(rnd.randrange(60)))
              for n in range(120)]
    batches = [events[at:at + 20] for at in range(0, 120, 20)]
    batches.append(events[:3])  # repeated events
    batches.append([(900, 0, "start", moment(500)), (901, 0, "finish", moment(501))])
    table = ST.RunStream(spark, str(tmp_path / "runs"))
    schema = "event_id long, pipeline_id long, action string, ts timestamp_ntz"
    seen = []
    for number, batch in enumerate(batches):
        seen += batch
        for _ in range(2 if number == 3 else 1):  # a replayed batch changes nothing
            table.process(spark.createDataFrame(batch, schema), number)
        want = R.run_intervals(spark.createDataFrame(seen, schema))
        assert _rows(table.runs(), want.columns) == _rows(want, want.columns)
    written = [table.changes().where(f"batch = {number}").count() for number in range(len(batches))]
    assert written[-2:] == [0, 1]


def test_overdue_runs_are_reported_and_withdrawn(spark, tmp_path):
    rnd = random.Random(6)
    moment = lambda n: datetime(2022, 1, 1) + timedelta(hours=7 * n)
    events = [(n, rnd.randrange(3), rnd.choice(["start", "finish", "note"]), moment(rnd.randrange(80))) for n in range(90)]
    schema = "event_id long, pipeline_id long, action string, ts timestamp_ntz"
    table, seen, days, reported = ST.OverdueRuns(spark, str(tmp_path / "runs")), [], timedelta(days=1), []
    for number, at in enumerate(range(0, 90, 15)):
        seen += events[at:at + 15]
        for _ in range(2 if number == 2 else 1):
            table.process(spark.createDataFrame(events[at:at + 15], schema), number)
        now = max(e[3] for e in seen)
        want = [(*r, r.started + days) for r in R.run_intervals(spark.createDataFrame(seen, schema)).collect()
                if (r.finished or now) > r.started + days]
        assert sorted(map(tuple, table.overdue().collect())) == sorted(want)
        reported.append({r[0] for r in want})
    assert any(a - b for a, b in zip(reported, reported[1:]))  # late events withdrew some


def test_late_responses_join_bursts(spark, tmp_path):
    at = lambda h: datetime(2022, 1, 1) + timedelta(hours=h)
    src = str(tmp_path / "src")
    objects = spark.createDataFrame([(1, 1, "Bars")], "id long, pipeline_id long, base_name string")
    runs = spark.createDataFrame([(7, 1, at(0), at(2))], "id long, pipeline_id long, started timestamp_ntz, finished timestamp_ntz")
    arrived = {0: (0, 1, 12), 10: (19,), 20: (6.5,)}
    want = [{(0, 1, 2, 0), (12, 12, 1, 1)}, {(0, 1, 2, 0), (12, 12, 1, 1), (19, 19, 1, 1)}, {(0, 12, 4, 2), (19, 19, 1, 1)}]
    for (first, hours), expected in zip(arrived.items(), want):
        rows = [(first + k, "bars" if k else "BARS", "S", "", at(h), "") for k, h in enumerate(hours)]
        spark.createDataFrame(rows, SCHEMAS["quote_responses"]).coalesce(1).write.mode("append").parquet(f"{src}/quote_responses.parquet")
        got = ST.arrival_sessions(spark, src, str(tmp_path / "out"), objects, runs, restarts=0).collect()
        found = {((r.started - at(0)).total_seconds() / 3600, (r.ended - at(0)).total_seconds() / 3600, r.responses, r.without_run) for r in got}
        assert found == expected
