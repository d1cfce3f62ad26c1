"""Physical plans: no Python in the bar analytics, shared shuffles, pruned scans."""

import pytest

from quotelake import jobs


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["trend_features", "markov_relative_move", "markov_open_gap",
                                  "transition_counts", "classify_states"])
def test_bar_analytics_take_two_shuffles_and_no_python(spark, small, static_plans, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, small, static_plans):
    plan = _plan(jobs.dedupe_bars(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "response_id" in scan and "body" in scan
    assert "object_name" not in scan and "source_path" not in scan


def test_every_window_has_a_partition_key(spark, small, static_plans):
    for name in ["trend_features", "markov_holdout_accuracy", "stamp_lineage", "run_intervals",
                 "history_gaps", "markov_next_state_forecast"]:
        plan = _plan(getattr(jobs, name)(spark, small))
        for line in plan.splitlines():
            if line.strip().startswith(("+- Window [", "Window [", ":- Window [")) or " Window [" in line:
                assert "], [], [" not in line, (name, line)
