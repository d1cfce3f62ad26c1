"""The plain-Python checks again, on tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

import test_pipeline as P


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("check", [
    P.test_payload_hash_matches_canonical_json,
    P.test_stamp_lineage_matches_scan,
    P.test_land_and_reject_partition_the_responses,
    P.test_promotion_backfill_equals_run_by_run_loop,
    P.test_promotion_stages_unseen_hashes_once,
    P.test_key_paths_match_walker,
    P.test_distinct_hashes_exact_when_small,
    P.test_series_ingest_matches_parse,
    P.test_archive_round_trip,
    P.test_typed_bars_keep_lineage_and_values,
    P.test_upsert_ends_at_dedupe,
    P.test_quantiles_within_allowed_rank,
    P.test_landing_reports_match_scan,
    P.test_landing_duplicates_match_scan,
    P.test_open_run_by_object_matches_scan,
], ids=lambda f: f.__name__.removeprefix("test_"))
def test_on_odd_tables(spark, odd, check):
    check(spark, odd)


def test_streams_on_odd_tables(spark, odd):
    P.test_streams_equal_batch(spark, odd)
