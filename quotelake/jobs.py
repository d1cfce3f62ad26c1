"""Jobs over a folder of input tables: one function per report or pipeline step.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``quote_responses.parquet`` and the others) and returns a lazy
DataFrame. Jobs that persist tables write under the shared checkpoint
folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import approx as AP
from quotelake.operators import audit as AU
from quotelake.operators import backtest as BT
from quotelake.operators import bars as B
from quotelake.operators import breaks as BK
from quotelake.operators import dependence as DP
from quotelake.operators import features as FT
from quotelake.operators import history as H
from quotelake.operators import inventory as INV
from quotelake.operators import joint as JM
from quotelake.operators import known as KN
from quotelake.operators import landing as L
from quotelake.operators import markov as M
from quotelake.operators import overlaps as OV
from quotelake.operators import peers as PE
from quotelake.operators import quality as Q
from quotelake.operators import regimes as RG
from quotelake.operators import rollup as RU
from quotelake.operators import runs as R
from quotelake.operators import sectors as SE
from quotelake.plans import compaction, forecast, ingest, models, rehash, rollback, storage
from quotelake.plans import promotion as P
from quotelake.plans import refresh as RF
from quotelake.plans import upsert as U
from quotelake.session import new_work_dir, prepare
from quotelake.sources import archive as AR
from quotelake.sources import constituents as C
from quotelake.sources import series as S
from quotelake.sources.tables import Tables
from quotelake.streaming import jobs as ST

HOLDOUT_START = "2022-01-01"
FORECAST_STEPS = 5
OBJECT_NAME = "historical_1d_quotes"
UPSERT_CUTOFF = "2020-01-01"
UNDO_SINCE = "2022-01-01"
VOLUME_QUANTILES = (0.25, 0.5, 0.75, 0.99)
RELATIVE_MOVE_QUANTILES = (0.1, 0.5, 0.9)


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, tables_dir)


def _responses(t: Tables) -> DataFrame:
    return t.quote_responses.select("response_id", "body")


def _cleansed(t: Tables) -> DataFrame:
    return B.cleansed_bars(_responses(t))


def _bars(t: Tables) -> DataFrame:
    return B.latest_bars(_cleansed(t))


def _measured(t: Tables) -> DataFrame:
    return FT.with_price_measures(_bars(t))


def _relative_states(t: Tables) -> DataFrame:
    return M.label_states(_measured(t), "relative_oc", M.RELATIVE_MOVE_STATES)


# Bars -----------------------------------------------------------------------

def flatten_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text row per bar element of every valid response, date parsed."""
    return B.flatten_quotes(_responses(_tables(spark, tables_dir)))


def cleanse_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened bars with the four prices as decimals."""
    return B.cleanse_prices(flatten_quotes(spark, tables_dir))


def cleanse_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened bars with the volume as a whole number."""
    return B.cleanse_volume(flatten_quotes(spark, tables_dir))


def dedupe_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleansed bar per symbol and day, from the latest-landed response."""
    return _bars(_tables(spark, tables_dir))


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-days whose values differ between responses."""
    return B.bar_revisions(_cleansed(_tables(spark, tables_dir)))


# Trend features ---------------------------------------------------------------

def trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar with its price mean, deltas, ratios, moving means and rolling trend."""
    return FT.trend_features(_bars(_tables(spark, tables_dir)))


def typical_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact mean of the four prices of each bar."""
    return _measured(_tables(spark, tables_dir)).select("symbol", "date", "olhc4")


def price_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open minus close and high minus low of each bar."""
    return _measured(_tables(spark, tables_dir)).select("symbol", "date", "oc_delta", "hl_delta")


def relative_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's deltas divided by its typical price, as double."""
    return _measured(_tables(spark, tables_dir)).select(
        "symbol", "date", F.col("relative_oc").cast("double").alias("relative_oc"),
        F.col("relative_hl").cast("double").alias("relative_hl"))


def bar_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1-based position of each bar in its symbol's history."""
    return FT.with_bar_index(_bars(_tables(spark, tables_dir))).select("symbol", "date", "x")


def moving_avg_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean volume over the bar and the 13 bars before it."""
    return trend_features(spark, tables_dir).select("symbol", "date", "ma_vol_14")


def moving_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean typical price over the bar and the 13 bars before it."""
    return trend_features(spark, tables_dir).select("symbol", "date", "ma_olhc_14")


def rolling_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope of the least-squares line through the last 14 typical prices."""
    return trend_features(spark, tables_dir).select("symbol", "date", "slope_olhc_14")


def rolling_intercept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept at x = 0 of the rolling 14-row fit."""
    return trend_features(spark, tables_dir).select("symbol", "date", "intercept_olhc_14")


def slope_angle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Angle of each bar's rolling trend in radians."""
    return trend_features(spark, tables_dir).select("symbol", "date", "phi_slope_olhc_14")


def trend_forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each bar's trend line predicts the next bar's typical price, per symbol."""
    return FT.trend_forecast_error(trend_features(spark, tables_dir))


# Markov chains ------------------------------------------------------------------

def markov_open_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transition probabilities of open-against-previous-close states."""
    return M.open_gap_matrix(_bars(_tables(spark, tables_dir)))


def markov_typical_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transition probabilities of typical-price change states."""
    return M.typical_price_matrix(_measured(_tables(spark, tables_dir)))


def markov_relative_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transition probabilities of the seven relative open-close move bands."""
    return M.relative_move_matrix(_measured(_tables(spark, tables_dir)))


def transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The general estimator with volume-change states: up, down, else level."""
    criteria = (("up", "volume > prev_volume"), ("down", "volume < prev_volume"))
    return M.transition_matrix(_bars(_tables(spark, tables_dir)), "volume", criteria)


def classify_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar labelled under the open-gap, typical-price and relative-move models."""
    return M.classify_states(_measured(_tables(spark, tables_dir)))


def previous_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's previous close and previous typical price; the first bar takes its own."""
    return _measured(_tables(spark, tables_dir)).select(
        "symbol", "date",
        M.previous_value("close").alias("prev_close"),
        M.previous_value("olhc4").alias("prev_olhc4"))


def adjacent_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous and next relative-move state of each bar."""
    return M.adjacent_states(_relative_states(_tables(spark, tables_dir))).select(
        "symbol", "date", "event", "prev_event", "next_event")


def transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative-move transition counts per symbol, leaving state and pair."""
    return M.transition_counts(_relative_states(_tables(spark, tables_dir)))


def markov_pooled_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One relative-move matrix pooled over all symbols."""
    return M.pooled_matrix(transition_counts(spark, tables_dir))


def transition_matrix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open-gap transition probabilities per symbol and calendar year."""
    states = M.label_states(_bars(_tables(spark, tables_dir)), "close", M.OPEN_GAP_STATES)
    return M.matrix_by_period(states, F.year("date"), "year")


def markov_k_step_transition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each relative-move state five bars later, per symbol and start state."""
    return M.k_step_transition(markov_relative_move(spark, tables_dir), FORECAST_STEPS)


def markov_stationary_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run share of time in each relative-move state per symbol."""
    return M.stationary_distribution(markov_relative_move(spark, tables_dir))


def markov_next_state_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most likely next relative-move state of each symbol after its latest bar."""
    t = _tables(spark, tables_dir)
    states = _relative_states(t)
    latest = (states
              .withColumn("_last", F.lead("date").over(M._window("symbol", "date")).isNull())
              .where("_last")
              .select("symbol", F.col("date").alias("last_date"), F.col("event").alias("last_state")))
    matrix = M.transition_probabilities(M.transition_counts(states))
    best = M.most_likely_next(matrix)
    joined = latest.join(best, (latest.symbol == best.symbol) & (latest.last_state == best.event), "left")
    return joined.select(
        latest.symbol, "last_date", "last_state",
        F.coalesce(best.predicted, F.lit(M.DEFAULT_STATE)).alias("next_state"),
        best.probability.alias("probability"))


def markov_holdout_accuracy(spark: SparkSession, tables_dir: str,
                            holdout_start: str = HOLDOUT_START) -> DataFrame:
    """Fit relative-move matrices before ``holdout_start`` and score next-state predictions after."""
    t = _tables(spark, tables_dir)
    w = M._window("symbol", "date")
    pairs = (_relative_states(t)
             .select("symbol", "date", "event",
                     F.lead("date").over(w).alias("next_date"),
                     F.lead("event").over(w).alias("next_event"))
             .where(F.col("next_event").isNotNull()))
    cut = F.lit(holdout_start).cast("timestamp_ntz")
    train = pairs.where((F.col("date") < cut) & (F.col("next_date") < cut))
    counts = train.groupBy("symbol", "event", "next_event").agg(F.count("*").alias("count_per_event_tuple"))
    counts = counts.withColumn(
        "count_per_event", F.sum("count_per_event_tuple").over(M.Window.partitionBy("symbol", "event"))
    ).withColumn("count_per_symbol", F.sum("count_per_event_tuple").over(M.Window.partitionBy("symbol")))
    best = M.most_likely_next(M.transition_probabilities(counts))
    test = pairs.where(F.col("date") >= cut)
    scored = (test.join(best.select("symbol", "event", "predicted"), ["symbol", "event"], "left")
              .withColumn("predicted", F.coalesce("predicted", F.lit(M.DEFAULT_STATE))))
    return (scored.groupBy("symbol")
            .agg(F.count("*").alias("test_pairs"),
                 F.count_if(F.col("predicted") == F.col("next_event")).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("test_pairs")))


# Quantiles and sketches ---------------------------------------------------------

def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of daily volume per symbol."""
    bars = _bars(_tables(spark, tables_dir))
    return AP.approx_quantiles(bars, "symbol", "volume", VOLUME_QUANTILES, out="volume")


def approx_relative_move_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the relative open-close move per symbol."""
    rel = relative_deltas(spark, tables_dir)
    return AP.approx_quantiles(rel, "symbol", "relative_oc", RELATIVE_MOVE_QUANTILES, out="value")


def approx_distinct_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct payload contents per object (case ignored)."""
    t = _tables(spark, tables_dir)
    hashed = L.hashed_responses(t.quote_responses.select("object_name", "body"))
    return AP.distinct_values(hashed.select(F.lower("object_name").alias("object_key"), "_hash"),
                              "object_key", "_hash", out="distinct_hashes")


def payload_key_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON key paths present in the responses, with how many hold each and when."""
    t = _tables(spark, tables_dir)
    return INV.key_paths(t.quote_responses.select("response_id", "received_at", "body"))


# Bar quality ----------------------------------------------------------------------

def quarantine_bad_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened bars with a missing or unparseable field, written apart from the good bars."""
    cleansed = _cleansed(_tables(spark, tables_dir))
    out = new_work_dir(spark, "quarantine")
    # One pass over the responses writes both kinds, each to its own folder.
    storage.overwrite(cleansed.withColumn("good", F.size(B.bad_columns()) == 0), out, ("good",))
    return B.quarantine_bad_bars(spark.read.schema(cleansed.schema).parquet(f"{out}/good=false")) \
        if storage.exists(spark, f"{out}/good=false") else B.quarantine_bad_bars(cleansed.limit(0))


def history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes of one or more weekdays in each symbol's daily history."""
    return Q.history_gaps(_bars(_tables(spark, tables_dir)))


def ohlc_sanity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose prices contradict each other."""
    return Q.ohlc_violations(_bars(_tables(spark, tables_dir)))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts in the seven bar columns of the cleansed bars."""
    return Q.null_counts(_cleansed(_tables(spark, tables_dir)), B.BAR_COLUMNS)


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held by more than one row in tables whose keys must be unique."""
    t = _tables(spark, tables_dir)
    checks = [
        Q.duplicate_keys(t.quote_responses, "quote_responses", ["response_id"]),
        Q.duplicate_keys(t.pipelines, "pipelines", ["id"]),
        Q.duplicate_keys(t.pipeline_objects, "pipeline_objects", ["id"]),
        Q.duplicate_keys(t.pipeline_runs, "pipeline_runs", ["id"]),
        Q.duplicate_keys(t.run_events, "run_events", ["event_id"]),
        Q.duplicate_keys(t.hash_ledger, "hash_ledger", ["base_object_name", "hash"]),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose reference has no parent row."""
    t = _tables(spark, tables_dir)
    checks = [
        Q.orphans(t.pipeline_objects, "pipeline_objects.pipeline_id", "pipeline_id", t.pipelines, "id"),
        Q.orphans(t.pipeline_runs, "pipeline_runs.pipeline_id", "pipeline_id", t.pipelines, "id"),
        Q.orphans(t.run_events, "run_events.pipeline_id", "pipeline_id", t.pipelines, "id"),
        Q.orphans(t.hash_ledger, "hash_ledger.run_id", "run_id", t.pipeline_runs, "id"),
        Q.orphans(t.hash_ledger, "hash_ledger.landing_id", "landing_id", t.quote_responses, "response_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Symbols and providers ------------------------------------------------------------

def symbol_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct symbols named in the constituent lists, with the number of files naming each."""
    return C.symbol_universe(_tables(spark, tables_dir).constituent_files)


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbols against symbols with bars, with bar counts and history spans."""
    t = _tables(spark, tables_dir)
    return Q.symbol_coverage(C.symbol_universe(t.constituent_files), _bars(t))


def scope_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of listed symbols in the download's date range, newest 9999 per symbol."""
    t = _tables(spark, tables_dir)
    return H.scope_history(_bars(t), C.symbol_universe(t.constituent_files))


def daily_series_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series responses flattened to one row per symbol and day, appended to the daily quotes table."""
    t = _tables(spark, tables_dir)
    table = ingest.ingest_series(t.series_responses, new_work_dir(spark, "daily_quotes"))
    return table.select(*S.DAILY_QUOTES_COLUMNS)


def provider_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing prices of both providers for the same symbol and day."""
    t = _tables(spark, tables_dir)
    series = S.flatten_series(t.series_responses, keep=("received_at",))
    return H.provider_reconciliation(_bars(t), H.latest_series_close(series))


def symbol_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar: close-to-close return and 14-row volatility of returns and relative moves."""
    return FT.rolling_volatility(_bars(_tables(spark, tables_dir)))


def provider_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days held by only one of the two providers, for symbols both carry."""
    t = _tables(spark, tables_dir)
    return H.provider_coverage_gaps(_bars(t), S.flatten_series(t.series_responses))


def payload_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's latest response written to its own folder, read back."""
    t = _tables(spark, tables_dir)
    path = new_work_dir(spark, "payload_archive")
    AR.write_payload_archive(t.quote_responses, path)
    return AR.read_payload_archive(spark, path)


# Runs ------------------------------------------------------------------------------

def run_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pipeline run, folded from the start and finish log."""
    return R.run_intervals(_tables(spark, tables_dir).run_events)


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pipeline: runs, open runs and the mean and longest closed run in seconds."""
    return R.run_duration_stats(run_intervals(spark, tables_dir))


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently started run of each pipeline."""
    return R.latest_run(_tables(spark, tables_dir).pipeline_runs)


def run_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pipeline with its object names and latest run."""
    t = _tables(spark, tables_dir)
    return R.run_overview(t.pipelines, t.pipeline_objects, t.pipeline_runs)


def open_run_by_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each object name in the responses, the open run of its owning pipeline."""
    t = _tables(spark, tables_dir)
    return R.open_run_by_object(t.quote_responses, t.pipeline_objects, t.pipeline_runs)


def stamp_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response's landing id, landing time and the run open for its object then."""
    t = _tables(spark, tables_dir)
    return R.stamp_lineage(t.quote_responses, t.pipeline_objects, t.pipeline_runs)


def overlapping_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of one object that were open at the same time, and the responses whose run is therefore uncertain."""
    t = _tables(spark, tables_dir)
    return OV.overlapping_runs(t.quote_responses, t.pipeline_objects, t.pipeline_runs)


# Landing and promotion ------------------------------------------------------------

def _candidates(t: Tables) -> DataFrame:
    responses = t.quote_responses
    return L.landing_candidates(responses, R.stamp_lineage(responses, t.pipeline_objects, t.pipeline_runs))


def _landed(t: Tables) -> DataFrame:
    return L.land_payloads(_candidates(t))


def _bodies(t: Tables) -> DataFrame:
    return t.quote_responses.select(F.col("response_id").alias("landing_id"), F.col("body").alias("raw_data"))


def _object_landed(t: Tables) -> DataFrame:
    return P.object_rows(_landed(t), t.quote_responses, OBJECT_NAME)


def payload_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A content hash of each response that ignores key order and white space."""
    t = _tables(spark, tables_dir)
    return L.hashed_responses(t.quote_responses.select("response_id", "body")).select(
        "response_id", F.col("_hash").alias("hash"))


def land_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every valid response with an open run; rejects are quarantined apart."""
    t = _tables(spark, tables_dir)
    landing, _ = ingest.land(t.quote_responses, t.pipeline_objects, t.pipeline_runs,
                             new_work_dir(spark, "landing"))
    return landing.select(*L.LANDING_COLUMNS)


def reject_invalid_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that landing refuses, with the reason."""
    return L.reject_invalid_payloads(_candidates(_tables(spark, tables_dir)))


def dedupe_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed row per content hash, the earliest, with the number of copies."""
    return L.dedupe_payloads(_landed(_tables(spark, tables_dir)))


def landing_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload contents received more than once, and whether the copies differ in text."""
    t = _tables(spark, tables_dir)
    return L.landing_duplicates(L.hashed_responses(t.quote_responses.select("response_id", "body")))


def run_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: payloads landed, distinct contents, bar rows and landing time span."""
    return L.run_load_summary(_landed(_tables(spark, tables_dir)))


def typed_bars_with_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars of every landed payload with the run id and hash they came with."""
    return L.typed_bars_with_lineage(_landed(_tables(spark, tables_dir)))


def new_landing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed payloads of the bar object whose hash the ledger has not seen, one per hash."""
    t = _tables(spark, tables_dir)
    return L.new_landing_records(_object_landed(t), t.hash_ledger, OBJECT_NAME, _bodies(t))


def _promote(spark: SparkSession, tables_dir: str) -> P.Promotion:
    t = _tables(spark, tables_dir)
    promotion = P.Promotion(spark, new_work_dir(spark, "promotion"), OBJECT_NAME, base_ledger=t.hash_ledger)
    promotion.promote(_object_landed(t), batch=1, bodies=_bodies(t))
    return promotion


def promote_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the never-seen payloads of the bar object as one batch and record their hashes."""
    return _promote(spark, tables_dir).staged(1)


def ledger_after_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hash ledger after one promotion of the bar object."""
    return _promote(spark, tables_dir).ledger()


def backfill_promotions_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion replayed run by run over the whole landing history: payloads staged per run."""
    t = _tables(spark, tables_dir)
    return P.backfill_by_run(_object_landed(t), t.pipeline_runs, t.hash_ledger, OBJECT_NAME,
                             new_work_dir(spark, "backfill"))


# Models and merges ----------------------------------------------------------------

def build_quote_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every bar model and analytic from the staged payloads; return the not-null tests."""
    t = _tables(spark, tables_dir)
    staged = L.first_per_hash(_landed(t), _bodies(t)).select("landing_id", "raw_data")
    out = new_work_dir(spark, "models")
    report = models.build_quote_models(staged, out)
    storage.overwrite(report, f"{out}/tests")
    return spark.read.parquet(f"{out}/tests")


def materialize_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend features written twice in overwrite mode and read back: one copy of every row."""
    out = new_work_dir(spark, "materialize")
    features = storage.stored(trend_features(spark, tables_dir), f"{out}/computed")
    path = f"{out}/trend_features"
    models.materialize(features, path, mode="overwrite")
    models.materialize(features, path, mode="overwrite")
    return models.read_model(spark, path).select(*features.columns)


def upsert_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of responses before 2020 merged with the later ones, with each row's change."""
    t = _tables(spark, tables_dir)
    cut = F.lit(UPSERT_CUTOFF).cast("timestamp_ntz")
    responses = t.quote_responses.select("response_id", "received_at", "body")
    before = B.cleansed_bars(responses.where(F.col("received_at") < cut))
    after = B.cleansed_bars(responses.where(F.col("received_at") >= cut))
    return U.upsert_daily_bars(before, after, f"{new_work_dir(spark, 'upsert')}/bars")


def daily_quote_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One full refresh pass over the tables, reported as one row of counts."""
    t = _tables(spark, tables_dir)
    return RF.daily_quote_refresh(t.quote_responses, t.pipeline_objects, t.pipeline_runs, t.hash_ledger,
                                  new_work_dir(spark, "refresh"), pass_id=1)


# Streams ------------------------------------------------------------------------------

def stream_bars_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars table kept current from the response stream, across a restart."""
    stream = ST.stream_bars(spark, tables_dir, new_work_dir(spark, "stream_bars"))
    return stream.bars()


def stream_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative-move transition counts kept current from the response stream."""
    stream = ST.stream_bars(spark, tables_dir, new_work_dir(spark, "stream_counts"),
                            derive=("transition_counts",))
    return stream.derived("transition_counts")


def stream_trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend features kept current from the response stream."""
    stream = ST.stream_bars(spark, tables_dir, new_work_dir(spark, "stream_features"),
                            derive=("trend_features",))
    return stream.derived("trend_features").select(
        "symbol", "date", "x", "olhc4", "ma_vol_14", "ma_olhc_14", "slope_olhc_14",
        "intercept_olhc_14", "phi_slope_olhc_14")


def stream_run_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs table maintained from the event log read as a stream."""
    return ST.stream_run_intervals(spark, tables_dir, new_work_dir(spark, "stream_runs"))


def stream_new_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed payload content emitted once from the response stream."""
    t = _tables(spark, tables_dir)
    return ST.stream_new_payloads(spark, tables_dir, new_work_dir(spark, "stream_payloads"),
                                  t.pipeline_objects, t.pipeline_runs, t.hash_ledger, OBJECT_NAME)


def overdue_runs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that were open for more than a day, reported while the event log streams in."""
    return ST.overdue_runs_stream(spark, tables_dir, new_work_dir(spark, "overdue_runs"))


def arrival_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts in which responses arrived per object, to find downloads that the run bookkeeping missed."""
    t = _tables(spark, tables_dir)
    return ST.arrival_sessions(spark, tables_dir, new_work_dir(spark, "arrivals"), t.pipeline_objects, t.pipeline_runs)


# Rollups and audits ---------------------------------------------------------------

def period_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly, monthly and yearly bars per symbol."""
    return RU.period_bars(dedupe_bars(spark, tables_dir))


def merged_provider_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily history from both providers, naming the values that the series provider filled in."""
    series = S.flatten_series(_tables(spark, tables_dir).series_responses, keep=("received_at",))
    return RU.merge_providers(dedupe_bars(spark, tables_dir), series)


def run_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, how far the newest bar of each response lies behind its arrival."""
    return AU.run_lag_report(_landed(_tables(spark, tables_dir)))


def ledger_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the promoted hashes whose response is gone; the ledger rows are written to a table of their own."""
    t = _tables(spark, tables_dir)
    marked = AU.mark_orphans(t.hash_ledger, t.quote_responses)
    storage.overwrite(marked.where("orphan").drop("orphan"), f"{new_work_dir(spark, 'orphans')}/hash_ledger")
    return AU.orphans_per_run(marked)


def publish_ordered_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trend features and the three matrices sorted for reading by symbol, and report on the files."""
    matrix = ("symbol", "event", "next_event")
    out = new_work_dir(spark, "ordered")
    # All four models come from the same bars: parse and deduplicate them once.
    bars = storage.stored(dedupe_bars(spark, tables_dir), f"{out}/latest_bars")
    measured = FT.with_price_measures(bars)
    return models.publish_ordered({
        "trend_features": (FT.trend_features(bars), ("symbol", "date")),
        "markov_open_gap": (M.open_gap_matrix(bars), matrix),
        "markov_typical_price": (M.typical_price_matrix(measured), matrix),
        "markov_relative_move": (M.relative_move_matrix(measured), matrix),
    }, out)


# Versions, plans and studies --------------------------------------------------------

def bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each bar with the responses that began and ended it."""
    return B.bar_versions(_cleansed(_tables(spark, tables_dir)))


def download_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date ranges that each listed symbol still lacks."""
    t = _tables(spark, tables_dir)
    return H.download_plan(_cleansed(t), C.symbol_universe(t.constituent_files))


def trend_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, holding it only after a rising trend against always holding it."""
    return BT.trend_backtest(FT.with_bar_index(_measured(_tables(spark, tables_dir))))


def peer_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each symbol the five others whose daily returns move most closely with its own."""
    return PE.peer_correlations(_bars(_tables(spark, tables_dir)))


def market_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each day of a symbol belongs to a wild phase rather than a calm one."""
    return RG.market_regimes(_measured(_tables(spark, tables_dir)))


def trend_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of each symbol's history with one price trend each."""
    return BK.trend_breaks(FT.with_bar_index(_measured(_tables(spark, tables_dir))))


def joint_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of symbols that make large moves of their own on the same days."""
    return JM.joint_moves(_bars(_tables(spark, tables_dir)))


def range_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each symbol's price will range on its next trading day, learned from the years before 2022."""
    return forecast.range_forecast(_measured(_tables(spark, tables_dir)), HOLDOUT_START,
                                   new_work_dir(spark, "range_forecast"))


def rollback_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdraw what the runs since 2022 landed and promoted; return the bars that this removed or restored."""
    t = _tables(spark, tables_dir)
    folder = new_work_dir(spark, "rollback")
    storage.overwrite(_promote(spark, tables_dir).ledger(), f"{folder}/ledger")
    storage.overwrite(_landed(t), f"{folder}/landing")
    return rollback.Warehouse(spark, folder).undo(t.pipeline_runs.where(F.col("started") >= F.lit(UNDO_SINCE).cast("timestamp_ntz")))


def features_as_first_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's trend as it could be known when the bar first landed, beside today's."""
    return KN.features_as_first_known(_cleansed(_tables(spark, tables_dir)))


def sector_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily index per sector of the constituent lists."""
    t = _tables(spark, tables_dir)
    return SE.sector_index(_bars(t), t.constituent_files)


def markov_dependence_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For which symbols the next relative-move state depends on the current one."""
    return DP.markov_dependence_test(transition_counts(spark, tables_dir))


# Upkeep of the landing data and the ledger -------------------------------------------

def compact_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the responses that no current bar comes from; return what each response is used for."""
    return compaction.CompactedLanding(spark, new_work_dir(spark, "compaction")).write(
        _tables(spark, tables_dir).quote_responses)


def rehash_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the ledger to SHA-256 hashes, so that no payload is promoted a second time."""
    t = _tables(spark, tables_dir)
    return rehash.rehash_ledger(t.hash_ledger, t.quote_responses, _object_landed(t), OBJECT_NAME,
                                new_work_dir(spark, "rehash"))
