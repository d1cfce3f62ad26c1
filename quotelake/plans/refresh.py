"""The daily refresh: open a run, land, promote, rebuild models and tests, close the run.

Every step writes idempotently (keyed appends, batch folders, overwrites),
and the run log records each pass's start and finish under the pass id, so
a pass restarted after a stop at any step leaves the same tables and
reports the same counts as one uninterrupted pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import bars as B
from quotelake.operators import landing as L
from quotelake.plans import ingest, models, storage
from quotelake.plans.promotion import Promotion, object_rows

OBJECT_NAME = "historical_1d_quotes"
REFRESH_PIPELINE = "quotes_history"


def _log_event(spark: SparkSession, root: str, pass_id: int, action: str) -> None:
    """Record the pass's start or finish once; a replay rewrites the same row."""
    row = spark.range(1).select(F.lit(pass_id).cast("bigint").alias("pass_id"),
                                F.lit(REFRESH_PIPELINE).alias("pipeline"),
                                F.lit(action).alias("action"),
                                F.localtimestamp().alias("ts"))
    path = f"{root}/run_log/pass={pass_id}/action={action}"
    if not storage.committed(spark, path):
        storage.overwrite(row, path)


def daily_quote_refresh(responses: DataFrame, objects: DataFrame, runs: DataFrame, ledger: DataFrame,
                        warehouse: str, pass_id: int, stop_after: str | None = None) -> DataFrame | None:
    """One full pass for the bar object; returns one row of counts.

    ``landed`` and ``rejected`` count the landing table and the rejects,
    ``staged`` the payloads this pass promoted, ``bar_rows`` their bar
    elements and ``failures`` the sum of the not-null test failures.
    ``stop_after`` names a step after which the pass stops early (returns
    None), as a crash would; running the pass again completes it.
    """
    spark = responses.sparkSession
    root = warehouse.rstrip("/")
    _log_event(spark, root, pass_id, "start")

    landing, rejects = ingest.land(responses, objects, runs, root)
    if stop_after == "land":
        return None

    promotion = Promotion(spark, root, OBJECT_NAME, base_ledger=ledger)
    bodies = landing.select("landing_id", "raw_data")
    promotion.promote(object_rows(landing, responses, OBJECT_NAME), batch=pass_id, bodies=bodies)
    staged = promotion.staged(pass_id)
    if stop_after == "promote":
        return None

    distinct_payloads = L.first_per_hash(landing, bodies)
    report = models.build_quote_models(distinct_payloads.select("landing_id", "raw_data"), root)
    storage.overwrite(report, f"{root}/tests/pass={pass_id}")
    if stop_after == "build":
        return None
    _log_event(spark, root, pass_id, "finish")

    report = spark.read.parquet(f"{root}/tests/pass={pass_id}")
    bar_rows = B.flatten_quotes(staged.select(F.col("_landing_id").alias("response_id"),
                                              F.col("raw_data").alias("body")), validated=True)
    counts = [
        landing.agg(F.count("*").alias("landed")),
        rejects.agg(F.count("*").alias("rejected")),
        staged.agg(F.count("*").alias("staged")),
        bar_rows.agg(F.count("*").alias("bar_rows")),
        report.agg(F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("failures")),
    ]
    row = counts[0]
    for c in counts[1:]:
        row = row.unionByName(c, allowMissingColumns=True)
    return row.agg(*[F.max(c).alias(c) for c in ("landed", "rejected", "staged", "bar_rows", "failures")])
