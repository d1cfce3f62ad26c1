"""Landing of provider responses and selection of never-seen payloads.

A response lands when its body is valid JSON and a run of its object's
pipeline was open when it arrived; it is stored whole with its canonical
content hash. Promotion keeps, per object, one landed row per hash that the
ledger has not seen.

Scale: hashing and validation are narrow maps, done where the body is read.
Deduplication by hash shuffles only ``(hash, id, time)``-sized rows where
possible; a partial top-1 runs before the shuffle, so a payload landed
thousands of times is reduced on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.hashing import payload_hash
from quotelake.operators import bars as B

LANDING_COLUMNS = ("landing_id", "raw_data", "_landing_timestamp", "_hash", "_run_id")
INVALID_JSON = "invalid_json"
NO_OPEN_RUN = "no_open_run"


def hashed_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``_hash``: the payload hash of the body, NULL when it is not JSON."""
    return responses.withColumn("_hash", payload_hash("body"))


def landing_candidates(responses: DataFrame, lineage: DataFrame) -> DataFrame:
    """Every response with its hash, the run stamped on it and the reason it is refused, if any.

    ``reason`` is ``invalid_json`` when the body does not parse, else
    ``no_open_run`` when no run was open for it, else NULL.
    """
    stamped = lineage.select("landing_id", "_run_id")
    reason = (F.when(F.col("_hash").isNull(), F.lit(INVALID_JSON))
              .when(F.col("_run_id").isNull(), F.lit(NO_OPEN_RUN)))
    return (hashed_responses(responses)
            .join(stamped, F.col("response_id") == F.col("landing_id"), "left")
            .drop("landing_id")
            .withColumn("reason", reason))


def land_payloads(candidates: DataFrame) -> DataFrame:
    """Rows that land: those without a reason to refuse them. Body bytes are kept as received."""
    return (candidates
            .where(F.col("reason").isNull())
            .select(F.col("response_id").alias("landing_id"),
                    F.col("body").alias("raw_data"),
                    F.col("received_at").alias("_landing_timestamp"),
                    "_hash", "_run_id"))


def reject_invalid_payloads(candidates: DataFrame) -> DataFrame:
    """Responses that landing refuses, with the reason.

    ``invalid_json`` when the body does not parse; otherwise ``no_open_run``.
    A valid body with no bars is not rejected.
    """
    return (candidates
            .where(F.col("reason").isNotNull())
            .select("response_id", "object_name", "received_at", "reason"))


def first_per_hash(landed: DataFrame, bodies: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """One landed row per ``_hash``: the earliest ``_landing_timestamp``, then the lowest ``landing_id``.

    Rows are chosen without their bodies, by partial aggregation, so a content that arrived many times is
    reduced before the shuffle; hashes in ``seen`` are then left out, and ``bodies`` (``landing_id``,
    ``raw_data``) are fetched for the chosen rows only.
    """
    first = F.min(F.struct("_landing_timestamp", "landing_id", "_run_id"))
    chosen = landed.groupBy("_hash").agg(first.alias("_first")).select("_hash", "_first.*")
    if seen is not None:
        chosen = chosen.join(seen, "_hash", "left_anti")
    return bodies.join(chosen, "landing_id")


def dedupe_payloads(landed: DataFrame) -> DataFrame:
    """One row per distinct ``_hash``: the earliest landed copy and the number of copies."""
    first = F.min(F.struct("_landing_timestamp", "landing_id"))
    return (landed.groupBy("_hash")
            .agg(first.alias("_first"), F.count("*").alias("copies"))
            .select("_hash", F.col("_first.landing_id").alias("landing_id"),
                    F.col("_first._landing_timestamp").alias("_landing_timestamp"), "copies"))


def ledger_hashes(ledger: DataFrame, object_name: str) -> DataFrame:
    """Hashes the ledger holds for one object (exact name)."""
    return ledger.where(F.col("base_object_name") == F.lit(object_name)).select(F.col("hash").alias("_hash"))


def new_landing_records(landed: DataFrame, ledger: DataFrame, object_name: str, bodies: DataFrame) -> DataFrame:
    """Landed payloads of ``object_name`` whose hash the ledger has not seen, one per hash.

    ``landed`` must already be restricted to the object; ``bodies`` holds the
    ``raw_data`` of each ``landing_id``. The earliest copy per hash is kept.
    """
    first = first_per_hash(landed, bodies, ledger_hashes(ledger, object_name))
    return first.select("raw_data", F.col("landing_id").alias("_landing_id"),
                        "_landing_timestamp", "_hash", "_run_id")


def landing_duplicates(hashed: DataFrame) -> DataFrame:
    """Payload contents held by two or more responses, and whether the copies differ in text.

    ``texts`` counts distinct bodies through the MD5 of their bytes, so the
    distinct count shuffles 32-character digests instead of whole bodies.
    """
    return (hashed.where(F.col("_hash").isNotNull())
            .groupBy(F.col("_hash").alias("hash"))
            .agg(F.count("*").alias("copies"),
                 F.count_distinct(F.md5("body")).alias("texts"),
                 F.min("response_id").alias("first_response_id"),
                 F.max("response_id").alias("last_response_id"))
            .where("copies >= 2"))


def run_load_summary(landed: DataFrame) -> DataFrame:
    """Per run: landed payloads, distinct contents, bar rows and the landing time span."""
    bar_rows = F.coalesce(F.size(B.flatten_payload(F.col("raw_data"))[1]), F.lit(0))
    per_row = landed.select("_run_id", "_hash", "_landing_timestamp", bar_rows.alias("_bars"))
    return per_row.groupBy(F.col("_run_id").alias("run_id")).agg(
        F.count("*").alias("payloads"),
        F.count_distinct("_hash").alias("distinct_hashes"),
        F.sum("_bars").cast("bigint").alias("bar_rows"),
        F.min("_landing_timestamp").alias("first_landed"),
        F.max("_landing_timestamp").alias("last_landed"))


def typed_bars_with_lineage(landed: DataFrame) -> DataFrame:
    """Typed bars of every landed payload, keeping the run id and hash they came with.

    Prices are given as double, volume as bigint, and the parsed date as
    ``timestamp``.
    """
    flat = B.flatten_quotes(landed, body="raw_data", id_col="landing_id", keep=("_run_id", "_hash"),
                            validated=True)
    return flat.select(
        "landing_id", "position", "symbol", F.col("date").alias("timestamp"),
        *[B.parse_price(c).cast("double").alias(c) for c in ("open", "low", "high", "close")],
        B.parse_volume("volume").alias("volume"), "_run_id", "_hash")
