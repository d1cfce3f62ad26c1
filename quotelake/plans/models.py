"""Rebuild of the bar models and analytics, their not-null tests, and model materialisation.

Outputs are overwritten, never appended, so a rerun leaves one copy of
every row. The cleansed bars are written once and read back by the four
analytics that share them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators import bars as B
from quotelake.operators import features as FT
from quotelake.operators import markov as M
from quotelake.operators import quality as Q
from quotelake.plans import storage
from quotelake.session import new_work_dir

TEXT_MODEL = "historical_1d_quotes"
CLEANSED_MODEL = "historical_1d_quotes_cleansed"
FEATURES_MODEL = "hist_1d_lin_reg_moving_14d"
MATRIX_MODELS = {
    "markov_trans_matrix_1d_intra_symbol_co": "open_gap",
    "markov_trans_matrix_1d_intra_symbol_olhc": "typical_price",
    "markov_trans_matrix_1d_intra_symb_rel_oc": "relative_move",
}
# Buckets of the materialised features table: a replay rewrites only the
# buckets it writes, and files stay few however many symbols there are.
SYMBOL_BUCKETS = 64


def symbol_bucket(buckets: int = SYMBOL_BUCKETS):
    return F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int")


def materialize(df: DataFrame, path: str, mode: str = "overwrite", buckets: int = SYMBOL_BUCKETS,
                replace_all: bool = False) -> None:
    """Persist a per-symbol model partitioned by symbol bucket.

    ``overwrite`` replaces the buckets written (dynamic partition
    overwrite), so rerunning over the same input keeps one copy of every
    row. A replay of some symbols carries the other symbols of their buckets
    over unchanged; it reads ``df`` twice, first for its symbols.
    ``replace_all`` replaces the whole table instead.
    ``append`` adds the rows again. Files are sorted by symbol and date, so a
    reader of one symbol skips most of them; a large bucket is written by
    several tasks.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    out = df.withColumn("symbol_bucket", symbol_bucket(buckets))
    spark = df.sparkSession
    if mode == "overwrite" and not replace_all and storage.has_data(spark, path):
        # As a small table of known size, the symbols can be sent to the rows they are compared with.
        written = storage.stored(df.select("symbol").distinct(), f"{new_work_dir(spark, 'replaced')}/symbols")
        kept = (spark.read.parquet(path)
                .join(written.select(symbol_bucket(buckets).alias("symbol_bucket")).distinct(), "symbol_bucket", "left_semi")
                .join(written, "symbol", "left_anti"))
        # Written elsewhere first: a table can't be read while it is replaced.
        out = out.unionByName(kept.checkpoint())
    order = [c for c in ("symbol_bucket", "symbol", "date") if c in out.columns]
    out = out.hint("rebalance", "symbol_bucket").sortWithinPartitions(*order)
    writer = out.write.mode(mode).partitionBy("symbol_bucket")
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static" if replace_all else "dynamic")
    writer.parquet(path)


def read_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("symbol_bucket")


def not_null_report(text_bars: DataFrame, cleansed: DataFrame) -> DataFrame:
    """The 14 not-null tests: each of the seven bar columns of both bar models."""
    text = Q.null_counts(text_bars, B.BAR_COLUMNS).select(F.lit(TEXT_MODEL).alias("model"), "column", "failures")
    typed = Q.null_counts(cleansed, B.BAR_COLUMNS).select(F.lit(CLEANSED_MODEL).alias("model"), "column",
                                                          "failures")
    return text.unionByName(typed)


def build_quote_models(staged: DataFrame, warehouse: str) -> DataFrame:
    """Rebuild every bar model and analytic from staged payloads and return the test report.

    ``staged`` holds one row per landed, hence valid, payload (``landing_id``, ``raw_data``).
    Writes the text and cleansed bars, the trend features of the latest bar
    per symbol and day, and the three transition matrices, all under
    ``warehouse/models``.
    """
    spark = staged.sparkSession
    root = f"{warehouse.rstrip('/')}/models"
    text = B.flatten_quotes(staged.select(F.col("landing_id").alias("response_id"), F.col("raw_data").alias("body")),
                            validated=True)
    storage.overwrite(text, f"{root}/{TEXT_MODEL}")
    text = spark.read.parquet(f"{root}/{TEXT_MODEL}")
    cleansed = B.cleanse_bars(text)
    storage.overwrite(cleansed, f"{root}/{CLEANSED_MODEL}")
    cleansed = spark.read.parquet(f"{root}/{CLEANSED_MODEL}")

    # The latest bar per symbol and day feeds four analytics: deduplicate once.
    storage.overwrite(B.latest_bars(cleansed), f"{root}/latest_bars")
    latest = spark.read.parquet(f"{root}/latest_bars")
    features = FT.trend_features(latest)
    materialize(features, f"{root}/{FEATURES_MODEL}", replace_all=True)
    measured = FT.with_price_measures(latest)
    matrices = {
        "open_gap": M.open_gap_matrix(latest),
        "typical_price": M.typical_price_matrix(measured),
        "relative_move": M.relative_move_matrix(measured),
    }
    # A matrix has at most states² rows per symbol: written whole, not bucketed.
    for name, kind in MATRIX_MODELS.items():
        storage.overwrite(matrices[kind], f"{root}/{name}")
    return not_null_report(text, cleansed)


def publish_ordered(models: dict[str, tuple[DataFrame, tuple[str, ...]]], path: str) -> DataFrame:
    """Write each model as a table whose files are sorted by the given columns, and check what was written.

    Returns one row per model: rows, distinct symbols, and rows that follow a greater key in their file.
    A rerun replaces the tables.
    """
    reports = []
    for name, (rows, order) in models.items():
        storage.overwrite(rows.hint("rebalance", "symbol").sortWithinPartitions(*order), f"{path}/{name}")
        key = F.struct(*order)
        in_file = Window.partitionBy("_file").orderBy("_row")
        written = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/{name}").select(
            "symbol", key.alias("_key"), F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row")).withColumn("_before", F.lag("_key").over(in_file))
        reports.append(written.agg(
            F.lit(name).alias("model"), F.count("*").alias("rows"), F.count_distinct("symbol").alias("symbols"),
            F.count_if(F.col("_before") > F.col("_key")).alias("out_of_order")))
    return reduce(DataFrame.unionByName, reports)
