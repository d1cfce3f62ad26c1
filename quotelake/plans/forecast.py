"""Forecast how far prices range on the next trading day, with one model for all symbols."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.features import series_window
from quotelake.plans import storage

#: Rows over which a symbol's earlier ranges are averaged.
SPANS = (1, 5, 20, 60)


def range_pairs(measured: DataFrame) -> DataFrame:
    """Neighbouring bars of a symbol that both have a relative range: (symbol, date, actual, mean_<n>...).

    ``date`` and ``actual`` belong to the second bar. The means cover the first bar and those before it.
    """
    w = series_window()
    bars = measured.select("symbol", "date", F.col("relative_hl").cast("double").alias("span"))
    means = {f"mean_{n}": F.avg("span").over(w.rowsBetween(1 - n, 0)) for n in SPANS}
    return bars.withColumns({**means, "next_date": F.lead("date").over(w), "actual": F.lead("span").over(w)}).where(
        "span IS NOT NULL AND actual IS NOT NULL").select(
        "symbol", F.col("next_date").alias("date"), "actual", *means)


def train(pairs: DataFrame) -> PipelineModel:
    """A robust linear model of the next range; without any pairs, the mean of the last rows."""
    if pairs.isEmpty():
        return PipelineModel([SQLTransformer(statement=f"SELECT *, mean_{SPANS[-1]} AS forecast FROM __THIS__")])
    inputs = VectorAssembler(inputCols=[f"mean_{n}" for n in SPANS], outputCol="inputs")
    line = LinearRegression(featuresCol="inputs", labelCol="actual", predictionCol="forecast", loss="huber")
    return Pipeline(stages=[inputs, line]).fit(pairs)


def range_forecast(measured: DataFrame, split: str, folder: str) -> DataFrame:
    """Train on the pairs before ``split``, save the model under ``folder`` and forecast all other pairs with it."""
    spark = measured.sparkSession
    storage.overwrite(range_pairs(measured), f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    later = F.col("date") >= F.lit(split).cast("timestamp_ntz")
    train(pairs.where(~later)).write().overwrite().save(f"{folder}/model")
    return PipelineModel.load(f"{folder}/model").transform(pairs.where(later)).select(
        "symbol", "date", "actual", "forecast")
