"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps column types stable across files and
lets Parquet prune every column a query does not touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("requested_symbol", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

SERIES_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

CONSTITUENT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

HASH_LEDGER = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("base_object_name", T.StringType()),
    T.StructField("landing_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
])

PIPELINES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
])

PIPELINE_OBJECTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pipeline_id", T.LongType()),
    T.StructField("base_name", T.StringType()),
])

PIPELINE_RUNS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pipeline_id", T.LongType()),
    T.StructField("started", T.TimestampNTZType()),
    T.StructField("finished", T.TimestampNTZType()),
])

RUN_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("pipeline_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
])

SCHEMAS = {
    "quote_responses": QUOTE_RESPONSES,
    "series_responses": SERIES_RESPONSES,
    "constituent_files": CONSTITUENT_FILES,
    "hash_ledger": HASH_LEDGER,
    "pipelines": PIPELINES,
    "pipeline_objects": PIPELINE_OBJECTS,
    "pipeline_runs": PIPELINE_RUNS,
    "run_events": RUN_EVENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """The input tables of one data set, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
