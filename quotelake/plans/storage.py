"""Folder layout and commit checks of the tables the plans write.

Every write goes through Spark's Parquet writer, whose job commit leaves a
``_SUCCESS`` marker; a folder without it is an unfinished write and is
rewritten on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def has_data(spark: SparkSession, path: str) -> bool:
    """True when a table at ``path`` holds data files or partitions, whether or not its last write finished."""
    return any(name.startswith("part-") or "=" in name for name in list_children(spark, path))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def committed_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` whose partition folder under ``path`` holds a committed write."""
    prefix = f"{column}="
    return [name[len(prefix):] for name in list_children(spark, path)
            if name.startswith(prefix) and committed(spark, f"{path}/{name}")]


def overwrite(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the table at ``path`` (or, with ``partition_by``, only the partitions written)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that it is computed once however often it is used."""
    overwrite(df, path)
    return read(df.sparkSession, path, df.schema)


def write_batch(df: DataFrame, path: str, batch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Add a batch to the table at ``path``, as its partition ``batch``. Writing it again replaces only this batch."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(
        f"{path}/batch={batch}")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` with all its partitions; one without rows if nothing was written yet."""
    if not has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
