"""A Spark data source for folders of saved responses, one whole file per response.

``spark.read.format("response_files").load(folder)`` gives one row per ``<folder>/<name>/<name>_1D.json`` file, empty
ones included; writing such rows puts them back. Folders below the top are listed and read by the tasks. Any
file system that Arrow can reach by address works, local paths too.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

FORMAT = "response_files"
SUFFIX = "_1D.json"
#: Folders that one task lists and reads, and bytes that it hands on at once.
FOLDERS = 500
BATCH_BYTES = 16_000_000
_COLUMNS = pa.schema([("name", pa.string()), ("path", pa.string()), ("modified", pa.timestamp("us", "UTC")),
                      ("content", pa.binary())])


@dataclass
class Folders(InputPartition):
    """Folders to read with all below them; ``top`` is read without its folders."""

    paths: list[str]
    top: str | None = None


class ResponseFilesReader(DataSourceReader):
    def __init__(self, address: str):
        self.address = address

    def partitions(self) -> list[InputPartition]:
        system, top = fs.FileSystem.from_uri(self.address)
        folders = sorted(f.path for f in system.get_file_info(fs.FileSelector(top)) if f.type == fs.FileType.Directory)
        return [Folders([], top)] + [Folders(folders[k:k + FOLDERS]) for k in range(0, len(folders), FOLDERS)]

    def read(self, partition: Folders) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.address)
        selectors = [fs.FileSelector(p, recursive=True) for p in partition.paths]
        if partition.top is not None:
            selectors.append(fs.FileSelector(partition.top))
        rows, held = [], 0
        for selector in selectors:
            for file in system.get_file_info(selector):
                if file.type != fs.FileType.File or not file.path.endswith(SUFFIX):
                    continue
                with system.open_input_stream(file.path) as stream:
                    content = stream.read()
                rows.append({"name": unquote(file.base_name.removesuffix(SUFFIX)), "path": file.path,
                             "modified": file.mtime, "content": content})
                held += len(content)
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _COLUMNS)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, _COLUMNS)


def path_name(name: str) -> str:
    """``name`` as a file name: only what has a meaning in paths is escaped."""
    name = name.replace("%", "%25").replace("/", "%2F")
    return name.replace(".", "%2E") if name in (".", "..") else name


class ResponseFilesWriter(DataSourceArrowWriter):
    def __init__(self, address: str):
        self.address = address

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        """Each file is written under another name and then moved, so it is never seen half written."""
        system, top = fs.FileSystem.from_uri(self.address)
        for batch in iterator:
            for name, content in zip(batch.column("name").to_pylist(), batch.column("content")):
                safe = path_name(name)
                folder = f"{top}/{safe}" if safe else top
                system.create_dir(folder, recursive=True)
                new = f"{folder}/.{uuid.uuid4().hex}"
                with system.open_output_stream(new) as stream:
                    stream.write(content.as_buffer() or b"")
                system.move(new, f"{folder}/{safe}{SUFFIX}")
        return WriterCommitMessage()


class ResponseFiles(DataSource):
    """Rows of (name, path, modified, content); only name and content are written."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "name string, path string, modified timestamp, content binary"

    def reader(self, schema) -> DataSourceReader:
        return ResponseFilesReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return ResponseFilesWriter(self.options["path"])


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """(name, path, modified, content) of every saved response below ``folder``."""
    spark.dataSource.register(ResponseFiles)
    return spark.read.format(FORMAT).load(folder)


def write_files(rows: DataFrame, folder: str) -> None:
    """Save each row of (name, content) as ``<folder>/<name>/<name>_1D.json``; other files stay as they are."""
    rows.sparkSession.dataSource.register(ResponseFiles)
    rows.write.format(FORMAT).mode("append").save(folder)
