"""Web archives in WARC 1.1 without repeated payloads.

Narrow headers are shuffled by payload digest to find the first page of each payload; the
others become revisit records that refer to it. Every record is a gzip member of its own, so tools can
seek to single records. Records are read back by their length headers, so a payload may hold anything.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from quotelake.session import checkpoint_root

LEAST_REVISIT_BYTES = 100
#: A file ends with the record that takes it beyond so many bytes, since a task reads a file as a whole.
FILE_BYTES = 128_000_000
#: Payload bytes that the reader hands on at once.
BATCH_BYTES = 8_000_000
_RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                     ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def with_payload(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Pages as (page_id, url, payload, payload_bytes, payload_digest); a null html is an empty payload."""
    payload = F.coalesce(F.col(html), F.lit(""))
    return pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.sha2(payload.cast("binary"), 256).alias("payload_digest"))


def find_revisits(headers: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: for a repeated payload the smallest page_id that has it, null for that page itself.

    Payloads under ``least_bytes`` are never revisits. Takes (page_id, payload_bytes, payload_digest).
    """
    originals = headers.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    return headers.join(originals, "payload_digest", "left").select(
        *headers.columns, F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to"))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class ArchiveWriter(DataSourceArrowWriter):
    """Files are written under hidden names and shown once all tasks are done."""

    def __init__(self, address: str):
        self.address = address

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, top = fs.FileSystem.from_uri(self.address)
        names, file = [], None
        for batch in iterator:
            for record in batch.column(0):
                if file is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    system.create_dir(top, recursive=True)
                    file = system.open_output_stream(f"{top}/.{names[-1]}", compression=None)
                file.write(gzip.compress(record.as_py(), mtime=0))
                if file.tell() > FILE_BYTES:
                    file.close()
                    file = None
        if file is not None:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, top = fs.FileSystem.from_uri(self.address)
        system.create_dir(top, recursive=True)
        for name in (n for m in messages if m for n in m.names):
            system.move(f"{top}/.{name}", f"{top}/{name}")


class ArchiveFiles(DataSource):
    """A sink for whole WARC records (record binary)."""

    @classmethod
    def name(cls) -> str:
        return "warc_files"

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return ArchiveWriter(self.options["path"])


def write_archive(records: DataFrame, path: str) -> None:
    """Write one WARC record for each row of (page_id, url, payload, payload_digest, refers_to) under ``path``.

    Rows with ``refers_to`` become revisit records without a payload. A null url leaves out the target header.
    """
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("payload"))
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                        "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        line("WARC-Refers-To", _record_id(F.col("refers_to"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", (F.octet_length(body) + len(http)).cast("string")))
    records.sparkSession.dataSource.register(ArchiveFiles)
    records.select(F.concat(header, F.lit("\r\n\r\n" + http), body, F.lit("\r\n\r\n")).cast("binary").alias("record")).write.format(
        ArchiveFiles.name()).mode("append").save(path)


def parse_records(file: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one uncompressed WARC stream, with the payload of HTTP responses cut free of its header."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := file.readline().strip()):
            name, _, value = line.decode().partition(":")
            header[name.lower()] = value.strip()
        block = file.read(int(header.get("content-length", 0)))
        if header.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield {"record_id": header.get("warc-record-id"), "record_type": header.get("warc-type"),
               "refers_to": header.get("warc-refers-to"), "target_uri": header.get("warc-target-uri"),
               "payload_digest": header.get("warc-payload-digest"), "payload": block}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the WARC files under ``path``, plain or gzip-compressed.

    A task holds one file's compressed bytes and a batch of payloads at a time.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_py())
                packed = raw.read(2) == b"\x1f\x8b"
                raw.seek(0)
                rows, held = [], 0
                for record in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=raw)) if packed else raw):
                    rows.append(record)
                    held += len(record["payload"])
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        parse, "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, "
               "payload binary")


def archive_pages(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  least_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write ``pages`` as a deduplicated archive: of equal payloads only the smallest page_id keeps its body.

    Bodies are shuffled once, by page, so a payload that many pages share is spread over all tasks. Rows
    that repeat a page_id and payload stay repeated.
    """
    full = with_payload(pages, page_id, url, html)
    revisits = find_revisits(full.select("page_id", "payload_bytes", "payload_digest"), least_bytes).where(
        "refers_to is not null").select("page_id", "payload_digest", "refers_to").distinct()
    write_archive(full.join(revisits, ["page_id", "payload_digest"], "left"), path)


def resolve_archive(records: DataFrame) -> DataFrame:
    """Describe every record of an archive, revisits by the response that they refer to.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to), where size and digest are those
    of the full payload. A revisit whose response is missing keeps its declared digest and a null size.
    """
    checkpoint_root(records.sparkSession)
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    response = F.col("record_type") == "response"
    heads = records.where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"),
        F.when(response, F.octet_length("payload").cast("long")).alias("own_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(
            F.regexp_replace("payload_digest", "^sha256:", "")).alias("own_digest")).checkpoint()
    originals = heads.where(response).groupBy(F.col("page_id").alias("refers_to"), F.col("own_digest")).agg(
        F.max("own_bytes").alias("full_bytes"))
    return heads.join(originals, ["refers_to", "own_digest"], "left").select(
        "page_id", F.coalesce("own_bytes", "full_bytes").alias("payload_bytes"),
        F.col("own_digest").alias("payload_digest"), "record_type", "refers_to")
