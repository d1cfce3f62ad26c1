"""Web archives: every payload comes back, and repeated ones are stored once."""

import gzip
import hashlib
import os
import zlib

import pyarrow as pa

from quotelake.llm import warc

LONG = "<p>é WARC/1.1\r\nWARC-Type: response\r\n\r\n</p>" * 9


def test_round_trip(spark, tmp_path):
    html = {5: LONG, 3: LONG, 9: LONG, 1: None, 2: "", 4: "short", 6: "short", 7: "x" * 100, 8: "x" * 100, 10: "\r\n" * 70}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a.example/{i}\n", h, "clash") for i, h in html.items()],
                                  "page_id long, url string, html string, payload string")
    warc.archive_pages(pages, str(tmp_path / "a"))
    records = warc.read_archive(spark, str(tmp_path / "a"))
    payloads = {r.record_id: bytes(r.payload) for r in records.where("record_type = 'response'").collect()}
    assert payloads == {f"<urn:page:{i}>": (h or "").encode() for i, h in html.items() if i not in (5, 9, 8)}
    for row in warc.resolve_archive(records).collect():
        body = (html[row.page_id] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        original = {5: 3, 9: 3, 8: 7}.get(row.page_id)
        assert (row.record_type, row.refers_to) == ("revisit" if original else "response", original)
    warc.archive_pages(pages.limit(0), str(tmp_path / "none"))
    assert warc.resolve_archive(warc.read_archive(spark, str(tmp_path / "none"))).count() == 0


def test_every_record_is_a_member_of_its_own(spark, tmp_path):
    pages = spark.range(200).selectExpr("id AS page_id", "'u' AS url", "repeat(id, 50) AS html")
    warc.archive_pages(pages.coalesce(1), str(tmp_path / "a"))
    files = list((tmp_path / "a").iterdir())
    assert files and all(f.name.endswith(".warc.gz") and f.name[0] != "." for f in files)
    starts = 0
    for file in files:
        rest = file.read_bytes()
        while rest:
            member = zlib.decompressobj(31)
            record = member.decompress(rest)
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and record.count(b"WARC-Type") == 1
            rest, starts = member.unused_data, starts + 1
    assert starts == 200


def test_files_are_bounded(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1000)
    batch = pa.record_batch({"record": [os.urandom(300) for _ in range(20)]})
    writer = warc.ArchiveWriter(str(tmp_path / "b"))
    writer.commit([writer.write(iter([batch])), None])
    files = list((tmp_path / "b").iterdir())
    assert len(files) == 5 and max(f.stat().st_size for f in files) < 1400


def test_archives_with_a_member_for_each_record(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 4\r\n\r\n\r\nab\r\n\r\n"
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(record) + gzip.compress(record))
    read = warc.read_archive(spark, str(tmp_path)).collect()
    assert [(r.record_type, bytes(r.payload)) for r in read] == [("resource", b"\r\nab")] * 2
