"""ARC files of both versions survive conversion to WARC and reading back."""

import gzip
import hashlib
import uuid

from pyspark.sql import functions as F

from fitloom.llm.archives import parse_arc, read_files, read_warc, records_per_file, to_warc, write_warc
from fitloom.session import shared_root

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
HTTP = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"


def arc(version, records):
    about = f"{version} 0 Crawler\n{V1 if version == 1 else V2}\n\n".encode()
    extra = "" if version == 1 else " 200 - - 0"
    tail = " a.arc" if version == 2 else ""
    out = f"filedesc://a.arc 0.0.0.0 20010203040506 text/plain{extra}{tail} {len(about)}\n".encode() + about
    for url, date, block in records:
        out += f"{url} 1.2.3.4 {date} text/html{extra}{tail} {len(block)}\n".encode() + block + b"\n"
    return out


def test_round_trip(spark):
    # Made-up pages: bytes that are no UTF-8, record marks inside a payload, an empty one, copies over and under 100 bytes.
    big, mark, short = b"\xff\x00" * 80, b"a\r\n\r\nWARC/1.1\r\nhttp://x 1.2.3.4 20010203040506 text/html 5\nb" * 3, b"x" * 99
    one = [("http://a/1 2", "20010203040506", HTTP + big), ("http://a/2", "20000101000000", HTTP + mark), ("http://a/3", "bad", b"")]
    two = [("http://b/1", "19990101000000", HTTP + big), ("http://b/2", "20000101000000", short), ("http://b/3", "20000101000000", short)]
    files = spark.createDataFrame(
        [("v1", bytearray(arc(1, one)), 1), ("v2", bytearray(gzip.compress(arc(2, two))), 1), ("none", None, 1), ("empty", bytearray(), 1)],
        "path string, content binary, url int",
    )
    parsed = parse_arc(files)
    assert {(r.version, r.url, bytes(r.http + r.payload)) for r in parsed.collect()} == {
        (v, u, b) for v, rs in (("1", one), ("2", two)) for u, _, b in rs}
    folder = f"{shared_root(spark)}/test-warc-{uuid.uuid4().hex}"
    write_warc(to_warc(parsed), folder)
    back = {r.url: r for r in read_warc(spark, folder).collect()}
    assert len(back) == 6
    for url, _, block in one + two:
        payload = block.removeprefix(HTTP)
        assert (back[url].payload_bytes, back[url].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        if url != "http://a/1 2":
            assert bytes(back[url].payload) == payload and back[url].record_type == "response"
    again = back["http://a/1 2"]
    assert (again.record_type, again.refers_to, again.payload) == ("revisit", back["http://b/1"].record_id, None)
    assert back["http://a/2"].date == "2000-01-01T00:00:00Z" and back["http://a/3"].date == "1970-01-01T00:00:00Z"
    stored = [gzip.decompress(r.content) for r in read_files(spark, folder).where("path like '%.gz'").collect()]
    assert any(stored) and all(b"warcinfo" in content[:60] for content in stored if content)
    assert parse_arc(files.where(F.lit(False))).count() == 0


def test_files_are_bounded_by_size(spark):
    # Made-up pages of 50,000 bytes, no two alike.
    pages = [(f"http://a/{i}", "20010203040506", HTTP + bytes([i]) * 50_000) for i in range(40)]
    records = to_warc(parse_arc(spark.createDataFrame([("a", bytearray(arc(1, pages)))], "path string, content binary"))).coalesce(1)
    assert records_per_file(records, 210_000) == 4 and records_per_file(records, 10) == 1
    assert records_per_file(records.limit(0), 10_000) == 20
    folder = f"{shared_root(spark)}/test-warc-{uuid.uuid4().hex}"
    write_warc(records, folder, file_bytes=210_000)
    stored = [gzip.decompress(r.content) for r in read_files(spark, folder).where("path like '%.gz'").collect()]
    assert len(stored) == 10 and all(len(x) < 210_000 and x.count(b"WARC-Type: warcinfo") == 1 for x in stored)
    assert read_warc(spark, folder).select("url").distinct().count() == 40
