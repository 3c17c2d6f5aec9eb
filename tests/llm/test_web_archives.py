"""Archives against an exact round trip, and against records damaged for the test."""

import gzip
import hashlib
import io
import os
import re

import pyarrow as pa

from kiez.llm import warc

LONG = "<p>été</p>" * 200
# Made-up pages: copies, nulls, an address with a line end, a page longer than the reader's steps, and a clashing column.
PAGES = [(1, "http://a/1", LONG, "x"), (5, "http://a/5", LONG, "x"), (3, "http://a/\r\n3", LONG, None), (4, None, None, "x"),
         (6, "http://a/6", "short", "x"), (7, "http://a/7", "short", "x"), (8, "", os.urandom(300_000).hex(), "x"), (None, "http://a/9", "short", "x"),
         (5, "http://a/5", LONG, "x"), (None, None, LONG, "x"), (10, "http://a/10", "z" * 1000, "x"), (11, "http://a/11", "z" * 1000, "x")]
SCHEMA = "page_id long, url string, html string, payload string"


def test_pages_come_back_whole(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(warc.page_records(spark.createDataFrame(PAGES, SCHEMA).repartition(3)), path)
    got = warc.read_archives(spark, path).withColumn("page_id", warc.page_number("record_id")).withColumn("of", warc.page_number("refers_to"))
    want = []
    for page_id, _, html, _ in PAGES:
        data = (html or "").encode()
        most = max((p[0] for p in PAGES if p[0] and p[2] == html), default=None) if len(data) >= 1000 else page_id
        kind = "response" if page_id == most else "revisit"
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), kind, most if kind == "revisit" else None, data if kind == "response" else None, True))
    found = [tuple(r) for r in got.select("page_id", "payload_bytes", "payload_digest", "record_type", "of", "payload", "intact").collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert {r.target_uri for r in got.collect()} >= {"http://a/%0D%0A3", "", None}
    # Any gzip reader can open an archive, and every record is a member of its own.
    for name in os.listdir(path):
        assert gzip.decompress((tmp_path / "archives" / name).read_bytes()).startswith(b"WARC/1.1\r\n")
    first = got.where("page_id = 6").first()
    with open(f"{path}/{first.archive}", "rb") as f:
        f.seek(first.offset)
        assert gzip.GzipFile(fileobj=io.BytesIO(f.read())).read(8) == b"WARC/1.1"


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(warc.page_records(spark.createDataFrame([], SCHEMA)), path)
    assert warc.read_archives(spark, path).count() == 0


def read(data):
    return list(warc.read_archive(pa.PythonFile(io.BytesIO(data), "r")))


def test_damage_is_told_and_passed_over():
    one, two, three = (warc.record("response", f"<urn:page:{i}>", None, None, os.urandom(100_000), "2026-01-01T00:00:00Z") for i in (1, 2, 3))
    packed = [gzip.compress(r) for r in (one, two, three)]
    assert [r["intact"] for r in read(b"".join(packed))] == [True] * 3
    wrong = two[:50_000] + bytes([two[50_000] ^ 1]) + two[50_001:]
    got = read(packed[0] + gzip.compress(wrong) + packed[2])
    assert [(r["record_id"], r["intact"]) for r in got] == [("<urn:page:1>", True), ("<urn:page:2>", False), ("<urn:page:3>", True)]
    short = re.sub(rb"(?m)^Content-Length: \d+\r\n\r\nHTTP", b"Content-Length: 7\r\n\r\nHTTP", two)
    for bad in (packed[1][:40_000], b"noise" * 100, gzip.compress(short), gzip.compress(b"no record")):
        got = read(packed[0] + bad + packed[2])
        assert [r.get("record_id") for r in got] == ["<urn:page:1>", None, "<urn:page:3>"] and not got[1]["intact"]
    assert [r["intact"] for r in read(packed[0] + packed[1][:-9])] == [True, False]


def test_digests_in_either_base():
    data = b"payload"
    for kind in ("sha1", "sha256", "md5"):
        assert warc._matches(data, f"{kind}:{hashlib.new(kind, data).hexdigest()}")
        assert not warc._matches(b"other", f"{kind}:{hashlib.new(kind, data).hexdigest()}")
    assert warc._matches(data, warc._digest(data)) and warc._matches(data, None) and not warc._matches(data, "sha1:?")
