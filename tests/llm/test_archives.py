"""Web archives against a plain sequential reader. All pages are made up for the test."""

import base64
import glob
import hashlib
import os
import random

import pytest

from sojourn.llm import archives
from sojourn.session import scratch_path

SCHEMA = "page_id long, url string, html string, payload string, digest string"
INNER = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\n"
         "Content-Length: 5\r\n\r\nhello\r\n\r\n")


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    pages = ["<p>" + "é" * draw.randrange(300) + str(i) for i in range(30)]
    pages += [None, "", "", INNER, "x" + INNER * 40 + "WARC/1.", "WARC/1.", "WARC/1.1\r\n\r\n",
              "y\r\n\r\n", "WARC/1.WARC/1.\r\nWARC/1.WARC/1.1\r\n", pages[3], pages[3], pages[5], "WARC/1.0\r\nContent-Length: 9999999\r\n\r\n",
              "z" * 5000, INNER + "z" * 3000 + INNER]
    urls = ["http://a.example/é WARC/1.1\r\nx", None, "http://b.example/"]
    return [(i, urls[i % 3], html, "other", None) for i, html in enumerate(pages)]


def sequential(path):
    """(type, id, payload) of each record, read one after another."""
    found = []
    for name in glob.glob(os.path.join(path.removeprefix("file:"), "part-*")):
        with open(name, "rb") as file:
            data = file.read()
        at = 0
        while at < len(data):
            head, _, rest = data[at:].partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            assert rest[size : size + 4] == b"\r\n\r\n"
            found.append((fields[b"WARC-Type"].decode(), fields[b"WARC-Record-ID"].decode(),
                          rest[:size].partition(b"\r\n\r\n")[2]))
            at += len(head) + 4 + size + 4
    return sorted(found)


@pytest.mark.parametrize("block", ["4000", "1000000"])
def test_reads_what_a_sequential_reader_reads(spark, rows, block):
    path = scratch_path(spark, "archives")
    archives.write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(2), path)
    before = {k: spark.conf.get(k) for k in
              ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        found = archives.read_archives(spark, path, with_payload=True).collect()
        short = archives.read_archives(spark, path).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    want = sequential(path)
    assert len(want) == len(rows)
    assert sorted((r.record_type, r.record_id, bytes(r.payload)) for r in found) == want
    assert sorted((r.path, r.start, r.payload_sha1) for r in found) == sorted(
        (r.path, r.start, r.payload_sha1) for r in short)


def test_equal_payloads_are_written_once(spark, rows):
    path = scratch_path(spark, "archives")
    archives.write_archives(spark.createDataFrame(rows + rows[:1], SCHEMA), path, min_bytes=1)
    first = {}
    for page, _, html, *_ in rows:
        first.setdefault(html or "", page)
    for record in archives.read_archives(spark, path).collect():
        page = int(record.record_id.removeprefix("<urn:page:")[:-1])
        html = rows[page][2] or ""
        revisit = bool(html) and first[html] != page
        assert record.record_type == ("revisit" if revisit else "response")
        assert record.refers_to == (f"<urn:page:{first[html]}>" if revisit else None)
        assert record.http_length == len(html.encode()) and record.payload_digest == sha1(html)
        assert revisit or record.payload_sha1 == sha1(html)


def test_no_pages(spark):
    path = scratch_path(spark, "archives")
    archives.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert archives.read_archives(spark, path).count() == 0


def test_page_without_id(spark):
    path = scratch_path(spark, "archives")
    archives.write_archives(spark.createDataFrame([(None, None, "a", "", "")], SCHEMA), path)
    (record,) = archives.read_archives(spark, path).collect()
    assert (record.record_type, record.record_id, record.target_uri) == ("response", "<urn:page:>", None)
