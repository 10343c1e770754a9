"""Archives give back what was written, whatever falls at the end of a file."""

import hashlib

import pytest

from cartwise.llm import archives
from cartwise.session import fresh_work_path

SCHEMA = "page_id long, url string, html string, type string"


def written(spark, pages, **options):
    path = fresh_work_path(spark, "archives-test")
    archives.write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), path, **options)
    return path


def test_round_trip(spark):
    # Made up for the test: copies, nulls, repeated rows, line breaks in urls, record marks in texts
    big = "é" * 70_000 + "\r\n\r\nWARC/1.1\r\n0\r\n\r\n"
    copy = "<p>the same page</p>" * 9
    pages = [(i, f"http://e.org/{i}", f"<p>{i}</p>" * i, "x") for i in range(60)]
    pages += [(100, "http://e.org/a b\r\nWARC-Type: x", big, None), (101, None, None, None), (102, "", "", "y"),
              (103, "u", "short", "z"), (104, "u", "short", "z"), (None, None, "no id", None), (7, "u", "again", None)]
    pages += [(i, "u", copy, None) for i in (230, 210, 220, 210, None)]
    path = written(spark, pages, file_bytes=3000)
    files = spark.read.format("binaryFile").load(path).select("length", "content").collect()
    assert sum(row.content.count(b"WARC-Type: continuation") for row in files) > 40
    assert all(row.content.startswith(b"WARC/1.1\r\n") and row.content.endswith(b"\r\n\r\n") for row in files)

    records = archives.read_archives(spark, path)
    got = sorted(((r.page_id, r.type, bytes(r.payload).decode()) for r in records.collect()
                  if r.payload is not None), key=str)
    assert got == sorted(((i, "response", html or "") for i, _, html, _ in pages
                          if html != copy or i == 210), key=str)
    want = [(i, len((html or "").encode()), hashlib.sha256((html or "").encode()).hexdigest(),
             *(("revisit", 210) if html == copy and i != 210 else ("response", None)))
            for i, _, html, _ in pages]
    assert sorted(map(tuple, archives.archived_payloads(records).collect()), key=str) == sorted(want, key=str)


def test_missing_segments_are_noticed(spark):
    path = written(spark, [(1, "u", "x" * 9000, None)], file_bytes=3000)
    files = spark.read.format("binaryFile").load(path)
    kept = [r.path for r in files.select("path", "content").collect()
            if b"WARC-Segment-Number: 2" not in bytes(r.content)]
    assert len(kept) > 1
    with pytest.raises(Exception, match="Segments are missing"):
        archives.read_archives(spark, kept).collect()


def test_no_pages(spark):
    path = written(spark, [])
    assert archives.archived_payloads(archives.read_archives(spark, path)).isEmpty()
