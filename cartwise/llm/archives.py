"""Write pages to WARC archives and read archives back.

Every file is filled up to a fixed size.  A record that no longer fits is segmented:
its first part closes the file and continuation records in the next ones hold
the rest.  A reader finds the segments of a record by the identifier of its origin,
wherever they lie, puts them in order, checks their total length and then decodes
the chunked transfer framing of the response.  A payload that an earlier page has
too is stored once; later pages refer to it (revisit records).
"""

from __future__ import annotations

import re
import uuid
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import tables
from cartwise.session import fresh_work_path

FILE_BYTES = 16 << 20    # a file is read as a whole by one task
CHUNK_BYTES = 64 << 10   # of the chunked transfer framing
SHARED_BYTES = 100       # shorter payloads are always stored
END = b"\r\n\r\n"
RECORD = ("record_id string, type string, page_id long, url string, refers_to long, digest string, "
          "segment int, total long, block binary")


def _record(fields: dict, block: bytes) -> bytes:
    """One record; the second half of its closing line breaks is left to the writer."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n"


def _chunked(payload: bytes) -> bytes:
    parts = [payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in [*parts, b""])


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)  # extensions may follow the size
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _write_records(written: str, file_bytes: int):
    """Task function: pages to the contents of archive files."""
    def run(batches):
        content, size = [], 0
        for batch in batches:
            pages = batch.select(["page_id", "url", "digest", "refers_to"]).to_pylist()
            for page, payload in zip(pages, batch["payload"], strict=True):
                name, payload = f"<{uuid.uuid4().urn}>", payload.as_py() or b""
                url = page["url"] and quote(page["url"], safe="%:/?#[]@!$&'()*+,;=~")
                fields = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": written,
                          "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{page['digest']}",
                          "Page-ID": page["page_id"], "Content-Type": "application/http;msgtype=response"}
                head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                if page["refers_to"] is None:
                    block = head + b"Transfer-Encoding: chunked" + END + _chunked(payload)
                else:
                    fields |= {"WARC-Type": "revisit", "Page-Refers-To": page["refers_to"],
                               "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    block = head + b"\r\n"
                at, segment = 0, 1
                while at < len(block) or segment == 1:
                    room = max(file_bytes - size, 1)
                    part = block[at:at + room]
                    at += len(part)
                    if at < len(block) or segment > 1:
                        fields["WARC-Segment-Number"] = segment
                        if segment > 1 and at == len(block):
                            fields["WARC-Segment-Total-Length"] = len(block)
                    content.append(_record(fields, part))
                    size += len(content[-1]) + 2
                    if size >= file_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array([b"\r\n".join(content)])], ["content"])
                        content, size = [], 0
                    segment += 1
                    fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
                              "WARC-Date": written, "WARC-Target-URI": url, "WARC-Segment-Origin-ID": name}
        if content:
            yield pa.RecordBatch.from_arrays([pa.array([b"\r\n".join(content)])], ["content"])
    return run


def write_archives(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write one record per page (page_id, url, html) to WARC files in the new folder ``path``.

    Payloads are the UTF-8 bytes of ``html``; null counts as empty.  Of pages with the same
    payload of at least 100 bytes, the one with the smallest page_id holds it; the others
    are revisits of it (pages that repeat its id, or have none while all are without
    one, hold it too).  Odd characters in urls are percent-encoded.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                         F.sha2(payload, 256).alias("digest"))
    # Only ids and digests are compared; pages themselves move by their id, which is even
    names = tables.stored(pages.filter(F.octet_length("payload") >= SHARED_BYTES).select("page_id", "digest"),
                          "payload-digests")
    first = names.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")) \
        .filter("n > 1 and refers_to is not null").drop("n")
    copies = tables.stored(names.join(first, "digest").filter("page_id is null or page_id > refers_to")
                           .distinct().toDF("same", "copy_id", "refers_to"), "repeated-payloads")
    typed = pages.join(copies, F.col("page_id").eqNullSafe(F.col("copy_id"))
                       & (F.col("digest") == F.col("same")), "left")
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    (typed.select("page_id", "url", "digest", "refers_to", F.when(F.isnull("refers_to"), F.col("payload"))
                  .alias("payload"))
     .mapInArrow(_write_records(written, file_bytes), "content binary")
     # A row is a file; text is written byte by byte and closed by a line separator
     .select(F.col("content").cast("string")).write.option("lineSep", "\r\n")
     .option("maxRecordsPerFile", 1).text(path))


_FIELD = re.compile(rb"^([^:\r\n]+):[ \t]*([^\r\n]*)", re.M)


def _number(value: bytes | None) -> int | None:
    return int(value) if value else None


def _text(value: bytes | None) -> str | None:
    return value.decode() if value is not None else None


def _read_records(segmented: bool):
    """Task function: files to their records, either the whole or the segmented ones."""
    names = [column.split()[0] for column in RECORD.split(", ")]
    types = dict(zip(names, [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(),
                             pa.int32(), pa.int64(), pa.binary()], strict=True))

    def run(batches):
        for batch in batches:
            for content in batch["content"]:
                content, at, rows = content.as_py(), 0, []
                while (at := content.find(b"WARC/", at)) >= 0:
                    body = content.index(END, at) + len(END)
                    fields = {k.lower(): v for k, v in _FIELD.findall(content[at:body])}
                    get, at = fields.get, body + int(fields[b"content-length"])
                    if (b"warc-segment-number" in fields) == segmented:
                        rows.append((
                            _text(get(b"warc-segment-origin-id") or get(b"warc-record-id")),
                            _text(get(b"warc-type")), _number(get(b"page-id")),
                            _text(get(b"warc-target-uri")), _number(get(b"page-refers-to")),
                            _text(get(b"warc-payload-digest")), _number(get(b"warc-segment-number")),
                            _number(get(b"warc-segment-total-length")), content[body:at]))
                columns = zip(*rows, strict=True) if rows else [()] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, types[n]) for n, values in zip(names, columns, strict=True)], names)
    return run


def _decode(batches):
    """Task function: HTTP responses to their payloads; revisits have none."""
    for batch in batches:
        payloads = []
        for kind, block in zip(batch["type"].to_pylist(), batch["block"], strict=True):
            head, _, body = block.as_py().partition(END)
            framed = re.search(rb"^transfer-encoding:[ \t]*chunked[ \t]*\r?$", head, re.I | re.M)
            payloads.append(None if kind == "revisit" else _unchunked(body) if framed else body)
        columns = {c: batch[c] for c in batch.schema.names if c != "block"}
        columns["payload"] = pa.array(payloads, pa.binary())
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits of all WARC files in a folder.

    Returns ``record_id``, ``type``, ``page_id``, ``url``, ``refers_to``, ``digest`` (as the record
    states it) and ``payload``, null for revisits.  A record whose segments aren't all
    there, or don't have the stated total length, is an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    whole = files.mapInArrow(_read_records(False), RECORD).filter("type in ('response', 'revisit')")
    parts = F.array_sort(F.collect_list(F.struct("segment", "block")))
    joined = files.mapInArrow(_read_records(True), RECORD).groupBy("record_id").agg(
        *(F.max_by(c, -F.col("segment")).alias(c) for c in ("type", "page_id", "url", "refers_to", "digest")),
        F.max("total").alias("total"), parts.alias("parts"))
    block = F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["block"]))
    right = F.octet_length("block") == F.col("total")
    joined = joined.withColumn("block", block).withColumn("block", F.when(right, F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("Segments are missing of record "), "record_id")).cast("binary")))
    columns = ["record_id", "type", "page_id", "url", "refers_to", "digest"]
    return whole.select(*columns, "block").unionByName(joined.select(*columns, "block")).mapInArrow(
        _decode, "record_id string, type string, page_id long, url string, refers_to long, digest string, "
                 "payload binary")


def archived_payloads(records: DataFrame) -> DataFrame:
    """Size and SHA-256 of the payload behind each record of ``read_archives``; those of a
    revisit come from the response that it refers to."""
    records = tables.stored(records.select(
        "page_id", "type", "refers_to", F.octet_length("payload").cast("long").alias("size"),
        F.when(F.col("type") == "revisit", F.substring_index("digest", ":", -1))
        .otherwise(F.sha2("payload", 256)).alias("sha256")), "archived-records")
    visited = records.filter("type = 'revisit'").select(F.col("refers_to").alias("page_id")).distinct()
    held = (records.filter("type = 'response'").join(visited, "page_id", "left_semi")
            .select(F.col("page_id").alias("held_id"), F.col("sha256").alias("held"),
                    F.col("size").alias("held_size")).distinct())
    return records.join(held, (F.col("refers_to") == F.col("held_id")) & (F.col("sha256") == F.col("held")),
                        "left").select(
        "page_id", F.coalesce("size", "held_size").alias("payload_bytes"),
        F.col("sha256").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read these back and describe every record."""
    path = fresh_work_path(spark, "archives")
    write_archives(tables.read(spark, tables_dir, "pages"), path)
    return archived_payloads(read_archives(spark, path))
