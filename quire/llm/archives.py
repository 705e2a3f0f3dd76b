"""WARC archives of web pages with an index, read back by coalesced byte ranges.

Every task writes its records to an archive file, each record a gzip member of its own, and
returns the index: file, offset, length, address and digest per record. Readers select records in
the index; ranges that lie close together are fetched by one read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.functions.shipping import ship_by_value
from quire.session import scratch_dir
from quire.sources.paths import arrow_file_system
from quire.sources.tables import read_table

ship_by_value(__name__)
ship_by_value("quire.sources.paths")

#: Payloads below this size are always stored, as a reference to another record would be as long.
LEAST_SHARED = 100
#: Bytes of an archive after which the next one begins.
ARCHIVE_BYTES = 1 << 30
#: Bytes between two ranges that are read rather than skipped, and bytes of one read at most.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Bytes of an archive whose selected records one task reads.
REGION_BYTES = 8 << 20

INDEX_SCHEMA = "file string, offset bigint, length bigint, page_id bigint, url string, payload_digest string, record_type string"
RECORD_SCHEMA = """page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string,
    refers_to bigint, payload string"""
RECORD_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                          ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())])


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the record which has it."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[%\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}" if c[0] != "%" else "%25", url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Read a record back; a payload that doesn't have its digest or length raises an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    number = lambda name: int(n) if (n := fields.get(name, "<urn:page:>")[len("<urn:page:"):-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    url = fields.get("WARC-Target-URI")
    return {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "payload_bytes": size, "payload_digest": digest,
            "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload.decode(),
            "url": url and re.sub("%([0-9A-F]{2})", lambda c: chr(int(c[1], 16)), url)}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for every row below ``folder``; return the index, which is stored there as well.

    Of rows with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the smallest id
    is a response and the others revisit it; rows that repeat that id are responses too. A null
    page has an empty payload. Rows with a null id are always responses. The index names only
    files of tasks that ended well, so a task that is run again leaves nothing wrong behind.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"))
    first = (rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = f"{folder}/archives"

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = arrow_file_system(archives)
        name, sink, offset = "", None, 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if sink is None or offset >= ARCHIVE_BYTES:
                    if sink is not None:
                        sink.close()
                    files.create_dir(root, recursive=True)
                    name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                    sink, offset = files.open_output_stream(f"{root}/{name}", compression=None), 0
                refers = row["refers_to"]
                record = warc_record(row["page_id"], row["url"], row["html"].encode(), row["digest"], refers, date)
                member = gzip.compress(record, 4, mtime=0)
                sink.write(member)
                index.append({"file": f"{archives}/{name}", "offset": offset, "length": len(member), "page_id": row["page_id"],
                              "url": row["url"], "payload_digest": row["digest"], "record_type": "response" if refers is None else "revisit"})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(index, INDEX_ARROW)
        if sink is not None:
            sink.close()

    index = rows.join(first, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    index.mapInArrow(written, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


INDEX_ARROW = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()),
                         ("url", pa.string()), ("payload_digest", pa.string()), ("record_type", pa.string())])


def coalesced(ranges: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges that one read should fetch."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (offset - sum(group[-1]) > GAP_BYTES or offset + length - group[0][0] > READ_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that the given rows of an index name, each checked against its digest.

    The number of tasks follows from the bytes to read, as the index itself is small.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows = batch.to_pylist()
            first = 0
            while first < len(rows):
                last = first
                while last < len(rows) and rows[last]["file"] == rows[first]["file"]:
                    last += 1
                if rows[first]["file"] != name:
                    name = rows[first]["file"]
                    files, path = arrow_file_system(name)
                    source = files.open_input_file(path)
                for group in coalesced([(r["offset"], r["length"]) for r in rows[first:last]]):
                    start = group[0][0]
                    data = source.read_at(sum(group[-1]) - start, start)
                    yield pa.RecordBatch.from_pylist(
                        [parse_record(gzip.decompress(data[o - start:o - start + n])) for o, n in group], RECORD_ARROW)
                first = last

    region = F.floor(F.col("offset") / REGION_BYTES)
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 0) // REGION_BYTES) or 1
    ordered = index.select("file", "offset", "length", region.alias("region")).repartition(tasks, "file", "region")
    return ordered.sortWithinPartitions("file", "offset").select("file", "offset", "length").mapInArrow(read, RECORD_SCHEMA)


def archive_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    index = write_archives(read_table(spark, tables_dir, "pages"), scratch_dir(spark, "archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
