"""Web archives: write pages as WARC records, and put segmented, chunked records together again.

The writer stores each page as an HTTP response in chunked transfer coding.  A response longer than a
segment is continued in further records, which name the record of origin and their number.  Pages
with equal payloads of some size are stored once; the others become revisit records.  The reader
takes any mix of such archive files: it groups continuations by origin, orders them by number,
checks numbers and total length, and decodes the framing.

Files are written by Spark's text writer with the WARC record separator as line separator, so they
can lie in any store that Spark reaches.  A null ``html`` is an empty payload.  Of rows that repeat a
page with its id, all are responses; rows without ``page_id`` are archived too, and revisit if an equal
payload has an id.  Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.session import work_dir

END = "\r\n\r\n"
RECORD_SCHEMA = "record_id string, type string, segment int, total_length long, page_id long, refers_to long, payload_bytes long, payload_digest string, block binary"
PAGE_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary, problem string"


def to_chunks(payload: bytes, size: int) -> bytes:
    """The payload in HTTP chunked transfer coding."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding; ValueError if its framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2
        if body[at - 2 : at] != b"\r\n":
            raise ValueError("chunk does not end where its size says")


def record(kind: str, block: bytes, fields: dict[str, object]) -> bytes:
    """A WARC record without its final separator; fields without a value are left out."""
    fields = {"WARC-Type": kind, **fields, "Content-Length": len(block)}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n").encode() + block


def page_records(row: dict, segment_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with its continuations."""
    payload = row["payload"]
    target = re.sub(r"\s+", "%20", row["url"]) if row["url"] else None
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{row['row']} {target}')}>"
    about = {"WARC-Record-ID": record_id, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{row['digest']}", "X-Page-ID": row["page_id"], "X-Payload-Length": len(payload)}
    if row["first"] is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield record("revisit", b"", {**about, "WARC-Profile": profile, "X-Refers-To-Page-ID": row["first"]})
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + to_chunks(payload, chunk_bytes)
    if len(block) <= segment_bytes:
        yield record("response", block, about)
        return
    yield record("response", block[:segment_bytes], {**about, "WARC-Segment-Number": 1})
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = start + segment_bytes >= len(block)
        own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {number}')}>"
        yield record("continuation", block[start : start + segment_bytes], {"WARC-Record-ID": own_id, "WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if last else None})


def write_archives(pages: DataFrame, path: str, revisit_from_bytes: int = 100, segment_bytes: int = 32_768, chunk_bytes: int = 8_192, records_per_file: int = 4096) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzip-compressed WARC files under ``path``/warc.

    The payloads that occur more than once are listed first, in a small table of their own beside the
    archive, so that Spark broadcasts it only where its size allows.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.cast("binary").alias("payload"), F.sha2(html.cast("binary"), 256).alias("digest"), F.monotonically_increasing_id().alias("row"))
    shared = rows.where(F.octet_length("payload") >= revisit_from_bytes).groupBy("digest").agg(F.count("*").alias("n"), F.min("page_id").alias("first"))
    shared.where("n > 1 and first is not null").select(F.col("digest").alias("shared"), "first").write.parquet(f"{path}/shared")
    found = rows.join(pages.sparkSession.read.parquet(f"{path}/shared"), F.col("digest") == F.col("shared"), "left")
    again = found.withColumn("first", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("shared")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held = [], 0
            for i in range(batch.num_rows):
                row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                for item in page_records(row, segment_bytes, chunk_bytes):
                    out.append(item)
                    held += len(item)
                if held > 16 << 20 or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])
                    out, held = [], 0

    lines = again.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(f"{path}/warc")


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive file."""
    while data[:2] == b"\x1f\x8b":
        members, rest = [], data
        while rest[:2] == b"\x1f\x8b":
            member = zlib.decompressobj(31)
            members.append(member.decompress(rest))
            rest = member.unused_data
        data = b"".join(members)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        head = data.index(b"\r\n\r\n", at)
        lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        size = int(fields["content-length"])
        yield fields, data[head + 4 : head + 4 + size]
        at = head + 4 + size


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive files in a folder."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(fields: dict[str, str], name: str) -> int | None:
            return int(fields[name]) if name in fields else None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 4, pa.string(), pa.binary()]
        for batch in batches:
            for file in batch.column("content"):
                rows, held = [], 0
                for fields, block in parse_archive(file.as_py()):
                    record_id = fields.get("warc-segment-origin-id", fields["warc-record-id"])
                    ints = [number(fields, k) for k in ("warc-segment-number", "warc-segment-total-length", "x-page-id", "x-refers-to-page-id", "x-payload-length")]
                    rows.append((record_id, fields["warc-type"], *ints, fields.get("warc-payload-digest", "").rpartition(":")[2] or None, block))
                    held += len(block)
                    if held > 16 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def payload_of(block: bytes, digest: str | None) -> tuple[bytes | None, str | None]:
    """The payload of an HTTP response, or what is wrong with it."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None, "no HTTP header"
    if re.search(rb"\r\ntransfer-encoding:[^\r]*chunked", head, re.I):
        try:
            body = from_chunks(body)
        except ValueError:
            return None, "broken chunks"
    if digest and hashlib.sha256(body).hexdigest() != digest:
        return None, "wrong digest"
    return body, None


def reassembled_pages(records: DataFrame) -> DataFrame:
    """One row for each response or revisit, with the decoded payload of responses.

    ``problem`` says what is wrong with a record that can't be put together or decoded; its payload is
    null.  Only segmented records are moved between tasks; a group is one page.
    """
    segment = F.struct("segment", "total_length", "type", "page_id", "refers_to", "payload_bytes", "payload_digest", "block")
    parts = records.where("segment is not null").groupBy("record_id").agg(F.array_sort(F.collect_list(segment)).alias("parts"))
    numbers, total = F.col("parts.segment"), F.element_at("parts", -1)["total_length"]
    size = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    whole = numbers.eqNullSafe(F.sequence(F.lit(1), F.size("parts"))) & total.eqNullSafe(size)
    first = F.col("parts")[0]
    names = ["page_id", "refers_to", "payload_bytes", "payload_digest", "type"]
    again = parts.select(*(first[n].alias(n) for n in names), F.when(whole, F.col("parts.block")).alias("blocks"))
    rows = records.where("segment is null and type in ('response', 'revisit')").select(*names, F.array("block").alias("blocks")).unionByName(again)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                payload, problem = None, None
                if row["blocks"] is None:
                    problem = "missing segments"
                elif row["type"] != "revisit":
                    payload, problem = payload_of(b"".join(row["blocks"]), row["payload_digest"])
                known = payload is not None
                size = len(payload) if known else row["payload_bytes"]
                digest = hashlib.sha256(payload).hexdigest() if known else row["payload_digest"]
                out.append((row["page_id"], size, digest, row["type"], row["refers_to"], payload, problem))
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.string()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=[x.split()[0] for x in PAGE_SCHEMA.split(", ")])

    return rows.mapInArrow(decode, PAGE_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and list them as read back from the archive files."""
    path = work_dir(spark, "web-archive")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return reassembled_pages(read_records(spark, f"{path}/warc")).drop("payload")
