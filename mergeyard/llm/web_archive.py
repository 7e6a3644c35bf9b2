"""Writing pages to WARC archives and reading archives back.

Long records are cut into segments: the first part carries the record's identifier and number 1, the
others are continuation records that name it as their origin, and the last one states the whole
length. Reading groups the parts by origin, orders them by number, checks that whole length, and takes
chunked transfer framing off the payload. Pages that repeat an earlier payload are written as revisits.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
# Payloads shorter than this are written again rather than referred to.
WORTH_A_REVISIT = 1_000
SEGMENT_BYTES = 1 << 18
CHUNK_BYTES = 1 << 13
RECORDS_PER_ARCHIVE = 1_000
# Archives zipped record by record are read in pieces of this size, so that no record copies all that follow it.
UNZIP_BYTES = 1 << 14
READ_BYTES = 1 << 20
# A record's header that does not end within this length is taken for damaged.
LONGEST_HEADER = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("id string, type string, url string, digest string, refers_to string, segment int, origin string, total bigint, block binary")

DAMAGED = dict.fromkeys("id url digest refers_to segment origin total block".split()) | {"type": "damaged"}


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def page_records(page: str, url: str, digest: str, refers_to: str | None, payload: bytes, date: str) -> Iterator[bytes]:
    """The record of one page, cut into segments where it is long, without the records' end marks."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    about = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{page}>", "WARC-Date": date, "WARC-Target-URI": url or None,
             "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to:
        yield _record(about | {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{refers_to}>"}, http + b"\r\n")
        return
    parts = [payload[n:n + CHUNK_BYTES] for n in range(0, len(payload), CHUNK_BYTES)]
    framed = b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + framed
    if len(block) <= SEGMENT_BYTES:
        yield _record(about, block)
        return
    yield _record(about | {"WARC-Segment-Number": 1}, block[:SEGMENT_BYTES])
    for number, start in enumerate(range(SEGMENT_BYTES, len(block), SEGMENT_BYTES), 2):
        last = start + SEGMENT_BYTES >= len(block)
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{page}:{number}>", "WARC-Date": date, "WARC-Segment-Origin-ID": f"<{page}>",
                       "WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if last else None}, block[start:start + SEGMENT_BYTES])


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id bigint, url, html) to gzipped WARC files in the new folder ``path``.

    The payload is the html in UTF-8 (null: empty). Of rows with equal payloads of at least 1000 bytes,
    those with the largest ``page_id`` are written whole; the others refer to it. A null ``page_id`` counts as the smallest.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = (rows.where(F.octet_length("payload") >= WORTH_A_REVISIT).groupBy(F.col("digest").alias("same"))
                .agg(F.max("page_id").alias("latest"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), F.col("digest"))
    revisits = F.when(F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest")), name("latest"))
    marked = rows.join(repeated, F.col("digest") == F.col("same"), "left").select(name("page_id").alias("page"), "url", "digest", revisits.alias("refers_to"), "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([r for row in part for r in page_records(**row, date=date)], pa.large_binary())], ["record"])

    records = marked.mapInArrow(run, "record binary")
    (records.select(F.col("record").cast("string")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


def unpacked(data: bytes) -> Iterator[bytes | None]:
    """The pieces of an archive, plain or gzipped as a whole or record by record; null where packed data is damaged."""
    if data[:2] != b"\x1f\x8b":
        yield from (data[n:n + READ_BYTES] for n in range(0, len(data), READ_BYTES))
        return
    at = 0
    while 0 <= at < len(data):
        unzip = zlib.decompressobj(31)
        try:
            while at < len(data) and not unzip.eof:
                piece = data[at:at + UNZIP_BYTES]
                if text := unzip.decompress(piece):
                    yield text
                at += len(piece) - len(unzip.unused_data)
            while data[at:at + 1] == b"\0":
                at += 1
        except zlib.error:
            yield None
            at = data.find(b"\x1f\x8b\x08", at + 1)


def parse_archive(data: bytes) -> Iterator[dict[str, object]]:
    """The records of one archive, unpacked one after the other. A damaged record gives a row of type ``damaged`` without
    a block, and reading goes on at the next record that can be found."""
    held, needed = bytearray(), 0
    for piece in chain(unpacked(data), [b""]):
        held += piece or b""
        damaged = False
        while held and (not piece or len(held) >= needed):
            record, used, needed = next_record(held, ended=not piece)
            if record:
                damaged = record["type"] == DAMAGED["type"]
                yield record
            if not used:
                break
            del held[:used]
        if piece is None and not damaged:
            yield dict(DAMAGED)


def next_record(held: bytearray, ended: bool) -> tuple[dict[str, object] | None, int, int]:
    """The first record in ``held``, if it is whole; how many bytes are done with; and how many the next try needs."""
    start = held.find(b"WARC/")
    if start < 0:
        return None, len(held) if ended else max(len(held) - 4, 0), 0
    head = held.find(b"\r\n\r\n", start)
    if head < 0:
        open_end = not ended and len(held) - start < LONGEST_HEADER
        return (None, start, 0) if open_end else (dict(DAMAGED), start + 5, 0)
    lines = held[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    bare = lambda field: fields[field].strip("<>") if field in fields else None
    whole = lambda field: int(fields[field]) if re.fullmatch("[0-9]{1,18}", fields.get(field, "")) else None
    size = whole("content-length")
    if size is None or "warc-type" not in fields:
        return dict(DAMAGED), head + 4, 0
    end = head + 4 + size
    if end > len(held):
        return (dict(DAMAGED), head + 4, 0) if ended else (None, start, end - start)
    return {"id": bare("warc-record-id"), "type": fields["warc-type"], "url": fields.get("warc-target-uri"), "digest": fields.get("warc-payload-digest"),
            "refers_to": bare("warc-refers-to"), "segment": whole("warc-segment-number"), "origin": bare("warc-segment-origin-id") or bare("warc-record-id"),
            "total": whole("warc-segment-total-length"), "block": bytes(held[head + 4:end])}, end, 0


def payload_of(block: bytes) -> bytes | None:
    """The body of an HTTP response without chunked framing; null if the framing is broken."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found or not re.search(rb"^transfer-encoding:.*\bchunked\b", head, re.I | re.M):
        return body if found else block
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"\s*([0-9a-fA-F]+)\s*(;.*)?", body[at:end], re.S) if end >= 0 else None
        if not size or end + 2 + int(size[1], 16) > len(body):
            return None
        if not int(size[1], 16):
            return b"".join(parts)
        at = end + 2 + int(size[1], 16)
        parts.append(body[end + 2:at])
        at += 2


def record_payload(kind: str | None, block: bytes | None) -> bytes | None:
    """The body of an HTTP response, nothing for a revisit, and the whole block of any other record."""
    if block is None or kind == "revisit":
        return None
    return payload_of(block) if kind == "response" and block.startswith(b"HTTP/") else block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record in the archives under ``path``: ``id, type, url, digest, refers_to, payload``.

    All files in the folder and the folders below it are read, but none whose name starts with ``_`` or ``.``. The payload
    of an HTTP response is its body, that of other records their whole block. Segmented records come back whole. Their payload is null if a segment is missing or the lengths do not
    add up, as it is where chunked framing is broken, and for revisits. A segmented record that occurs several times under
    one identifier comes back as often. A record whose header is broken, whose end is missing or whose packed data is damaged
    gives a row of type ``damaged``, with nothing else in it. An archive is read by one task, which holds it packed and unpacks it
    record by record.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in parse_archive(content.as_py()):
                    if record["segment"] is None:
                        record["block"] = record_payload(record["type"], record["block"])
                    rows.append(record)
                    held += len(record["block"] or b"")
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema=layout)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=layout)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = list(map(record_payload, batch.column("type").to_pylist(), batch.column("block").to_pylist()))
            yield batch.set_column(batch.schema.get_field_index("block"), "block", pa.array(bodies, pa.binary()))

    text, number = pa.string(), pa.int32()
    layout = pa.schema([("id", text), ("type", text), ("url", text), ("digest", text), ("refers_to", text), ("segment", number), ("origin", text),
                        ("total", pa.int64()), ("block", pa.binary())])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("content")
    records = files.mapInArrow(parse, RECORDS)
    single = records.where("segment IS NULL").select("id", "type", "url", "digest", "refers_to", F.col("block").alias("payload"))
    first = lambda field: F.max(F.when(F.col("segment") == 1, F.col(field))).alias(field)
    joined = (records.where("segment IS NOT NULL").groupBy("origin").agg(
        first("type"), first("url"), first("digest"), first("refers_to"), F.count_if(F.col("segment") == 1).alias("copies"), F.max("total").alias("total"),
        F.max("segment").alias("last"), F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"))
        .withColumn("block", F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary"))
        .withColumn("block", F.when((F.size("parts") == F.col("last")) & (F.octet_length("block") == F.col("total")), F.col("block")))
        .select(F.col("origin").alias("id"), "type", "url", "digest", "refers_to", "copies", "block"))
    whole = joined.mapInArrow(decode, "id string, type string, url string, digest string, refers_to string, copies bigint, block binary")
    repeated = whole.select("id", "type", "url", "digest", "refers_to", F.col("block").alias("payload"), F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))).alias("copy"))
    return single.unionByName(repeated.drop("copy"))
