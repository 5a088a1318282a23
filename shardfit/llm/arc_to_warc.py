"""Conversion of legacy ARC archives to WARC.

An ARC file opens with a ``filedesc:`` record that names its version; each further record has one header
line, with 5 fields in version 1 and 10 in version 2, and the bytes that the line declares.  ARC knows no record
identifiers, types or digests: these are made here from the archive's name, the record's place and its payload,
so that a repeated conversion gives the same archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = {1: 5, 2: 10}
# URL, address, date and media type; version 2 adds status, checksum, location, offset and file name; then the length.
_HEADER = {1: re.compile(rb"\S.* \S+ \d{8,14} \S+ \d+ *"),
           2: re.compile(rb"\S.* \S+ \d{8,14} \S+ \S+ \S+ \S+ \d+ \S+ \d+ *")}
RECORDS = ("archive string, offset long, url string, ip string, date string, http boolean, "
           "head binary, payload binary, digest string, record_id string, truncated boolean, payload_bytes long")
_RECORD_TYPES = pa.schema([
    ("archive", pa.string()), ("offset", pa.int64()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()),
    ("http", pa.bool_()), ("head", pa.binary()), ("payload", pa.binary()), ("digest", pa.string()),
    ("record_id", pa.string()), ("truncated", pa.bool_()), ("payload_bytes", pa.int64())])
BATCH_BYTES = 8 << 20
READ_BYTES = 1 << 14
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def iso_time(stamp: str) -> str:
    """A WARC date from an ARC date of 8 to 14 digits; missing digits count as zero."""
    s = stamp.ljust(14, "0")
    return f"{s[:4]}-{s[4:6]}-{s[6:8]}T{s[8:10]}:{s[10:12]}:{s[12:14]}Z"


def arc_records(archive: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file, without its version block.

    A declared length beyond the file's end gives a truncated record.  Bytes that are no header line where one
    is due are passed over up to the next line that is.
    """
    version, at = 1, 0
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].rstrip(b"\r")
        start = end + 1
        if line.startswith(b"filedesc:"):
            length = int(line.rsplit(b" ", 1)[1])
            version = int(content[start:start + 1] or b"1")
        elif _HEADER[version].fullmatch(line):
            fields = line.decode("utf-8", "replace").strip().rsplit(" ", FIELDS[version] - 1)
            length = int(fields[-1])
            block = content[start:start + length]
            http = block.startswith(b"HTTP/")
            cut = block.find(b"\r\n\r\n") + 4 if http and b"\r\n\r\n" in block else 0
            key = f"{archive}#{at}"
            yield {"archive": archive, "offset": at, "url": fields[0], "ip": fields[1], "date": iso_time(fields[2]),
                   "http": http, "head": block[:cut], "payload": block[cut:], "digest": sha1_base32(block[cut:]),
                   "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, key).urn}>", "truncated": len(block) < length,
                   "payload_bytes": len(block) - cut}
        else:
            length = 0
        at = start + length


def read_arc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of ARC files given as ``archive`` (name) and ``content`` (bytes; null counts as empty).

    Several rows of equal name must be the same file, whose records then repeat.  Without ``payloads`` these are null, for
    callers that only need what is known about them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for name, content in zip(batch["archive"], batch["content"]):
                for record in arc_records(name.as_py() or "", content.as_py() or b""):
                    if not payloads:
                        record["payload"] = None
                    rows.append(record)
                    size += len(record["payload"] or b"") + 200
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_TYPES)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_TYPES)

    return archives.select("archive", "content").mapInArrow(run, RECORDS)


def to_warc(archives: DataFrame, min_revisit_bytes: int = 0, first_by: Column | None = None) -> DataFrame:
    """One WARC record per ARC record: ``record_id``, ``type`` and ``record`` (its bytes).

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the earliest (then the first by URL,
    archive and place) is written in full and the others as revisits of it.  Full records are responses where
    the block is an HTTP message, else resources.  ``first_by`` may name something else of a record that decides which of
    equal ones is written in full (the least; ties as above).
    """
    rank = F.lit(0) if first_by is None else first_by
    order = ["first_by", "date", "url", "archive", "offset"]
    first = (read_arc(archives, payloads=False).withColumn("first_by", rank)
             .where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min(F.struct(*order, "record_id")).alias("first")))
    rows = read_arc(archives).join(first.hint("shuffle_hash"), "digest", "left")
    again = F.col("first").isNotNull() & (F.col("first.record_id") != F.col("record_id")) & (
        F.col("payload_bytes") >= min_revisit_bytes)
    kind = F.when(again, "revisit").when(F.col("http"), "response").otherwise("resource")
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))

    def line(name: str, value) -> F.Column:
        return F.concat(F.lit(name + ": "), value, F.lit("\r\n"))

    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("truncated"), line("WARC-Truncated", F.lit("length"))).otherwise(""),
        F.when(F.col("type") == "revisit", F.concat(
            line("WARC-Profile", F.lit(IDENTICAL)), line("WARC-Refers-To", F.col("first.record_id")),
            line("WARC-Refers-To-Target-URI", F.col("first.url")), line("WARC-Refers-To-Date", F.col("first.date"))),
        ).otherwise(""),
        line("Content-Type", F.when(F.col("http"), "application/http; msgtype=response")
             .otherwise("application/octet-stream")),
        line("Content-Length", F.length("block").cast("string")), F.lit("\r\n"))
    return rows.withColumns({"type": kind, "block": block}).select(
        "record_id", "type", F.concat(F.encode(head, "UTF-8"), "block", F.lit(b"\r\n\r\n")).alias("record"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member, without its last byte, which is always 0.

    That byte is the highest of the record's length.  A record long enough for another value gets an empty member behind it.
    """
    for batch in batches:
        packed = [gzip.compress(r, 6, mtime=0) for r in batch["record"].to_pylist()]
        packed = [p if p[-1] == 0 else p + gzip.compress(b"", mtime=0) for p in packed]
        yield pa.RecordBatch.from_arrays([pa.array([p[:-1] for p in packed], pa.binary())], ["member"])


def write_warc(records: DataFrame, path: str, records_per_file: int = 20_000) -> None:
    """Writes WARC records as gzip files, one member a record, so that tools can seek to each.

    Spark's committed text writer copies the bytes as they are and ends each row with the member's last byte, so lost tasks
    leave nothing behind.
    """
    (records.select("record").mapInArrow(_members, "member binary").select(F.col("member").cast("string"))
     .write.option("compression", "none").option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path))


WARC_RECORDS = ("record_id string, type string, url string, refers_to string, payload_digest string, "
                "http_head string, payload_bytes long")
_WARC_NAMES = ["record_id", "type", "url", "refers_to", "payload_digest", "http_head", "payload_bytes"]


def warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named header fields (lower case) and block of each record of an unpacked WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def packed_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """As ``warc_records``, of a gzip file.

    Members are unpacked one by one, which takes much less time than one stream over many small ones.  From a
    member on that is long or doesn't end with a record, the rest is read as a stream.
    """
    data, at = memoryview(content), 0
    while at < len(data):
        if data[at] == 0:  # padding
            at += 1
            continue
        member, block, to = zlib.decompressobj(31), bytearray(), at
        while to < len(data) and not (member.eof or member.unconsumed_tail or len(block) > BATCH_BYTES):
            block += member.decompress(data[to:to + READ_BYTES], BATCH_BYTES)
            to = min(to + READ_BYTES, len(data))
        records = list(warc_records(io.BytesIO(block))) if member.eof and block.endswith(b"\r\n\r\n") else []
        if not member.eof or block and not (records and all(len(b) == int(f["content-length"]) for f, b in records)):
            yield from warc_records(gzip.GzipFile(fileobj=io.BytesIO(data[at:])))
            return
        yield from records
        at = to - len(member.unused_data)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """What the records of gzip WARC files below ``path`` hold, with payload length and digest taken from the payload.

    A revisit has no payload of its own: its digest is the one that it declares, its length null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in packed_records(content.as_py()):
                    head, found, payload = block.partition(b"\r\n\r\n")
                    if not fields["content-type"].startswith("application/http") or not found:
                        head, payload = b"", block
                    revisit = fields["warc-type"] == "revisit"
                    declared = fields["warc-payload-digest"].removeprefix("sha1:")
                    rows.append([fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"],
                                 fields.get("warc-refers-to"), declared if revisit else sha1_base32(payload),
                                 head.decode("utf-8", "replace"), None if revisit else len(payload)])
                columns = [pa.array([r[k] for r in rows], pa.int64() if k == 6 else pa.string()) for k in range(7)]
                yield pa.RecordBatch.from_arrays(columns, _WARC_NAMES)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, WARC_RECORDS)


def with_originals(records: DataFrame) -> DataFrame:
    """Adds to each revisit what the record that it refers to holds: ``original_head`` and its payload length."""
    full = records.where(F.col("type") != "revisit").select(
        F.col("record_id").alias("refers_to"), F.col("http_head").alias("original_head"),
        F.col("payload_bytes").alias("original_bytes"))
    # Only revisits refer to anything, so the other records needn't move.
    again = records.where(F.col("type") == "revisit").join(full, "refers_to", "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes")
    return again.unionByName(records.where(F.col("type") != "revisit").withColumn("original_head", F.lit(None).cast("string")))
