"""ARC to WARC: round trips.  All archives here are made up for the tests."""

import gzip
import io
import random
import zlib

from pyspark.sql import functions as F

from shardfit.llm.arc_to_warc import packed_records, read_warc, sha1_base32, to_warc, warc_records, with_originals, write_warc

V1 = b"filedesc://a.arc 0.0.0.0 20000101000000 text/plain 8\n1 0 test"
V2 = b"filedesc://b.arc 0.0.0.0 20000101000000 text/plain 200 - - 0 b.arc 8\n2 0 test"


def _v1(url, date, block, declared=None):
    return b"\n%s 192.0.2.1 %s text/html %d\n%s" % (url, date, len(block) if declared is None else declared, block)


def _v2(url, date, block):
    return b"\n%s 192.0.2.1 %s text/html 200 - - 0 b.arc %d\n%s" % (url, date, len(block), block)


def _page(body):
    return b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n" + body


def _convert(spark, rows, path, **options):
    frame = spark.createDataFrame(rows, "archive string, content binary, digest string")
    write_warc(to_warc(frame, **options), path)
    return {r.url: r for r in with_originals(read_warc(spark, path)).collect()}


def test_both_versions_and_revisits(spark, out_dir):
    body = b"same \xff\x00\r\n\r\nbody\n"
    rows = [
        ("a", V1 + _v1(b"http://x/ late", b"20010203040506", _page(body)) + _v1(b"dns:x", b"20010101", b"192.0.2.1")
         + b"\nnot a header\n" + _v1(b"http://x/empty", b"20010101000000", b"")
         + _v1(b"http://x/cut", b"20010101000000", _page(b"short"), 999), "clash"),
        ("b", V2 + _v2(b"http://y/early", b"20000203040506", _page(body)), None), ("c", None, None), ("d", b"", None)]
    got = _convert(spark, rows, out_dir + "/w")
    early, late = got["http://y/early"], got["http://x/ late"]
    assert (early.type, late.type, late.refers_to) == ("response", "revisit", early.record_id)
    assert early.payload_bytes == late.payload_bytes == len(body)
    assert early.payload_digest == late.payload_digest == sha1_base32(body)
    assert got["dns:x"].type == "resource" and got["dns:x"].payload_bytes == 9
    assert got["http://x/empty"].payload_bytes == 0 and got["http://x/cut"].payload_bytes == 5
    assert len(got) == 5


def test_small_payloads_are_written_in_full(spark, out_dir):
    rows = [("a", V1 + b"".join(_v1(b"http://x/%d" % i, b"2001010100000%d" % i, _page(b"ab")) for i in range(3)), None)]
    assert {r.type for r in _convert(spark, rows, out_dir + "/w", min_revisit_bytes=3).values()} == {"response"}
    kinds = [r.type for _, r in sorted(_convert(spark, rows, out_dir + "/v", min_revisit_bytes=2).items())]
    assert kinds == ["response", "revisit", "revisit"]


def test_files_are_plain_warc(spark, out_dir):
    rows = [("a", V1 + _v1(b"http://x/", b"20010203040506", _page(b"hello")), None)]
    _convert(spark, rows, out_dir + "/w")
    files = spark.read.format("binaryFile").load(out_dir + "/w").where(F.col("length") > 40).collect()
    (fields, block), = [r for f in files for r in warc_records(gzip.GzipFile(fileobj=io.BytesIO(f.content)))]
    assert fields["warc-date"] == "2001-02-03T04:05:06Z" and block == _page(b"hello")


def test_each_record_is_a_gzip_member(spark, out_dir):
    noise = random.Random(1).randbytes(17 << 20)  # long enough for the highest byte of its length to count
    rows = [("a", V1 + _v1(b"http://x/", b"20010203040506", _page(b"hello")) + _v1(b"http://x/long", b"20010203040506", _page(noise))
             + _v1(b"http://x/2", b"20010203040506", _page(b"more")), None)]
    assert _convert(spark, rows, out_dir + "/w")["http://x/long"].payload_digest == sha1_base32(noise)
    data, found = b"".join(f.content for f in spark.read.format("binaryFile").load(out_dir + "/w").collect()), []
    while data:
        member = zlib.decompressobj(31)
        found += [fields["warc-target-uri"] for fields, _ in warc_records(io.BytesIO(member.decompress(data)))]
        assert member.eof and len(found) == len(set(found))
        data = member.unused_data
    assert sorted(found) == ["http://x/", "http://x/2", "http://x/long"]


def test_members_need_not_hold_one_record_each():
    def record(n):
        return b"WARC/1.1\r\nWARC-Target-URI: http://x/%d\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (n, 4 * n, b"\r\n\r\n" * n)

    records = [record(n) for n in range(1, 6)]
    whole = b"".join(records)
    want = list(warc_records(io.BytesIO(whole)))
    assert len(want) == 5
    cuts = len(records[0]) + len(records[1]) - 8  # within a block, behind an empty line
    for members in (records, [whole], [*records[:2], b"", b"".join(records[2:])], [whole[:cuts], whole[cuts:]], [whole[:20], whole[20:]]):
        assert list(packed_records(b"".join(map(gzip.compress, members)))) == want
        assert list(packed_records(b"\0\0".join(map(gzip.compress, members)) + b"\0")) == want


def test_another_order_of_originals(spark, out_dir):
    rows = [("a", V1 + b"".join(_v1(b"http://x/%d" % i, b"2001010100000%d" % i, _page(b"ab")) for i in range(3)), None)]
    got = _convert(spark, [*rows, rows[0]], out_dir + "/w", first_by=-F.substring("url", -1, 1).cast("int"))
    assert {u: r.type for u, r in got.items()} == {"http://x/0": "revisit", "http://x/1": "revisit", "http://x/2": "response"}


def test_no_archives(spark, out_dir):
    assert _convert(spark, [], out_dir + "/w") == {}
