"""Archives: exact round trips over every split of a file, revisits and odd rows."""

from __future__ import annotations

import gzip
import hashlib
import io

from meridian.llm.warc_archive import decode_record, encode_record, read_archives, records_in_range, run_page_archive, write_archives

#: Made-up pages: long copies, short copies, null and empty ones.
PAGES = [(i, f"http://site/{i} x", "<p>ä" + "same" * 400) for i in (4, 9, 2)] + [(5, None, "short"), (6, "u", "short"), (7, "u", None), (8, "u", "")]
PAGES += [(20 + i, "u", f"{i}" * 3000) for i in range(30)]


def test_any_split_finds_each_record_once():
    nested = encode_record(1, "u", "inner", "0" * 40, None).decode("latin-1")  # a record inside a payload
    records = [encode_record(i, "u", html, "0" * 40, None) for i, _, html in PAGES] + [encode_record(99, "u", nested, "0" * 40, None)]
    file = b"".join(records)
    assert len(gzip.decompress(file)) > len(file)
    offsets = [sum(map(len, records[:i])) for i in range(len(records))]
    for step in (1, 7, 100, 1000, len(file)):
        found = [at for start in range(0, len(file), step) for at, _ in records_in_range(io.BytesIO(file), len(file), start, min(start + step, len(file)))]
        assert found == offsets


def test_round_trip_with_revisits(spark, tmp_out):
    pages = spark.createDataFrame([(*p, 0) for p in PAGES] + [(None, "u", "x" * 2000, 1), (50, "u", "x" * 2000, 1)], "page_id long, url string, html string, keeper int")
    got = read_archives(write_archives(pages, tmp_out), tmp_out, range_bytes=500).collect()
    assert len(got) == len(PAGES) + 2
    by_page = {r.page_id: r for r in got}
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), by_page[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.refers_to == (9 if page_id in (2, 4) else None)
        assert bytes(row.payload) == (payload if row.refers_to is None else b"")
    assert by_page[None].record_type == by_page[50].record_type == "response"
    assert by_page[2].record_type == "revisit"


def test_header_fields_round_trip():
    import zlib

    row = decode_record(zlib.decompress(encode_record(3, "http://a b\n", "text", "ab", 8), 31))
    assert (row["page_id"], row["refers_to"], row["payload_bytes"], row["payload"], row["url"]) == (3, 8, 4, b"", "http://a%20b%0A")


def test_whole_table_and_empty_table(spark, small_dir, tmp_out):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    assert sorted(r.page_id for r in run_page_archive(spark, small_dir).collect()) == sorted(r.page_id for r in pages.select("page_id").collect())
    assert read_archives(write_archives(pages.limit(0), tmp_out), tmp_out).collect() == []


def test_records_of_other_writers(spark, tmp_out):
    """Made-up records without page ids, digests or HTTP lengths, and of types that hold no page."""
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    blocks = [("warcinfo", b"software: x\r\n"), ("response", http + b"a page"), ("request", b"GET / HTTP/1.1\r\n\r\n"), ("revisit", http)]
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:12>\r\nwarc-target-uri: http://site/\r\nContent-Length: {}\r\n\r\n"
    with open(f"{tmp_out}/other.warc.gz", "wb") as file:
        for kind, block in blocks:
            file.write(gzip.compress(head.format(kind, len(block)).encode() + block + b"\r\n\r\n"))
        size = file.tell()
    archives = spark.createDataFrame([(f"{tmp_out}/other.warc.gz", size)], "path string, bytes long")
    rows = read_archives(archives, tmp_out, range_bytes=100)
    assert rows.rdd.getNumPartitions() == -(-size // 100)
    got = sorted((r.record_type, r.page_id, bytes(r.payload), r.payload_bytes, r.payload_digest, r.url) for r in rows.collect())
    digest = lambda payload: hashlib.sha1(payload).hexdigest()
    assert got == [("response", None, b"a page", 6, digest(b"a page"), "http://site/"), ("revisit", None, b"", 0, digest(b""), "http://site/")]
