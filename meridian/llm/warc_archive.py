"""WARC archives of web pages: a writer with revisit records and a splittable reader.

Each record is a gzip member of its own, as is usual for WARC files.  That makes
the files splittable although gzip is not: a reading task gets a byte range,
looks for the gzip signature in it, and takes a place for the start of a record
only if decoding from there gives a WARC header and a whole member with another
member or the end of the file behind it.  A task owns the records that start
inside its range, and reads on past the end of the range to finish the last.

Files are opened through Arrow's file systems, which know local and shared
folders, HDFS and the object stores.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.context import job_dir
from meridian.llm.batches import SLICE_BYTES, text_slices
from meridian.llm.joins import narrow_join, read_table
from meridian.operators.numbering import freeze

#: Payloads from this size on are stored once; further records of the same payload refer to the first.
REVISIT_BYTES = 1000
#: Bytes of an archive that one task searches for records, and bytes read at a time.
RANGE_BYTES, READ_BYTES = 32 << 20, 1 << 20
#: Tasks that read at most; each then takes several ranges.
READ_TASKS = 10_000

_SIGNATURE = b"\x1f\x8b\x08"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def encode_record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member: a response, or a revisit if ``refers_to`` names the page that has the payload."""
    payload = (html or "").encode("utf-8", "replace")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>"]
    lines += ["WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode("utf-8", "replace")
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(raw: bytes) -> dict | None:
    """Page id, payload, digest, type and reference of a decoded response or revisit; None for other records.

    Records of other writers have no page id, and maybe no digest, which is then
    worked out from the payload.  The size is that of the full payload: a
    revisit states it in its HTTP header, if at all.
    """
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    page, other = (re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, "")) for name in ("warc-record-id", "warc-refers-to"))
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", http) if kind == "revisit" else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return {
        "page_id": int(page[1]) if page else None, "url": fields.get("warc-target-uri"), "payload": payload,
        "payload_bytes": int(stated[1]) if stated else len(payload), "payload_digest": digest or hashlib.sha1(payload).hexdigest(),
        "record_type": kind, "refers_to": int(other[1]) if other else None,
    }


def records_in_range(file, size: int, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(offset, decoded record) of all records of an open file that start in ``start`` to ``end``."""
    window, origin = b"", start  # the bytes held, and where they lie in the file

    def more() -> bool:
        nonlocal window
        file.seek(origin + len(window))
        got = file.read(min(READ_BYTES, size - origin - len(window)))
        window += got
        return bool(got)

    at = start
    while at < end:
        if at > origin:
            window, origin = window[at - origin :], at
        found = window.find(_SIGNATURE)
        if found < 0:
            at = max(at, origin + len(window) - len(_SIGNATURE) + 1)
            if not more():
                return
            continue
        at = origin + found
        if at >= end:
            return
        window, origin = window[found:], at
        member = _member(lambda n: window[n:] if len(window) > n or more() else b"")
        if member is None:
            at += 1
            window, origin = window[1:], at
            continue
        raw, length = member
        while len(window) < length + len(_SIGNATURE) and more():
            pass
        after = window[length : length + len(_SIGNATURE)]
        if after and after != _SIGNATURE:
            at += 1
            continue
        yield at, raw
        at += length


def _member(read) -> tuple[bytes, int] | None:
    """Decode a gzip member with a WARC record; ``read(n)`` gives the bytes from n on, or none at the end."""
    unpacker, out, used = zlib.decompressobj(31), [], 0
    checked = 0
    try:
        while not unpacker.eof:
            raw = read(used)
            if not raw:
                return None
            out.append(unpacker.decompress(raw))
            used += len(raw) - len(unpacker.unused_data)
            if checked < 5:
                begin = b"".join(out)[:5]
                checked = len(begin)
                if not b"WARC/".startswith(begin):
                    return None
    except zlib.error:
        return None
    return b"".join(out), used


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to ``folder``, one archive per task; returns (path, bytes).

    Among pages with equal payloads of at least ``REVISIT_BYTES`` the one with
    the largest id keeps the payload, and the others refer to it.  Null html
    counts as an empty payload.  A page with a null id is always a response.  A
    task that is run again replaces its own file.
    """
    html = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"))
    large = marked.where((F.octet_length(html) >= REVISIT_BYTES) & F.col("page_id").isNotNull())
    kept = freeze(large.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/pages-{task.partitionId():06d}.warc.gz"
        partial, size = f"{name}.{task.taskAttemptId()}.partial", 0
        store.create_dir(root)
        with store.open_output_stream(partial, compression=None) as file:
            for part in text_slices(batches, "html"):
                for page, url, text, digest, keeper in zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "keeper"))):
                    size += file.write(encode_record(page, url, text, digest, None if page is None or keeper == page else keeper))
        store.move(partial, name)
        yield pa.RecordBatch.from_pydict({"path": [name], "bytes": [size]})

    return freeze(narrow_join(marked, kept, "digest", "left").mapInArrow(write, "path string, bytes long"))


def read_archives(archives: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Responses and revisits of the archives in (path, bytes), read by byte ranges from the store of ``folder``.

    Each range is read by a task of its own, up to ``READ_TASKS`` tasks.
    """
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes)))
    ranges = archives.where("bytes > 0").select("path", "bytes", starts.alias("start"))
    layout = pa.schema([
        ("path", pa.string()), ("offset", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path, size, start in (tuple(row.values()) for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(path) as file:
                rows, held = [], 0
                for offset, raw in records_in_range(file, size, start, min(start + range_bytes, size)):
                    if (record := decode_record(raw)) is not None:
                        rows.append({"path": path, "offset": offset, **record})
                        held += len(raw)
                    if held >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, layout)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, layout)

    schema = "path string, offset long, page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    tasks = min(max(ranges.count(), 1), READ_TASKS)
    return ranges.repartition(tasks).mapInArrow(read, schema)


def run_page_archive(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all ``pages`` and describe each record as read back from the archives."""
    folder = out_dir or job_dir(spark, "page-archive")
    archives = write_archives(read_table(spark, base_dir, "pages"), folder)
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
