"""Token ids on disk, packed into the fewest bits that the vocabulary needs.

Texts are encoded, each document is closed by an end id, and the ids are
written in ascending order of ``doc_id``.  The files are Parquet tables with one
row per block of about ``BLOCK_IDS`` ids; a block holds whole documents:

``shard, first``   place of the block: ids before it inside its shard
``n_ids, width``   number of ids, and bits per id
``packed``         the ids, most significant bit first, without gaps
``doc_ids, sizes`` the documents in it and their numbers of ids

Because every id has the same width, id k of a block starts at bit k * width:
any slice is unpacked by a few array operations without reading what is before
it.  Spark's own writer commits the files, so a lost executor leaves no trace.
"""

from __future__ import annotations

import codecs
import json
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meridian.context import job_dir
from meridian.llm.batches import text_slices
from meridian.llm.joins import read_table
from meridian.llm.pretokens import encode_together

#: A block is closed after the document that brings it to so many ids.
BLOCK_IDS = 1 << 16
#: Bytes of text that are encoded together; the more, the more of their words recur.
TOGETHER_BYTES = 16 << 20


def pack(ids: np.ndarray, width: int) -> bytes:
    """The low ``width`` bits of each id, one after the other."""
    raw = np.ascontiguousarray(ids, dtype=">u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return raw[:, 4 - width // 8 :].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1)[:, 32 - width :]).tobytes()


def unpack(packed: bytes, width: int, first: int, count: int) -> np.ndarray:
    """Ids ``first`` to ``first + count`` of a packed block; only their own bytes are touched."""
    start, end = first * width, (first + count) * width
    raw = np.frombuffer(packed, dtype=np.uint8)[start // 8 : (end + 7) // 8]
    if width % 8 == 0:
        wide = np.zeros((count, 4), dtype=np.uint8)
        wide[:, 4 - width // 8 :] = raw.reshape(count, -1)
    else:
        bits = np.zeros((count, 32), dtype=np.uint8)
        bits[:, 32 - width :] = np.unpackbits(raw)[start % 8 : start % 8 + count * width].reshape(count, width)
        wide = np.packbits(bits, axis=1)
    return wide.view(">u4").ravel().astype(np.uint32)


def _byte_characters() -> str:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


def as_characters(words: list[str]) -> list[str]:
    """Each word as byte-level vocabularies write it, one character for each of its bytes."""
    characters = _byte_characters()
    raw = b"\xff".join(map(str.encode, words))  # a byte that is in no text
    return codecs.charmap_decode(raw, "strict", characters)[0].split(characters[0xFF]) if words else []


def write_packed(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) with a byte-level tokenizer given as its JSON text, and write them to ``path``.

    Null texts count as empty ones, rows with a null id come first, and rows
    that repeat an id follow each other.  The string of an added token in a text
    becomes that token's id.
    """
    size = Tokenizer.from_str(tokenizer).get_vocab_size(with_added_tokens=True)
    width = max(1, (size - 1).bit_length())
    added = [token["content"] for token in json.loads(tokenizer).get("added_tokens") or []]

    layout = pa.schema([
        ("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()),
        ("packed", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        whole = Tokenizer.from_str(tokenizer)
        merge = whole.model.tokenize

        def encode_words(words: list[str]) -> tuple[array, list[int]]:
            ids, sizes = array("I"), []
            for word in as_characters(words):
                found = merge(word)
                ids.extend([token.id for token in found])
                sizes.append(len(found))
            return ids, sizes

        shard, first, held, end = TaskContext.get().partitionId(), 0, [], np.array([end_id], dtype=np.uint32)

        def block() -> pa.RecordBatch:
            ids = np.concatenate([part for _, part in held])
            row = (shard, first, len(ids), width, pack(ids, width), [d for d, _ in held], [len(part) for _, part in held])
            return pa.RecordBatch.from_pylist([dict(zip(layout.names, row))], layout)

        waiting = 0
        for part in text_slices(batches, limit=TOGETHER_BYTES):
            texts = part.column("text")
            # merges know no added tokens, so the few texts with one go through the whole tokenizer
            special = np.zeros(len(texts), dtype=bool)
            for token in added:
                special |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
            plain = encode_together(texts, encode_words)
            for k, (doc_id, ids) in enumerate(zip(part.column("doc_id").to_pylist(), plain)):
                if special[k]:
                    ids = np.array(whole.encode(texts[k].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
                held.append((doc_id, np.concatenate([ids, end])))
                waiting += len(held[-1][1])
                if waiting >= BLOCK_IDS:
                    yield block()
                    first, held, waiting = first + waiting, [], 0
        if held:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "shard int, first long, n_ids long, width int, packed binary, doc_ids array<long>, sizes array<long>"
    ordered.mapInArrow(encode, schema).write.parquet(path)


def packed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a packed folder with ``start``, the ids of all documents before each.

    Only one row per shard is summed up in order; a shard is what one task wrote.
    """
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shards.select("shard", F.coalesce(before, F.lit(0)).alias("offset"))
    return blocks.join(F.broadcast(offsets), "shard").withColumn("start", F.col("offset") + F.col("first")).drop("offset")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, from the files alone."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, n, width, packed, doc_ids, sizes = (batch.column(c)[k].as_py() for c in ("start", "n_ids", "width", "packed", "doc_ids", "sizes"))
                ids, ends = unpack(packed, width, 0, n).astype("<u4"), np.cumsum(sizes)
                checks = [zlib.crc32(ids[end - size : end].tobytes()) for size, end in zip(sizes, ends)]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(start + ends - sizes), pa.array(sizes), pa.array(checks)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return packed_blocks(spark, path).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_window(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of the whole collection, for example one training sequence."""
    blocks = packed_blocks(spark, path).where((F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start))
    parts = []
    for row in blocks.orderBy("start").select("start", "n_ids", "width", "packed").collect():
        first = max(start - row.start, 0)
        parts.append(unpack(row.packed, row.width, first, min(row.n_ids, start + count - row.start) - first))
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint32)


def run_packed_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` in packed form and describe each document from the files."""
    path = out_dir or job_dir(spark, "packed-tokens")
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        write_packed(read_table(spark, base_dir, "documents"), file.read(), path)
    return read_documents(spark, path)
