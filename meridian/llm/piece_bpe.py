"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings with their merge ranks.  The same vocabulary is
written here as a sentencepiece BPE model: every byte becomes one printable
character, every byte string a piece of such characters, and its score is the
negative rank, so that the best-scored merge is the lowest rank.  Normalisation
is the identity.  Texts are split by the vocabulary's pattern, each match is
encoded on its own, and ids are decoded by the inverse mapping.

The model is a short binary message of a public format; only the few fields it
needs are written.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from meridian.llm.batches import text_slices
from meridian.llm.joins import read_table
from meridian.llm.pretokens import SPLIT_PATTERN, ChunkEncoder

#: Byte b is written as the character with this code plus b: letters that no normaliser or splitter treats apart.
_FIRST_CHARACTER = 0x4E00


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes(out) + bytes([value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol-buffers message: an integer, a 32-bit float or a nested message or text."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def as_characters(raw: bytes) -> str:
    """The text in which each byte is one character."""
    return raw.decode("latin-1").translate(_CHARACTERS)


_CHARACTERS = {b: _FIRST_CHARACTER + b for b in range(256)}


def read_ranks(text: str) -> list[bytes]:
    """The byte strings of a rank file, in order of rank; ranks must be 0, 1, 2 and so on."""
    pairs = [line.split() for line in text.splitlines() if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(ranks) != list(range(len(pairs))):
        raise ValueError("ranks must count from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def serialise_model(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of ``vocabulary``; the unknown piece comes last."""
    piece, trainer, normaliser = 1, 2, 3
    text, score, kind = 1, 2, 3
    unknown, model_type, bpe, unknown_id = 2, 3, 2, 40
    parts = [_field(piece, _field(text, as_characters(t).encode()) + _field(score, float(-i))) for i, t in enumerate(vocabulary)]
    parts.append(_field(piece, _field(text, b"<unk>") + _field(score, 0.0) + _field(kind, unknown)))
    no_token = (1 << 64) - 1
    parts.append(_field(trainer, _field(model_type, bpe) + _field(unknown_id, len(vocabulary)) + b"".join(_field(n, no_token) for n in (41, 42, 43))))
    # name; no blank before the text, none removed, none replaced
    parts.append(_field(normaliser, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)))
    return b"".join(parts)


class PieceEncoder:
    """Encodes whole texts to ranks and decodes them."""

    def __init__(self, model: bytes, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.vocabulary = vocabulary
        self.whole = {token: [i] for i, token in enumerate(vocabulary)}
        chunks = ChunkEncoder(hashlib.sha256(model).hexdigest(), self.encode_words, pattern)
        self.encode, self.encode_all = chunks.encode, chunks.encode_all

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each pre-token; one that is itself in the vocabulary is that token, whatever its merges."""
        raw = [word.encode("utf-8", "replace") for word in words]
        ids = [self.whole.get(r) for r in raw]
        rest = [k for k, found in enumerate(ids) if found is None]
        for k, found in zip(rest, self.pieces.encode([as_characters(raw[k]) for k in rest], num_threads=1)):
            ids[k] = found
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.vocabulary.__getitem__, ids.tolist()))


def encode_documents(
    docs: DataFrame,
    ranks: str,
    describe: Callable[[PieceEncoder, np.ndarray], tuple],
    schema: str,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode ``text`` of each row of ``docs`` and add what ``describe(encoder, ids)`` returns.

    ``ranks`` is the text of a rank file, ``schema`` the DDL of the added
    columns.  Other columns are kept as they are; an added column replaces one
    of the same name.  Rows are encoded where they lie, without a shuffle.
    """
    vocabulary = read_ranks(ranks)
    packed = docs.sparkSession.sparkContext.broadcast((serialise_model(vocabulary), vocabulary))
    added = docs.sparkSession.createDataFrame([], schema).schema
    names = {name.lower() for name in added.names}
    kept = [f for f in docs.schema.fields if f.name.lower() not in names]
    carried = [f.name for f in kept]
    through = carried if "text" in carried else [*carried, "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(*packed.value, pattern)
        for part in text_slices(batches):
            rows = [describe(encoder, ids) for ids in encoder.encode_all(part.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([*map(part.column, carried), *map(pa.array, zip(*rows))], [*carried, *added.names])

    schema_out = type(docs.schema)([*kept, *added.fields])
    return docs.select(*through).mapInArrow(encode, schema_out)


def round_trip(encoder: PieceEncoder, ids: np.ndarray) -> tuple[int, str, str]:
    """Number of ids, SHA-256 of the ids as little-endian 32-bit integers, SHA-256 of the decoded bytes."""
    return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()


def read_rank_file(spark: SparkSession, tokenizer_dir: str | None = None) -> str:
    """Text of the 50k byte-level rank file in ``tokenizer_dir`` (default: environment variable TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def run_piece_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every whole text of ``documents``; a null text counts as an empty one."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode_documents(docs, read_rank_file(spark, tokenizer_dir), round_trip, schema).drop("text")
