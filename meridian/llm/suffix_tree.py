"""Language-model scores by a probabilistic suffix tree over words.

The tree predicts a word from the words before it.  Its root holds word
frequencies; a deeper state is a context of one to ``DEPTH`` words.  Contexts of
every length are counted, and one is retained if one of the words that follow it
repeatedly is much more frequent there than at the root.  Each position is
scored in its longest retained suffix state: repeated followers by their
discounted share, all others by what is left, dealt out like at the root.  At
the root, absolute discounting moves mass from seen words to one symbol that
stands for all unseen ones, so the probabilities of all words and that symbol
add up to 1 (in a context to a little less, as its repeated followers get no
part of what is left).

Counts of all documents meet by hash in as many buckets as the corpus needs.
Texts are scored in chunks, and each chunk asks the buckets only for what occurs
in it.  A short question first tells which pairs of neighbouring words recur, as
no longer context recurs without them.  Then one question covers the contexts of all lengths before a token, and is
answered by the state of the longest one retained.  Questions and answers are
sorted, packed arrays, which makes a bucket's group a few thousand rows, and a
frequent word or repeated line arrives already summed up by chunk.  Neither
counts nor states pass through the driver.
"""

from __future__ import annotations

import json
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.joins import read_table
from meridian.llm.labelled import held_out
from meridian.llm.shingles import mix, word_hashes
from meridian.operators.numbering import freeze

#: Longest context in words.
DEPTH = 4
#: Log-likelihood ratio against the root that one repeated follower of a retained context must reach.
DIVERGENCE = 10.0
#: What is taken off the count of each word at the root, and of each follower of a context.
ROOT_DISCOUNT, DISCOUNT = 0.75, 0.5
#: Tokens that one bucket and one block hold on average, and tokens that a task gathers before it sends them.
BUCKET_TOKENS, BLOCK_TOKENS, HELD_TOKENS = 1_000_000, 5_000_000, 1_700_000

_END, _START = np.uint64(0x5DEECE66D5DEECE7), np.uint64(0x2545F4914F6CDD1D)
#: Words fall into so many classes, whose frequencies every task knows.
_CLASSES = 4096
#: Kinds of questions and answers: words, followers of frequent words, all contexts, pairs that recur, and totals of the corpus.
_WORD, _PAIR, _BRANCH, _RECURS, _TOTALS = range(5)
#: Bytes that tell the last word of a context from all others, and each further word and the follower from others beside it.
_WIDTHS = (5, 4, *(3,) * (DEPTH - 2), 4)
#: Bits of a follower in a key; the others are those of its context.
_LOW_BITS = 29
_LAST, _LOW = np.uint64((1 << 40) - 1), np.uint64((1 << _LOW_BITS) - 1)
#: Steps of a natural logarithm in which shares are sent.
_STEPS = 1000


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text and of the end after them."""
    return np.append(word_hashes(text), _END)


def before(values: np.ndarray, sizes: np.ndarray, start) -> list[np.ndarray]:
    """What stands one place before each token, two places before it, and so on up to ``DEPTH``, in texts of the given sizes."""
    place = np.arange(len(values)) + np.repeat(np.arange(1, len(sizes) + 1) * DEPTH, sizes)
    padded = np.full(len(values) + DEPTH * len(sizes), start, dtype=values.dtype)
    padded[place] = values
    return [padded[place - back] for back in range(1, DEPTH + 1)]


def _follower_keys(context: np.ndarray, followers: np.ndarray) -> np.ndarray:
    """The hash of a context with its follower below."""
    return context & ~_LOW | followers


def _word_bits(buckets: int) -> int:
    """Bits of a word's hash that tell all words of a corpus apart."""
    return min(64, 48 + buckets.bit_length())


def word_keys(tokens: np.ndarray, buckets: int) -> np.ndarray:
    return tokens >> np.uint64(64 - _word_bits(buckets))


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences, in as few bytes each as the largest needs; the first byte tells how many."""
    steps = np.diff(keys, prepend=np.uint64(0))
    width = max(1, (int(steps.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(packed, dtype=np.uint8)
    steps = np.zeros(((len(raw) - 1) // int(raw[0]), 8), dtype=np.uint8)
    steps[:, : raw[0]] = raw[1:].reshape(len(steps), int(raw[0]))
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _grouped(keys: np.ndarray, bits: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys of so many bits, and which of the sorted ones differ from the one before."""
    room = np.uint64(len(keys).bit_length())
    if bits + int(room) <= 64:  # sorting numbers that end with their place is several times faster than sorting places
        keys = np.sort(keys << room | np.arange(len(keys), dtype=np.uint64))
        order = (keys & (np.uint64(1) << room) - np.uint64(1)).astype(np.int64)
        keys = keys >> room
    else:
        order = np.argsort(keys)
        keys = keys[order]
    return order, np.diff(keys, prepend=~keys[:1]) != 0


def _summed(keys: np.ndarray, counts: np.ndarray, bits: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    order, new = _grouped(keys, bits)
    first = np.flatnonzero(new)
    return keys[order[first]], np.add.reduceat(counts[order], first) if len(first) else counts


def _class_shares(docs: DataFrame) -> tuple[np.ndarray, int, dict[str, int]]:
    """Share of each class of words among all tokens of learnt documents, the number of all tokens, and that of each file larger than a block."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, files = np.zeros((2, _CLASSES), dtype=np.int64), Counter()
        for batch in batches:
            for text, held, file in zip(batch["text"], batch["held_out"], batch["file"]):
                hashes = token_hashes(text)
                counts[int(held)] += np.bincount((hashes % np.uint64(_CLASSES)).astype(np.int64), minlength=_CLASSES)
                files[file] += len(hashes)
        yield pd.DataFrame({"word_class": np.arange(_CLASSES), "file": None, "learnt": counts[0], "held": counts[1]})
        if files:
            yield pd.DataFrame({"word_class": -1, "file": list(files), "learnt": list(files.values()), "held": 0})

    rows = docs.select("text", "held_out", F.input_file_name().alias("file")).mapInPandas(count, "word_class int, file string, learnt long, held long")
    sums = rows.groupBy("word_class", "file").agg(F.sum("learnt").alias("learnt"), F.sum("held").alias("held"))
    local = sums.where((F.col("word_class") >= 0) | (F.col("learnt") > BLOCK_TOKENS)).toPandas()
    large, local = local[local["word_class"] < 0], local[local["word_class"] >= 0]
    share = np.zeros(_CLASSES)
    share[local["word_class"]] = local["learnt"] / max(local["learnt"].sum(), 1)
    return share, int(local["learnt"].sum() + local["held"].sum()), dict(zip(large["file"], large["learnt"].tolist()))


def in_blocks(docs: DataFrame, large: dict[str, int]) -> DataFrame:
    """(doc_id as text, text, held_out, block): texts of one file share a block, as they have much in common; ``large`` files are split by their tokens."""
    parts = docs.sparkSession.createDataFrame([(file, 1 + n // BLOCK_TOKENS) for file, n in large.items()], "file string, parts long")
    named = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", "held_out", F.input_file_name().alias("file")).join(F.broadcast(parts), "file", "left")
    part = F.pmod(F.xxhash64("doc_id", F.length("text")), F.coalesce("parts", F.lit(1)))
    return named.select("doc_id", "text", "held_out", F.xxhash64("file", part).alias("block"))


def _squeezed(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte, the lowest bytes of all first, as the others are mostly 0."""
    return zlib.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _restored(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _bucket(keys: np.ndarray, bits: int, buckets: int) -> np.ndarray:
    """Keys are evenly spread hashes, so equal ranges make equal buckets."""
    return ((keys >> np.uint64(bits - 32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


class Chunk:
    """Texts that are scored together, as their different words and the place of each token among them."""

    def __init__(self, words: bytes, places: bytes, about: bytes):
        self.words = np.frombuffer(words, dtype=np.uint64)
        self.places = _restored(places, "<u4")
        self.ids, self.learnt, sizes = json.loads(zlib.decompress(about))
        self.sizes = np.array(sizes)
        self.tokens = self.words[self.places]
        self.weight = np.repeat(np.array(self.learnt, dtype=np.int64), self.sizes)

    @staticmethod
    def packed(ids: list, texts: list, learnt: list) -> tuple[bytes, bytes, bytes]:
        words, place, uses = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        rank = np.argsort(-uses)
        places = np.empty(len(rank), dtype="<u4")
        places[rank] = np.arange(len(rank))
        return words[rank].tobytes(), _squeezed(places[place]), zlib.compress(json.dumps([ids, learnt, [len(t) for t in texts]]).encode(), 1)

    def pairs(self, bits: int) -> np.ndarray:
        """A short hash of each token with the word before it."""
        return mix(before(self.tokens, self.sizes, _START)[0] * np.uint64(3) + self.tokens) >> np.uint64(64 - bits)


class Branches:
    """The different runs of up to ``DEPTH`` words and their follower in a chunk, sorted so that equal contexts lie together.

    ``recurs`` tells of each token whether it may follow the word before it more
    than once in the learnt documents.  A run ends before a pair that does not,
    as the longer context does not recur either, and such a follower is 0.  Runs
    are cut into ``buckets`` parts by their last word; if that is ``frequent``,
    by their last two.  ``branch`` tells the run of each token.
    """

    def __init__(self, chunk: Chunk, recurs: np.ndarray, frequent: np.ndarray, buckets: int):
        # words are sorted by their place in the chunk's list: 0 where a run has ended, the last one before a text
        hashes = np.concatenate([[np.uint64(0)], chunk.words, [_START]])
        short = np.maximum(hashes & _LOW, np.uint64(1))
        short[0] = 0
        last, *others = before(chunk.places.astype(np.uint64) + np.uint64(1), chunk.sizes, len(hashes) - 1)
        columns, whole = [last], True
        for word, known in zip(others, before(recurs, chunk.sizes, True)):
            whole = known & whole
            columns.append(np.where(whole, word, np.uint64(0)))
        columns.append(np.where(recurs, chunk.places + np.uint64(1), np.uint64(0)))
        self.last, self.own = hashes[last], short[columns[-1]]
        self.often = frequent[self.last % np.uint64(_CLASSES)]
        group = self.last << np.uint64(_LOW_BITS)
        bucket = _bucket(mix(np.where(self.often, group | short[columns[1]], group)), 64, buckets)
        width = len(hashes).bit_length()
        order, new = _grouped(columns[0] << np.uint64(width) | columns[1], 2 * width)
        for column in columns[2:]:  # runs that are equal so far are told apart by one more word
            rank = np.empty(len(order), dtype=np.uint64)
            rank[order] = np.cumsum(new)
            order, new = _grouped(rank << np.uint64(width) | column, len(order).bit_length() + width)
        order = order[np.argsort(bucket[order].astype(np.min_scalar_type(buckets)), kind="stable")]
        bucket = bucket[order]
        self.edges = np.searchsorted(bucket, np.arange(buckets + 1))
        new = np.diff(bucket, prepend=-1) != 0
        self.shared, self.words = np.full(len(order), len(columns), dtype=np.uint8), []
        for column, words in zip(columns, [hashes & _LAST, *[short] * DEPTH]):
            column = column[order]
            new[1:] |= column[1:] != column[:-1]
            self.shared -= new
            self.words.append((np.flatnonzero(new), words[column[new]]))
        self.order, self.first = order, self.words[-1][0]
        self.branch = np.empty(len(order), dtype=np.int64)
        self.branch[order] = np.cumsum(new) - 1

    def packed(self, learnt: np.ndarray) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """(bucket, words, counts in learnt texts, number of leading words shared with the run before) of each bucket.

        A word is left out where it and all before it are those of the previous
        run, and where the run has ended.
        """
        counts = np.add.reduceat(learnt[self.order], self.first)
        shared = self.shared[self.first]
        cuts = [np.searchsorted(at, self.edges) for at, _ in self.words]
        for b in np.flatnonzero(np.diff(self.edges)):
            part = slice(cuts[-1][b], cuts[-1][b + 1])
            raw = []
            for k, ((_, words), cut) in enumerate(zip(self.words, cuts)):
                words = words[cut[b] : cut[b + 1]]
                given = words != 0
                if k:
                    raw.append(np.packbits(given).tobytes())
                raw.append(words[given | (k == 0)].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : _WIDTHS[k]].tobytes())
            yield int(b), b"".join(raw), zlib.compress(_short(counts[part]), 1), zlib.compress(shared[part].tobytes(), 1)


def unpack_branches(words: bytes, counts: bytes, shared: bytes) -> tuple[list[np.ndarray], np.ndarray]:
    """Each run's words, from the last one back, with its follower at the end, and the counts."""
    level, columns, start = np.frombuffer(zlib.decompress(shared), dtype=np.uint8), [], 0
    packed = np.frombuffer(words, dtype=np.uint8)
    for k, width in enumerate(_WIDTHS):
        at = np.cumsum(level <= k)
        given = np.ones(at[-1], dtype=bool)
        if k:
            given = np.unpackbits(packed[start : start + (len(given) + 7) // 8], count=len(given)).astype(bool)
            start += (len(given) + 7) // 8
        raw, size = np.zeros((len(given), 8), dtype=np.uint8), int(given.sum()) * width
        raw[given, :width] = packed[start : start + size].reshape(-1, width)
        start += size
        columns.append(raw.view("<u8").ravel()[at - 1])
    return columns, _long(zlib.decompress(counts), level)


def in_chunks(docs: DataFrame) -> DataFrame:
    """(chunk, words, places, about): the texts of each block, as ``Chunk`` packs them, in as many chunks as memory asks for."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[list, list, list]] = {}
        size, number = 0, count()

        def rows() -> pd.DataFrame:
            found = [Chunk.packed(*texts) for texts in held.values()]
            # with its contents in the name, a chunk never meets answers to other texts if a task is repeated
            names = [zlib.crc32(p, zlib.crc32(w)) << 31 | (TaskContext.get().partitionId() << 12 ^ next(number)) & 0x7FFFFFFF for w, p, _ in found]
            return pd.DataFrame([(name, *row) for name, row in zip(names, found)], columns=["chunk", "words", "places", "about"])

        for batch in batches:
            for block, doc_id, text, out in zip(batch["block"], batch["doc_id"], batch["text"], batch["held_out"]):
                ids, texts, learnt = held.setdefault(block, ([], [], []))
                ids.append(doc_id)
                texts.append(token_hashes(text))
                learnt.append(not out)
                size += len(texts[-1])
                if size >= HELD_TOKENS:
                    yield rows()
                    held, size = {}, 0
        if held:
            yield rows()

    # in a fixed order, texts come into the same chunks whenever they are read
    ordered = docs.select("block", "doc_id", "text", "held_out").sortWithinPartitions("block", "doc_id", F.xxhash64("text"), "held_out")
    return ordered.mapInPandas(pack, "chunk long, words binary, places binary, about binary")


def recurring_pairs(chunks: DataFrame, bits: int, buckets: int) -> DataFrame:
    """(chunk, bucket, recurs): which of a chunk's sorted pairs of words may occur more than once in learnt documents.

    Pairs are compared by hashes of ``bits`` bits, so a few are thought to recur that do not.
    """
    edges = np.array([(b << bits) // buckets for b in range(buckets + 1)], dtype=np.uint64)

    def ask(texts: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for name, *packed in texts[["chunk", "words", "places", "about"]].itertuples(index=False):
            chunk = Chunk(*packed)
            pairs, counts = _summed(chunk.pairs(bits), chunk.weight, bits)
            cuts = np.searchsorted(pairs, edges)
            for b in np.flatnonzero(np.diff(cuts)):
                part = slice(cuts[b], cuts[b + 1])
                rows.append((int(b), name, _squeezed(np.diff(pairs[part], prepend=np.uint64(0))), zlib.compress(np.minimum(counts[part], 2).astype("u1").tobytes(), 1)))
        return pd.DataFrame(rows, columns=["bucket", "chunk", "pairs", "counts"])

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        bucket = int(group["bucket"].iloc[0])
        seen = np.zeros(int(edges[bucket + 1] - edges[bucket]), dtype=np.uint8)
        asked = [(np.cumsum(_restored(p, "<u8"), dtype=np.uint64) - edges[bucket]).astype(np.int64) for p in group["pairs"]]
        for pairs, counts in zip(asked, group["counts"]):
            seen[pairs] = np.minimum(seen[pairs] + np.frombuffer(zlib.decompress(counts), dtype=np.uint8), 2)
        return pd.DataFrame({"chunk": group["chunk"], "bucket": bucket, "recurs": [_squeezed(seen[pairs] > 1) for pairs in asked]})

    asked = chunks.groupBy("chunk").applyInPandas(ask, "bucket int, chunk long, pairs binary, counts binary")
    return asked.groupBy("bucket").applyInPandas(answer, "chunk long, bucket int, recurs binary")


def _ask(chunks: DataFrame, recurring: DataFrame, bits: int, frequent: np.ndarray, buckets: int) -> DataFrame:
    """What occurs in each chunk, by bucket, and which of its tokens recur after the word before them in a bucket of its own.

    A chunk's words and the followers of frequent words are sorted keys with
    their counts in learnt documents; all longer contexts are ``Branches``.
    """

    def ask(texts: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for name, *packed in texts[["chunk", "words", "places", "about"]].itertuples(index=False):
            chunk = Chunk(*packed)
            known = np.concatenate([_restored(r, "?") for r in told.sort_values("bucket")["recurs"]])
            order, new = _grouped(chunk.pairs(bits), bits)
            recurs = np.empty(len(order), dtype=bool)
            recurs[order] = known[np.cumsum(new) - 1]
            rows.append((-1 - (name & 0x3FFFFFFF), name, _RECURS, zlib.compress(np.packbits(recurs).tobytes(), 1), None, None))
            branches = Branches(chunk, recurs, frequent, buckets)
            often, uses = branches.often, np.bincount(chunk.places, chunk.weight, len(chunk.words)).astype(np.int64)
            followers = _follower_keys(mix(branches.last[often]), branches.own[often])
            for kind, keys, counts, size in ((_WORD, word_keys(chunk.words, buckets), uses, _word_bits(buckets)), (_PAIR, followers, chunk.weight[often], 64)):
                keys, counts = _summed(keys, counts)
                cuts = np.searchsorted(_bucket(keys & ~_LOW if kind == _PAIR else keys, size, buckets), np.arange(buckets + 1))
                for b in np.flatnonzero(np.diff(cuts)):
                    part = slice(cuts[b], cuts[b + 1])
                    rows.append((int(b), name, kind, pack_sorted(keys[part]), _short(counts[part]), None))
            rows += [(b, name, _BRANCH, *found) for b, *found in branches.packed(chunk.weight)]
        return pd.DataFrame(rows, columns=["bucket", "chunk", "kind", "keys", "counts", "shared"])

    schema = "bucket int, chunk long, kind int, keys binary, counts binary, shared binary"
    return chunks.groupBy("chunk").cogroup(recurring.groupBy("chunk")).applyInPandas(ask, schema)


def _short(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _long(packed: bytes, keys: np.ndarray) -> np.ndarray:
    return np.frombuffer(packed, dtype=f"<u{max(1, len(packed) // max(1, len(keys)))}").astype(np.int64)


def _merged(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of all questions with the sums of their counts, added up on the way as most keys recur."""
    keys, counts, size = [], [], 0
    for packed, count in zip(part["keys"], part["counts"]):
        keys.append(unpack_sorted(packed))
        counts.append(_long(count, keys[-1]))
        size += len(keys[-1])
        if size >= max(HELD_TOKENS, 2 * len(keys[0])):
            merged = _summed(np.concatenate(keys), np.concatenate(counts))
            keys, counts, size = [merged[0]], [merged[1]], len(merged[0])
    return _summed(np.concatenate(keys), np.concatenate(counts))


def _state_values(keys: np.ndarray, counts: np.ndarray, share: np.ndarray) -> np.ndarray:
    """For each follower of a context: 0 if the context is not retained, else 1 plus the steps of a logarithm.

    It is that of a repeated follower's share; for others, with a minus before
    it, that of what the context leaves to them.
    """
    context = keys >> np.uint64(_LOW_BITS)
    start = np.flatnonzero(np.diff(context, prepend=~context[:1]))
    size = np.diff(np.append(start, len(keys)))
    total = np.maximum(np.repeat(np.add.reduceat(counts, start), size), 1)
    repeated = (counts >= 2) & (keys & _LOW != 0)
    often = np.flatnonzero(repeated)
    gain = np.zeros(len(keys))
    gain[often] = counts[often] * np.log(counts[often] / total[often] / np.maximum(share[keys[often] % np.uint64(_CLASSES)], 1e-9))
    retained = np.repeat(np.maximum.reduceat(gain, start) >= DIVERGENCE, size)
    left = np.repeat(np.add.reduceat(np.where(repeated, DISCOUNT, counts), start), size) / total
    value = np.where(repeated, (counts - DISCOUNT) / total, left)
    told, found = np.flatnonzero(retained), np.zeros(len(keys), dtype="<i2")
    steps = 1 + np.rint(-_STEPS * np.log(np.clip(value[told], 1e-14, 1.0)))
    found[told] = np.where(repeated[told], steps, -steps)
    return found


def _branch_states(part: pd.DataFrame, share: np.ndarray, frequent: np.ndarray) -> Iterator[np.ndarray]:
    """For each chunk's branches: the value of the follower in its longest retained context, or 0.

    Frequent words as contexts of their own are left out, as their followers are in many buckets.
    """
    found = [unpack_branches(*row) for row in zip(part["keys"], part["counts"], part["shared"])]
    columns, counts = [np.concatenate(c) for c in zip(*(c for c, _ in found))], np.concatenate([c for _, c in found])
    sizes = [len(c) for _, c in found]
    del found
    state, context, runs = np.zeros(len(counts), dtype="<i2"), np.zeros(len(counts), dtype=np.uint64), np.arange(len(counts))
    for length in range(1, DEPTH + 1):
        longer = (columns[length - 1][runs] != 0) | (length == 1)
        runs = runs[longer]  # a run that has ended has no longer contexts
        context = mix(context[longer] * np.uint64(3) + columns[length - 1][runs])
        keys = _follower_keys(context, columns[-1][runs])
        order, new = _grouped(keys)
        if not len(order):
            break
        values = _state_values(keys[order[new]], np.add.reduceat(counts[runs[order]], np.flatnonzero(new)), share)[np.cumsum(new) - 1]
        told = values != 0
        if length == 1:
            told &= ~frequent[columns[0][runs[order]] % np.uint64(_CLASSES)]
        state[runs[order[told]]] = values[told]
    yield from np.split(state, np.cumsum(sizes)[:-1])


def _answer(group: pd.DataFrame, share: np.ndarray, frequent: np.ndarray) -> pd.DataFrame:
    """All answers of one bucket, and one row with its totals; what is known of pairs passes through."""
    rows = []
    for kind, part in group.groupby("kind"):
        if kind == _RECURS:
            rows += [(chunk, kind, 0, known, 0, 0) for chunk, known in zip(part["chunk"], part["keys"])]
            continue
        if kind == _BRANCH:
            for chunk, bucket, states in zip(part["chunk"], part["bucket"], _branch_states(part, share, frequent)):
                rows.append((chunk, kind, bucket, _squeezed(states), 0, 0))
            continue
        keys, counts = _merged(part)
        if kind == _WORD:
            rows.append((0, _TOTALS, 0, None, int((counts > 0).sum()), int(counts.sum())))
        else:
            values = _state_values(keys, counts, share)
        told = counts.astype("<i8") if kind == _WORD else values
        for chunk, bucket, packed in zip(part["chunk"], part["bucket"], part["keys"]):
            rows.append((chunk, kind, bucket, _squeezed(told[np.searchsorted(keys, unpack_sorted(packed))]), 0, 0))
    return pd.DataFrame(rows, columns=["chunk", "kind", "bucket", "values", "words", "tokens"])


def _told(found: pd.DataFrame, kind: int, order: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The answer for each of a chunk's keys, which were asked for in this order without repeats."""
    dtype = "<i8" if kind == _WORD else "<i2"
    answers = [np.empty(0, dtype), *(_restored(v, dtype) for v in found[found["kind"] == kind].sort_values("bucket")["values"])]
    each = np.empty(len(order), dtype=dtype)
    each[order] = np.concatenate(answers)[np.cumsum(new) - 1]
    return each


def score_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    ``docs`` has doc_id, text and a boolean held_out; the model learns from rows
    where that is false.  Tokens are the words of a text and one end; null and
    empty texts have only the end.  ``score`` is the log10 probability of the
    text by the tree, ``base_score`` that by word counts with one added to each,
    unseen words included.  Rows with null or repeated ids are scored like any
    other; with nothing to learn from, both scores are 0.  An empty table gives
    an empty result.
    """
    share, tokens, large = _class_shares(docs)
    placed = in_blocks(docs, large)
    buckets = 1 + tokens // BUCKET_TOKENS
    # followers of a very frequent word are counted apart from its longer contexts, which are too many for one bucket
    frequent = (share * tokens > BUCKET_TOKENS / 8) & (buckets > 1)
    bits = tokens.bit_length() + 4
    chunks = in_chunks(placed)
    asked = _ask(chunks, recurring_pairs(chunks, bits, buckets), bits, frequent, buckets)
    schema = "chunk long, kind int, bucket int, values binary, words long, tokens long"
    answers = asked.groupBy("bucket").applyInPandas(lambda g: _answer(g, share, frequent), schema)

    def score(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        """Sums of logarithms per text, to which the totals of the corpus are still to be added, and the totals."""
        rows = []
        for packed in texts[["words", "places", "about"]].itertuples(index=False):
            chunk = Chunk(*packed)
            tokens, sizes = chunk.tokens, chunk.sizes
            seen = _told(found, _WORD, *_grouped(word_keys(chunk.words, buckets)))[chunk.places]
            known = zlib.decompress(found.loc[found["kind"] == _RECURS, "values"].iloc[0])
            branches = Branches(chunk, np.unpackbits(np.frombuffer(known, dtype=np.uint8), count=len(tokens)).astype(bool), frequent, buckets)
            told = found[found["kind"] == _BRANCH].sort_values("bucket")["values"]
            state = np.concatenate([_restored(v, "<i2") for v in told])[branches.branch]
            often = np.flatnonzero(branches.often)
            followers = _told(found, _PAIR, *_grouped(_follower_keys(mix(branches.last[often]), branches.own[often])))
            state[often] = np.where(state[often] == 0, followers, state[often])
            root = np.where((state <= 0) & (seen > 0), seen - ROOT_DISCOUNT, 1.0)
            parts = np.log10(root) - np.maximum(np.abs(state.astype(np.int64)) - 1, 0) / (_STEPS * math.log(10))
            each = (seen > 0, np.log10(seen + 1.0), parts, (state <= 0) & (seen > 0), (state <= 0) & (seen == 0))
            sums = [np.add.reduceat(x.astype(float if x.dtype == float else np.int64), np.cumsum(sizes) - sizes).tolist() for x in each]
            rows += [(*row, None, None) for row in zip(chunk.ids, (not x for x in chunk.learnt), sizes.tolist(), *sums)]
        totals = found[found["kind"] == _TOTALS]
        rows += [(None, None, None, None, None, None, None, None, *t) for t in zip(totals["words"], totals["tokens"])]
        columns = ["doc_id", "held_out", "n_tokens", "n_known", "base", "parts", "known", "new", "words", "tokens"]
        whole = {c: "Int64" for c in ("n_tokens", "n_known", "known", "new", "words", "tokens")}
        return pd.DataFrame(rows, columns=columns, dtype=object).astype({**whole, "base": float, "parts": float})

    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id string, held_out boolean, n_tokens long, n_known long, base double, parts double, known long, new long, words long, tokens long"
    sums = freeze(chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(score, result))
    total = sums.agg(F.coalesce(F.sum("words"), F.lit(0)).alias("words"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens")).first()
    unseen = math.log10(ROOT_DISCOUNT * total.words / total.tokens) if total.tokens else 0.0
    return sums.where("n_tokens is not null").select(
        F.col("doc_id").cast(kind).alias("doc_id"), "held_out", "n_tokens", "n_known", F.lit(total.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(total.tokens + total.words + 1)).alias("base_score"),
        (F.col("parts") - F.col("known") * math.log10(max(total.tokens, 1)) + F.col("new") * unseen).alias("score"),
    )


def run_suffix_tree_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all ``documents``, learnt from six sevenths of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return score_texts(docs.withColumn("held_out", held_out(folds=7, fold=2)))
