"""Spelling variants: rare words that are one edit away from a much more frequent one.

Words are counted over all texts.  Then every word generates the words that one
deleted or replaced character makes of it, and looks them up in Bloom filters of
the vocabulary.  An inserted character needs no lookup of its own, as it is a
deleted one seen from the other word, and so is a replacement by a smaller
character.  Only hits leave their task: they are joined with the vocabulary, which
removes what the filters let through by mistake and adds the counts.

There is one filter per word length, and a lookup reads a single 64-bit block of
it.  The filters are broadcast.  If those of the whole vocabulary are larger than
``FILTER_BYTES``, it is dealt into parts by hash, and the words are run against one
part after the other, so that no broadcast grows with the data.

Hashes are sums over places, so that an edit changes a word's hash by one term:
all edits of all words of one length come from a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.context import job_dir
from meridian.llm.joins import read_table
from meridian.llm.shingles import mix
from meridian.operators.numbering import freeze

#: Letters of a word: A-Z, a-z and the letters and signs from U+00C0 to U+00FF.
WORD = "[A-Za-z\\u00C0-\\u00FF]+"
#: Bytes of a filter per word, and of all filters that are broadcast at once.
BYTES_PER_WORD, FILTER_BYTES = 3, 16 << 20
#: Edits that are looked up together.
HELD_EDITS = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_random = np.random.default_rng(13)
#: One random value per code point, and 4,096 masks of six bits each.
_LETTER = _random.integers(1, 2**64, 256, dtype=np.uint64)
_MASKS = np.bitwise_or.reduce(np.uint64(1) << _random.integers(0, 64, (4096, 6), dtype=np.uint64), axis=1)


def word_runs(text: Column) -> Column:
    """All maximal runs of letters in a text, with A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(f"({WORD})"), F.lit(1)), F.array().cast("array<string>"))


def count_words(words: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """(word, n) for all values of the column ``word`` with at least so many code points and occurrences."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest)


def _powers(size: int) -> np.ndarray:
    powers = np.full(size, _BASE, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in the batch, rows of code points) of the words of each length; few rows at a time if they are long."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = int(max(1, HELD_EDITS // max(length, 1) // 8))
        for first in range(0, len(places), step):
            part = places[first : first + step]
            yield part, _letters([texts[k] for k in part])


class LengthFilters:
    """Bloom filters of words, one per length; ``blocks`` has those of all lengths one after the other.

    ``lengths`` maps a length to the place of its first block and their number.
    The filters hold the words whose hash leaves ``part`` when divided by ``parts``.
    """

    def __init__(self, lengths: dict[int, tuple[int, int]], part: int = 0, parts: int = 1):
        self.lengths, self.part, self.parts = lengths, part, parts
        self.blocks = np.zeros(sum(n for _, n in lengths.values()), dtype=np.uint64)

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Block and mask of words of one length, given their scrambled hashes."""
        first, n = self.lengths[length]
        block = (hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)
        return block.astype(np.int64) + first, _MASKS[(hashes & np.uint64(4095)).astype(np.int64)]

    def owned(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(12)) % np.uint64(self.parts) == self.part

    def hits(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Whether words of one length, given by the sums of their letters, may be in the vocabulary."""
        hashes = mix(sums)
        block, mask = self.place(hashes, length)
        found = self.blocks[block] & mask == mask
        return found if self.parts == 1 else found & self.owned(hashes)


def edits_in(filters: LengthFilters, letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, str]]:
    """(row, edit) for each word of one length and each edit of it that the filters know."""
    size, length = letters.shape
    powers, values = _powers(length), _LETTER[letters]
    terms = values * powers
    ends = np.cumsum(terms, axis=1, dtype=np.uint64)
    total = ends[:, -1:]
    if length - 1 in filters.lengths:
        # deleting any of a run of equal letters gives one word, so only the first counts
        first = np.ones(letters.shape, dtype=bool)
        first[:, 1:] = letters[:, 1:] != letters[:, :-1]
        row, at = np.nonzero(first)
        shorter = ends - terms + (total - ends) * np.uint64(_INVERSE)
        found = filters.hits(shorter[row, at], length - 1)
        for r, k in zip(row[found].tolist(), at[found].tolist()):
            yield r, np.delete(letters[r], k).tobytes().decode("latin-1")
    if length in filters.lengths:
        without = total - terms
        for letter in alphabet:
            row, at = np.nonzero(letters < letter)
            if len(row):
                found = filters.hits(without[row, at] + _LETTER[letter] * powers[at], length)
                for r, k in zip(row[found].tolist(), at[found].tolist()):
                    edited = letters[r].copy()
                    edited[k] = letter
                    yield r, edited.tobytes().decode("latin-1")


def _hashed(vocabulary: DataFrame, filters: LengthFilters) -> DataFrame:
    """(block, bits) of the filters' words, put together where they meet."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0)):
                hashes = mix((_LETTER[letters] * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64))
                block, mask = filters.place(hashes[filters.owned(hashes)], letters.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(mask.view(np.int64))], ["block", "bits"])

    return vocabulary.select("word").mapInArrow(place, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n): each pair of words of (word, n) that differ by one edit, once.

    An edit is an inserted, deleted or replaced character.  Words consist of the
    characters of ``WORD``.
    """
    spark = vocabulary.sparkSession
    sizes = vocabulary.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy("length").collect()
    parts = 1 + sum(row.n for row in sizes) * BYTES_PER_WORD // FILTER_BYTES
    lengths, first = {}, 0
    for row in sizes:
        blocks = 1 + row.n * BYTES_PER_WORD // (8 * parts)
        lengths[row.length] = (first, blocks)
        first += blocks
    used = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter != ''").distinct()
    alphabet = np.array(sorted(ord(row.letter) for row in used.collect()), dtype=np.uint8)
    path = job_dir(spark, "word-edits")
    for part in range(parts):
        filters = LengthFilters(lengths, part, parts)
        rows = _hashed(vocabulary, filters).toArrow()
        filters.blocks[rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        sent = spark.sparkContext.broadcast(filters)

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for places, letters in _by_length(batch.column("word")):
                    hits = list(edits_in(sent.value, letters, alphabet))
                    own = batch.take(pa.array(places[[row for row, _ in hits]], pa.int64()))
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array([edit for _, edit in hits], pa.string())], ["word", "n", "edit"])

        vocabulary.select("word", "n").mapInArrow(look_up, "word string, n long, edit string").write.mode("append").parquet(path)
        sent.destroy()
    hits = spark.read.schema("word string, n long, edit string").parquet(path)
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    return hits.join(known, F.col("edit") == F.col("near")).select("word", "n", "near", "near_n")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of (word, form): the last word reached by following forms, which must not run in circles."""
    roots = freeze(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = freeze(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(vocabulary: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``vocabulary`` (word, n).

    ``form`` is the most frequent of the words one edit away, the smallest of
    equals in code-point order, if it is at least ``times`` as frequent; ``root``
    is where following forms ends, the word itself if it has none.  ``n_near`` counts the
    words one edit away.  An empty vocabulary gives an empty result.
    """
    vocabulary = freeze(vocabulary.select("word", "n"))
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    pairs = near_words(vocabulary).select(both.alias("pair")).select("pair.*")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    judged = freeze(pairs.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.when(-F.col("best.less") >= times * F.col("n"), F.struct("best.form", (-F.col("best.less")).alias("form_n"))).alias("found")
    ).select("word", "n_near", "found.form", "found.form_n"))
    roots = follow_forms(judged.where("form is not null"))
    return vocabulary.join(judged, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )


def run_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of seven letters or more in all ``documents``."""
    runs = read_table(spark, base_dir, "documents").select(F.explode(word_runs(F.col("text"))).alias("word"))
    return spelling_variants(count_words(runs))
