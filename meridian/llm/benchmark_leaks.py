"""Benchmark passages in training documents, also with small edits.

If a test item occurs in a text with at most k edits and is cut into k + 1
pieces, at least one piece occurs unchanged: there are not enough edits to touch
them all.  So all pieces of all items go into one search automaton that reads
each text once, and around each piece found, Myers' bit-parallel algorithm
gives the edit distance between the item and the best-fitting stretch of text.
Short items must occur unchanged, as whole words.

Texts and items are compared in lower case with every run of other characters
than letters and digits as one blank.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.joins import read_table

#: One edit is allowed per so many characters of an item.
CHARACTERS_PER_EDIT = 16
#: Shorter items are found as exact copies only, as a few edits make them another text.
SHORTEST = 32
#: Characters of items that one pass over the texts searches for.
BLOCK_CHARACTERS = 4_000_000

_OTHER = re.compile(r"[\W_]+")
#: Letters of scripts that put no blanks between words.
_UNSPACED = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}ー]")


def normalise(text: str | None) -> str:
    return _OTHER.sub(" ", (text or "").lower()).strip()


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """(offset, piece) of ``edits + 1`` pieces of nearly equal length."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether a stretch of normalised text begins and ends where words may."""
    return all(
        at in (0, len(text)) or " " in text[at - 1 : at + 1] or _UNSPACED.search(text, at - 1, at + 1) is not None for at in (start, end)
    )


class Pattern:
    """An item prepared for Myers' algorithm: one bit per character."""

    def __init__(self, item: str):
        self.length, self.places = len(item), {}
        for k, character in enumerate(item):
            self.places[character] = self.places.get(character, 0) | 1 << k

    def distance(self, text: str) -> int:
        """Fewest edits between the item and any stretch of ``text``."""
        every, last = (1 << self.length) - 1, 1 << self.length - 1
        up, down, score = every, 0, self.length
        best = score
        for character in text:
            match = self.places.get(character, 0)
            across = (((match & up) + up) ^ up) | match | down
            raised, lowered = down | ~(across | up) & every, up & across
            if raised & last:
                score += 1
            elif lowered & last:
                score -= 1
                best = min(best, score)
            raised, lowered = raised << 1 & every, lowered << 1 & every
            up, down = lowered | ~(match | down | raised) & every, raised & (match | down)
        return best


class LeakFinder:
    """Finds items (id, normalised text) in normalised texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, text, len(text) // CHARACTERS_PER_EDIT if len(text) >= SHORTEST else 0) for i, text in items if text]
        self.patterns: dict[int, Pattern] = {}
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, edits) in enumerate(self.items):
            for offset, piece in pieces(text, edits):
                places.setdefault(piece, []).append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        if places:
            self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """(item id, edits) of every item that the text holds."""
        if not self.items or not text:
            return []
        tried, best = set(), {}
        for end, (length, found) in self.automaton.iter(text):
            for k, offset in found:
                item, edits = self.items[k][1:]
                start = end + 1 - length - offset
                if not edits:
                    if k not in best and whole_words(text, start, end + 1):
                        best[k] = 0
                    continue
                # neighbouring starts share a window wide enough for all of them
                slot = (k, start // (edits + 1))
                if best.get(k) == 0 or slot in tried:
                    continue
                tried.add(slot)
                if text.startswith(item, max(start, 0)):
                    best[k] = 0
                    continue
                low = slot[1] * (edits + 1)
                if k not in self.patterns:
                    self.patterns[k] = Pattern(item)
                distance = self.patterns[k].distance(text[max(low - edits, 0) : low + len(item) + 2 * edits + 1])
                if distance <= edits:
                    best[k] = min(distance, best.get(k, distance))
        return [(self.items[k][0], edits) for k, edits in sorted(best.items())]


def _searcher(items: list[tuple[int, str]]) -> Column:
    """Column of (item_ids, edits) found in the column ``text``."""

    @F.pandas_udf("item_ids array<long>, edits array<int>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = LeakFinder(items)
        for batch in batches:
            found = [finder.find(normalise(text)) for text in batch]
            yield pd.DataFrame({"item_ids": [[i for i, _ in f] for f in found], "edits": [[e for _, e in f] for f in found]})

    return search("text")


def leaks_in_text(benchmark: DataFrame) -> list[Column]:
    """Columns of (item_ids, edits) of the test items in ``text``, one for each block of items.

    ``benchmark`` has (item_id, text).  A usual benchmark makes one block; each
    further one is another pass over the texts.  Null items and those without
    letters and digits are never found.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    blocks = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        found.append(_searcher(sorted({(int(i), normalise(t)) for i, t in zip(rows["item_id"], rows["text"])})))
    return found


def mark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with a column ``leaks``: array of (item_id, edits) of the test items in its text.

    Null and empty texts hold nothing, and a column named ``leaks`` is replaced.
    No row moves: documents are searched where they lie.
    """
    found = leaks_in_text(benchmark)
    names = [f"__leaks_{k}" for k in range(len(found))]
    zipped = [F.arrays_zip(F.col(f"{n}.item_ids").alias("item_id"), F.col(f"{n}.edits").alias("edits")) for n in names]
    return docs.withColumns(dict(zip(names, found))).withColumn("leaks", F.concat(*zipped)).drop(*names)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item, with their columns as they are."""
    for found in leaks_in_text(benchmark):
        docs = docs.where(F.size(found["item_ids"]) == 0)
    return docs


def run_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of a document and a ``benchmark`` item that it holds, with the number of edits."""
    marked = mark_leaks(read_table(spark, base_dir, "documents").select("doc_id", "text"), read_table(spark, base_dir, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")
