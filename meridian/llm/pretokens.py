"""Fast whole-text encoding by remembering the ids of recurring chunks.

A blank between two other characters always starts a new pre-token in
byte-level vocabularies, so a text can be cut there, and each chunk encoded on
its own.  Most chunks recur: their ids are kept as bytes and joined, which
leaves only new chunks to the encoder.  The memory lives as long as the Python
worker.  When it is full, chunks that did not occur since it was last full go.

``encode_together`` does without such a memory: Arrow finds the different chunks
of many texts, and only these become Python strings.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: The pattern that splits texts into pre-tokens for the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: New chunks after which older ones are forgotten; twice as many take about 100 MB.
REMEMBERED = 250_000
#: Chunks of texts that are looked up together.
HELD = 200_000
#: Different chunks or pre-tokens that are Python strings at one time in ``encode_together``.
WORDS = 50_000

_SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
_memories: dict[str, tuple[dict[str, bytes], dict[str, bytes]]] = {}


def _is_word(string: str) -> bool:
    """Whether a string is letters only, with or without a blank before them, which the usual pattern leaves whole."""
    return string.isalpha() or string[:1] == " " and string[1:].isalpha()


class ChunkEncoder:
    """Encodes texts with ``encode_words``, which returns the ids of each of a list of pre-tokens.

    ``name`` tells the memories of different vocabularies apart.
    """

    def __init__(self, name: str, encode_words: Callable[[list[str]], list[list[int]]], pattern: str = SPLIT_PATTERN):
        self.encode_words, self.pattern = encode_words, regex.compile(pattern)
        self.name = f"{name} {pattern}"
        self.known, self.older = _memories.get(self.name, ({}, {}))

    def _encode_strings(self, strings: list[str]) -> dict[str, bytes]:
        """Ids of each of different strings, pre-token by pre-token."""
        words = list(filter(_is_word, strings)) if self.pattern.pattern == SPLIT_PATTERN else []
        split = {string: self.pattern.findall(string) for string in set(strings).difference(words)}
        words += set(chain.from_iterable(split.values())).difference(words)
        ids = {word: array("I", found).tobytes() for word, found in zip(words, self.encode_words(words))}
        for string, found in split.items():
            ids[string] = b"".join([ids[word] for word in found])
        return ids

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, in order; none for a null or empty one.  New chunks of many texts are encoded together."""
        held, size = [], 0
        for text in texts:
            held.append(text.split(" ") if text else [])
            size += len(held[-1])
            if size > HELD:
                yield from self._join(held)
                held, size = [], 0
        yield from self._join(held)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text."""
        return next(self.encode_all([text]))

    def _join(self, split: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
            _memories[self.name] = self.known, self.older
        known = self.known
        for parts in split:
            if parts:  # only the first chunk has no blank before it; no other chunk begins with one
                parts[0] = " " + parts[0]
        new = set().union(*split).difference(known)
        # white space after a blank belongs to a longer run, which must not be cut
        runs = {part for part in new if not part or part[0] != " " and part[0].isspace()}
        if runs:
            for k, parts in enumerate(split):
                if not runs.isdisjoint(parts):
                    split[k] = _SINGLE_BLANK.split(" ".join(parts)[1:])
                    split[k][0] = " " + split[k][0]
            new = set().union(*split).difference(known)
        again = new & self.older.keys()
        known.update((part, self.older[part]) for part in again)
        new = list(new - again)
        strings = [part[1:] if part[0] == " " else " " + part for part in new]
        known.update(zip(new, map(self._encode_strings(strings).__getitem__, strings)))
        for parts in split:
            yield np.frombuffer(b"".join(map(known.__getitem__, parts)), dtype=np.uint32)


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different chunks of all texts, the place of each text's chunks among them, and where each text starts.

    Chunks come with the blank before them, which only the first one of a text lacks.
    """
    split = pc.split_pattern(texts, " ")
    starts = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
    found = split.flatten()
    first, found = found.take(pa.array(starts)), found.dictionary_encode()
    codes = found.indices.to_numpy().copy()
    codes[starts] = len(found.dictionary) + np.arange(len(starts))
    used = np.bincount(codes, minlength=len(found.dictionary) + len(starts)) > 0
    codes = (np.cumsum(used, dtype=np.int32) - 1)[codes]
    names = pa.concat_arrays([pc.binary_join_element_wise("", found.dictionary, " "), first]).filter(pa.array(used))
    # white space after a blank belongs to a longer run, which must not be cut
    next_character = pc.utf8_slice_codeunits(names, 1, 2)
    runs = pc.or_(pc.equal(next_character, ""), pc.utf8_is_space(next_character)).to_numpy(zero_copy_only=False)
    runs[codes[starts]] = False
    inner = runs[codes]
    at, longer = np.flatnonzero(inner), {}
    if len(at):
        gaps = np.flatnonzero(np.diff(at) > 1)
        for start, end in zip(at[np.append(0, gaps + 1)].tolist(), at[np.append(gaps, -1)].tolist()):
            run = "".join(names.take(pa.array(codes[start - 1 : end + 1])).to_pylist())
            codes[start - 1] = longer.setdefault(run, len(names) + len(longer))
        names = pa.concat_arrays([names, pa.array(longer, pa.string())])
        codes, starts = codes[~inner], starts - np.searchsorted(at, starts)
    return names, codes, starts


def encode_together(texts: pa.Array, encode_words: Callable[[list[str]], tuple[array, list[int]]]) -> Iterator[np.ndarray]:
    """Ids of each text, none for a null one, by the usual pattern.

    ``encode_words`` returns the ids of different pre-tokens in one array, and the number of each one's.
    """
    if not len(texts):
        return
    chunks, codes, starts = _chunks(pc.fill_null(texts, ""))
    findall, parts, sizes = regex.compile(SPLIT_PATTERN).findall, [], [0]
    for k in range(0, len(chunks), WORDS):
        split = [[chunk] if _is_word(chunk) else findall(chunk) for chunk in chunks[k : k + WORDS].to_pylist()]
        parts.append(pa.array(chain.from_iterable(split), pa.string()))
        sizes += map(len, split)
    words = pa.concat_arrays(parts).dictionary_encode()
    ids, lengths = array("I"), [0]
    for k in range(0, len(words.dictionary), WORDS):
        found, each = encode_words(words.dictionary[k : k + WORDS].to_pylist())
        ids += found
        lengths += each
    by_word = pa.LargeListArray.from_arrays(np.cumsum(lengths), np.frombuffer(ids, dtype=np.uint32)).take(words.indices)
    by_chunk = pa.LargeListArray.from_arrays(by_word.offsets.to_numpy()[np.cumsum(sizes)], by_word.values)
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(codes)]):
        yield by_chunk.take(pa.array(codes[start:end])).values.to_numpy()
