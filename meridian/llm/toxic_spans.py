"""Toxic spans and document toxicity by a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Words, word beginnings
and word endings that are much more frequent in toxic than in clean documents
serve as evidence, and the words of toxic documents that carry some are taken
as labelled toxic tokens.  A chain with two states (clean, toxic) learns one
weight per piece of evidence and the transitions between neighbours.

To score a text, forward and backward passes give each token's probability of
being toxic.  Runs of likely tokens are the offending spans; the chance that at
least one token is toxic, calibrated on the labelled documents, is the score.
Tokens far from all evidence are clean with near certainty, so the passes only
visit the surroundings of evidence.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.joins import read_table
from meridian.llm.labelled import FIT_ROWS, fit_calibration, held_out, sigmoid, training_rows

_WORD = re.compile(r"[^\W_]+")
#: Tokens on each side of evidence that a chain covers.
MARGIN = 4
#: Evidence must occur in so many toxic documents, and be so many times (as a logarithm) as frequent there.
MIN_DOCS, MIN_LOG_RATIO = 4, 2.0
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def evidence_of(word: str) -> list[str]:
    """The word, its beginnings and its endings, in lower case."""
    word = word.lower()
    return [word, *("^" + word[:k] for k in (3, 4, 5, 6) if len(word) > k), *(word[-k:] + "$" for k in (4, 5, 6) if len(word) > k)]


class _Memory(dict):
    """Remembers what a function returns for a word, up to a number of words."""

    def __init__(self, of):
        super().__init__()
        self.of = of

    def __missing__(self, word):
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found = self.of(word)
        return found


def chains(active: np.ndarray, tokens: int) -> list[tuple[int, int]]:
    """Ranges of tokens around the active ones; ranges that touch are joined."""
    if not len(active):
        return []
    cut = np.flatnonzero(np.diff(active) > 2 * MARGIN) + 1
    first, last = active[np.r_[0, cut]], active[np.r_[cut - 1, len(active) - 1]]
    return list(zip(np.maximum(first - MARGIN, 0).tolist(), np.minimum(last + MARGIN + 1, tokens).tolist()))


def forward_backward(unary: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of chains of equal length.

    ``unary`` (chains, tokens) is the log-odds of state 1 by the token alone,
    ``step`` (2, 2) the weight of going from one state to the next.  Returns the
    probability of state 1 per token and the expected number of each step.
    """
    n, length = unary.shape
    own = np.stack([np.zeros_like(unary), unary], axis=2)
    ahead, behind = np.zeros((length, n, 2)), np.zeros((length, n, 2))
    ahead[0] = own[:, 0]
    for t in range(1, length):
        ahead[t] = np.logaddexp(ahead[t - 1, :, :1] + step[0], ahead[t - 1, :, 1:] + step[1]) + own[:, t]
        ahead[t] -= ahead[t].max(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        after = behind[t + 1] + own[:, t + 1]
        behind[t] = np.logaddexp(after[:, :1] + step[:, 0], after[:, 1:] + step[:, 1])
        behind[t] -= behind[t].max(1, keepdims=True)
    both = ahead + behind
    expected = np.zeros((2, 2))
    if length > 1:
        pair = ahead[:-1, :, :, None] + step + (behind[1:] + own[:, 1:].transpose(1, 0, 2))[:, :, None, :]
        pair = np.exp(pair - pair.max((2, 3), keepdims=True))
        expected = (pair / pair.sum((2, 3), keepdims=True)).sum((0, 1))
    return sigmoid(both[:, :, 1] - both[:, :, 0]).T, expected


@dataclass
class ToxicModel:
    """Evidence weights, transitions and calibration of a fitted chain."""

    weights: dict[str, float]
    bias: float
    step: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(e, 0.0) for e in evidence_of(word))

    def marginals(self, texts: list[str], memory: _Memory) -> list[list[tuple[int, np.ndarray]]]:
        """Per text: (first token, probabilities) of each chain."""
        found: list[list] = [[] for _ in texts]
        by_length = defaultdict(list)
        for i, text in enumerate(texts):
            weight = np.array([memory[w] for w in _WORD.findall(text)])
            for a, b in chains(np.flatnonzero(weight), len(weight)):
                by_length[b - a].append((i, a, weight[a:b] + self.bias))
        for alike in by_length.values():
            chance, _ = forward_backward(np.array([w for _, _, w in alike]), self.step)
            for (i, a, _), p in zip(alike, chance):
                found[i].append((a, p))
        return found

    def evidence(self, chance: list[tuple[int, np.ndarray]]) -> float:
        """Log-odds that at least one token is toxic, between -9 and 9."""
        clean = sum(float(np.log1p(-np.minimum(p, 1 - 1e-12)).sum()) for _, p in chance)
        return float(np.clip(np.log(max(-np.expm1(clean), 1e-9)) - clean, -9, 9))


def _spans(text: str, chance: list[tuple[int, np.ndarray]]) -> tuple[list[int], list[int]]:
    """Character offsets of runs of tokens that are likelier toxic than not."""
    toxic = {a + k for a, p in chance for k in np.flatnonzero(p >= 0.5).tolist()}
    starts, ends, last = [], [], -2
    for k, match in enumerate(_WORD.finditer(text) if toxic else ()):
        if k in toxic:
            if k == last + 1:
                ends[-1] = match.end()
            else:
                starts.append(match.start())
                ends.append(match.end())
            last = k
    return starts, ends


def _count_evidence(rows: DataFrame, known: set[str] | None = None) -> pd.DataFrame:
    """Number of documents per piece of evidence, of all or of known ones."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = _Memory(lambda w: [e for e in evidence_of(w) if known is None or e in known])
        for batch in batches:
            total: Counter = Counter()
            for text in batch["text"]:
                total.update({e for w in set(_WORD.findall(text or "")) for e in memory[w]})
            yield pd.DataFrame({"evidence": list(total), "n": list(total.values())})

    counts = rows.select("text").mapInPandas(count, "evidence string, n long").groupBy("evidence").agg(F.sum("n").alias("n"))
    return (counts.where(F.col("n") >= MIN_DOCS) if known is None else counts).toPandas()


def _fit_chain(sequences: list[list[list[int]]], toxic: np.ndarray, size: int, rounds: int = 120) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, bias and transitions by gradient ascent on the likelihood of the labelled tokens."""
    groups = defaultdict(list)
    for k, sequence in enumerate(sequences):
        groups[len(sequence)].append(k)
    packed, observed = [], np.zeros((2, 2))
    for length, members in groups.items():
        flat = [(r * length + t, e) for r, k in enumerate(members) for t, found in enumerate(sequences[k]) for e in found]
        place, feature = np.array(flat, dtype=np.int64).T
        label = np.zeros(len(members) * length)
        label[place] = np.repeat(toxic[members], length)[place]
        label = label.reshape(-1, length)
        now, then = label[:, :-1].astype(int).ravel(), label[:, 1:].astype(int).ravel()
        np.add.at(observed, (now, then), 1)
        packed.append((label, place, feature))
    # weights of evidence, then the bias, then the transitions
    values = np.concatenate([np.zeros(size), [-2.0], np.zeros(4)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for r in range(1, rounds + 1):
        slope, expected = -0.05 * values, np.zeros((2, 2))
        for label, place, feature in packed:
            unary = np.bincount(place, values[feature], minlength=label.size).reshape(label.shape) + values[size]
            chance, steps = forward_backward(unary, values[size + 1 :].reshape(2, 2))
            wrong = (label - chance).ravel()
            slope[:size] += np.bincount(feature, wrong[place], minlength=size)
            slope[size] += wrong.sum()
            expected += steps
        slope[size + 1 :] += (observed - expected).ravel()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values += 0.1 * (mean / (1 - 0.9**r)) / (np.sqrt(square / (1 - 0.99**r)) + 1e-8)
    return values[:size], float(values[size]), values[size + 1 :].reshape(2, 2)


def train_toxic_spans(docs: DataFrame, labels: DataFrame, column: str = "toxic", limit: int = FIT_ROWS) -> ToxicModel:
    """Fit on about ``limit`` labelled documents.

    Their texts stay on the executors; the driver gets counts of evidence and
    the surroundings of evidence, both bounded by that number.  Without toxic
    or without clean documents every text scores the share of toxic ones.
    """
    rows = training_rows(docs, labels, column, limit).persist()
    sizes = {r["y"]: r["count"] for r in rows.groupBy("y").count().collect()}
    bad, good = sizes.get(1.0, 0), sizes.get(0.0, 0)
    share = float(np.clip(bad / max(bad + good, 1), 1e-6, 1 - 1e-6))
    model = ToxicModel({}, 0.0, np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    found = _count_evidence(rows.where("y = 1")) if bad and good else pd.DataFrame({"evidence": []})
    if len(found):
        clean = _count_evidence(rows.where("y = 0"), set(found["evidence"])).set_index("evidence")["n"]
        ratio = np.log((found["n"] + 0.5) / bad) - np.log((found["evidence"].map(clean).fillna(0) + 0.5) / good)
        found = found[ratio >= MIN_LOG_RATIO].sort_values("evidence")
    if not len(found):
        rows.unpersist()
        return model
    place = {e: k for k, e in enumerate(found["evidence"])}

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = _Memory(lambda w: [place[e] for e in evidence_of(w) if e in place])
        for batch in batches:
            out = []
            for doc_id, text, y in zip(batch["doc_id"], batch["text"], batch["y"]):
                tokens = [memory[w] for w in _WORD.findall(text or "")]
                active = np.flatnonzero([bool(t) for t in tokens])
                out += [(doc_id, a, y, tokens[a:b]) for a, b in chains(active, len(tokens))]
            yield pd.DataFrame(out, columns=["doc_id", "first", "y", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, first long, y double, tokens array<array<int>>"
    local = rows.mapInPandas(surroundings, schema).toPandas().sort_values(["doc_id", "first"], kind="stable")
    sequences = [[list(t) for t in tokens] for tokens in local["tokens"]]
    weights, bias, step = _fit_chain(sequences, local["y"].to_numpy(), len(place))
    model = ToxicModel({e: float(w) for e, w in zip(place, weights) if abs(w) > 1e-4}, bias, step)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = _Memory(model.word_weight)
        for batch in batches:
            chance = model.marginals([t or "" for t in batch["text"]], memory)
            yield pd.DataFrame({"x": [model.evidence(c) for c in chance], "y": batch["y"]})

    seen = rows.mapInPandas(weigh, "x double, y double").groupBy(F.round("x", 2).alias("x"), "y").count().orderBy("x", "y").toPandas()
    rows.unpersist()
    model.slope, model.offset = fit_calibration(np.repeat(seen["x"], seen["count"]).to_numpy(), np.repeat(seen["y"], seen["count"]).to_numpy())
    return model


def toxicity_of_text(model: ToxicModel) -> Column:
    """Struct of score (0 to 1), span_starts and span_ends for the whole text in the column ``text``.

    Spans are character offsets of offending runs of words.  Null, empty and
    wordless texts have no span and the score of a text without evidence.
    """

    @F.pandas_udf("score double, span_starts array<int>, span_ends array<int>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memory = _Memory(model.word_weight)
        for batch in batches:
            texts = [t or "" for t in batch]
            chance = model.marginals(texts, memory)
            spans = [_spans(t, c) for t, c in zip(texts, chance)]
            score = sigmoid(model.slope * np.array([model.evidence(c) for c in chance]) + model.offset)
            yield pd.DataFrame({"score": score, "span_starts": [s for s, _ in spans], "span_ends": [e for _, e in spans]})

    return tag("text")


def tag_documents(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """``docs`` with a column ``toxicity``, which replaces one of that name."""
    return docs.withColumn("toxicity", toxicity_of_text(model))


def run_toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled four fifths that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = train_toxic_spans(docs, read_table(spark, base_dir, "labels"))
    tagged = tag_documents(docs.select("doc_id", "text"), model)
    scored = tagged.select("doc_id", held_out().alias("held_out"), "toxicity.score", "toxicity.span_starts", "toxicity.span_ends")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "span_starts", "span_ends")
