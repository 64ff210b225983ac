"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score.

Each rule has a pattern, a check of the match and words that make it likelier or
less likely when they stand nearby.  Rules of certain form (e-mail and IP
addresses, long card numbers, phone numbers with a country code) always report
their matches; the others need a checksum or a word nearby to reach the limit:

``email``      an address with a dotted host
``ip``         four dotted numbers up to 255
``card``       16 to 19 digits with a valid Luhn digit
``phone``      a plus sign and 8 to 15 digits
``iban``       an account number with a valid mod-97 remainder
``card_short`` 13 to 15 digits with a valid Luhn digit, near a word for cards
``phone_local`` 7 to 12 digits in groups without a plus sign, near a word for telephones

Patterns take runs of digits whole and never start again inside one, so that the
time grows with the length of a text even if it is one long run.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.joins import read_table

#: Score from which a span is reported, and what a word nearby adds or takes.
LIMIT, FOR, AGAINST = 0.5, 0.3, 0.3
#: Code points before and after a match in which words count as near.
NEAR = 50

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile(r"[0-9]")
_DIGIT_RUN = r"[0-9]++(?:[\x20-][0-9]++)*+"


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of those before it."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97_valid(account: str) -> bool:
    """Whether an account number leaves 1 when its first four characters are moved to its end and letters count from 10."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: from each host back over the local part, but not into the address before."""
    before = 0
    for host in _HOST.finditer(text):
        start = host.start()
        while start > before and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < host.start():
            before = host.end()
            yield start, before


def _matches(pattern: str, check: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text) if check(m[0]))


def _digits(low: int, high: int, luhn: bool = False) -> Callable[[str], bool]:
    """Whether a match has so many digits, and a valid check digit if wanted."""

    def check(match: str) -> bool:
        digits = _NOT_DIGIT.sub("", match)
        return low <= len(digits) <= high and (not luhn or luhn_valid(digits))

    return check


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers written in one piece or in groups of four; the longest valid part of a match counts."""
    for match in _ACCOUNT.finditer(text):
        groups = [match.end()] if " " not in match[0] else [match.start() + m.start() for m in re.finditer(" ", match[0])] + [match.end()]
        for end in reversed(groups):
            account = text[match.start() : end].replace(" ", "")
            if 15 <= len(account) <= 34 and mod97_valid(account):
                yield match.start(), end
                break


_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?<![A-Za-z0-9].{4})(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")


@dataclass(frozen=True)
class Rule:
    """``score`` is that of a confirmed match without context; matches of ``certain`` rules are reported whatever their score."""

    kind: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    certain: bool
    likelier: frozenset[str]
    unlikelier: frozenset[str]


def _rules() -> list[Rule]:
    """The rules in the order in which their spans are listed."""
    mail = frozenset("mail email contact write reach".split())
    net = frozenset("ip address host server login client".split())
    version = frozenset("version release section chapter".split())
    card = frozenset("card credit debit visa mastercard amex payment karte tarjeta carte".split())
    article = frozenset("isbn ean serial article order tracking".split())
    phone = frozenset("phone telephone tel call mobile cell fax telefon handy teléfono téléphone".split())
    bank = frozenset("iban bank account konto cuenta compte bic swift transfer".split())
    octets = lambda m: "." in m and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.split("."))
    local = r"(?<![0-9+.)-])(?<![0-9+.)-]\x20)\(?[0-9]{2,5}\)?(?:[\x20/-][0-9]{2,5}){1,4}(?![0-9-])"
    return [
        Rule("email", _emails, 0.9, True, mail, frozenset()),
        Rule("ip", _matches(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?+", octets), 0.7, True, net, version),
        Rule("card", _matches(_DIGIT_RUN, _digits(16, 19, luhn=True)), 0.7, True, card, article),
        Rule("phone", _matches(r"\+[0-9][\x20().0-9-]+[0-9]", _digits(8, 15)), 0.7, True, phone, frozenset()),
        Rule("iban", _accounts, 0.6, False, bank, article),
        Rule("card_short", _matches(_DIGIT_RUN, _digits(13, 15, luhn=True)), 0.3, False, card, article),
        Rule("phone_local", _matches(local, _digits(7, 12)), 0.2, False, phone, article | version),
    ]


RULES = _rules()


def near_words(text: str, start: int, end: int) -> set[str]:
    """Lower-cased words that stand wholly or partly within reach of a match."""
    around = text[max(start - NEAR, 0) : start] + " " + text[end : end + NEAR]
    return {word.lower() for word in _WORD.findall(around)}


def spans_of(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data in a text, by kind in the order of the rules, then by start.

    Places are code points, the end exclusive.  A match of a rule that is not
    certain is left out where it overlaps a span of an earlier rule.
    """
    found: list[tuple[str, int, int, float]] = []
    has_digit = bool(text) and _DIGIT.search(text) is not None
    for rule in RULES if text else ():
        if rule.find is not _emails and not has_digit:
            break
        earlier = sorted((start, end) for _, start, end, _ in found)
        at = 0
        for start, end in rule.find(text):
            if not rule.certain:
                while at < len(earlier) and earlier[at][1] <= start:
                    at += 1
                if at < len(earlier) and earlier[at][0] < end:
                    continue
            words = near_words(text, start, end)
            score = rule.score + FOR * bool(words & rule.likelier) - AGAINST * bool(words & rule.unlikelier)
            if rule.certain or score >= LIMIT:
                found.append((rule.kind, start, end, round(min(score, 1.0), 2)))
    return found


def personal_data(text: Column) -> Column:
    """An array of structs (kind, start, end, score) for each text; empty for a null or empty one."""

    @F.pandas_udf("array<struct<kind string, start int, end int, score double>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "score"), span)) for span in spans_of(text)] for text in texts], dtype=object)

    return find(text)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, scores) for each row of ``docs`` (doc_id, text, ...).

    Spans are written as ``kind:start:end`` with commas between them;
    ``base_sha256`` is the digest of those of the certain rules, ``scores`` has
    the score of each span.  Null and empty texts have no spans.  Rows with null
    or repeated ids are reported like any other, an empty table gives an empty
    result, and further columns are ignored.
    """
    certain = [rule.kind for rule in RULES if rule.certain]
    found = docs.select("doc_id", personal_data(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(certain))
    return found.select("doc_id", *map(count, certain), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), F.col("found.score").alias("scores"))


def run_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every whole text of ``documents``."""
    return personal_data_report(read_table(spark, base_dir, "documents"))
