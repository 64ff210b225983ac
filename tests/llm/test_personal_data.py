"""Personal data: certain rules against plain patterns, checksums, context words and odd texts.

All addresses, cards, accounts and phone numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from meridian.llm.personal_data import luhn_valid, mod97_valid, personal_data_report, run_personal_data, spans_of

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The certain kinds by one plain pattern each."""
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "ip" and max(map(int, match[0].split("."))) > 255:
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and luhn_valid(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            found.append((kind, *match.span()))
    return found


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    return [span[:3] for span in spans_of(text) if span[0] in PLAIN]


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="a.@-_+%12 0(é", max_size=60))
def test_certain_kinds_equal_plain_patterns(text):
    assert certain_spans(text) == plain_spans(text)


def test_checksums():
    assert luhn_valid("4111111111111111") and not luhn_valid("4111111111111112")
    assert mod97_valid("GB82WEST12345698765432") and not mod97_valid("GB83WEST12345698765432")


def kinds(text: str) -> list[str]:
    return [span[0] for span in spans_of(text)]


def test_checksums_and_words_nearby_decide_on_uncertain_kinds():
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32, thanks") == ["iban"]
    assert kinds("code GB83 WEST 1234 5698 7654 32") == []
    assert kinds("my card 3782 822463 10005") == ["card_short"]
    assert kinds("width 3782 822463 10005") == []
    assert kinds("call 555 123 4567 today") == ["phone_local"]
    assert kinds("lot 555 123 4567 today") == []
    assert kinds("call about order 555 123 4567") == []
    near, far = (next(s[3] for s in spans_of(t)) for t in ("login from 10.1.2.3", "version 10.1.2.3"))
    assert near > far


def test_a_span_of_an_earlier_rule_is_not_reported_again():
    assert kinds("phone +1 (988) 555-2485") == ["phone"]
    assert kinds("card 4111 1111 1111 1111 phone") == ["card"]


def test_one_long_run_takes_time_in_proportion_to_its_length():
    began = time.process_time()
    for text in ("1" * 1_000_000, "a" * 1_000_000, "a@" * 500_000, "1.1." * 100_000):
        spans_of(text)
    assert time.process_time() - began < 20


def test_report_of_odd_rows(spark):
    big = 2**60 + 1
    text = "é mail a@b.example 10.1.2.3 and +49 30 1234567"
    rows = [(big, text, "x"), (None, text, "x"), (3, None, "x"), (3, "", "x"), (3, "", "x"), (-4, "é" * 50_000 + " 4111-1111-1111-1111", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    report = {(r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans, r.base_sha256) for r in personal_data_report(docs).collect()}
    listed, card = "email:7:18,ip:19:27,phone:32:46", "card:50001:50020"
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert report == {(big, 1, 1, 0, 1, listed, digest(listed)), (None, 1, 1, 0, 1, listed, digest(listed)), (3, 0, 0, 0, 0, "", digest("")), (-4, 0, 0, 1, 0, card, digest(card))}
    assert personal_data_report(docs).count() == 6
    assert personal_data_report(docs.limit(0)).collect() == []


def test_every_document_has_its_row(spark, small_dir):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    report = run_personal_data(spark, small_dir).collect()
    assert len(report) == len(docs)
    for r in report:
        plain = [":".join(map(str, s)) for s in plain_spans(docs[r.doc_id])]
        assert r.base_sha256 == hashlib.sha256(",".join(plain).encode()).hexdigest() and set(plain) <= set(r.spans.split(",")) | {""}
