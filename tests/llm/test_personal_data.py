"""Personal data search. All names, numbers and addresses here are made up for the tests."""

import hashlib
import random
import re
import time

import numpy as np
import pytest

from stockframe.llm import personal_data as pd_

SCHEMA = "doc_id long, text string, spans string, found string, id long"
CARD = "4111 1111 1111 1111"


def plain_spans(text):
    """The strict kinds by their plain patterns, without any care for speed."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c in "0123456789"]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.findall("[0-9]", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(11)
    pieces = ["a@b.co", "@", "x", ".", "-", " ", "+", "1", "25", "256", "000255", "10.0.0.1", CARD, "4111111111111111", "+1 (017) 555-7713", "é", "٣", "(", ")", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))
        assert pd_.strict_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("unit", ["1", "a@", "a", "1.", "+1 ", "1 ", "Aa ", "a.b@c", "1-", "(", "AB12 "])
def test_long_texts_take_time_in_proportion(unit):
    def seconds(size):
        start = time.perf_counter()
        pd_.candidate_spans(unit * (size // len(unit)))
        return time.perf_counter() - start

    seconds(1_000)
    assert seconds(400_000) < 4 * seconds(200_000) + 0.2


def test_labelers_are_weighed_by_their_agreement():
    """Three labelers are right in 90, 80 and 55 percent of 20,000 cases; estimates come close."""
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.3
    right = np.array([0.9, 0.8, 0.55])
    votes = np.where((rng.random((20_000, 3)) < right) == truth[:, None], 1, -1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    chance, table = pd_.estimate_reliabilities(patterns, counts.astype(float), 300)
    assert np.abs(table[1, :, 2] - right).max() < 0.06
    which = {tuple(p): c for p, c in zip(patterns.tolist(), chance)}
    guessed = np.array([which[tuple(v)] > 0.5 for v in votes.tolist()])
    assert (guessed == truth).mean() > 0.88


def test_odd_rows_and_wider_kinds(spark):
    rows = [
        (0, None), (1, ""), (2, f"Pay by card {CARD} or write to jo@mail.example.com"), (2, "the same id"), (None, "call +1 (017) 555-7713"),
        (3, "Dear Maria Lopez, your social security number 219-09-9999 is on file. Call 212 555 0199 or mail maria@example.com."),
        (4, "Send it to my bank account, IBAN GB82 WEST 1234 5698 7654 32, before Monday."),
        (5, "Blue Widget version 219-09-9999 and Red Apple Pie, chapter 2001-02-03, section 10.20.30.400"),
    ]
    rows.append((6, f"+1 (605) 555-9305 {CARD.replace(' ', '')} and 4111111111111112 too"))
    rows += [(10 + i, f"Green Meadow {i} and Quiet River Stone were painted on 2019-0{i % 9 + 1}-11") for i in range(60)]
    rows += [(100 + i, f"write to user{i}@mail.example.com or call +1 (300) 555-01{i:02d}") for i in range(60)]
    documents = spark.createDataFrame([(i, text, "x", "y", 9) for i, text in rows], SCHEMA)
    found = pd_.find_personal_data(documents).collect()
    assert len(found) == len(rows)
    texts = {row[0]: row[1] for row in rows if row[0] != 2}
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in found if r.doc_id in texts}
    assert got[0] == got[1] == got[5] == [] and not any(got[10 + i] for i in range(60))
    assert got[None] == [("phone", "+1 (017) 555-7713")]
    assert got[3] == [
        ("name", "Maria Lopez"), ("ssn", "219-09-9999"), ("phone_number", "212 555 0199"), ("email", "maria@example.com")
    ]
    assert got[4] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert got[6] == [("phone_number", "+1 (605) 555-9305"), ("card_number", CARD.replace(" ", ""))]
    assert all(len(got[100 + i]) == 2 for i in range(60))


def test_digests_of_a_table(spark, tmp_path):
    text = f"a@b.co {CARD}"
    spark.createDataFrame([(1, text, "", "", 0), (2, None, "", "", 0)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {row.doc_id: row for row in pd_.document_personal_data(spark, str(tmp_path)).collect()}
    listed = "email:0:6,card:7:26"
    assert tuple(rows[1]) == (1, 1, 0, 1, 0, hashlib.sha256(listed.encode()).hexdigest(), listed)
    assert tuple(rows[2]) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_no_rows(spark):
    assert pd_.find_personal_data(spark.createDataFrame([], SCHEMA)).collect() == []
