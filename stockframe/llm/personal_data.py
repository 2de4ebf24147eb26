"""Personal data in texts, found without labelled examples.

Strict patterns find e-mail and IP addresses, card and phone numbers. Wider
patterns propose further spans: names, streets, birth dates, bank accounts,
and numbers in national forms or beside other numbers. Labelers (formats, word lists and the words
around a span) each vote for or against a span, or abstain. Expectation
maximisation works out from their agreements how far each can be trusted, and
the probabilities that follow train a classifier on the spans' own features,
which has the last word on everything that the strict patterns did not find.
"""

from __future__ import annotations

import datetime as dt
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stockframe.llm.corpus import read_table, slices
from stockframe.operators.tables import write_table

#: Kinds found by strict patterns; they are always kept.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Wider patterns, whose spans need the classifier's consent. Each starts with the characters that
#: may begin it and looks back from there, which lets the search skip everything else. Cards and phones are here again
#: because the strict patterns take a number and the next one for a single number that is too long.
WIDER = {
    "card_number": r"[0-9](?<![0-9]{2})[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    "phone_number": r"[0-9+(](?<![0-9+(]{2})(?:(?<=\+)[0-9]{1,3}[ .-]?\(?[0-9]{3}|(?<=\()[0-9]{3}|(?<=[0-9])[0-9]{2})\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "ssn": r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "iban": r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "birth_date": r"[0-9](?<![0-9./-][0-9])(?:[0-9]{3}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]?([./-])[0-9]{1,2}\2[12][0-9]{3})(?![0-9])",
    "street": r"[0-9](?<![0-9]{2})[0-9]{0,4} (?:[A-Z][a-z]+ ){1,2}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Way|Court)\b",
    "name": r"[A-Z](?<!\w[A-Z])[a-z]+(?: [A-Z][a-z]+){1,3}\b",
}
KINDS = (*BASE_KINDS, *WIDER)

#: Common given names, in lower case.
GIVEN_NAMES = frozenset(
    "alice anna antonio barbara carlos carmen charles christine claire daniel david elena elizabeth emily emma eric francois "
    "george hans helen isabel jack james jane jean jennifer john jose joseph juan julia karen karl klaus laura linda lucas lucia "
    "maria marie mark martin mary michael miguel nicolas olivia pablo patricia paul peter pierre rachel richard robert sarah "
    "sofia sophie stefan susan thomas william".split()
)
#: Words before a name that look like a part of it.
TITLES = frozenset("Dear Dr Frau Hello Herr Mr Mrs Ms".split())
#: Characters of an account number by country.
IBAN_SIZES = {"AT": 20, "BE": 16, "CH": 21, "DE": 22, "DK": 18, "ES": 24, "FI": 18, "FR": 27, "GB": 22, "IE": 22, "IT": 27, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "SE": 24}
#: Words before a span that speak for its kind.
CUES = {
    "email": "mail contact write reach",
    "ip": "ip address host server",
    "card": "card visa credit payment",
    "phone": "phone call tel mobile fax dial",
    "card_number": "card visa credit payment",
    "phone_number": "phone call tel mobile fax dial",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer",
    "birth_date": "born birth birthday dob",
    "street": "lives address home resides moved",
    "name": "mr mrs ms dr dear name signed patient sincerely",
}
CUES = {kind: frozenset(words.split()) for kind, words in CUES.items()}
#: Words before a span that speak for a product, a reference or a figure.
OTHER_USES = frozenset("version release isbn order invoice part model serial chapter section figure table page room street company".split())

#: Size of the hashed feature space, and about how many spans the classifier learns from at most.
FEATURES, TRAINING_SPANS = 1 << 12, 20_000
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PLUS = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WIDER = {kind: re.compile(pattern) for kind, pattern in WIDER.items()}
_WORD = re.compile(r"[^\W\d_]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; no character is looked at for more than one ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
            done = match.end()
        at = text.find("@", max(done, at + 1))


def _small(part: str) -> bool:
    """A number of at most 255, however many zeros it starts with."""
    part = part.lstrip("0")
    return len(part) < 3 or (len(part) == 3 and part <= "255")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of e-mail and IP addresses, card and phone numbers, in order; kinds by place in ``KINDS``."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _DOTTED.finditer(text) if all(map(_small, m[0].split(".")))]
    for match in _DIGITS.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    found += [(m.start(), 3, m.end()) for m in _PLUS.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _format_vote(kind: str, value: str) -> int:
    """Does the value obey the rules of its kind? Rules that many other numbers obey too can only speak against it."""
    if kind == "ssn":
        return 0 if value[:3] not in ("000", "666") and value[0] != "9" and value[4:6] != "00" and value[7:] != "0000" else -1
    if kind == "iban":
        plain = value.replace(" ", "")
        number = int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4]))
        return 1 if number % 97 == 1 else -1
    if kind == "card_number":
        return 1 if passes_luhn(re.sub("[^0-9]", "", value)) else -1
    if kind == "phone_number" and value[0] != "+":
        area, exchange = re.findall("[0-9]+", value)[:2]
        return 0 if area[0] > "1" and exchange[0] > "1" else -1
    if kind == "birth_date":
        parts = [int(part) for part in re.findall("[0-9]+", value)]
        year, rest = (parts[0], parts[1:]) if parts[0] > 31 else (parts[2], parts[:2])
        return 0 if 1900 <= year <= dt.date.today().year and min(rest) in range(1, 13) and max(rest) in range(1, 32) else -1
    return 0 if kind == "name" else 1


def _list_vote(kind: str, value: str) -> int:
    """Do word lists know a part of the value?"""
    if kind == "name":
        return 1 if value.split(" ")[0].lower() in GIVEN_NAMES else -1
    if kind == "iban":
        return 1 if IBAN_SIZES.get(value[:2]) == len(value.replace(" ", "")) else -1
    return 0


def _votes(kind: str, value: str, before: list[str], near: bool) -> tuple[int, ...]:
    """Votes of all labelers: format, word lists, words before, words of other uses, other personal data nearby."""
    cue = 1 if not CUES[kind].isdisjoint(before) else -1 if kind in ("name", "birth_date", "street") else 0
    return _format_vote(kind, value), _list_vote(kind, value), cue, 0 if OTHER_USES.isdisjoint(before) else -1, int(near)


LABELERS = 5


def _features(kind: str, value: str, before: list[str], after: list[str], votes: tuple[int, ...]) -> list[int]:
    """Hashed features of a span: its shape, its neighbours, and the votes."""
    shape = re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]+", "9", value)))[:20]
    names = [f"kind {kind}", f"shape {kind} {shape}", f"before {kind} {before[-1:]}", f"after {kind} {after[:1]}"]
    names += [f"vote {i} {vote}" for i, vote in enumerate(votes)]
    return [zlib.crc32(name.encode()) % FEATURES for name in names]


def candidate_spans(text: str) -> list[dict]:
    """All spans of ``text`` by start and kind, with their votes as one number and their features."""
    found = strict_spans(text)
    taken = [(start, end) for start, _, end in found]
    reach = np.maximum.accumulate([end for _, end in taken]).tolist() if taken else []
    strict = len(found)
    for number, (kind, pattern) in enumerate(_WIDER.items(), len(BASE_KINDS)):
        for match in pattern.finditer(text):
            start = match.start()
            if kind == "name":
                words = match[0].split(" ")
                if words[0] in TITLES:
                    start += len(words.pop(0)) + 1
                if len(words) < 2:
                    continue
            before = bisect_left(taken, (match.end(), 0)) - 1
            if before < 0 or reach[before] <= start:
                found.append((start, number, match.end()))
    out, ends = [], sorted(end for _, end in taken)
    for place, (start, number, end) in enumerate(found):
        kind, value = KINDS[number], text[start:end]
        before = _WORD.findall(text[max(0, start - 40) : start].lower())
        after = _WORD.findall(text[end : end + 20].lower())
        # A strict span is always near itself.
        near = bisect_left(taken, (end + 80, 0)) - bisect_left(ends, start - 80) > (place < strict)
        votes = _votes(kind, value, before, near)
        code = sum((vote + 1) * 3**i for i, vote in enumerate(votes))
        out.append({"start": start, "kind": number, "end": end, "votes": code, "features": _features(kind, value, before, after, votes)})
    return sorted(out, key=lambda span: (span["start"], span["kind"], span["end"]))


def estimate_reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How likely each pattern of votes (rows of -1, 0, 1) marks personal data, and P(vote | truth) per labeler.

    Expectation maximisation over two classes. It starts from the sum of votes;
    a few imaginary spans on which every labeler is right more often than
    wrong keep a labeler that hardly ever votes from being trusted blindly.
    """
    chance = 1 / (1 + np.exp(-2.0 * patterns.sum(1)))
    prior = np.array([[0.4, 0.5, 0.1], [0.1, 0.5, 0.4]]) * 10
    shown = patterns[:, :, None] == np.array([-1, 0, 1])
    for _ in range(rounds):
        weight = np.stack([1 - chance, chance]) * counts
        table = np.einsum("yp,pjv->yjv", weight, shown) + prior[:, None]
        table /= table.sum(2, keepdims=True)
        share = (weight.sum(1) + 1) / (weight.sum() + 2)
        score = np.log(share)[:, None] + np.einsum("yjv,pjv->yp", np.log(table), shown)
        chance = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return chance, table


def train_classifier(features: np.ndarray, chance: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic regression on hashed features, fitted to probabilities instead of labels."""
    weights, seen = np.zeros(FEATURES), np.zeros(FEATURES) + 1e-8
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-weights[features].sum(1))) - chance
        slope = np.bincount(features.ravel(), np.repeat(error, features.shape[1]), FEATURES) / len(features) + 1e-5 * weights
        seen += slope**2
        weights -= 0.3 * slope / np.sqrt(seen)
    return weights


_SPAN = "struct<start:int,kind:int,end:int,votes:int,features:array<int>>"
_SPAN_TYPE = pa.list_(
    pa.struct([*((name, pa.int32()) for name in ("start", "kind", "end", "votes")), ("features", pa.list_(pa.int32()))])
)


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        spans = [candidate_spans(text or "") for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPAN_TYPE)], ["id", "found"])


def _decide(weights: np.ndarray):
    """Strict spans, and wider ones that are more likely personal data than not."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for spans in batch.column(1).to_pylist():
                kept = []
                for span in spans:
                    score = 1.0 if span["kind"] < len(BASE_KINDS) else float(1 / (1 + np.exp(-weights[span["features"]].sum())))
                    if score > 0.5:
                        kept.append({"kind": KINDS[span["kind"]], "start": span["start"], "end": span["end"], "score": score})
                rows.append(kept)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["id", "spans"])

    return run


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` of personal data: array of (kind, start, end, score), by start, then kind.

    Positions count code points from 0, ends are exclusive. Spans of the strict
    kinds have a score of 1 and are never dropped; the others don't overlap
    them. A null or empty text has no spans. Every row gives one row, also if its id
    repeats or is null; other columns are ignored. The driver gathers one row
    for each pattern of votes and a sample of about ``TRAINING_SPANS`` spans.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    found = documents.select(F.col(id_col).alias("id"), text_col).mapInArrow(_find, f"id {id_type}, found array<{_SPAN}>")
    found = write_table(found, None, "personal-data")
    spans = found.select(F.explode("found").alias("span")).select("span.votes", "span.features")
    rows = spans.groupBy("votes").count().orderBy("votes").collect()
    weights = np.zeros(FEATURES)
    if rows:
        codes = np.array([row.votes for row in rows])
        patterns = codes[:, None] // 3 ** np.arange(LABELERS) % 3 - 1
        chance, _ = estimate_reliabilities(patterns, np.array([row["count"] for row in rows], float))
        share = TRAINING_SPANS / sum(row["count"] for row in rows)
        sample = (spans.sample(share, seed=7) if share < 1 else spans).collect() or spans.limit(1).collect()
        known = dict(zip(codes.tolist(), chance))
        weights = train_classifier(np.array([row.features for row in sample]), np.array([known[row.votes] for row in sample]))
    kept = found.mapInArrow(_decide(weights), f"id {id_type}, spans array<struct<kind:string,start:int,end:int,score:double>>")
    return kept.withColumnRenamed("id", id_col)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of the strict kinds and digests of all positions."""
    found = find_personal_data(read_table(spark, root, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = listed(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS)))
    return found.select("doc_id", *map(counted, BASE_KINDS), F.sha2(strict, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
