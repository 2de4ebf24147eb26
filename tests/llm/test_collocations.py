"""Phrase counts and scores agree with a brute-force pass over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stockframe.llm.collocations import collocations

SCHEMA = "doc_id long, lang string, text string, n string"


def brute_force(rows, least, top, covered=50):
    found, words, out = defaultdict(Counter), Counter(), []
    for _, lang, text, _ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            tokens = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(tokens)
            for size in (1, 2, 3):
                for i in range(len(tokens) - size + 1):
                    found[lang][tuple(tokens[i : i + size])] += 1
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            longer = [b for q, b in candidates.items() if len(q) > len(p) and p in (q[:2], q[1:])]
            if any(100 * b >= covered * a for b in longer):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def made_up_rows(seed):
    """Texts of few words, so that phrases repeat, with odd blanks, marks, nulls and a very common pair."""
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "É", "é", "new", "york", "city", "x\x00y", "　", "a\x1cb", "\x85"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b"]
    rows = [(0, None, None, "x"), (1, "en", "", None), (2, None, "Solo", None), (3, "en", " ,.!? \n", None)]
    for i in range(60):
        text = "".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.randint(1, 80)))
        rows.append((i, rng.choice(["en", "en", "de", None, "und"]), text, "clash"))
    rows += [(90, "en", "new york " * 300, None)] * 2
    return rows


@pytest.mark.parametrize("seed, options", [(1, {}), (2, {"chunk": 500, "budget": 40}), (3, {"chunk": 90, "budget": 3000}), (4, {"chunk": 1, "budget": 8})])
def test_equals_brute_force(spark, seed, options):
    rows = made_up_rows(seed)
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=3, top=25, **options)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 3, 25)


def test_empty_table_gives_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
