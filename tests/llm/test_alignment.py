"""Token alignment agrees with a plain pass over whole texts. All texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from stockframe.llm import alignment

SCHEMA = "doc_id long, text string, run long, groups string, lang string"
BYTE, PIECE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE, PIECE)]


def ends_of(parts):
    at = 0
    return [at := at + len(part) for part in parts]


def plain_alignment(texts):
    """Groups of every text, cut where both tokenizers end a token."""
    byte_path, piece_path = paths()
    a_tokens, b_tokens = Tokenizer.from_file(byte_path), sentencepiece.SentencePieceProcessor(model_file=piece_path)
    a_tokens.encode_special_tokens = True
    bytes_of, found = alignment._byte_tokens(byte_path), []
    for text in texts:
        groups, whole = [], b" " + (text or "").encode()
        a, b = (a_tokens.encode(f" {text}", add_special_tokens=False).ids, b_tokens.encode(text)) if text else ([], [])
        a_bytes = [bytes_of[i] for i in a]
        assert not text or b"".join(a_bytes) == whole
        names = [b_tokens.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if b_tokens.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        if text and b"".join(b_bytes) == whole:
            a_ends, b_ends = ends_of(a_bytes), ends_of(b_bytes)
            shared = sorted(set(a_ends) & set(b_ends))
            for low, high in zip([0, *shared], shared):
                groups.append(([i for i, e in zip(a, a_ends) if low < e <= high], [i for i, e in zip(b, b_ends) if low < e <= high]))
        found.append(groups)
    return found


def brute_force(rows):
    aligned = plain_alignment([row[1] for row in rows])
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in aligned]
    count = Counter(pair for own in links for pair in set(own))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    out = []
    for row, groups, own in zip(rows, aligned, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        sizes = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(own))
        hits = sum(count[pair] == best[pair[0]] for pair in own)
        out.append((row[0], *sizes, hits, sum(count[p] for p in own), hashlib.sha256(text.encode()).hexdigest() if text else "", text))
    return sorted(out, key=repr)


ODD = [None, "", " ", "  ", "a ", " a", "a  b", "x \n y\n z", "a\tb 　c  d ", "tab\t x", "▁ y", "a▁b", "<|endoftext|> <s> <0x41> </s>", "\x00 a\x1c b\x85 c"]
ODD += ["é é ÅÄ ﬁ ½² ١٢ ⅷ İstanbul", "\U0001f600‍\U0001f600 ok", "don't it's we'll 'S 's", "  " * 40 + "end", "日本語 テキスト です。", "a ᠎ b᠎ c", "\r\n", "x" * 3000]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["stone,", "river", "the", "the", "(quiet)", "lantern-light", "1,234.5", "Übung", "coração", "https://made.up/x?y=1"]
    texts = ODD + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    made = [(i, text, 7, "clash", None) for i, text in enumerate(texts)]
    return made + [made[-1], (None, "no id", 1, None, None)]


@pytest.mark.parametrize("chunk", [10, 200, 10_000])
def test_equals_plain_alignment(spark, rows, chunk, monkeypatch):
    """Many runs or one: the counts over the corpus are the same."""
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    monkeypatch.setattr(alignment, "RUNS_PER_TASK", 4)
    found = alignment.align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(3), *paths(), with_groups=True, chunk=chunk)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(rows)


def test_empty_table(spark):
    found = alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *paths())
    assert found.collect() == [] and "groups" not in found.columns
