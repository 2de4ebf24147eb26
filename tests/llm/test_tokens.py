"""Word-by-word encoding gives the tokenizer's own ids."""

import numpy as np
from tokenizers import Tokenizer

from stockframe.llm.tokens import default_tokenizer, word_encoder


def test_every_letter_before_a_mark():
    letters = [chr(c) for c in range(0x11000) if chr(c).isalpha()]
    texts = [f"a{c}, {c}. b{c} {c}c {c}" for c in letters] + ["İ. क़, É, É.", "x.,y ,, ..", "ab,\x1cc"]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = [coded.ids for coded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    got = [np.frombuffer(raw, "<u4").tolist() for raw in word_encoder(default_tokenizer()).encode(texts)]
    assert [t for t, a, b in zip(texts, want, got) if a != b] == []
