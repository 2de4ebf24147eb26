"""Token ids of whole texts with a word-level BPE of the tokenizers library."""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Control characters at which str.split() parts words but the tokenizer does not.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"


def default_tokenizer() -> str:
    """The word-level vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_names() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}


class LetterEncoder:
    """The same merges for words of plain letters, many times faster.

    A blank stands for the end of a word, which is a part of the vocabulary's
    last tokens; no word contains one. Only for files whose ids follow the order
    of their merges (``None`` from ``of`` otherwise).
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[i for token, i in ranks.items() if token.endswith(b" ") and len(token) > 1]] = True

    @classmethod
    def of(cls, path: str) -> LetterEncoder | None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        names, end = byte_names(), model.get("end_of_word_suffix") or "</w>"
        merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
        first = len(names) * 2
        if [model["vocab"].get(token) for token in merged] != list(range(first, first + len(merged))):
            return None
        ranks = {}
        for token, i in model["vocab"].items():
            if i < first + len(merged):
                ranks[bytes(names[c] for c in token.removesuffix(end)) + b" " * token.endswith(end)] = i
        return cls(ranks) if len(ranks) == first + len(merged) else None

    @staticmethod
    def takes(word: str) -> bool:
        """Latin letters, which the tokenizer only lower-cases."""
        return word.isalpha() and max(word) < "\u0250" and "\u0130" not in word

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and where each word's ids end."""
        ids = self.merges.encode_to_numpy("".join(f"{word} " for word in words).lower(), disallowed_special=())
        return ids, np.flatnonzero(self.ends[ids]) + 1


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    Only for vocabularies that drop white space and never join words across
    it, as ``word_bpe`` files do: the ids then equal those of the whole text.
    At most about ``max_words`` words are remembered. ``narrow`` asks for ids of
    16 bits, which ``kind`` then names if the vocabulary allows them.
    """

    def __init__(self, path: str, max_words: int = 600_000, narrow: bool = False) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.kind = "<u2" if narrow and self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.letters = LetterEncoder.of(path)
        self.known: dict[str, bytes] = {}

    def _learn_letters(self, new: set[str]) -> set[str]:
        """Learn words of plain letters, alone or before a comma or stop; return the others."""
        takes, known = self.letters.takes, self.known
        whole = [word for word in new if word.isalpha() and (word.isascii() or takes(word))]
        new = new.difference(whole)
        closed = [word for word in new if word[-1] in ".," and takes(word[:-1])]
        ids, ends = self.letters.encode([*whole, *[word[:-1] for word in closed]])
        raw, ends = ids.astype(self.kind).tobytes(), (ends * int(self.kind[-1])).tolist()
        coded = [raw[a:b] for a, b in zip([0, *ends], ends)]
        known.update(zip(whole, coded))
        known.update((word, stem + known[word[-1]]) for word, stem in zip(closed, coded[len(whole) :]))
        return new.difference(closed)

    def _learn(self, words: list[str]) -> None:
        coded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(coded.ids, self.kind)
        raw = ids.tobytes()
        ends = np.searchsorted(np.array(coded.word_ids, np.int64), np.arange(len(words) + 1)) * ids.itemsize
        self.known.update((word, raw[a:b]) for word, a, b in zip(words, ends[:-1].tolist(), ends[1:].tolist()))

    @staticmethod
    def _parts(word: str) -> tuple[str, str]:
        """Word and closing comma or stop, which are separate tokens after a letter; ASCII in lower case."""
        tail = word[-1] if len(word) > 1 and word[-1] in ".," and word[-2].isalpha() else ""
        # A few letters, such as a dotted capital I, end in an accent once the tokenizer has normalised them.
        if tail and not word.isascii() and not unicodedata.normalize("NFC", word[:-1]).lower()[-1].isalpha():
            tail = ""
        stem = word[: len(word) - len(tail)]
        return (stem.lower() if stem.isascii() and "<|" not in stem else stem), tail

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned ids of each text, as ``kind`` says; a null text has none."""
        if len(self.known) > self.max_words:
            self.known.clear()
        split = [self._words(text or "") for text in texts]
        self._learn_new(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _learn_new(self, new: set[str]) -> None:
        known = self.known
        if not known:
            self._learn([".", ","])
        if self.letters:
            new = self._learn_letters(new)
        parts = {word: self._parts(word) for word in new}
        plain = {part for pair in parts.values() for part in pair if part and part not in known}
        if plain:
            self._learn(list(plain))
        for word, (stem, tail) in parts.items():
            known[word] = known[stem] + known[tail] if tail else known[stem]

    @staticmethod
    def _words(text: str) -> list[str]:
        if any(mark in text for mark in _NOT_SPACE):
            return [word for word in text.replace("\n", " ").replace("\t", " ").split(" ") if word]
        return text.split()


@lru_cache(maxsize=1)
def word_encoder(path: str, narrow: bool = False) -> WordEncoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    return WordEncoder(path, narrow=narrow)
