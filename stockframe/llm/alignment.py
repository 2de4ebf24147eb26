"""How two tokenizers cut the same texts, and which of their tokens go together.

Tokens are aligned where both tokenizers end one; the tokens between two such
places form a group and are linked with each other. How often two ids are linked
anywhere is counted outside memory: each task writes its links as compressed
sorted runs, one for each share of the first tokenizer's ids. Merging the runs of
a share gives the counts in the order of those ids, so an id's best partner is
known as soon as its links have passed. The counts then run over the same
records once more and add up to each document's part.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from stockframe.functions.channels import UNICODE_WHITESPACE
from stockframe.llm.corpus import read_table, slices
from stockframe.llm.tokens import byte_names
from stockframe.operators.tables import write_table

#: Words and documents that a task aligns at once, and words whose alignment it remembers.
CHUNK_WORDS, CHUNK_DOCS, KNOWN_WORDS = 1_000_000, 1 << 16, 500_000
#: Shares of the ids, runs merged at once, and runs that one task adds up.
PARTS, FAN_IN, RUNS_PER_TASK = 16, 64, 64
#: How byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANKS_BEFORE_SPACE = [mark + " " for mark in UNICODE_WHITESPACE + "᠎"]


def _byte_tokens(path: str) -> list[bytes]:
    """The bytes of each token of a byte-level BPE file, in the order of ids."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    byte_of = byte_names()
    merged = ("".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"])
    tokens = sorted((i, token) for token, i in model["vocab"].items() if all(c in byte_of for c in token))[: 256 + len(model["merges"])]
    if [token for _, token in tokens[256:]] != list(merged) or [i for i, _ in tokens] != list(range(len(tokens))):
        raise ValueError(f"ids of {path} do not follow the order of its merges")
    return [bytes(map(byte_of.__getitem__, token)) for _, token in tokens]


class Aligner:
    """Aligns texts word by word and remembers the words it has seen.

    Neither tokenizer joins anything over a blank that follows a visible
    character, so both end a token there and words can be aligned alone.
    """

    def __init__(self, byte_path: str, piece_path: str) -> None:
        tokens = _byte_tokens(byte_path)
        self.bytes = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        size = self.pieces.vocab_size()
        names = [self.pieces.id_to_piece(i) for i in range(size)]
        self.piece_bytes = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.byte_sizes, self.piece_sizes = (np.array([len(t) for t in all_], np.int64) for all_ in (tokens, self.piece_bytes))
        self.width = size
        numbers = [str(i) for i in range(max(size, len(tokens)))]
        self.texts = np.array([number + mark for mark in ",|;" for number in numbers], object)
        self.text_sizes = np.array([len(text) for text in self.texts], np.int64)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.good = np.zeros(0, bool)
        #: Per word: tokens of either side, groups, links.
        self.numbers = np.zeros((4, 0), np.int64)
        self.links = np.zeros(0, np.int64)

    @staticmethod
    def words(text: str) -> list[str]:
        """``text`` cut before blanks that follow a visible character; the blank itself is left out."""
        words = text.split(" ")
        if "" not in words and not any(pair in text for pair in _BLANKS_BEFORE_SPACE):
            return words
        joined = words[:1]
        for word in words[1:]:
            if word and joined[-1] and joined[-1][-1] not in UNICODE_WHITESPACE + "᠎":
                joined.append(word)
            else:
                joined[-1] += " " + word
        return joined

    def learn(self, words: list[str]) -> None:
        """Align words that are not known yet."""
        # Words that end in white space would run into the next one.
        words = sorted(words, key=lambda word: word[-1:].isspace() or word.endswith("᠎"))
        raw = [b" " + word.encode() for word in words]
        coded = self.pieces.encode(words, num_threads=1)
        good = [b"".join(map(self.piece_bytes.__getitem__, ids)) == text for ids, text in zip(coded, raw)]
        fine = [word for word, ok in zip(words, good) if ok]
        ends = [i for i, word in enumerate(fine) if word[-1:].isspace() or word.endswith("᠎")]
        first = ends[0] if ends else len(fine)
        texts = ["".join(f" {word}" for word in fine[:first]), *(f" {word}" for word in fine[first:])]
        a = np.concatenate([self.bytes.encode_to_numpy(text, disallowed_special=()) for text in texts]).astype(np.int64)
        b = np.fromiter((i for ids, ok in zip(coded, good) if ok for i in ids), np.int64)
        numbers, groups, links = self._align(a, b, np.array([len(text) for text, ok in zip(raw, good) if ok], np.int64))
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        named = iter(groups)
        self.groups += [next(named) if ok else "" for ok in good]
        every = np.zeros((4, len(words)), np.int64)
        every[:, np.array(good, bool)] = numbers
        self.numbers = np.concatenate([self.numbers, every], axis=1)
        self.good = np.concatenate([self.good, np.array(good, bool)])
        self.links = np.concatenate([self.links, links])
        self.starts = np.cumsum(self.numbers[3]) - self.numbers[3]

    def _align(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Numbers, group texts and links of words of ``sizes`` bytes with the tokens ``a`` and ``b``."""
        a_ends, b_ends, word_ends = np.cumsum(self.byte_sizes[a]), np.cumsum(self.piece_sizes[b]), np.cumsum(sizes)
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        a_count, b_count = (np.bincount(group, minlength=len(shared)) for group in (a_group, b_group))
        a_start, b_start = np.cumsum(a_count) - a_count, np.cumsum(b_count) - b_count
        word = np.searchsorted(word_ends, shared)
        numbers = [np.bincount(word, weights, len(sizes)) for weights in (a_count, b_count, None, a_count * b_count)]
        # Every a-token of a group meets all b-tokens of the group.
        times = b_count[a_group]
        inner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        links = np.repeat(a, times) * self.width + b[np.repeat(b_start[a_group], times) + inner]
        # The text of a group is its a-tokens, then its b-tokens; the last of each side has another mark.
        kinds, order = len(self.texts) // 3, np.empty(len(a) + len(b), np.int64)
        at = np.arange(len(a))
        order[b_start[a_group] + at] = a + kinds * (at == a_start[a_group] + a_count[a_group] - 1)
        at = np.arange(len(b))
        order[a_start[b_group] + a_count[b_group] + at] = b + 2 * kinds * (at == b_start[b_group] + b_count[b_group] - 1)
        whole = "".join(self.texts[order].tolist())
        ends = np.concatenate([[0], np.cumsum(self.text_sizes[order])])[np.cumsum(numbers[0] + numbers[1]).astype(np.int64)].tolist()
        return np.array(numbers, np.int64), [whole[x:y] for x, y in zip([0, *ends], ends)], links


@lru_cache(maxsize=1)
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner per worker process, so that later tasks know the words of earlier ones."""
    return Aligner(byte_path, piece_path)


def _pack(values: np.ndarray) -> bytes:
    """Compressed values, none below zero; the last byte tells their width."""
    width = b"8" if values.max(initial=0) >> 32 else b"4"
    return zstandard.compress(values.astype(f"<u{width.decode()}").tobytes(), 1) + width


def _unpack(raw: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(raw[:-1]), f"<u{raw[-1:].decode()}").astype(np.int64)


#: ``part`` -1 describes the documents of a run, others hold its links: the distinct pairs in
#: order, how many documents have each, and those documents with how often they have it.
_RUN = "run long, part int, doc_ids array<long>, numbers binary, hashes binary, groups array<string>, pairs binary, spread binary, docs binary, times binary"
_RUN_TYPES = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.string()), *[pa.binary()] * 4]
_RUN_NAMES = [column.split(" ")[0] for column in _RUN.split(", ")]


def _write_runs(paths: tuple[str, str], with_groups: bool, chunk: int):
    def align(run: int, ids: list, texts: list[str | None]) -> pa.RecordBatch:
        aligner = _aligner(*paths)
        words = [aligner.words(text) if text else [] for text in texts]
        new = set().union(*words).difference(aligner.known)
        if len(new) + len(aligner.known) > KNOWN_WORDS:
            aligner.forget()
            new = set().union(*words)
        if new:
            aligner.learn(list(new))
        places = [list(map(aligner.known.__getitem__, own)) for own in words]
        places = [own if aligner.good[own].all() else [] for own in places]
        groups = ["".join(map(aligner.groups.__getitem__, own))[:-1] for own in places]
        hashes = b"".join(hashlib.sha256(text.encode()).digest() for text in groups)
        flat = np.fromiter((i for own in places for i in own), np.int64)
        doc = np.repeat(np.arange(len(texts)), [len(own) for own in places])
        numbers = np.array([np.bincount(doc, row[flat], len(texts)) for row in aligner.numbers], np.int64)
        rows = [(run, -1, ids, _pack(numbers.ravel()), hashes, groups if with_groups else None, None, None, None, None)]
        times = aligner.numbers[3][flat]
        inner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        links = aligner.links[np.repeat(aligner.starts[flat], times) + inner] if len(flat) else np.zeros(0, np.int64)
        records, times = np.unique(links * CHUNK_DOCS + np.repeat(doc, times), return_counts=True)
        pairs, docs = records // CHUNK_DOCS, records % CHUNK_DOCS
        share = (pairs // aligner.width % PARTS).astype(np.uint8)
        order = np.argsort(share, kind="stable")
        for part, own in enumerate(np.split(order, np.searchsorted(share[order], np.arange(1, PARTS)))):
            if len(own):
                keys, spread = np.unique(pairs[own], return_counts=True)
                rows.append((run, part, None, None, None, None, *map(_pack, (keys, spread, docs[own], times[own]))))
        return pa.RecordBatch.from_arrays([pa.array(*pair) for pair in zip(zip(*rows), _RUN_TYPES)], _RUN_NAMES)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                texts.append(text)
                size += 1 + len(text or "") // 6
                if size >= chunk or len(ids) == CHUNK_DOCS:
                    yield align(number, ids, texts)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield align(number, ids, texts)

    return run


def _merge(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted runs of (pair, documents) as one, with the documents of equal pairs added up."""
    if len(runs) == 1:
        return runs[0]
    merged = np.fromiter(heapq.merge(*((pairs << 8 | i).tolist() for i, (pairs, _) in enumerate(runs))), np.int64)
    counts = np.empty(len(merged), np.int64)
    source = merged & 0xFF
    for i, (_, documents) in enumerate(runs):
        counts[source == i] = documents
    pairs = merged >> 8
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[starts], np.add.reduceat(counts, starts)


def _count_pairs(width: int, fan_in: int):
    """Totals of all pairs of a share, and whether a pair is its first id's most frequent one."""

    def finish(part: int, runs: list) -> pa.RecordBatch:
        pairs, totals = _merge(runs)
        side = pairs // width
        starts = np.flatnonzero(np.diff(side, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(totals, starts), np.diff(starts, append=len(side)))
        blobs = [_pack(pairs), _pack(totals), _pack((totals == highest).astype(np.int64))]
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([b], pa.binary()) for b in blobs)], ["part", "pairs", "totals", "best"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, runs = None, []
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            if row["part"] != current and runs:
                yield finish(current, runs)
                runs = []
            current = row["part"]
            runs.append((_unpack(row["pairs"]), _unpack(row["spread"])))
            if len(runs) == fan_in:
                runs = [_merge(runs)]
        if runs:
            yield finish(current, runs)

    return run


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run's documents with the counts of their links; a share's totals come before its runs."""
    for batch in slices(batches, 1):
        row = batch.to_pylist()[0]
        if row["run"] is None:
            keys, totals, best = (_unpack(row[name]) for name in ("pairs", "totals", "best"))
            continue
        at = np.repeat(np.searchsorted(keys, _unpack(row["pairs"])), _unpack(row["spread"]))
        docs, times = _unpack(row["docs"]), _unpack(row["times"])
        sums = [_pack(np.bincount(docs, times * values[at]).astype(np.int64)) for values in (totals, best)]
        yield pa.RecordBatch.from_arrays([pa.array([row["run"]]), *(pa.array([s], pa.binary()) for s in sums)], ["run", "count_sum", "n_best"])


_RESULT = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    + [("groups_sha256", pa.string()), ("groups", pa.string())]
)


def _finish_run(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    about = next(row for row in rows if row["doc_ids"] is not None)
    size = len(about["doc_ids"])
    sums = np.zeros((2, size), np.int64)
    for row in rows:
        if row["count_sum"] is not None:
            for total, raw in zip(sums, (row["n_best"], row["count_sum"])):
                part = _unpack(raw)
                total[: len(part)] += part
    numbers = _unpack(about["numbers"]).reshape(4, size)
    hashes = [about["hashes"][32 * i : 32 * i + 32].hex() if n else "" for i, n in enumerate(numbers[0].tolist())]
    columns = [about["doc_ids"], *numbers, *sums, hashes, about["groups"] or [None] * size]
    return pa.Table.from_arrays([pa.array(c, field.type) for c, field in zip(columns, _RESULT)], schema=_RESULT)


def align_tokenizers(
    documents: DataFrame,
    byte_path: str,
    piece_path: str,
    with_groups: bool = False,
    chunk: int = CHUNK_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Alignment of a byte-level BPE (``a``) and a sentencepiece model (``b``) on every text.

    Per document: tokens of either side, ``n_groups``, ``n_links``, how many of
    the links are the most frequent of their a-id in the corpus (``n_best``), the sum of the
    links' counts (``count_sum``; a pair of ids counts once for each document that links it)
    and a hash of the groups, which are written as ``a1,a2|b1;a3|b2,b3``. With
    ``with_groups`` the column ``groups`` holds that text. A text that is null or empty, or that the
    tokens don't give back with a blank before it, has no tokens, zeros and an
    empty hash. Rows with the same id stay separate, other columns are ignored and an
    empty table gives an empty result.
    """
    rows = documents.select(F.col(id_col).cast("long"), text_col)
    runs = write_table(rows.mapInArrow(_write_runs((byte_path, piece_path), with_groups, chunk), _RUN), None, "runs")
    links = runs.where("part >= 0")
    width = sentencepiece.SentencePieceProcessor(model_file=piece_path).vocab_size()
    by_part = links.select("part", "pairs", "spread").repartition("part").sortWithinPartitions("part")
    totals = write_table(by_part.mapInArrow(_count_pairs(width, FAN_IN), "part int, pairs binary, totals binary, best binary"), None, "pair-counts")
    # The totals of a share go to several tasks, each of which takes some of the share's runs.
    tasks = runs.where("part = -1").count() // RUNS_PER_TASK + 1
    copies = totals.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    dealt = links.select("run", "part", "pairs", "spread", "docs", "times", F.pmod(F.xxhash64("run"), F.lit(tasks)).alias("task"))
    both = dealt.unionByName(copies, allowMissingColumns=True).repartition("part", "task")
    sums = both.sortWithinPartitions("part", "task", F.asc_nulls_first("run")).mapInArrow(_add_up, "run long, count_sum binary, n_best binary")
    about = runs.where("part = -1").select("run", "doc_ids", "numbers", "hashes", "groups")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, groups string"
    found = about.unionByName(sums, allowMissingColumns=True).groupBy("run").applyInArrow(_finish_run, schema)
    return found if with_groups else found.drop("groups")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of two public tokenizers, in the folder named by TOKENIZER_DIR, on all ``documents``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
