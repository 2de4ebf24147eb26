"""Benchmark passages inside documents: SimHash of item-sized windows, then exact comparison."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from stockframe.llm.corpus import read_table, slices
from stockframe.operators.tables import write_table

#: Items compared in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
_WORD = re.compile(r"[^\W_]+")
#: Differing bits of 64 up to which a window is compared exactly. At a similarity of 0.8
#: about 10 bits differ on average; eight blocks of 8 bits then include one with at most two.
RADIUS = 20


class BenchmarkIndex:
    """Fingerprints of items in eight tables, each keyed by 8 of the 64 bits."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, similarity: float) -> None:
        self.similarity, shingler = similarity, Shingler(shingle)
        self.ids, self.bags, marks = [], [], []
        by_size = defaultdict(list)
        for item_id, text in items:
            hashes = shingler(text)
            if not len(hashes):
                continue
            by_size[len(hashes)].append(len(self.ids))
            self.ids.append(item_id)
            self.bags.append(Counter(hashes.tolist()))
            marks.append(window_marks(hashes, np.zeros(1, np.int64), len(hashes))[0])
        self.marks = np.array(marks, np.uint64)
        self.shingles = np.unique(np.array([h for bag in self.bags for h in bag], np.uint64))
        self.tables = {size: self._tables(np.array(members)) for size, members in by_size.items()}

    def _tables(self, members: np.ndarray) -> list[dict[int, np.ndarray]]:
        """Per block, the items of one size under every value at most ``RADIUS // 8`` bits away."""
        near = [v for v in range(256) if v.bit_count() <= RADIUS // 8]
        tables = []
        for values in self.marks[members].view(np.uint8).reshape(-1, 8).T:
            table = defaultdict(list)
            for member, value in zip(members.tolist(), values.tolist()):
                for change in near:
                    table[value ^ change].append(member)
            tables.append({value: np.array(found) for value, found in table.items()})
        return tables

    def candidates(self, mark: np.uint64, size: int) -> np.ndarray:
        """All items of that size whose fingerprint is within the radius."""
        blocks = np.array([mark]).view(np.uint8).tolist()
        found = [table[value] for table, value in zip(self.tables[size], blocks) if value in table]
        items = np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)
        return items[np.bitwise_count(self.marks[items] ^ mark) <= RADIUS]

    def search(self, hashes: np.ndarray) -> dict[int, tuple[float, int]]:
        """Best similarity and first word for each item that a text with these shingles repeats."""
        at = np.searchsorted(self.shingles, hashes)
        shared = self.shingles[np.minimum(at, len(self.shingles) - 1)] == hashes if len(self.shingles) else hashes != hashes
        best: dict[int, tuple[float, int]] = {}
        if not shared.any():
            return best
        seen = np.concatenate([[0], np.cumsum(shared)])
        for size in self.tables:
            # A text shorter than the items is one window.
            width = min(size, len(hashes))
            # Two bags of these sizes are similar enough only if they share this many shingles.
            least = np.ceil((size + width) * self.similarity / (1 + self.similarity) - 1e-9)
            if least > width:
                continue
            starts = np.flatnonzero(seen[width:] - seen[:-width] >= least)
            if not len(starts):
                continue
            for start, mark in zip(starts.tolist(), window_marks(hashes, starts, width)):
                if len(items := self.candidates(mark, size)):
                    bag = Counter(hashes[start : start + width].tolist())
                    for item in items.tolist():
                        both = (bag & self.bags[item]).total()
                        value = both / (size + width - both)
                        if value >= self.similarity and value > best.get(item, (0.0, 0))[0]:
                            best[item] = value, start
        return best


class Shingler:
    """64-bit hashes of word runs; remembers the words of white-space separated chunks."""

    def __init__(self, size: int, remembered: int = 500_000) -> None:
        self.size, self.remembered = size, remembered
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        """Hashes of all runs of ``size`` words, where a word is letters and digits in lower case.

        Fewer words are one run.
        """
        chunks = (text or "").split()
        if len(self.known) > self.remembered:
            self.known.clear()
        for chunk in set(chunks).difference(self.known):
            words = _WORD.findall(chunk.lower())
            self.known[chunk] = b"".join(xxhash.xxh64_digest(word.encode("utf-8", "surrogatepass")) for word in words)
        words = np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.uint64)
        size = min(self.size, len(words))
        count = len(words) - size + 1 if size else 0
        runs = np.zeros(count, np.uint64)
        for at in range(size):
            runs = (runs + words[at : at + count]) * np.uint64(0x9E3779B97F4A7C15)
            runs ^= runs >> np.uint64(29)
        return runs


def window_marks(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows of ``size`` shingles that begin at ``starts``; a repeated shingle counts each time."""
    marks = []
    for start in np.asarray(starts).tolist():
        bits = np.unpackbits(hashes[start : start + size].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        marks.append(np.packbits(bits.sum(0, dtype=np.int64) * 2 > size, bitorder="little").view(np.uint64)[0])
    return np.array(marks, np.uint64)


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and ``start_word`` for each item a document repeats.

    Windows as long as an item slide over the whole text; a text shorter than
    the item is one window. Those that share enough shingles with the benchmark
    are fingerprinted, looked up within ``RADIUS`` bits, and compared by the
    weighted Jaccard similarity of their shingles, each weighted by how often
    it occurs. An item of fewer than ``shingle`` words cannot be told from a common
    phrase, so it matches only texts that consist of the same words. Null texts
    match nothing. Repeated documents and repeated items are each reported.
    The benchmark is the query set: it is read in passes of ``ITEMS_PER_PASS``,
    and the index of one pass is dropped before the next is built.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    kinds = [documents.schema[id_col].dataType.simpleString(), benchmark.schema[item_id_col].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, start_word long"
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        index = spark.sparkContext.broadcast(BenchmarkIndex([tuple(row) for row in part], shingle, similarity))

        def run(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known, shingler = index.value, Shingler(shingle)
            for batch in slices(batches):
                rows = [
                    (doc_id, known.ids[item], value, start)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for item, (value, start) in known.search(shingler(text)).items()
                ]
                if rows:
                    names = ["doc_id", "item_id", "similarity", "start_word"]
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

        leaks = documents.select(id_col, text_col).mapInArrow(run, schema)
        if passes > 1:
            leaks = write_table(leaks, None, "benchmark-leaks")
            index.destroy()
        found = found.union(leaks) if found else leaks
    return found


def document_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document repeats."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
