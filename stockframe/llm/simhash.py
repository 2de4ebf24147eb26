"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from stockframe.llm.components import connected_components
from stockframe.llm.corpus import read_table, slices
from stockframe.operators.tables import write_table

SEED = 42
#: Distinct fingerprints that one tree may hold before its bucket is divided.
TREE_SIZE = 2_000


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words joined by a space (fewer words: of all)."""
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(size))) if len(words) > size else [words]
    count = max(1, len(words) - size + 1)
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64, count)


def fingerprint(text: str | None, size: int) -> int:
    """64-bit SimHash: a bit is set if more than half of the shingle hashes set it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = shingle_hashes(words, size)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` (long). A null text counts as empty and gives zero."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(text, shingle) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], [id_col, "fingerprint"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, fingerprint long")


def split_mask(mask: int, parts: int) -> list[int]:
    """``mask`` with a further share of its unset bits set, in ``parts`` disjoint ways."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(1 << bit for bit in free[part::parts]) for part in range(parts)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


class BKTree:
    """Fingerprints by Hamming distance: a child hangs at its distance to its parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def within(self, value: int, radius: int) -> list[int]:
        """Members at most ``radius`` bits away; only edges that can lead there are followed."""
        found, stack = [], [self.root] if self.root else []
        while stack:
            member, children = stack.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                found.append(member)
            stack += [child for edge, child in children.items() if abs(edge - distance) <= radius]
        return found

    def add(self, value: int) -> None:
        node = self.root
        if node is None:
            self.root = (value, {})
            return
        while distance := (node[0] ^ value).bit_count():
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]


def bucket_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that join all members of each connected set, without closing circles."""
    tree, parent, links = BKTree(), {}, []

    def top(value: int) -> int:
        while parent[value] != value:
            parent[value] = value = parent[parent[value]]
        return value

    for value in members:
        parent[value] = value
        for near in tree.within(value, radius):
            if (one := top(near)) != (other := top(value)):
                parent[one] = other
                links.append((value, near))
        tree.add(value)
    return links


def _tree_links(keyed: DataFrame, radius: int) -> DataFrame:
    """Links inside every (mask, value) bucket; buckets arrive whole and sorted, one after another."""
    unsigned = (1 << 64) - 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members = None, []

        def flush() -> list[tuple[int, int]]:
            return bucket_links(members, radius) if len(members) > 1 else []

        for batch in batches:
            links = []
            for mask, value, mark in zip(*(column.to_pylist() for column in batch.columns)):
                if (mask, value) != key:
                    links += flush()
                    key, members = (mask, value), []
                members.append(mark & unsigned)
            yield _pairs(links)
        yield _pairs(flush())

    def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
        sides = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(sides[:, 0]), pa.array(sides[:, 1])], ["a", "b"])

    dealt = keyed.select("mask", "value", "fingerprint").repartition("mask", "value")
    return dealt.sortWithinPartitions("mask", "value").mapInArrow(run, "a long, b long")


def fingerprint_links(marks: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``radius`` bits apart.

    Two such fingerprints agree on at least one of ``radius + 1`` disjoint
    blocks of bits, so each block value names a shard with a BK-tree of its
    own, sent only the fingerprints that can have a neighbour in it. A shard
    above ``tree_size`` is divided again by its remaining bits, which loses no
    pair and bounds every tree whatever the number of near copies.
    """
    masks, found = [0], None
    keyed = marks.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while True:
        finer = {mask: split_mask(mask, radius + 1) for mask in masks}
        lookup = F.create_map(
            *[F.lit(x) for mask, subs in finer.items() for x in (_signed(mask), [_signed(s) for s in subs])]
        )
        keyed = keyed.select("fingerprint", F.explode(lookup[F.col("mask")]).alias("mask")).withColumn(
            "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        masks = [sub for subs in finer.values() for sub in subs]
        last = max(64 - mask.bit_count() for mask in masks) <= 13  # at most 2**13 members
        large = keyed.groupBy("mask", "value").count().where(F.col("count") > tree_size).drop("count")
        if last or large.isEmpty():
            links = _tree_links(keyed, radius)
            return found.union(links) if found else links
        links = _tree_links(keyed.join(large, ["mask", "value"], "left_anti"), radius)
        found = found.union(links) if found else links
        keyed = write_table(keyed.join(large, ["mask", "value"]).select("fingerprint", "mask"), None, "shards")


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``radius`` differing bits. Equal texts share a fingerprint and are linked
    through it, never pair by pair. Null and empty texts have fingerprint zero
    and are linked like any other; repeated rows stay repeated; an empty table
    gives an empty result. Other columns are ignored.
    """
    prints = write_table(simhash(documents, id_col, text_col, shingle), None, "fingerprints")
    marks = write_table(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), None, "marks")
    roots = connected_components(fingerprint_links(marks, radius)).withColumnRenamed("node", "fingerprint")
    placed = marks.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
