"""Packing documents into training sequences with a grouping genetic algorithm."""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stockframe.llm.corpus import read_table, slices
from stockframe.llm.tokens import default_tokenizer, word_encoder
from stockframe.operators.tables import write_table

#: Pieces that one group of islands packs, islands per group, members of an island,
#: children per epoch, and epochs (elites move to the next island after each).
GROUP, ISLANDS, MEMBERS, CHILDREN, EPOCHS = 4_000, 2, 6, 24, 2
#: A sequence this full is kept; pieces of emptier ones are packed again with those of other groups.
WELL_FILLED = 0.998


def pieces(
    documents: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents as ids cut at ``capacity``: doc_id, piece, start, length, ids_crc32."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            rows = [
                (doc_id, number, at // 4, len(part := ids[at : at + 4 * capacity]) // 4, zlib.crc32(part))
                for doc_id, raw in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()))
                for ids in [raw + end]
                for number, at in enumerate(range(0, len(ids), 4 * capacity))
            ]
            types = [batch.column(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(*pair) for pair in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return documents.select(id_col, text_col).mapInArrow(run, schema)


def best_fit(sizes: list[int], items: Iterable[int], capacity: int, bins: list[list[int]]) -> list[list[int]]:
    """``bins`` with ``items`` added, largest first, each where the least room is left."""
    bins = [list(one) for one in bins]
    room = sorted((capacity - sum(sizes[i] for i in one), number) for number, one in enumerate(bins))
    for item in sorted(items, key=lambda i: -sizes[i]):
        at = bisect_left(room, (sizes[item], -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = capacity, len(bins)
            bins.append([])
        bins[number].append(item)
        if left > sizes[item]:
            insort(room, (left - sizes[item], number))
    return bins


def fitness(sizes: list[int], bins: list[list[int]], capacity: int) -> tuple[int, float]:
    """Fewer bins are better, then more unequal fillings, whose room is easier to use."""
    return -len(bins), sum((sum(sizes[i] for i in one) / capacity) ** 2 for one in bins)


def crossover(sizes: list[int], one: list[list[int]], other: list[list[int]], capacity: int, rng: random.Random) -> list[list[int]]:
    """Inject well-filled bins of ``other`` whole into ``one``; bins that then hold an item
    twice are removed, and the items they displace are placed by best fit."""
    full = [b for b in other if sum(sizes[i] for i in b) >= WELL_FILLED * capacity] or other
    chosen = rng.sample(full, max(1, len(full) // 4))
    taken = {i for b in chosen for i in b}
    kept = [b for b in one if taken.isdisjoint(b)]
    free = {i for b in one for i in b} - taken - {i for b in kept for i in b}
    worst = sorted(kept, key=lambda b: sum(sizes[i] for i in b))[: max(1, len(kept) // 20)]
    free |= {i for b in worst for i in b}
    spared = {id(b) for b in worst}
    return best_fit(sizes, free, capacity, chosen + [b for b in kept if id(b) not in spared])


def _flat(bins: list[list[int]], count: int) -> list[int]:
    place = [0] * count
    for number, one in enumerate(bins):
        for item in one:
            place[item] = number
    return place


def _bins(place: Iterable[int]) -> list[list[int]]:
    bins: dict[int, list[int]] = {}
    for item, number in enumerate(place):
        bins.setdefault(number, []).append(item)
    return list(bins.values())


def evolve(sizes: list[int], members: list[list[list[int]]], capacity: int, seed: int) -> list[list[list[int]]]:
    """One epoch of an island: its population, best first.

    The least possible number of bins does not end it, since the room may still be
    spread over many of them. It stops early only when all bins but one are full.
    """
    rng = random.Random(seed)
    full, rest = divmod(sum(sizes), capacity)
    best = -full - (rest > 0), full + (rest / capacity) ** 2
    while len(members) < MEMBERS:
        cut = rng.random() * 0.3
        late = {i for i in range(len(sizes)) if members and rng.random() < cut}
        first = best_fit(sizes, (i for i in range(len(sizes)) if i not in late), capacity, [])
        members = [*members, best_fit(sizes, late, capacity, first)]

    def scored(bins: list[list[int]]) -> tuple[tuple[int, float], list[list[int]]]:
        return fitness(sizes, bins, capacity), bins

    population = sorted(map(scored, members), key=itemgetter(0), reverse=True)
    for _ in range(CHILDREN):
        if population[0][0] >= best:
            break
        (_, one), (_, other) = rng.sample(population, 2)
        population.append(scored(crossover(sizes, one, other, capacity, rng)))
        population = sorted(population, key=itemgetter(0), reverse=True)[:MEMBERS]
    return [bins for _, bins in population]


def _pack_groups(items: DataFrame, groups: int, capacity: int) -> DataFrame:
    """``uid`` and ``bin`` (unique inside its ``grp``) for pieces dealt to ``groups`` groups at random."""
    schema = "grp long, island int, elite boolean, uids array<long>, sizes array<long>, place array<int>"

    def epoch(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        uids, sizes = rows.uids.iloc[0], rows.sizes.iloc[0].tolist()
        members = [_bins(place) for place in rows.place if place is not None and len(place)]
        members = evolve(sizes, members, capacity, seed=int(key[0]) * 31 + int(key[1]))
        out = [(key[0], key[1], n == 0, uids, sizes, _flat(bins, len(sizes))) for n, bins in enumerate(members)]
        out.append((key[0], (key[1] + 1) % ISLANDS, False, *out[0][3:]))
        return pd.DataFrame(out, columns=["grp", "island", "elite", "uids", "sizes", "place"])

    dealt = items.withColumn("grp", F.pmod(F.xxhash64("uid"), F.lit(groups)))
    state = dealt.groupBy("grp").agg(F.sort_array(F.collect_list(F.struct("uid", "length"))).alias("all"))
    state = state.select(
        "grp",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.lit(False).alias("elite"),
        F.col("all.uid").alias("uids"),
        F.col("all.length").alias("sizes"),
        F.lit(None).cast("array<int>").alias("place"),
    )
    for _ in range(EPOCHS):
        state = state.groupBy("grp", "island").applyInPandas(epoch, schema)
    used = F.array_max("place")
    best = state.where("elite").groupBy("grp").agg(F.min_by(F.struct("uids", "place"), F.struct(used, "island")).alias("b"))
    pairs = best.select("grp", F.explode(F.arrays_zip("b.uids", "b.place")).alias("p"))
    return pairs.select("grp", F.col("p.uids").alias("uid"), F.col("p.place").alias("bin"))


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """``items`` (a unique long ``uid``, ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Pieces are dealt at random to groups of a bounded size. Several islands
    evolve packings of each group and pass their best on. Pieces in sequences
    that are not well filled are then dealt anew among all groups, until one
    group holds the rest; so waste does not grow with the number of groups.
    """
    done = items.where(F.col("length") == capacity).select("uid", "length", F.lit(0).alias("round"), F.col("uid").alias("grp"), F.lit(0).alias("bin"))
    rest, number = items.where(F.col("length") < capacity).select("uid", "length"), 0
    left = rest.count()
    while left:
        number += 1
        groups = -(-left // GROUP)
        packed = _pack_groups(rest, groups, capacity).join(rest, "uid")
        packed = write_table(packed.select("uid", "length", F.lit(number).alias("round"), "grp", "bin"), None, "packed")
        if groups == 1:
            done = done.union(packed)
            break
        filled = packed.groupBy("grp", "bin").agg(F.sum("length").alias("used"))
        full = packed.join(filled.where(F.col("used") >= WELL_FILLED * capacity).drop("used"), ["grp", "bin"], "left_semi")
        open_ = packed.join(filled.where(F.col("used") < WELL_FILLED * capacity).drop("used"), ["grp", "bin"], "left_semi")
        before, left = left, open_.count()
        if left > 0.9 * before:  # pieces that cannot fill a sequence, such as those just over half of one
            done = done.union(packed)
            break
        done, rest = done.union(full.select(packed.columns)), open_.select("uid", "length")
    # Whole-sequence pieces have negative numbers; a group holds fewer than 2**13 sequences.
    packed_id = (F.col("grp") * 64 + F.col("round")) * 8192 + F.col("bin")
    before = F.expr("sum(length) OVER (PARTITION BY sequence_id ORDER BY uid) - length")
    placed = done.withColumn("sequence_id", F.when(F.col("round") == 0, -1 - F.col("uid")).otherwise(packed_id))
    return placed.select("uid", "sequence_id", before.alias("offset"))


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document as pieces with their places in sequences of at most ``capacity`` ids.

    A null text counts as empty and still has its end id. Only documents above
    ``capacity`` are cut. Rows with the same id are packed separately, and an
    empty table gives an empty result. Other columns are ignored.
    """
    cut = pieces(documents, tokenizer, capacity, end_id, id_col, text_col)
    cut = write_table(cut.withColumn("uid", F.monotonically_increasing_id()), None, "pieces")
    return cut.join(pack(cut, capacity), "uid").drop("uid")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return pack_documents(read_table(spark, root, "documents"), default_tokenizer())
