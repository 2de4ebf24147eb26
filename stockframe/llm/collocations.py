"""Words that occur together more often than their own counts suggest, per language.

All phrases of up to three words are counted with a suffix tree that is cut
off below its third level and never exists as a whole. A first pass counts the
prefixes, which are single words. Prefixes are then dealt to groups whose suffixes
fit a memory budget; a prefix too common for one group is extended by its next
word. Each group builds its own subtree, and the count of a phrase is the sum
of the leaves below its node.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stockframe.llm.corpus import read_table, slices
from stockframe.operators.tables import write_table

#: Words that a task holds at once, and suffixes that one group may have.
CHUNK, BUDGET = 3_000_000, 2_000_000
#: No more than this many words, and as many pairs, are extended; their list goes to every task.
MOST_EXTENDED = 1 << 16
#: Marks that end a piece; no phrase reaches over them.
_MARKS = b".,;:!?\n\x0b\x0c\r"
_SPLIT = bytes.maketrans(_MARKS + b"\t", b"\n" * len(_MARKS) + b" ")
#: Numbers of the piece end and of the empty text between two blanks.
_END, _EMPTY = 0, 1
_WORDS = pa.schema([("lang", pa.string()), ("w1", pa.string()), ("w2", pa.string()), ("w3", pa.string()), ("n", pa.int64())])
_COUNTS = "lang string, w1 string, w2 string, w3 string, n long"


def _chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[dict[str, tuple[list[bytes], np.ndarray]]]:
    """Per language the distinct words and the text as numbers of them, about ``size`` words at once."""
    held: dict = {}
    total = 0
    for batch in slices(batches):
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            if lang not in held:
                held[lang] = defaultdict(count(2).__next__, {b"\n": _END, b"": _EMPTY}), []
            numbers, texts = held[lang]
            words = (text.lower().translate(_SPLIT).replace(b"\n", b" \n ") + b" \n").split(b" ")
            ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            texts.append(ids[ids != _EMPTY])
            total += len(texts[-1])
            if total >= size:
                yield {lang: (list(numbers), np.concatenate(texts)) for lang, (numbers, texts) in held.items()}
                held, total = {}, 0
    if held:
        yield {lang: (list(numbers), np.concatenate(texts)) for lang, (numbers, texts) in held.items()}


def _rows(lang: str, words: list[bytes], places: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
    """Phrases given by the numbers of their words; a missing word is null."""
    known = pa.array([None, None, *words[2:]], pa.binary()).cast(pa.string())
    columns = [known.take(pa.array(place)) for place in places]
    columns += [pa.nulls(len(n), pa.string())] * (3 - len(places))
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), *columns, pa.array(n, pa.int64())], schema=_WORDS)


def _count_prefixes(size: int):
    """Counts of all words, and of the pairs that are common within a chunk."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, size):
            common = sum(len(ids) for _, ids in chunk.values()) / MOST_EXTENDED
            for lang, (words, ids) in chunk.items():
                n = np.bincount(ids, minlength=len(words))
                n[_END] = 0
                seen = np.flatnonzero(n)
                yield _rows(lang, words, [seen], n[seen])
                inside = (ids[:-1] != _END) & (ids[1:] != _END)
                pairs, n = np.unique((ids[:-1] << 32 | ids[1:])[inside], return_counts=True)
                pairs, n = pairs[n >= common], n[n >= common]
                yield _rows(lang, words, [pairs >> 32, pairs & 0xFFFFFFFF], n)

    return run


def _suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct suffixes cut off after three words or at the end of their piece, and their counts."""
    padded = np.concatenate([ids, [_END, _END]])
    first, second = ids, padded[1:-1]
    third = np.where(second == _END, _END, padded[2:])
    word = first != _END
    pairs, which = np.unique((first << 32 | second)[word], return_inverse=True)
    leaves, n = np.unique(which << 32 | third[word], return_counts=True)
    pairs = pairs[leaves >> 32]
    return pairs >> 32, pairs & 0xFFFFFFFF, leaves & 0xFFFFFFFF, n


def _smallest(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _deal_suffixes(size: int, groups: int, extended: dict[str, tuple[set[bytes], set[tuple[bytes, bytes]]]]):
    """The suffixes of each chunk as one row per language and group of prefixes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, size):
            for lang, (words, ids) in chunk.items():
                first, second, third, n = _suffixes(ids)
                if not len(n):
                    continue
                seed = xxhash.xxh64_intdigest(lang)
                hashes = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))
                number = {word: i for i, word in enumerate(words)}
                long_words, long_pairs = extended.get(lang, (set(), set()))
                long_ids = [number[word] for word in long_words if word in number]
                long_keys = [number[a] << 32 | number[b] for a, b in long_pairs if a in number and b in number]
                place, mix = hashes[first], np.uint64(0x9E3779B97F4A7C15)
                by_pair = np.isin(first, long_ids)
                place[by_pair] = (place[by_pair] ^ place[by_pair] >> np.uint64(29)) * mix + hashes[second[by_pair]]
                by_leaf = np.isin(first << 32 | second, long_keys)
                place[by_leaf] = (place[by_leaf] ^ place[by_leaf] >> np.uint64(29)) * mix + hashes[third[by_leaf]]
                group = (place % np.uint64(groups)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                starts = np.flatnonzero(np.diff(group[order], prepend=-1))
                rows = []
                for rows_of in np.split(order, starts[1:]):
                    used, inner = np.unique(np.concatenate([[_END], first[rows_of], second[rows_of], third[rows_of]]), return_inverse=True)
                    inner, counts = _smallest(inner[1:]), _smallest(n[rows_of])
                    text = b"\n".join([b"", *(words[i] for i in used[1:].tolist())])
                    rows.append((int(group[rows_of[0]]), lang, text, inner.tobytes(), inner.itemsize, counts.tobytes(), counts.itemsize))
                yield pa.RecordBatch.from_arrays([pa.array(*pair) for pair in zip(zip(*rows), _PACKED.types)], schema=_PACKED)

    return run


_PACKED = pa.schema(
    [("grp", pa.int64()), ("lang", pa.string()), ("words", pa.binary()), ("ids", pa.binary()), ("id_width", pa.int32())]
    + [("counts", pa.binary()), ("count_width", pa.int32())]
)
_PACKED_SQL = "grp long, lang string, words binary, ids binary, id_width int, counts binary, count_width int"


def _subtree(least: int, extended: dict[str, tuple[set[bytes], set[tuple[bytes, bytes]]]]):
    """Nodes of two and three words of one group's subtree that occur ``least`` times or more."""

    def run(table: pa.Table) -> pa.Table:
        lang = table.column("lang")[0].as_py()
        numbers: dict[bytes, int] = defaultdict(count(2).__next__, {b"": _END, b"\n": _EMPTY})
        suffixes, totals = [], []
        for row in table.to_pylist():
            words = row["words"].split(b"\n")
            own = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            suffixes.append(own[np.frombuffer(row["ids"], f"<u{row['id_width']}").reshape(3, -1)])
            totals.append(np.frombuffer(row["counts"], f"<u{row['count_width']}"))
        (first, second, third), n = np.concatenate(suffixes, axis=1), np.concatenate(totals)
        pairs, which = np.unique(first << 32 | second, return_inverse=True)
        leaves, which = np.unique(which << 32 | third, return_inverse=True)
        leaf_n = np.bincount(which, weights=n).astype(np.int64)
        parent = leaves >> 32
        pair_n = np.bincount(parent, weights=leaf_n).astype(np.int64)
        # The leaves of an extended pair lie in several groups, so all parts of its total are needed.
        keys = [numbers[a] << 32 | numbers[b] for a, b in extended.get(lang, (set(), set()))[1] if a in numbers and b in numbers]
        keep = ((pair_n >= least) | np.isin(pairs, keys)) & (pairs & 0xFFFFFFFF != _END)
        words = [b"", b"", *list(numbers)[2:]]
        two = _rows(lang, words, [pairs[keep] >> 32, pairs[keep] & 0xFFFFFFFF], pair_n[keep])
        keep = (leaf_n >= least) & (leaves & 0xFFFFFFFF != _END)
        above = pairs[parent[keep]]
        three = _rows(lang, words, [above >> 32, above & 0xFFFFFFFF, leaves[keep] & 0xFFFFFFFF], leaf_n[keep])
        return pa.Table.from_batches([two, three])

    return run


def phrase_counts(
    documents: DataFrame, least: int = 10, chunk: int = CHUNK, budget: int = BUDGET, lang_col: str = "lang", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of the phrases of two and three words found ``least`` times or more.

    Both have ``lang``, ``w1``, ``w2``, ``w3`` (null where the phrase is shorter) and ``n``.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang")
    texts = documents.select(lang, F.coalesce(text_col, F.lit("")).alias("text"))
    parts = texts.mapInArrow(_count_prefixes(chunk), _COUNTS)
    prefixes = write_table(parts.groupBy("lang", "w1", "w2").agg(F.sum("n").alias("n")), None, "prefixes")
    words = prefixes.where("w2 IS NULL")
    total = words.agg(F.sum("n")).first()[0] or 0
    # A pair that holds twice this share of all words is common in at least one chunk, so it is known here.
    common = max(budget / 8, total / MOST_EXTENDED)
    extended: dict = {}
    for row in prefixes.where(F.col("n") >= common).collect():
        names = extended.setdefault(row.lang, (set(), set()))
        if row.w2 is None:
            names[0].add(row.w1.encode())
        else:
            names[1].add((row.w1.encode(), row.w2.encode()))
    dealt = texts.mapInArrow(_deal_suffixes(chunk, -(-total // budget) or 1, extended), _PACKED_SQL)
    nodes = dealt.groupBy("grp", "lang").applyInArrow(_subtree(least, extended), _COUNTS)
    phrases = nodes.groupBy("lang", "w1", "w2", "w3").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return words.withColumn("w3", F.lit(None).cast("string")), write_table(phrases, None, "phrases")


def _association(a: str, left: str, right: str):
    """floor(1,000,000 a² / (l r)) in exact decimals."""
    exact = [f"CAST({name} AS DECIMAL(16, 0))" for name in (a, left, right)]
    return F.expr(f"(1000000 * ({exact[0]} * {exact[0]})) DIV ({exact[1]} * {exact[2]})")


def collocations(documents: DataFrame, least: int = 10, top: int = 2000, covered: int = 50, **options) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, strongest first.

    A phrase found ``a`` times is cut after each of its words; ``l`` and ``r`` count its
    two parts, and the cut with the lowest a²/(l r) gives its ``score``, in
    millionths. A pair goes if a phrase of three words holds it and is at least
    ``covered`` percent as frequent. ``n`` counts the language's words. Words are
    parted by blanks and tabs, A-Z counts as a-z, and no phrase crosses a
    punctuation mark or line end. A null language is ``und``, a null text
    empty; other columns are ignored, repeated rows count each time, and an
    empty table gives no rows. ``options`` go to ``phrase_counts``.
    """
    words, phrases = phrase_counts(documents, least, **options)
    single = words.where(F.col("n") >= least)
    pairs, triples = phrases.where("w3 IS NULL"), phrases.where("w3 IS NOT NULL")

    def known(df: DataFrame, name: str, **columns: str) -> DataFrame:
        return df.select("lang", F.col("n").alias(name), *[F.col(old).alias(new) for new, old in columns.items()])

    # Every part of a phrase is at least as frequent as the phrase, so no join loses a row.
    ends = phrases.withColumn("last", F.coalesce("w3", "w2"))
    ends = ends.join(known(single, "n_first", w1="w1"), ["lang", "w1"]).join(known(single, "n_last", last="w1"), ["lang", "last"])
    held = triples.select("lang", "w1", "w2", "n").union(triples.select("lang", "w2", "w3", "n"))
    held = held.groupBy("lang", "w1", "w2").agg(F.max("n").alias("n_longer"))
    two = ends.where("w3 IS NULL").join(held, ["lang", "w1", "w2"], "left")
    two = two.where(F.coalesce(100 * F.col("n_longer") < covered * F.col("n"), F.lit(True)))
    two = two.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), F.col("n").alias("a"), F.col("n_first").alias("l"), F.col("n_last").alias("r"))
    three = ends.where("w3 IS NOT NULL").join(known(pairs, "n_start", w1="w1", w2="w2"), ["lang", "w1", "w2"])
    three = three.join(known(pairs, "n_end", w2="w1", w3="w2"), ["lang", "w2", "w3"])
    late = _association("n", "n_start", "n_last") < _association("n", "n_first", "n_end")
    three = three.select(
        "lang",
        F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"),
        F.col("n").alias("a"),
        F.when(late, F.col("n_start")).otherwise(F.col("n_first")).alias("l"),
        F.when(late, F.col("n_last")).otherwise(F.col("n_end")).alias("r"),
    )
    scored = two.union(three).withColumn("score", _association("a", "l", "r"))
    # First the best of each share of a language, then the best of those.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in ([F.col("lang"), share], [F.col("lang")]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return scored.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of ``documents``."""
    return collocations(read_table(spark, root, "documents"))
