"""Token ids of a corpus in compressed blocks: canonical Huffman codes.

The file format is a Parquet table with one row per block, so that any store
Spark can reach holds it. A block has whole documents in ascending id order:
``part`` and ``block`` give its place, ``doc_ids`` and ``lengths`` its
documents, ``payload`` the bits of their ids, and ``checkpoints`` the bit
offset of every 256th id, from which decoding can start. A second table holds
the code length of each id; the codes follow from the lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stockframe.llm.corpus import read_table, slices
from stockframe.llm.tokens import default_tokenizer, word_encoder
from stockframe.operators.tables import write_table
from stockframe.session import scratch_path

#: Longest code in bits, ids between two checkpoints, and ids that fill a block.
MAX_BITS, STEP, BLOCK_IDS = 18, 256, 1 << 16
BLOCK_SCHEMA = "part int, block int, doc_ids array<long>, lengths array<long>, payload binary, checkpoints array<long>"


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits (package-merge); 0 for ids never seen."""
    seen = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(seen) > 1 << limit:
        raise ValueError(f"{len(seen)} ids do not fit codes of {limit} bits")
    if len(seen) < 2:
        lengths[seen] = 1
        return lengths
    order = seen[np.argsort(counts[seen], kind="stable")]
    leaves = counts[order].astype(np.float64)
    weights, kinds = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        weights = merged[rank]
        kinds.append(rank < len(leaves))
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(kinds):
        chosen = int(is_leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class Codebook:
    """Canonical codes from their lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        self.codes = np.zeros(len(lengths), np.uint64)
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        self.bits = int(lengths.max(initial=1))
        starts = np.concatenate([[0], np.cumsum(1 << (self.bits - self.lengths[ids]))]).astype(np.int64)
        self.codes[ids] = starts[:-1] >> (self.bits - self.lengths[ids])
        self.table = np.zeros(1 << self.bits, np.uint32)
        self.table[: starts[-1]] = np.repeat(ids, np.diff(starts))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` and the offset of every ``STEP``-th one."""
        if not len(ids):
            return b"", np.empty(0, np.int64)
        size = self.lengths[ids]
        ends = np.cumsum(size)
        starts = ends - size
        word, inside = starts >> 5, starts & 31
        shifted = self.codes[ids] << (64 - size - inside).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(ends[-1] >> 5) + 2, np.uint64)
        out[word[first]] += np.add.reduceat(shifted >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        return out.astype(">u4").tobytes()[: int(ends[-1] + 7) >> 3], starts[::STEP]

    def decode(self, payload: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids; all checkpoints are decoded side by side, one table look-up per id."""
        if not count:
            return np.empty(0, np.uint32)
        raw = np.frombuffer(payload + bytes(8), np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at = checkpoints.astype(np.int64)
        last = len(window) - 1
        out = np.empty((STEP, len(at)), np.uint32)
        shift, keep = 32 - self.bits, (1 << self.bits) - 1
        for step in range(STEP):
            found = self.table[(window[np.minimum(at >> 3, last)] >> (shift - (at & 7)).astype(np.uint32)) & keep]
            out[step] = found
            at += self.lengths[found]
        return out.T.reshape(-1)[:count]


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int | None, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and its ``ids`` as little-endian integers of 16 bits where the vocabulary allows, else 32."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, narrow=True)
        end = b"" if end_id is None else np.array([end_id], encoder.kind).tobytes()
        for batch in slices(batches):
            ids = [raw + end for raw in encoder.encode(batch.column(1).to_pylist())]
            width = pa.array([int(encoder.kind[-1])] * len(ids), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), width], ["doc_id", "ids", "width"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), text_col)
    return rows.mapInArrow(run, "doc_id long, ids binary, width int")


def _count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in slices(batches):
        rows, widths = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for width in set(widths):
            joined = b"".join(raw for raw, own in zip(rows, widths) if own == width)
            own = np.bincount(np.frombuffer(joined, f"<u{width}"), minlength=len(total))
            own[: len(total)] += total
            total = own
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])


def write_token_blocks(
    documents: DataFrame, path: str, tokenizer: str, end_id: int | None = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all documents and write them below ``path`` in ascending ``id_col`` order.

    Null texts count as empty, rows with the same id stay separate, rows
    without an id come first, and an empty table writes an empty store. What
    the driver gathers is one count per id of the vocabulary.
    """
    spark = documents.sparkSession
    coded = write_table(encode_documents(documents, tokenizer, end_id, id_col, text_col), None, "token-ids")
    seen = coded.select("ids", "width").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = seen.collect()
    counts = np.zeros(max((row.id for row in rows), default=0) + 1, np.int64)
    for row in rows:
        counts[row.id] = row.n
    lengths = code_lengths(counts)
    book = [(i, int(n)) for i, n in enumerate(lengths.tolist()) if n]
    spark.createDataFrame(book, "id long, bits int").coalesce(1).write.parquet(f"{path}/codes")

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, number, held, size = Codebook(lengths), 0, [], 0

        def flush() -> pa.RecordBatch:
            ids = np.concatenate([one for _, one in held])
            payload, marks = codes.encode(ids)
            row = {"part": part, "block": number, "doc_ids": [d for d, _ in held], "lengths": [len(x) for _, x in held]}
            return pa.RecordBatch.from_pylist([row | {"payload": payload, "checkpoints": marks.tolist()}], schema=layout)

        for batch in slices(batches):
            for part, doc_id, raw, width in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.frombuffer(raw, f"<u{width}")
                held.append((doc_id, ids))
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield flush()
                    number, held, size = number + 1, [], 0
        if held:
            yield flush()

    longs = pa.list_(pa.int64())
    layout = pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("doc_ids", longs), ("lengths", longs), ("payload", pa.binary()), ("checkpoints", longs)]
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = coded.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "ids", "width")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` of the decoded ids as little-endian unsigned 32-bit integers."""
    book = spark.read.schema("id long, bits int").parquet(f"{path}/codes").collect()
    lengths = np.zeros(max((row.id for row in book), default=0) + 1, np.uint8)
    for row in book:
        lengths[row.id] = row.bits

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(lengths)
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            sizes = np.array(row["lengths"], np.int64)
            ids = codes.decode(row["payload"], np.array(row["checkpoints"], np.int64), int(sizes.sum())).astype("<u4")
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
            count = len(sizes)
            columns = [np.full(count, row["part"]), np.full(count, row["block"]), row["doc_ids"], ends - sizes, sizes, sums]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"]
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    documents = stored.mapInArrow(run, ", ".join(f"{name} long" for name in names))
    # One row per block, with the ids before it: first inside its part, then over the parts.
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    blocks = stored.select(F.col("part").cast("long"), F.col("block").cast("long"), size.alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("size").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("size").over(earlier), F.lit(0))
    offsets = blocks.join(parts, "part").select("part", "block", (F.col("base") + inside).alias("before"))
    return documents.join(offsets, ["part", "block"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of every document to a fresh store and report what reading it back gives."""
    path = scratch_path(spark, "token-blocks")
    write_token_blocks(read_table(spark, root, "documents"), path, default_tokenizer())
    return read_token_blocks(spark, path)
