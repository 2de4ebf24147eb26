"""Nearest neighbours by comparing blocks of queries with blocks of vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stockframe.llm.corpus import read_table

#: Numbers that a block of vectors holds at most, and the least number of blocks of stored vectors.
BLOCK_NUMBERS, LEAST_BLOCKS = 2**23, 32
#: Queries that are compared with a block at a time.
QUERIES_AT_ONCE = 64


def usable(vector: Column) -> Column:
    """Not null, not zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def closest(queries: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, vector) of pairs that include the ``count`` nearest vectors of each query, and a few more.

    The ``count``-th smallest of the minima of disjoint runs of vectors bounds
    the distance of the ``count``-th nearest vector from above.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    gaps = squares - 2 * (queries @ vectors.T)
    if len(vectors) <= count:
        return np.nonzero(np.ones_like(gaps, bool))
    least = np.minimum.reduceat(gaps, np.arange(0, len(vectors), max(1, len(vectors) // (20 * count))), axis=1)
    limit = np.partition(least, count - 1, axis=1)[:, count - 1]
    # Rounding differs between equal vectors, so what is as near within its error stays.
    error = 1e-12 * (squares.max() + np.einsum("ij,ij->i", queries, queries))
    return np.nonzero(gaps <= (limit + error)[:, None])


def _compare(count: int):
    """Best ``count`` vectors of a block for each query of a block."""

    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})]
        if len(queries) and len(vectors):
            stored, ids = np.stack(vectors.vec.to_numpy()).astype(np.float64), vectors.id.to_numpy()
            for at in range(0, len(queries), QUERIES_AT_ONCE):
                part = queries.iloc[at : at + QUERIES_AT_ONCE]
                asked = np.stack(part.vec.to_numpy()).astype(np.float64)
                query, vector = closest(asked, stored, count + 1)
                gaps = stored[vector] - asked[query]
                found = pd.DataFrame({"query_id": part.id.to_numpy()[query], "vec_id": ids[vector], "score": np.sqrt(np.einsum("ij,ij->i", gaps, gaps))})
                found = found[found.query_id != found.vec_id].sort_values(["query_id", "score", "vec_id"])
                out.append(found.groupby("query_id").head(count))
        return pd.concat(out[1:] or out)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of the ``count`` nearest vectors of each query.

    ``score`` is the Euclidean distance of the stored vectors in double
    precision; ties go to the smaller id, and a query is not its own
    neighbour. Vectors that are null, zero, not finite or not of the commonest
    length take no part. Of equal vectors only the ``count + 1`` smallest ids
    can be among the nearest, so a vector stored a million times costs no more
    than one stored a few times. Every query is compared with every other
    vector, so none is missed; the work is the product of the two counts.
    """
    take = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vec")]
    rows, asked = (df.select(*take).where(usable(F.col("vec"))).distinct() for df in (vectors, queries))
    same = Window.partitionBy("vec").orderBy("id")
    rows = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= count + 1).drop("copy")
    known = rows.groupBy(F.size("vec").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if known is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (df.where(F.size("vec") == known["size"]) for df in (rows, asked))
    block_rows = max(1, BLOCK_NUMBERS // known["size"])
    stored_blocks, asked_blocks = max(LEAST_BLOCKS, -(-known["n"] // block_rows)), -(-asked.count() // block_rows) or 1

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    stored = rows.select("id", "vec", block(stored_blocks).alias("stored"), every(asked_blocks).alias("asked"))
    asked = asked.select("id", "vec", every(stored_blocks).alias("stored"), block(asked_blocks).alias("asked"))
    pairs = asked.groupBy("stored", "asked").cogroup(stored.groupBy("stored", "asked"))
    found = pairs.applyInPandas(_compare(count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
