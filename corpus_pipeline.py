"""From raw documents to packed training sequences, one written table per stage.

Each stage takes the table its predecessor kept and returns what it keeps. A
run that is given a folder goes on from the last table finished there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockframe.llm.corpus import read_table
from stockframe.llm.decontamination import benchmark_leaks
from stockframe.llm.language import UNKNOWN, identify, train
from stockframe.llm.packing import pack_documents
from stockframe.llm.secret_scan import redact
from stockframe.llm.simhash import near_duplicates
from stockframe.llm.tokens import default_tokenizer
from stockframe.operators.tables import write_table
from stockframe.sources.storage import is_complete

#: A text whose best language is less likely than this is in no language the model knows.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus teaches; texts without letters or of no clear language go.

    If no document names its language, there is nothing to tell them apart by, and all stay.
    """
    model = train(docs)
    if not model.languages:
        return docs
    found = identify(docs, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    leaks = benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts and lengths counted anew."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents with their places in training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again.

    The tables go to ``folder``, in the order of the stages, or to fresh folders under
    ``spark.checkpoint.dir``. Stages that have finished in ``folder`` are not run
    again; for new documents, name a new one.
    """
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder.rstrip('/')}/{number}-{name}" if folder else None
        if path and is_complete(spark, path):
            docs = spark.read.parquet(path)
        else:
            docs = write_table(stage(spark, docs, sf_dir), path, name)
    return docs
