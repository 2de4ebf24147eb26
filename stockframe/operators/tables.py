"""Writing result tables so that a finished step is never recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockframe.session import scratch_path


def write_table(df: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (a fresh folder below
    ``spark.checkpoint.dir`` when None) and return the written table.

    Reading the written table back cuts the lineage: later steps never
    re-run the work, also when an executor is lost.
    """
    target = path or scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
