"""Row and column counts of named datasets, as a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dataset_shapes(datasets: Mapping[str, tuple[str, DataFrame]]) -> DataFrame:
    """One row per dataset: (dataset, source_file, n_rows, n_cols).

    ``datasets`` maps a name to (source file, frame). All counts run in one
    job (a union of global aggregates); an empty dataset reports 0 rows. The
    column count comes from the schema and needs no data.
    """
    rows = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("dataset"),
            F.lit(source_file).alias("source_file"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_cols"),
        )
        for name, (source_file, df) in datasets.items()
    ]
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out
