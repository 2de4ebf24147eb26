"""Current state of versioned feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], tie_break: Sequence[str] = ()
) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (then ``tie_break``).

    Runs as one hash exchange on the key followed by a sort inside each
    partition, so it scales with the number of rows, not with the size of any
    group; exact copies (equal in key and order) collapse to one row.
    """
    ordering = [F.col(c).desc_nulls_last() for c in [*order, *tie_break]]
    window = Window.partitionBy(*keys).orderBy(*ordering)
    return (
        df.withColumn("_version_rank", F.row_number().over(window))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
