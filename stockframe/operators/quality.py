"""Rule checks that tag rows with reasons instead of dropping them silently."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reasons(rules: Mapping[str, Column]) -> Column:
    """Array of the names of the rules whose condition is true for the row.

    Rules are evaluated in the given order; NULL conditions count as false.
    """
    tagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return F.filter(F.array(*tagged), lambda r: r.isNotNull())


def explode_reasons(df: DataFrame, keys: list[str], extra: list[str], column: str = "reasons") -> DataFrame:
    """One row per (keys, reason) from a reasons array column."""
    return df.select(*keys, F.explode(column).alias("reason"), *extra)


def known_values(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Distinct non-null values of ``column`` with a TRUE ``flag`` column, for lookups."""
    return df.select(F.col(column)).where(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))
