"""Size reports of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockframe.operators.shapes import dataset_shapes
from stockframe.sources.tables import read_table

SOURCE_TABLES = (
    "warehouses",
    "skus",
    "order_lines",
    "purchase_orders",
    "transfers",
    "stock_counts",
    "partner_reports",
)


def source_shapes(spark: SparkSession, root: str, tables=SOURCE_TABLES) -> DataFrame:
    """(dataset, source_file, n_rows, n_cols) for each raw table, copies counted."""
    return dataset_shapes(
        {name: (f"{name}.parquet", read_table(spark, root, name)) for name in tables}
    )


# DuckDB statement computing the same report, used by the tests as a check.
SOURCE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, '{name}.parquet' AS source_file, "
    f"CAST(count(*) AS BIGINT) AS n_rows, CAST({n} AS INTEGER) AS n_cols FROM {name}"
    for name, n in zip(SOURCE_TABLES, (7, 11, 12, 13, 8, 7, 8))
)
