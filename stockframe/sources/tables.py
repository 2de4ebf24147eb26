"""Declared schemas (DDL) of the raw feeds and how to read them.

Tables are read with these schemas rather than inferred ones, so a changed
export fails loudly at the scan instead of silently changing types, and Spark
never has to open file footers to plan a query.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "warehouses": (
        "warehouse_id INT, code STRING, name STRING, region STRING, kind STRING, "
        "opened_on DATE, closed_on DATE"
    ),
    "skus": (
        "sku STRING, product_code STRING, product_name STRING, category STRING, "
        "color STRING, size STRING, launch_date DATE, list_price DECIMAL(12,2), "
        "unit_cost DECIMAL(12,2), status STRING, updated_at TIMESTAMP_NTZ"
    ),
    "order_lines": (
        "line_id BIGINT, order_id BIGINT, sku STRING, channel STRING, warehouse_id INT, "
        "ordered_at TIMESTAMP_NTZ, shipped_at TIMESTAMP_NTZ, qty INT, "
        "unit_price DECIMAL(12,2), discount DECIMAL(12,2), status STRING, "
        "ingested_at TIMESTAMP_NTZ"
    ),
    "purchase_orders": (
        "po_line_id BIGINT, po_id BIGINT, sku STRING, supplier_code STRING, "
        "warehouse_id INT, ordered_on DATE, due_on DATE, received_on DATE, "
        "qty_ordered INT, qty_received INT, unit_cost DECIMAL(12,2), status STRING, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "transfers": (
        "transfer_id BIGINT, sku STRING, from_warehouse INT, to_warehouse INT, "
        "shipped_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, qty INT, status STRING"
    ),
    "stock_counts": (
        "count_id BIGINT, sku STRING, warehouse_id INT, counted_on DATE, "
        "counted_at TIMESTAMP_NTZ, on_hand INT, source STRING"
    ),
    "partner_reports": (
        "row_id BIGINT, sku STRING, channel STRING, month STRING, qty STRING, "
        "amount DECIMAL(38,9), file_name STRING, loaded_at TIMESTAMP_NTZ"
    ),
}

# Natural key of each feed, used for current-state reduction and profiling.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "warehouses": ("warehouse_id",),
    "skus": ("sku",),
    "order_lines": ("line_id",),
    "purchase_orders": ("po_line_id",),
    "transfers": ("transfer_id",),
    "stock_counts": ("sku", "warehouse_id", "counted_on"),
    "partner_reports": ("row_id",),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below a data root (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def register_tables(
    spark: SparkSession, root: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Register raw tables as temporary views under their own names.

    SQL files then read them by name. Views are lazy: nothing is scanned here.
    """
    frames = {}
    for name in names or SCHEMAS:
        df = read_table(spark, root, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames
