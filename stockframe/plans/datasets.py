"""The six monthly monitoring datasets, built from SQL files as of one date.

Each dataset is one Spark SQL statement in ``sql/`` with a ``:today``
parameter. The statements read the raw feeds through temporary views:
``order_lines_current`` and ``purchase_orders_current`` hold the latest
version of each order line and purchase order line, ``transfers`` and
``warehouses`` are read as delivered. ``5.invent_eom.sql`` reads the views
``sales`` and ``purchase``, which are the statements of the sales and
purchase files for the same date.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.plans import checks as _c
from stockframe.operators.versions import latest_version
from stockframe.sources.sql_files import bind_value, run_sql_file
from stockframe.sources.tables import register_tables

SQL_DIR = Path(__file__).parent / "sql"

# SQL file of each dataset, in run order.
DATASET_FILES = {
    "sales": "1.sales.sql",
    "revenue": "2.revenue.sql",
    "purchase": "3.purchase.sql",
    "purchase_plan": "4,purchase_plan.sql",
    "invent_eom": "5.invent_eom.sql",
    "transfer": "6.transfer.sql",
}

# Shared views the dataset statements read, by view name.
VIEW_FILES = {"sale_lines": "sale_lines.sql"}

# Views a statement reads, built first for the same date.
_PREREQUISITES = {
    "sales": ("sale_lines",),
    "revenue": ("sale_lines",),
    "invent_eom": ("sales", "purchase"),
}


class DatasetFailed(RuntimeError):
    """A named dataset could not be built or written; ``dataset`` names it."""

    def __init__(self, dataset: str, cause: Exception):
        super().__init__(f"dataset {dataset!r} failed: {cause}")
        self.dataset = dataset


def as_date(today: str | dt.date) -> dt.date:
    """The as-of date as a ``date`` (accepts ISO text)."""
    value = bind_value(today)
    if not isinstance(value, dt.date):
        raise ValueError(f"not a date: {today!r}")
    return value


def current_order_lines(order_lines: DataFrame) -> DataFrame:
    """Latest version of every order line (greatest ingested_at per line_id)."""
    return latest_version(order_lines, ["line_id"], ["ingested_at"])


def current_purchase_orders(purchase_orders: DataFrame) -> DataFrame:
    """Latest export of every purchase order line (greatest updated_at per po_line_id)."""
    return latest_version(purchase_orders, ["po_line_id"], ["updated_at"])


CURRENT_TABLES = {
    "order_lines_current": ("order_lines", current_order_lines),
    "purchase_orders_current": ("purchase_orders", current_purchase_orders),
}


def materialize_current(spark: SparkSession, root: str, folder: str | None = None) -> dict[str, DataFrame]:
    """Write the current-state feeds once and return them as tables.

    Several datasets read the current order lines (sales, revenue and the
    stock statement); writing them once below ``folder`` (a fresh folder
    under ``spark.checkpoint.dir`` by default) replaces one de-duplication
    shuffle per dataset by a single one. A folder that already holds a
    committed write is reused.
    """
    from stockframe.session import scratch_path
    from stockframe.sources import storage
    from stockframe.sources.tables import read_table

    base = (folder or scratch_path(spark, "current")).rstrip("/")
    tables = {}
    for name, (feed, build) in CURRENT_TABLES.items():
        path = f"{base}/{name}"
        df = build(read_table(spark, root, feed))
        if not storage.is_complete(spark, path):
            df.write.mode("overwrite").parquet(path)
        tables[name] = spark.read.schema(df.schema).parquet(path)
    return tables


def register_sources(spark: SparkSession, root: str, current_tables: dict | None = None) -> None:
    """Register the views the dataset statements read.

    ``current_tables`` may hold already materialised current-state tables
    (``order_lines_current``, ``purchase_orders_current``) to read instead of
    recomputing them from the feeds.
    """
    frames = register_tables(spark, root, ["order_lines", "purchase_orders", "transfers", "warehouses"])
    current_tables = current_tables or {}
    order_lines = current_tables.get("order_lines_current")
    if order_lines is None:
        order_lines = current_order_lines(frames["order_lines"])
    order_lines.createOrReplaceTempView("order_lines_current")
    purchase_orders = current_tables.get("purchase_orders_current")
    if purchase_orders is None:
        purchase_orders = current_purchase_orders(frames["purchase_orders"])
    purchase_orders.createOrReplaceTempView("purchase_orders_current")


def run_dataset(spark: SparkSession, name: str, today: str | dt.date) -> DataFrame:
    """Run one dataset's statement over the registered views and register its result."""
    for needed in _PREREQUISITES.get(name, ()):
        run_dataset(spark, needed, today)
    file = DATASET_FILES.get(name) or VIEW_FILES[name]
    df = run_sql_file(spark, SQL_DIR / file, {"today": as_date(today)})
    df.createOrReplaceTempView(name)
    return df


def sale_lines(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Current order lines counted as sales up to ``today``, with month and
    exact net amount: the common input of sales, revenue and line-level reports."""
    register_sources(spark, root)
    return run_dataset(spark, "sale_lines", today)


def build_dataset(spark: SparkSession, root: str, name: str, today=DEFAULT_TODAY) -> DataFrame:
    register_sources(spark, root)
    return run_dataset(spark, name, today)


def sales_monthly(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units sold up to ``today`` per SKU, raw channel and ship month."""
    return build_dataset(spark, root, "sales", today)


def revenue_monthly(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Net sales amount up to ``today`` per SKU, raw channel and ship month."""
    return build_dataset(spark, root, "revenue", today)


def purchase_monthly(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units received up to ``today`` per SKU and receipt month."""
    return build_dataset(spark, root, "purchase", today)


def purchase_plan_monthly(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units on order and due after ``today`` per SKU and due month."""
    return build_dataset(spark, root, "purchase_plan", today)


def inventory_month_end(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Month-end book stock per SKU through the month before ``today``'s month."""
    return build_dataset(spark, root, "invent_eom", today)


def transfer_monthly(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Inter-region units moved up to ``today`` per SKU, month and region pair."""
    return build_dataset(spark, root, "transfer", today)


def build_datasets(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, materialize: bool = False
) -> dict[str, DataFrame]:
    """All six datasets for one as-of date, keyed by dataset name.

    With ``materialize`` the current-state feeds are written once first
    (see ``materialize_current``), for callers that run several datasets.
    """
    register_sources(spark, root, materialize_current(spark, root) if materialize else None)
    frames = {}
    for name in DATASET_FILES:
        try:
            frames[name] = run_dataset(spark, name, today)
        except Exception as error:
            raise DatasetFailed(name, error) from error
    return frames


def load_datasets(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """The six datasets stacked as (dataset, sku, month, value).

    ``value`` is each dataset's measure (its last column); channel and region
    columns are not carried, so rows of one dataset may share sku and month.
    """
    frames = build_datasets(spark, root, today, materialize=True)
    stacked = None
    for name, df in frames.items():
        part = df.select(
            F.lit(name).alias("dataset"),
            F.col("sku"),
            F.col("month"),
            F.col(df.columns[-1]).cast("double").alias("value"),
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


# DuckDB statements computing the same datasets from the raw tables, used by
# the tests as an independent check of the SQL files above.
SALES_MONTHLY_SQL = f"WITH {_c.sales_cte()} SELECT * FROM sales"
REVENUE_MONTHLY_SQL = f"WITH {_c.sales_cte()}, {_c.revenue_cte()} SELECT * FROM revenue"
PURCHASE_MONTHLY_SQL = f"WITH {_c.purchase_cte()} SELECT * FROM purchase"
PURCHASE_PLAN_MONTHLY_SQL = f"WITH {_c.purchase_cte()}, {_c.purchase_plan_cte()} SELECT * FROM purchase_plan"
INVENTORY_MONTH_END_SQL = (
    f"WITH {_c.sales_cte()}, {_c.purchase_cte()}, {_c.invent_eom_cte()} SELECT * FROM invent_eom"
)
TRANSFER_MONTHLY_SQL = f"WITH {_c.transfer_cte()} SELECT * FROM transfer"
LOAD_DATASETS_SQL = f"""WITH {_c.all_datasets_ctes()}
SELECT 'sales' AS dataset, sku, month, qty AS value FROM sales
UNION ALL SELECT 'revenue', sku, month, amount FROM revenue
UNION ALL SELECT 'purchase', sku, month, qty FROM purchase
UNION ALL SELECT 'purchase_plan', sku, month, qty FROM purchase_plan
UNION ALL SELECT 'invent_eom', sku, month, on_hand FROM invent_eom
UNION ALL SELECT 'transfer', sku, month, qty FROM transfer"""
