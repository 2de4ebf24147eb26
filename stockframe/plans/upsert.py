"""Merging order feed batches into a keyed current-state table.

The feed delivers a batch each day. The table keeps them as one Parquet partition
for each month of arrival: a daily merge replaces the current month, which then
holds its new day too, and touches no other. So a batch may be merged twice, in
any order, or again after a stop. The keyed table is the latest version
(greatest ingested_at) of every line over all partitions: an older version
never replaces a newer one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.operators.versions import latest_version
from stockframe.session import scratch_path
from stockframe.sources import storage
from stockframe.sources.tables import SCHEMAS, read_table

MONTH = "arrival_month"
TABLE_SCHEMA = f"{SCHEMAS['order_lines']}, {MONTH} DATE"


def by_arrival(order_lines: DataFrame) -> DataFrame:
    """The feed with the month in which each row arrived."""
    return order_lines.withColumn(MONTH, F.trunc(F.col("ingested_at").cast("date"), "month"))


def merged_months(spark: SparkSession, table: str) -> list[dt.date]:
    """Months that are in the table, in order: the record that a restart resumes from."""
    names = [name for name in storage.list_names(spark, table) if name.startswith(f"{MONTH}=")]
    return sorted(dt.date.fromisoformat(name.split("=", 1)[1]) for name in names)


def merge_months(arrived: DataFrame, table: str) -> None:
    """Write everything that arrived in each month as its partition of ``table``, in place of what was there."""
    dealt = arrived.hint("rebalance", MONTH)  # a large month fills several files
    dealt.write.partitionBy(MONTH).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(table)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The keyed table: latest version per line_id over all merged batches."""
    rows = spark.read.schema(TABLE_SCHEMA).parquet(table) if merged_months(spark, table) else spark.createDataFrame([], TABLE_SCHEMA)
    return latest_version(rows.drop(MONTH), ["line_id"], ["ingested_at"])


def order_lines_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the order feed's new batches into the keyed table and return it.

    New are the months that the table lacks, and its newest month, which may have
    grown since. An older month that is delivered again goes through ``merge_months``.
    """
    table = (table or scratch_path(spark, "order_lines_state")).rstrip("/")
    arrived = by_arrival(read_table(spark, root, "order_lines"))
    finished = merged_months(spark, table)[:-1]
    merge_months(arrived.where(~F.col(MONTH).isin(finished)) if finished else arrived, table)
    return current_table(spark, table)


# DuckDB statement computing the same final table, used by the tests as a check.
ORDER_LINES_UPSERT_SQL = """
SELECT * FROM order_lines
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1
"""
