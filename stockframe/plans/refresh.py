"""Refreshing the stored monitoring datasets: only months that changed are rewritten.

Each of the six datasets is kept as a Parquet table partitioned by month. A
refresh builds the dataset anew, compares it with the stored rows in one
aggregation, and replaces the months in which anything differs. Comparing with
what is stored, rather than with a log of past runs, makes a refresh safe to
repeat: one that was stopped half way is finished by the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.operators.tables import write_table
from stockframe.plans import checks as _c
from stockframe.plans.datasets import CURRENT_TABLES, DATASET_FILES, DatasetFailed, as_date, register_sources, run_dataset
from stockframe.session import scratch_path
from stockframe.sources import storage
from stockframe.sources.tables import read_table

PREVIOUS = "2025-10-21"
REPORT_SCHEMA = "dataset STRING, month DATE, n_added BIGINT, n_removed BIGINT, n_changed BIGINT"
#: Column that tells when a row of a versioned feed became known.
KNOWN_AT = {"order_lines": "ingested_at", "purchase_orders": "updated_at"}
#: False in the one row that stands for a month whose rows are all gone: an
#: overwrite replaces a partition only if it brings at least one row for it.
LIVE = "is_live"


def stored_dataset(spark: SparkSession, store: str, name: str, like: DataFrame) -> DataFrame:
    """The stored rows of a dataset, with the columns of ``like``; none before its first refresh."""
    path = f"{store}/{name}"
    if not any(entry.startswith("month=") for entry in storage.list_names(spark, path)):
        return like.limit(0)
    rows = spark.read.schema(like.withColumn(LIVE, F.lit(True)).schema).parquet(path)
    return rows.where(LIVE).select(like.columns)


def compare_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per key of either table: the key, its ``old`` and ``new`` value, and which tables hold it.

    The last column is the value, the others are the key; NULL keys match each other.
    """
    *keys, value = new.columns
    sides = old.select(*keys, F.lit(False).alias("is_new"), value).unionByName(new.select(*keys, F.lit(True).alias("is_new"), value))
    return sides.groupBy(*keys).agg(
        F.max(F.when(~F.col("is_new"), F.col(value))).alias("old"),
        F.max(F.when(F.col("is_new"), F.col(value))).alias("new"),
        F.bool_or(~F.col("is_new")).alias("in_old"),
        F.bool_or("is_new").alias("in_new"),
    )


def refresh_dataset(store: str, name: str, new: DataFrame) -> list[tuple]:
    """Bring a stored dataset to the rows of ``new``; return its changed months as report rows."""
    spark = new.sparkSession
    *keys, value = new.columns
    scratch = scratch_path(spark, f"compared_{name}")
    try:
        rows = write_table(compare_rows(stored_dataset(spark, store, name, new), new), scratch, name)
        counts = rows.groupBy("month").agg(
            F.count_if(~F.col("in_old")).alias("n_added"),
            F.count_if(~F.col("in_new")).alias("n_removed"),
            F.count_if(F.col("in_old") & F.col("in_new") & ~F.col("old").eqNullSafe(F.col("new"))).alias("n_changed"),
            F.bool_or("in_new").alias("filled"),
        )
        # One row per calendar month at most.
        changed = counts.where("n_added + n_removed + n_changed > 0").collect()
        if changed:
            kept = rows.where(F.col("in_new") & F.col("month").isin([row.month for row in changed]))
            kept = kept.select(*keys, F.col("new").alias(value), F.lit(True).alias(LIVE))
            emptied = spark.createDataFrame([(row.month, False) for row in changed if not row.filled], f"month DATE, {LIVE} BOOLEAN")
            kept = kept.unionByName(emptied, allowMissingColumns=True).hint("rebalance", "month")
            kept.write.partitionBy("month").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(f"{store}/{name}")
        return [(name, row.month, row.n_added, row.n_removed, row.n_changed) for row in changed]
    finally:
        storage.delete(spark, scratch)


def refresh_datasets(spark: SparkSession, root: str, store: str, today=DEFAULT_TODAY, known_before: dt.date | None = None) -> DataFrame:
    """Bring all six datasets below ``store`` to ``today``; return the changes per dataset and month.

    ``known_before`` leaves out feed rows that became known on that day or
    later, to store a past run as it was. An empty store is filled.
    """
    scratch = scratch_path(spark, "current")
    try:
        current = {}
        for view, (feed, latest) in CURRENT_TABLES.items():
            rows = read_table(spark, root, feed)
            if known_before:
                rows = rows.where(F.col(KNOWN_AT[feed]) < F.lit(known_before).cast("timestamp_ntz"))
            current[view] = write_table(latest(rows), f"{scratch}/{view}", view)
        register_sources(spark, root, current)
        report = []
        for name in DATASET_FILES:
            try:
                report += refresh_dataset(store, name, run_dataset(spark, name, today))
            except Exception as error:
                raise DatasetFailed(name, error) from error
        return spark.createDataFrame(report, REPORT_SCHEMA)
    finally:
        register_sources(spark, root)  # the views read the feeds again
        storage.delete(spark, scratch)


def inventory_monitor_refresh(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, previous=PREVIOUS, store: str | None = None
) -> DataFrame:
    """What changed in the stored datasets between the run of ``previous`` and ``today``.

    Without a ``store`` that earlier runs have filled, the run of ``previous``
    is stored first, from the feed rows known before that day.
    """
    if store is None:
        store = scratch_path(spark, "monitor_store")
        refresh_datasets(spark, root, store, previous, as_date(previous))
    return refresh_datasets(spark, root, store.rstrip("/"), today)


# DuckDB statement computing the same changes from two full builds, used by the tests as a check.
_KEYED_ROWS = """
SELECT 'sales' AS dataset, month, to_json([sku, channel]) AS key, qty AS value FROM sales
UNION ALL SELECT 'revenue', month, to_json([sku, channel]), amount FROM revenue
UNION ALL SELECT 'purchase', month, to_json([sku]), qty FROM purchase
UNION ALL SELECT 'purchase_plan', month, to_json([sku]), qty FROM purchase_plan
UNION ALL SELECT 'invent_eom', month, to_json([sku]), on_hand FROM invent_eom
UNION ALL SELECT 'transfer', month, to_json([sku, from_region, to_region]), qty FROM transfer"""

INVENTORY_MONITOR_REFRESH_SQL = f"""
WITH known_lines AS (SELECT * FROM order_lines WHERE ingested_at < DATE '{PREVIOUS}'),
known_po AS (SELECT * FROM purchase_orders WHERE updated_at < DATE '{PREVIOUS}'),
old_rows AS (
  WITH order_lines AS (SELECT * FROM known_lines), purchase_orders AS (SELECT * FROM known_po),
  {_c.all_datasets_ctes(PREVIOUS)} {_KEYED_ROWS}
),
new_rows AS (WITH {_c.all_datasets_ctes(DEFAULT_TODAY)} {_KEYED_ROWS})
SELECT dataset, month,
       count(*) FILTER (WHERE o.key IS NULL) AS n_added,
       count(*) FILTER (WHERE n.key IS NULL) AS n_removed,
       count(*) FILTER (WHERE o.key IS NOT NULL AND n.key IS NOT NULL) AS n_changed
FROM old_rows o FULL JOIN new_rows n USING (dataset, month, key)
WHERE o.key IS NULL OR n.key IS NULL OR o.value IS DISTINCT FROM n.value
GROUP BY dataset, month
"""
