"""The latest stock count per SKU and location, kept current as counts stream in.

The newest count of each (sku, warehouse_id) is a streaming aggregation in
update mode, so its state is one row per key however many counts arrive and in
whatever order; a count is never dropped for being late. Each micro-batch hands
over the keys it changed. They become one partition of the snapshot table, and
a batch that runs again after a stop overwrites only its own partition. Reading
the table takes the newest count of each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.sources import storage
from stockframe.streaming.feeds import feed_stream

KEY = ["sku", "warehouse_id"]
COUNT_COLUMNS = ["counted_on", "counted_at", "count_id", "on_hand"]
SNAPSHOT_SCHEMA = (
    "sku STRING, warehouse_id INT, counted_on DATE, counted_at TIMESTAMP_NTZ, count_id BIGINT, on_hand INT, batch BIGINT"
)


def newest_count(counts: DataFrame) -> DataFrame:
    """One row per (sku, warehouse_id): the latest counted_on, then counted_at, then the largest count_id."""
    # on_hand comes last, so it never decides: count_id is unique.
    newest: Column = F.max(F.struct(*COUNT_COLUMNS)).alias("newest")
    return counts.where("sku IS NOT NULL").groupBy(*KEY).agg(newest).select(*KEY, "newest.*")


def start_count_snapshot(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the job that keeps the snapshot table in folder ``table`` current; returns the StreamingQuery."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("batch", F.lit(batch_id).cast("long"))
        changed.write.partitionBy("batch").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(table)

    counts = newest_count(feed_stream(spark, "stock_counts", landing, max_files_per_trigger))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_count_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The snapshot as (sku, warehouse_id, counted_on, counted_at, on_hand, count_id), one row per key.

    Before the first count has arrived it is empty.
    """
    started = storage.exists(spark, table)
    rows = spark.read.schema(SNAPSHOT_SCHEMA).parquet(table) if started else spark.createDataFrame([], SNAPSHOT_SCHEMA)
    stored = newest_count(rows)
    return stored.select(*KEY, "counted_on", "counted_at", "on_hand", "count_id")
