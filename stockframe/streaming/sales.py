"""Monthly units per SKU and raw channel, kept current as the order feed streams in.

The stream appends the versions of order lines to a Parquet table, exactly
once, through Spark's own file sink. The monthly figures are then taken from
the latest version of each line. So a line that turns from 'shipped' to
'returned' leaves its month again, and neither batch sizes nor the order of
arrival matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.operators.tables import write_table
from stockframe.operators.versions import latest_version
from stockframe.sources import storage
from stockframe.streaming.feeds import feed_stream

VERSION_SCHEMA = (
    "line_id BIGINT, ingested_at TIMESTAMP_NTZ, sku STRING, channel STRING, shipped_at TIMESTAMP_NTZ, qty INT, status STRING"
)
VERSION_COLUMNS = [column.split(" ")[0] for column in VERSION_SCHEMA.split(", ")]


def start_line_versions(
    spark: SparkSession,
    landing: str,
    versions: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the job that appends arriving line versions to folder ``versions``; returns the StreamingQuery."""
    feed = feed_stream(spark, "order_lines", landing, max_files_per_trigger).select(*VERSION_COLUMNS)
    writer = feed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(versions)


def refresh_sales(spark: SparkSession, versions: str, table: str | None = None) -> DataFrame:
    """Write the monthly sales of all versions that have arrived, one row per (sku, channel, month).

    Runs after each stretch of the stream, or on a schedule beside it. Months whose lines were
    all withdrawn have no row.
    """
    started = storage.exists(spark, versions)
    rows = spark.read.schema(VERSION_SCHEMA).parquet(versions) if started else spark.createDataFrame([], VERSION_SCHEMA)
    lines = latest_version(rows, ["line_id"], ["ingested_at"])
    sold = lines.where("status = 'shipped' AND sku IS NOT NULL AND shipped_at IS NOT NULL")
    month = F.trunc(F.col("shipped_at").cast("date"), "month").alias("month")
    monthly = sold.groupBy("sku", "channel", month).agg(F.sum("qty").cast("double").alias("qty"))
    return write_table(monthly, table, "streamed-sales")
