"""Cost of goods sold under first-in, first-out stock consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.operators.fifo import consumed_units, cost_of_first_units
from stockframe.session import ensure_checkpoint_dir
from stockframe.plans.datasets import as_date, current_purchase_orders, sale_lines
from stockframe.sources.tables import read_table


def fifo_sale_lines(spark, root, today):
    """Sale lines as (sku, day, qty) with non-positive quantities as 0 (they consume nothing)."""
    return sale_lines(spark, root, today).select(
        "sku", F.col("shipped_at").cast("date").alias("day"), F.greatest("qty", F.lit(0)).alias("qty")
    )


def receipt_lines(spark, root, today):
    """Received purchase lines counted as purchases up to ``today``, with all their columns."""
    lines = current_purchase_orders(read_table(spark, root, "purchase_orders"))
    return lines.where(
        F.col("status").isin("received", "partial")
        & F.col("sku").isNotNull()
        & F.col("received_on").isNotNull()
        & F.col("qty_received").isNotNull()
        & (F.col("received_on") <= F.lit(as_date(today)))
    )


def receipt_layers(spark, root, today):
    """Received purchase lines counted as purchases up to ``today``: the FIFO layers."""
    lines = receipt_lines(spark, root, today)
    return lines.select("sku", "received_on", "po_line_id", F.col("qty_received").alias("qty"), "unit_cost")


def fifo_cost_of_goods(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Cost of goods sold and uncosted units per SKU and ship month, FIFO.

    Layers are the received purchase lines counted as purchases; sales are
    the lines counted as sales. Costs are exact decimals turned into DOUBLE
    only at the end.
    """
    ensure_checkpoint_dir(spark)
    # Both inputs are read several times below (day totals, blocks, the
    # lines of a few days); they are checkpointed once so the feeds are
    # de-duplicated once. Sale lines are kept only as per-(sku, day) totals.
    layers = receipt_layers(spark, root, today).checkpoint()
    day_sales = fifo_sale_lines(spark, root, today).groupBy("sku", "day").agg(F.sum("qty").alias("qty")).checkpoint()
    day_layers = layers.groupBy("sku", F.col("received_on").alias("day")).agg(F.sum("qty").alias("qty"))
    consumed = consumed_units(day_sales, day_layers).withColumn("month", F.trunc("day", "month"))
    months = (
        consumed.groupBy("sku", "month")
        .agg(F.max("consumed").alias("_end"))
        .join(
            day_sales.groupBy("sku", F.trunc("day", "month").alias("month")).agg(F.sum("qty").cast("bigint").alias("_sold")),
            ["sku", "month"],
        )
    )
    # Month rows feed both the cost points and the result, and the point
    # costs feed both ends of each month: both small tables are checkpointed
    # so their window chains run once.
    months = months.withColumn(
        "_start", F.coalesce(F.lag("_end").over(Window.partitionBy("sku").orderBy("month")), F.lit(0).cast("bigint"))
    ).checkpoint()
    points = months.select("sku", F.col("_end").alias("units")).unionByName(
        months.select("sku", F.col("_start").alias("units"))
    ).distinct()
    costs = cost_of_first_units(points, layers).checkpoint()
    end_cost = costs.withColumnRenamed("units", "_end").withColumnRenamed("cost", "_end_cost")
    start_cost = costs.withColumnRenamed("units", "_start").withColumnRenamed("cost", "_start_cost")
    joined = months.join(end_cost, ["sku", "_end"]).join(start_cost, ["sku", "_start"])
    return joined.select(
        "sku",
        "month",
        (F.col("_end_cost") - F.col("_start_cost")).cast("double").alias("cogs"),
        (F.col("_sold") - (F.col("_end") - F.col("_start"))).cast("double").alias("uncosted_qty"),
    )
