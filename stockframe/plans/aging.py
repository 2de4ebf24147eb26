"""Month-end stock split into age bands by the receipt dates of the units held.

Stock is consumed first in, first out (see ``operators.fifo``): at a month
end the units still held are the tail of the receipt sequence after the
units consumed so far, so each receipt layer is held from its receipt month
until the month in which consumption passes its last unit. Each layer is
expanded over exactly those months, and its held units at each month end
are put in an age band by days since receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.operators.fifo import consumed_units, first_reaching, receipt_blocks
from stockframe.plans.calendar import last_complete_month
from stockframe.session import ensure_checkpoint_dir
from stockframe.plans.costing import receipt_layers, fifo_sale_lines

# Age bands in days since receipt at the month end: (label, upper bound).
AGE_BANDS = (("0-30", 30), ("31-90", 90), ("91-180", 180), ("181-365", 365), ("366+", None))


def _band(days):
    expr = None
    for label, upper in AGE_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        else:
            cond = days <= upper
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def inventory_aging(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """(sku, month, age_band, qty): FIFO-held units at each month end through
    the last complete month, by age band of their receipt date."""
    last = last_complete_month(today)
    ensure_checkpoint_dir(spark)
    layers = receipt_layers(spark, root, today).checkpoint()
    day_sales = fifo_sale_lines(spark, root, today).groupBy("sku", "day").agg(F.sum("qty").alias("qty")).checkpoint()
    day_layers = layers.groupBy("sku", F.col("received_on").alias("day")).agg(F.sum("qty").alias("qty"))
    consumed = consumed_units(day_sales, day_layers)
    monthly = consumed.groupBy("sku", F.trunc("day", "month").alias("month")).agg(F.max("consumed").alias("consumed"))

    # Receipts of one day are consecutive in FIFO order, so the units held
    # can be tracked per (sku, receipt day) block; windows then hold at most
    # one row per calendar day of a SKU.
    blocks = receipt_blocks(layers).withColumn("_receipt_month", F.trunc("day", "month"))
    targets = blocks.select(
        "sku", F.col("day").alias("received_on"), "_receipt_month",
        F.col("block_start").alias("_start"), F.col("block_end").alias("_end"),
        F.col("block_end").alias("target_key"),
    )
    points = monthly.select("sku", F.col("consumed").alias("point_key"), "month")
    spent = first_reaching(points, targets, "month").withColumnRenamed("reached", "_spent_month")
    last_held = F.least(F.lit(last), F.coalesce(F.add_months("_spent_month", -1), F.lit(last)))
    alive = (
        spent.withColumn("_last_held", last_held)
        .where(F.col("_last_held") >= F.col("_receipt_month"))
        .select("*", F.explode(F.sequence("_receipt_month", "_last_held", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    # Consumption at each month end: the latest sale month at or before it.
    span = Window.partitionBy("sku").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = alive.select("sku", "month").distinct().unionByName(monthly.select("sku", "month")).distinct()
    level = months.join(monthly, ["sku", "month"], "left").withColumn(
        "consumed", F.coalesce(F.max("consumed").over(span), F.lit(0).cast("bigint"))
    )
    held = alive.join(level, ["sku", "month"]).withColumn(
        "held", F.col("_end") - F.greatest(F.col("_start"), F.col("consumed"))
    ).where(F.col("held") > 0)
    month_end = F.last_day("month")
    return held.groupBy("sku", "month", _band(F.datediff(month_end, "received_on")).alias("age_band")).agg(
        F.sum("held").cast("double").alias("qty")
    )
