"""Month-end stock valued at its moving average purchase cost.

A receipt of q units at cost c turns the average a into (s a + q c) / (s + q), s being
the stock before it. That is a linear step, and linear steps can be joined
into one: each month's receipts become a single step of their SKU, and only
the few months of a SKU are then followed in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.plans import checks as _c
from stockframe.plans.costing import receipt_lines
from stockframe.plans.datasets import inventory_month_end, sale_lines

#: ``keep`` and ``add`` change a known average; ``fresh`` is the average if there was none before.
_STEP = "struct<keep:double,add:double,fresh:double>"


def _priced_receipts(spark: SparkSession, root: str, today) -> DataFrame:
    """Receipts of more than 0 units with the SKU's stock just before each; a day's receipts come before its sales."""
    receipts = receipt_lines(spark, root, today).select(
        "sku", F.col("received_on").alias("day"), "po_line_id", F.col("qty_received").alias("qty"), "unit_cost"
    )
    sold = sale_lines(spark, root, today).select("sku", F.col("shipped_at").cast("date").alias("day"), -F.col("qty"))
    daily = receipts.select("sku", "day", "qty").union(sold).groupBy("sku", "day").agg(F.sum("qty").alias("net"))
    earlier = Window.unboundedPreceding, -1
    opening = F.coalesce(F.sum("net").over(Window.partitionBy("sku").orderBy("day").rowsBetween(*earlier)), F.lit(0))
    inside = F.sum("qty").over(Window.partitionBy("sku", "day").orderBy("po_line_id").rowsBetween(*earlier))
    priced = receipts.join(daily.select("sku", "day", opening.alias("opening")), ["sku", "day"])
    return priced.withColumn("stock", F.col("opening") + F.coalesce(inside, F.lit(0))).where("qty > 0")


def _join_steps(so_far: Column, receipt: Column) -> Column:
    """One receipt more: all three parts of a step go through it."""
    stock = F.greatest(receipt["stock"], F.lit(0)).cast("double")
    keep, add = stock / (stock + receipt["qty"]), receipt["qty"] * receipt["cost"] / (stock + receipt["qty"])
    fresh = F.coalesce(keep * so_far["fresh"] + add, receipt["cost"])
    return F.struct((keep * so_far["keep"]).alias("keep"), (keep * so_far["add"] + add).alias("add"), fresh.alias("fresh")).cast(_STEP)


def stock_value_month_end(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Book stock of each SKU at each month end, its moving average cost and its value.

    Without stock before it, a receipt sets the average to its own cost. Until a
    SKU's first receipt, average and value are NULL. Negative stock has a negative value.
    """
    receipt = F.struct("day", "po_line_id", "stock", "qty", F.col("unit_cost").cast("double").alias("cost"))
    monthly = _priced_receipts(spark, root, today).groupBy("sku", F.trunc("day", "month").alias("month"))
    start = F.struct(F.lit(1.0).alias("keep"), F.lit(0.0).alias("add"), F.lit(None).cast("double").alias("fresh")).cast(_STEP)
    steps = monthly.agg(F.aggregate(F.array_sort(F.collect_list(receipt)), start, _join_steps).alias("step"))
    by_month = Window.partitionBy("sku").orderBy("month")
    follow = lambda cost, step: F.coalesce(step["keep"] * cost + step["add"], step["fresh"])
    average = F.aggregate(F.collect_list("step").over(by_month), F.lit(None).cast("double"), follow)
    known = steps.select("sku", "month", average.alias("avg_cost"))
    stock = inventory_month_end(spark, root, today).join(known, ["sku", "month"], "left")
    carried = stock.withColumn("avg_cost", F.last("avg_cost", ignorenulls=True).over(by_month))
    return carried.select("sku", "month", "on_hand", "avg_cost", (F.col("on_hand") * F.col("avg_cost")).alias("value"))


# DuckDB statement that follows every receipt in turn, used by the tests as a check.
STOCK_VALUE_MONTH_END_SQL = f"""WITH RECURSIVE {_c.sales_cte()}, {_c.purchase_cte()}, {_c.invent_eom_cte()},
events AS (
  SELECT sku, received_on AS day, 0 AS late, po_line_id AS id, qty_received AS q, CAST(unit_cost AS DOUBLE) AS cost FROM cur_po
  WHERE status IN ('received', 'partial') AND sku IS NOT NULL AND qty_received IS NOT NULL AND received_on <= DATE '2025-10-28'
  UNION ALL
  SELECT sku, CAST(shipped_at AS DATE), 1, line_id, -qty, NULL FROM cur_lines
  WHERE status = 'shipped' AND sku IS NOT NULL AND CAST(shipped_at AS DATE) <= DATE '2025-10-28'
),
stocked AS (SELECT *, sum(q) OVER (PARTITION BY sku ORDER BY day, late, id) - q AS s FROM events),
r AS (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY day, id) AS k FROM stocked WHERE late = 0 AND q > 0
),
a AS (
  SELECT sku, k, day, cost AS avg_cost FROM r WHERE k = 1
  UNION ALL
  SELECT r.sku, r.k, r.day, CASE WHEN r.s <= 0 THEN r.cost ELSE (r.s * a.avg_cost + r.q * r.cost) / (r.s + r.q) END
  FROM a JOIN r ON r.sku = a.sku AND r.k = a.k + 1
),
month_end AS (
  SELECT sku, CAST(date_trunc('month', day) AS DATE) AS month, arg_max(avg_cost, k) AS avg_cost FROM a GROUP BY ALL
)
SELECT e.sku, e.month, e.on_hand, m.avg_cost, e.on_hand * m.avg_cost AS value
FROM invent_eom e ASOF LEFT JOIN month_end m ON m.sku = e.sku AND m.month <= e.month"""
