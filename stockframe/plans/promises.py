"""Sharing out stock: store allocations and the dates on which open orders can ship."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.plans import checks as _c
from stockframe.plans.costing import receipt_lines
from stockframe.plans.datasets import as_date, current_order_lines, current_purchase_orders, sale_lines
from stockframe.plans.stock_positions import PLACE, STOCK_POSITION_BY_LOCATION_SQL, stock_position_by_location
from stockframe.sources.tables import read_table


def store_allocation_plan(spark: SparkSession, root: str, today=DEFAULT_TODAY, cover_days: int = 28) -> DataFrame:
    """Whole units of each SKU that every needy store gets from the distribution centres.

    A store needs what it sold in the last ``cover_days`` less what it has. Where
    stock falls short, stores get their share rounded down, and the units left
    over go to those that lost the largest fractions, then to the smaller
    warehouse_id. Closed places take no part.
    """
    day = as_date(today)
    places = read_table(spark, root, "warehouses").where(F.col("closed_on").isNull() | (F.col("closed_on") > F.lit(day)))
    places = places.select("warehouse_id", "kind")
    stock = stock_position_by_location(spark, root, today).select(*PLACE, F.greatest("on_hand", F.lit(0)).alias("stock"))
    recent = F.col("shipped_at").cast("date") > F.lit(day - dt.timedelta(days=cover_days))
    sold = sale_lines(spark, root, today).where(recent).groupBy(*PLACE).agg(F.sum("qty").alias("demand"))
    nothing = F.lit(0).cast("long")
    both = stock.withColumn("demand", nothing).unionByName(sold.withColumn("stock", nothing))
    held = both.groupBy(*PLACE).agg(F.sum("stock").alias("stock"), F.sum("demand").alias("demand")).join(places, "warehouse_id")
    # A SKU has one row per location at most, so its window is short.
    sku = Window.partitionBy("sku")
    shared = held.withColumn("available", F.sum(F.when(F.col("kind") == "dc", F.col("stock")).otherwise(0)).over(sku))
    needy = shared.withColumn("need", F.col("demand") - F.col("stock")).where("kind = 'store' AND need > 0")
    needy = needy.withColumn("total", F.sum("need").over(sku)).withColumns(
        {"share": F.expr("available * need DIV total"), "fraction": F.expr("available * need % total")}
    )
    order = sku.orderBy(F.desc("fraction"), "warehouse_id")
    needy = needy.withColumns({"place": F.row_number().over(order), "spare": F.col("available") - F.sum("share").over(sku)})
    short = F.col("share") + (F.col("place") <= F.col("spare")).cast("long")
    allocated = F.when(F.col("total") <= F.col("available"), F.col("need")).otherwise(short)
    return needy.select(*PLACE, "demand", "need", "available", allocated.alias("allocated"))


def _supply_steps(spark: SparkSession, root: str, today) -> DataFrame:
    """Per SKU the ``steps`` of its supply: from which date on how many units are there, dates ascending."""
    day = F.lit(as_date(today))
    received = receipt_lines(spark, root, today).select("sku", day.alias("day"), F.col("qty_received").alias("qty"))
    sold = sale_lines(spark, root, today).select("sku", day.alias("day"), -F.col("qty"))
    planned = current_purchase_orders(read_table(spark, root, "purchase_orders")).where(
        F.col("sku").isNotNull()
        & (F.col("due_on") > day)
        & F.coalesce(F.col("status") != "cancelled", F.lit(True))
        & (F.col("received_on").isNull() | (F.col("received_on") > day))
    )
    units = received.union(sold).union(planned.select("sku", F.col("due_on").alias("day"), "qty_ordered"))
    daily = units.groupBy("sku", "day").agg(F.sum("qty").alias("qty"))
    supply = daily.withColumn("units", F.sum("qty").over(Window.partitionBy("sku").orderBy("day")))
    return supply.groupBy("sku").agg(F.array_sort(F.collect_list(F.struct("day", "units"))).alias("steps"))


def order_promise_dates(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """The earliest date on which every open order line can ship whole, first come first served.

    A line can ship once its SKU's book stock and planned receipts cover it and
    all lines before it. Queues are added up by day first, so that the queue of
    a best seller is ordered in one task per day, not in one task.
    """
    lines = current_order_lines(read_table(spark, root, "order_lines")).where(
        F.col("sku").isNotNull() & (F.col("status") == "pending") & (F.col("qty") > 0)
    )
    lines = lines.withColumn("day", F.col("ordered_at").cast("date")).where(F.col("day") <= F.lit(as_date(today)))
    days = lines.groupBy("sku", "day").agg(F.sum("qty").alias("ordered"))
    earlier = Window.partitionBy("sku").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("sku", "day", F.coalesce(F.sum("ordered").over(earlier), F.lit(0)).alias("queued"))
    days = days.join(_supply_steps(spark, root, today), "sku", "left")
    inside = F.sum("qty").over(Window.partitionBy("sku", "day").orderBy("ordered_at", "line_id"))
    queue = lines.withColumn("inside", inside).join(days, ["sku", "day"]).withColumn("need", F.col("queued") + F.col("inside"))
    # A SKU without stock or plans has no steps; its supply of zero covers nothing.
    ready = F.filter("steps", lambda step: step["units"] >= F.col("need"))
    first = F.array_min(F.transform(ready, lambda step: F.greatest(step["day"], F.lit(as_date(today)))))
    return queue.select("line_id", "order_id", "sku", "qty", "need", first.alias("promise_on"))


# DuckDB statements computing the same results, used by the tests as an independent check.
STORE_ALLOCATION_PLAN_SQL = f"""WITH pos AS ({STOCK_POSITION_BY_LOCATION_SQL}), {_c.CURRENT_ORDER_LINES},
open_places AS (SELECT * FROM warehouses WHERE closed_on IS NULL OR closed_on > DATE '2025-10-28'),
avail AS (
  SELECT sku, sum(greatest(on_hand, 0)) AS available FROM pos JOIN open_places USING (warehouse_id) WHERE kind = 'dc' GROUP BY sku
),
d AS (
  SELECT sku, warehouse_id, sum(qty) AS demand FROM cur_lines JOIN open_places USING (warehouse_id)
  WHERE kind = 'store' AND status = 'shipped' AND sku IS NOT NULL
    AND CAST(shipped_at AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-10-28'
  GROUP BY ALL
),
n AS (
  SELECT d.*, demand - greatest(coalesce(on_hand, 0), 0) AS need, coalesce(available, 0) AS available
  FROM d LEFT JOIN pos USING (sku, warehouse_id) LEFT JOIN avail USING (sku)
),
s AS (SELECT *, sum(need) OVER (PARTITION BY sku) AS total FROM n WHERE need > 0),
f AS (
  SELECT *, available * need // total AS share,
         row_number() OVER (PARTITION BY sku ORDER BY available * need % total DESC, warehouse_id) AS place FROM s
)
SELECT sku, warehouse_id, demand, need, available,
       CASE WHEN total <= available THEN need
            ELSE share + CAST(place <= available - sum(share) OVER (PARTITION BY sku) AS INTEGER) END AS allocated
FROM f"""

ORDER_PROMISE_DATES_SQL = f"""WITH {_c.sales_cte()}, {_c.purchase_cte()},
queue AS (
  SELECT *, sum(qty) OVER (PARTITION BY sku ORDER BY ordered_at, line_id) AS need FROM cur_lines
  WHERE status = 'pending' AND sku IS NOT NULL AND qty > 0 AND CAST(ordered_at AS DATE) <= DATE '2025-10-28'
),
book AS (
  SELECT sku, sum(q) AS units FROM (SELECT sku, qty AS q FROM purchase UNION ALL SELECT sku, -qty FROM sales) GROUP BY sku
),
plan AS (
  SELECT sku, due_on, qty_ordered FROM cur_po
  WHERE due_on > DATE '2025-10-28' AND (status IS NULL OR status <> 'cancelled')
    AND (received_on IS NULL OR received_on > DATE '2025-10-28')
),
dates AS (SELECT DISTINCT sku, due_on AS d FROM plan UNION SELECT DISTINCT sku, DATE '2025-10-28' FROM queue),
supply AS (
  SELECT dates.sku, d, coalesce((SELECT units FROM book WHERE book.sku = dates.sku), 0)
    + coalesce((SELECT sum(qty_ordered) FROM plan WHERE plan.sku = dates.sku AND due_on <= d), 0) AS units
  FROM dates
)
SELECT line_id, order_id, sku, qty, CAST(need AS BIGINT) AS need,
       (SELECT min(d) FROM supply WHERE supply.sku = queue.sku AND units >= need) AS promise_on
FROM queue"""
