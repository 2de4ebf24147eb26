"""How much of each SKU to buy now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.plans import checks as _c
from stockframe.plans.calendar import add_months, month_of
from stockframe.plans.datasets import as_date, current_purchase_orders, sales_monthly
from stockframe.sources.tables import read_table

DEMAND_MONTHS = 12
#: Standard deviations of demand kept as safety stock: about 95% of lead times pass without a stock-out.
SERVICE_FACTOR = 1.65
DAYS_PER_MONTH = 30


def _supply(spark: SparkSession, root: str, today) -> DataFrame:
    """Per SKU: units received and on order, and the summed lead times of its received lines."""
    day = F.lit(as_date(today))
    received = (
        F.col("status").isin("received", "partial") & F.col("qty_received").isNotNull() & (F.col("received_on") <= day)
    )
    waiting = (
        (F.col("ordered_on") <= day)
        & F.coalesce(F.col("status") != "cancelled", F.lit(True))
        & (F.col("received_on").isNull() | (F.col("received_on") > day))
    )
    lead = F.when(received, F.datediff("received_on", "ordered_on"))
    lead = F.when(lead >= 0, lead)
    lines = current_purchase_orders(read_table(spark, root, "purchase_orders")).where("sku IS NOT NULL")
    return lines.groupBy("sku").agg(
        F.sum(F.when(received, F.col("qty_received")).otherwise(0)).cast("double").alias("received"),
        F.sum(F.when(waiting, F.col("qty_ordered")).otherwise(0)).cast("double").alias("on_order"),
        F.sum(lead).alias("lead_sum"),
        F.count(lead).alias("lead_lines"),
    )


def _demand(sales: DataFrame, today) -> DataFrame:
    """Per SKU sold in the last twelve complete months: all units sold, mean and spread per month."""
    month = month_of(today)
    recent = F.col("month").between(F.lit(add_months(month, -DEMAND_MONTHS)), F.lit(add_months(month, -1)))
    monthly = sales.groupBy("sku", "month").agg(F.sum("qty").alias("qty"))
    in_year = F.when(recent, F.col("qty")).otherwise(0.0)
    sums = monthly.groupBy("sku").agg(
        F.sum("qty").alias("sold"),
        F.count(F.when(recent, 1)).alias("months"),
        F.sum(in_year).alias("total"),
        F.sum(in_year * in_year).alias("squares"),
    )
    # Months without sales add nothing to either sum but count as months. Whole units keep the sums exact.
    n = DEMAND_MONTHS
    variance = (n * F.col("squares") - F.col("total") * F.col("total")) / (n * (n - 1))
    return sums.where("months > 0").select(
        "sku", "sold", (F.col("total") / n).alias("avg_demand"), F.sqrt(variance).alias("sd_demand")
    )


def replenishment_plan(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units to order per SKU so that stock covers the lead time's demand plus a safety margin.

    A SKU that was never received takes the mean lead time of all received
    lines; if there are none at all, lead time and order are NULL.
    """
    supply = _supply(spark, root, today)
    overall = supply.agg((F.sum("lead_sum") / F.sum("lead_lines")).alias("overall_lead"))  # one row
    joined = _demand(sales_monthly(spark, root, today), today).join(supply, "sku", "left").crossJoin(F.broadcast(overall))
    months = F.col("lead_days") / DAYS_PER_MONTH
    short = F.col("reorder_point") - F.col("on_hand") - F.col("on_order")
    return (
        joined.withColumns(
            {
                "on_hand": F.coalesce("received", F.lit(0.0)) - F.col("sold"),
                "on_order": F.coalesce("on_order", F.lit(0.0)),
                "lead_days": F.coalesce(F.try_divide("lead_sum", "lead_lines"), "overall_lead"),
            }
        )
        .withColumn("reorder_point", F.col("avg_demand") * months + SERVICE_FACTOR * F.col("sd_demand") * F.sqrt(months))
        .withColumn("order_qty", F.when(short < 0, F.lit(0.0)).otherwise(short))
        .select("sku", "on_hand", "on_order", "avg_demand", "sd_demand", "lead_days", "reorder_point", "order_qty")
    )


# DuckDB statement computing the same plan from a dense calendar, used by the tests as a check.
REPLENISHMENT_PLAN_SQL = f"""WITH {_c.sales_cte()}, {_c.purchase_cte()},
y AS (
  SELECT DISTINCT s.sku, CAST(g.m AS DATE) AS month
  FROM sales s, generate_series(DATE '2024-10-01', DATE '2025-09-01', INTERVAL 1 MONTH) AS g(m)
  WHERE s.month BETWEEN DATE '2024-10-01' AND DATE '2025-09-01'
),
u AS (SELECT sku, month, sum(qty) AS qty FROM sales GROUP BY ALL),
d AS (
  SELECT y.sku, avg(coalesce(u.qty, 0)) AS avg_demand, stddev_samp(coalesce(u.qty, 0)) AS sd_demand
  FROM y LEFT JOIN u ON u.sku = y.sku AND u.month = y.month GROUP BY y.sku
),
leads AS (
  SELECT sku, received_on - ordered_on AS days FROM cur_po
  WHERE status IN ('received', 'partial') AND sku IS NOT NULL AND qty_received IS NOT NULL
    AND received_on <= DATE '2025-10-28' AND received_on >= ordered_on
),
p AS (
  SELECT d.*,
    coalesce((SELECT sum(qty) FROM purchase WHERE purchase.sku = d.sku), 0.0)
      - (SELECT sum(qty) FROM sales WHERE sales.sku = d.sku) AS on_hand,
    CAST(coalesce((SELECT sum(qty_ordered) FROM cur_po WHERE cur_po.sku = d.sku AND ordered_on <= DATE '2025-10-28'
      AND (status IS NULL OR status <> 'cancelled')
      AND (received_on IS NULL OR received_on > DATE '2025-10-28')), 0) AS DOUBLE) AS on_order,
    coalesce((SELECT avg(days) FROM leads WHERE leads.sku = d.sku), (SELECT avg(days) FROM leads)) AS lead_days
  FROM d
),
r AS (SELECT *, avg_demand * lead_days / 30 + 1.65 * sd_demand * sqrt(lead_days / 30) AS reorder_point FROM p)
SELECT sku, on_hand, on_order, avg_demand, sd_demand, lead_days, reorder_point,
       greatest(reorder_point - on_hand - on_order, 0.0) AS order_qty
FROM r"""
