"""Stock, purchasing and transfer reports on top of the monthly datasets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.plans import checks as _c
from stockframe.plans.calendar import add_months, month_index, month_of, last_complete_month
from stockframe.plans.current import latest_stock_counts
from stockframe.plans.datasets import (
    as_date,
    build_datasets,
    current_purchase_orders,
    inventory_month_end,
    transfer_monthly,
)
from stockframe.plans.sales_reports import units_by_sku_month
from stockframe.sources.tables import read_table


def _stock_inputs(spark, root, today):
    frames = build_datasets(spark, root, today)
    sold = units_by_sku_month(frames["sales"]).withColumnRenamed("qty", "sold")
    received = frames["purchase"].withColumnRenamed("qty", "received")
    return frames["invent_eom"], received, sold, frames


def sell_through_monthly(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units sold as a share of opening stock plus units received, per SKU month.

    ``on_hand = opening + received - sold`` holds on every row.
    """
    eom, received, sold, _ = _stock_inputs(spark, root, today)
    previous = Window.partitionBy("sku").orderBy("month")
    joined = (
        eom.join(received, ["sku", "month"], "left")
        .join(sold, ["sku", "month"], "left")
        .select(
            "sku",
            "month",
            F.coalesce(F.lag("on_hand").over(previous), F.lit(0.0)).alias("opening"),
            F.coalesce("received", F.lit(0.0)).alias("received"),
            F.coalesce("sold", F.lit(0.0)).alias("sold"),
        )
    )
    base = F.col("opening") + F.col("received")
    return joined.withColumn("sell_through", F.when(base > 0, F.col("sold") / base))


def _recent_sales(sold: DataFrame, last, months: int, name: str) -> DataFrame:
    first = add_months(last, -(months - 1))
    return (
        sold.where(F.col("month").between(F.lit(first), F.lit(last)))
        .groupBy("sku")
        .agg(F.sum("sold").alias(name))
    )


def months_of_cover(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Months the last month-end stock lasts at the trailing three-month sales rate."""
    eom, _, sold, _ = _stock_inputs(spark, root, today)
    last = last_complete_month(today)
    stock = eom.where(F.col("month") == F.lit(last)).select("sku", "on_hand")
    recent = _recent_sales(sold, last, 3, "_sold_3m")
    avg = (F.coalesce(F.col("_sold_3m"), F.lit(0.0)) / 3).alias("avg_monthly_sales")
    joined = stock.join(recent, "sku", "left").select("sku", "on_hand", avg)
    return joined.withColumn(
        "cover_months",
        F.when(F.col("avg_monthly_sales") > 0, F.col("on_hand") / F.col("avg_monthly_sales")),
    )


def stockout_months(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Month ends without book stock, with that month's sales and the run length."""
    eom, _, sold, _ = _stock_inputs(spark, root, today)
    ordered = Window.partitionBy("sku").orderBy("_m")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = eom.withColumn("_m", month_index("month")).withColumns(
        {
            "_first": F.min("_m").over(Window.partitionBy("sku")),
            "_last_stocked": F.max(F.when(F.col("on_hand") > 0, F.col("_m"))).over(upto),
        }
    )
    run = F.col("_m") - F.coalesce(F.col("_last_stocked"), F.col("_first") - 1)
    return (
        marked.where(F.col("on_hand") <= 0)
        .join(sold, ["sku", "month"], "left")
        .select(
            "sku",
            "month",
            "on_hand",
            F.coalesce("sold", F.lit(0.0)).alias("sold"),
            run.cast("int").alias("run_length"),
        )
    )


def dead_stock(spark: SparkSession, root: str, today=DEFAULT_TODAY, months: int = 6) -> DataFrame:
    """SKUs holding stock at the last month end without sales in the last ``months`` months."""
    eom, _, sold, frames = _stock_inputs(spark, root, today)
    last = last_complete_month(today)
    stock = eom.where((F.col("month") == F.lit(last)) & (F.col("on_hand") > 0)).select("sku", "on_hand")
    recent = _recent_sales(sold, last, months, "_recent")
    last_sale = (
        frames["sales"].where(F.col("month") <= F.lit(last)).groupBy("sku").agg(F.max("month").alias("last_sale_month"))
    )
    dead = stock.join(recent, "sku", "left").where(F.coalesce(F.col("_recent"), F.lit(0.0)) <= 0)
    return dead.join(last_sale, "sku", "left").select(
        "sku",
        "on_hand",
        "last_sale_month",
        (F.lit(last.year * 12 + last.month) - month_index("last_sale_month")).cast("int").alias("months_since_sale"),
    )


def inventory_reconciliation(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Book stock against counted stock per SKU on the last month-end date."""
    last = last_complete_month(today)
    count_date = add_months(last, 1) - dt.timedelta(days=1)
    book = (
        inventory_month_end(spark, root, today)
        .where(F.col("month") == F.lit(last))
        .select("sku", F.col("on_hand").alias("book"))
    )
    counts = read_table(spark, root, "stock_counts").where(
        F.col("sku").isNotNull() & (F.col("counted_on") == F.lit(count_date))
    )
    chosen = latest_stock_counts(counts, count_date)
    counted = chosen.groupBy("sku").agg(
        F.coalesce(F.sum("on_hand"), F.lit(0)).cast("double").alias("counted")
    )
    joined = book.join(counted, "sku", "full_outer")
    return joined.select(
        "sku", "book", "counted", (F.col("counted") - F.col("book")).alias("variance")
    )


def projected_stock(spark: SparkSession, root: str, today=DEFAULT_TODAY, horizon: int = 6) -> DataFrame:
    """Forward stock per SKU for ``horizon`` months from current stock, planned
    receipts and the trailing three-month sales rate."""
    frames = build_datasets(spark, root, today)
    last = last_complete_month(today)
    first = month_of(today)
    sold = units_by_sku_month(frames["sales"]).withColumnRenamed("qty", "sold")
    stock = frames["invent_eom"].where(F.col("month") == F.lit(last)).select("sku", "on_hand")
    this_month = F.col("month") == F.lit(first)
    received_now = frames["purchase"].where(this_month).select("sku", F.col("qty").alias("_in_m1"))
    sold_now = sold.where(this_month).select("sku", F.col("sold").alias("_out_m1"))
    avg = _recent_sales(sold, last, 3, "_sold_3m")
    base = (
        stock.join(received_now, "sku", "left")
        .join(sold_now, "sku", "left")
        .join(avg, "sku", "left")
        .select(
            "sku",
            (F.col("on_hand") + F.coalesce("_in_m1", F.lit(0.0)) - F.coalesce("_out_m1", F.lit(0.0))).alias("_start"),
            (F.coalesce("_sold_3m", F.lit(0.0)) / 3).alias("_avg"),
        )
    )
    months = base.select(
        "*", F.posexplode(F.sequence(F.lit(first), F.lit(add_months(first, horizon - 1)), F.expr("INTERVAL 1 MONTH"))).alias("_k", "month")
    )
    plan = frames["purchase_plan"].select("sku", "month", F.col("qty").alias("_plan"))
    cumulative = Window.partitionBy("sku").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = months.join(plan, ["sku", "month"], "left")
    planned = F.sum(F.coalesce("_plan", F.lit(0.0))).over(cumulative)
    return joined.select(
        "sku",
        "month",
        (F.col("_start") + planned - F.col("_avg") * (F.col("_k") + 1)).alias("projected_on_hand"),
    )


def stock_value_by_warehouse(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units and cost value of the latest counted stock per location."""
    latest = latest_stock_counts(read_table(spark, root, "stock_counts"), today)
    costs = read_table(spark, root, "skus").select("sku", "unit_cost")
    joined = latest.join(costs, "sku", "left")
    return joined.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("n_skus"),
        F.coalesce(F.sum("on_hand"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.col("on_hand") * F.col("unit_cost")), F.lit(0)).cast("double").alias("value"),
        F.count(F.when(F.col("on_hand").isNotNull() & F.col("unit_cost").isNull(), True)).alias("n_uncosted"),
    )


def _current_po(spark, root):
    return current_purchase_orders(read_table(spark, root, "purchase_orders"))


def open_po_aging(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Open purchase order lines past their due date, with days overdue and a bucket."""
    day = F.lit(as_date(today))
    lines = _current_po(spark, root).where(F.col("status").isin("open", "partial") & (F.col("due_on") < day))
    overdue = F.datediff(day, F.col("due_on"))
    bucket = (
        F.when(overdue <= 30, "1-30").when(overdue <= 60, "31-60").when(overdue <= 90, "61-90").otherwise("90+")
    )
    return lines.select(
        "po_line_id",
        "sku",
        "supplier_code",
        "due_on",
        (F.col("qty_ordered") - F.coalesce(F.col("qty_received"), F.lit(0))).cast("bigint").alias("open_qty"),
        overdue.cast("int").alias("days_overdue"),
        bucket.alias("bucket"),
    )


def _received_lines(spark, root):
    return _current_po(spark, root).where(
        F.col("status").isin("received", "partial") & F.col("received_on").isNotNull()
    )


def supplier_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Observed order-to-receipt lead time per supplier.

    The median is exact: lead days are counted per (supplier, days) first,
    a small table even for a supplier holding most lines, and the median is
    the smallest value whose cumulative count reaches half the lines.
    """
    lines = _received_lines(spark, root).withColumn("lead_days", F.datediff("received_on", "ordered_on"))
    stats = lines.groupBy("supplier_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg("lead_days").alias("avg_lead_days"),
        F.min("lead_days").cast("int").alias("min_lead_days"),
        F.max("lead_days").cast("int").alias("max_lead_days"),
    )
    histogram = lines.groupBy("supplier_code", "lead_days").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("supplier_code").orderBy("lead_days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = histogram.withColumns(
        {"_cum": F.sum("_n").over(upto), "_all": F.sum("_n").over(Window.partitionBy("supplier_code"))}
    )
    median = (
        cumulative.where(F.col("_cum") * 2 >= F.col("_all"))
        .groupBy("supplier_code")
        .agg(F.min("lead_days").cast("int").alias("median_lead_days"))
    )
    return stats.join(median, stats["supplier_code"].eqNullSafe(median["supplier_code"])).select(
        stats["supplier_code"], "n_lines", "avg_lead_days", "min_lead_days", "max_lead_days", "median_lead_days"
    )


def supplier_on_time_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of purchase lines received by their due date, per supplier and due month."""
    lines = _current_po(spark, root).where(F.col("due_on").isNotNull() & F.col("received_on").isNotNull())
    per_cell = lines.groupBy("supplier_code", F.trunc("due_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_received"),
        F.count(F.when(F.col("received_on") <= F.col("due_on"), True)).alias("n_on_time"),
    )
    return per_cell.withColumn("on_time_rate", F.col("n_on_time") / F.col("n_received"))


def transfers_in_transit(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Transfers shipped on or before ``today`` and not received by then."""
    day = F.lit(as_date(today))
    moves = (
        read_table(spark, root, "transfers")
        .where(
            (F.col("status") != "cancelled")
            & (F.col("shipped_at").cast("date") <= day)
            & (F.col("received_at").isNull() | (F.col("received_at").cast("date") > day))
        )
        .select("transfer_id", "sku", "from_warehouse", "to_warehouse", "shipped_at", "qty")
        .distinct()
    )
    return moves.withColumn("days_in_transit", F.datediff(day, F.col("shipped_at").cast("date")).cast("int"))


def region_net_transfer(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units into and out of each region per month through inter-region transfers."""
    moves = transfer_monthly(spark, root, today)
    flows = moves.select(
        F.col("to_region").alias("region"), "month", F.col("qty").alias("in_qty"), F.lit(0.0).alias("out_qty")
    ).unionByName(
        moves.select(
            F.col("from_region").alias("region"), "month", F.lit(0.0).alias("in_qty"), F.col("qty").alias("out_qty")
        )
    )
    per_cell = flows.groupBy("region", "month").agg(F.sum("in_qty").alias("in_qty"), F.sum("out_qty").alias("out_qty"))
    return per_cell.withColumn("net_qty", F.col("in_qty") - F.col("out_qty"))


# DuckDB statements computing the same reports from the raw tables, used by
# the tests as an independent check.
_ALL = f"{_c.sales_cte()}, {_c.purchase_cte()}, {_c.invent_eom_cte()}"
_SOLD = "sold AS (SELECT sku, month, sum(qty) AS sold FROM sales GROUP BY ALL)"

SELL_THROUGH_MONTHLY_SQL = f"""WITH {_ALL}, {_SOLD}
SELECT e.sku, e.month,
  coalesce(lag(e.on_hand) OVER (PARTITION BY e.sku ORDER BY e.month), 0.0) AS opening,
  coalesce(p.qty, 0.0) AS received, coalesce(s.sold, 0.0) AS sold,
  CASE WHEN coalesce(lag(e.on_hand) OVER (PARTITION BY e.sku ORDER BY e.month), 0.0) + coalesce(p.qty, 0.0) > 0
    THEN coalesce(s.sold, 0.0) / (coalesce(lag(e.on_hand) OVER (PARTITION BY e.sku ORDER BY e.month), 0.0) + coalesce(p.qty, 0.0)) END AS sell_through
FROM invent_eom e LEFT JOIN purchase p USING (sku, month) LEFT JOIN sold s USING (sku, month)"""

MONTHS_OF_COVER_SQL = f"""WITH {_ALL}, {_SOLD},
r AS (SELECT sku, sum(sold) AS s3 FROM sold WHERE month BETWEEN DATE '2025-07-01' AND DATE '2025-09-01' GROUP BY sku)
SELECT e.sku, e.on_hand, coalesce(r.s3, 0.0) / 3 AS avg_monthly_sales,
  CASE WHEN coalesce(r.s3, 0.0) / 3 > 0 THEN e.on_hand / (coalesce(r.s3, 0.0) / 3) END AS cover_months
FROM invent_eom e LEFT JOIN r USING (sku) WHERE e.month = DATE '2025-09-01'"""

STOCKOUT_MONTHS_SQL = f"""WITH {_ALL}, {_SOLD}
SELECT e.sku, e.month, e.on_hand, coalesce(s.sold, 0.0) AS sold,
  CAST((SELECT count(*) FROM invent_eom x WHERE x.sku = e.sku AND x.month <= e.month
     AND x.month > coalesce((SELECT max(y.month) FROM invent_eom y WHERE y.sku = e.sku AND y.month <= e.month AND y.on_hand > 0), DATE '1900-01-01')) AS INTEGER) AS run_length
FROM invent_eom e LEFT JOIN sold s USING (sku, month) WHERE e.on_hand <= 0"""

DEAD_STOCK_SQL = f"""WITH {_ALL}, {_SOLD},
r AS (SELECT sku, sum(sold) AS s6 FROM sold WHERE month BETWEEN DATE '2025-04-01' AND DATE '2025-09-01' GROUP BY sku),
ls AS (SELECT sku, max(month) AS last_sale_month FROM sales WHERE month <= DATE '2025-09-01' GROUP BY sku)
SELECT e.sku, e.on_hand, ls.last_sale_month,
  CAST(2025 * 12 + 9 - (year(ls.last_sale_month) * 12 + month(ls.last_sale_month)) AS INTEGER) AS months_since_sale
FROM invent_eom e LEFT JOIN r USING (sku) LEFT JOIN ls USING (sku)
WHERE e.month = DATE '2025-09-01' AND e.on_hand > 0 AND coalesce(r.s6, 0.0) <= 0"""

INVENTORY_RECONCILIATION_SQL = f"""WITH {_ALL},
b AS (SELECT sku, on_hand AS book FROM invent_eom WHERE month = DATE '2025-09-01'),
ch AS (
  SELECT sku, warehouse_id, on_hand FROM stock_counts
  WHERE sku IS NOT NULL AND counted_on = DATE '2025-09-30'
  QUALIFY row_number() OVER (PARTITION BY sku, warehouse_id ORDER BY counted_at DESC, count_id DESC) = 1
),
c AS (SELECT sku, CAST(coalesce(sum(on_hand), 0) AS DOUBLE) AS counted FROM ch GROUP BY sku)
SELECT coalesce(b.sku, c.sku) AS sku, b.book, c.counted, c.counted - b.book AS variance
FROM b FULL OUTER JOIN c ON b.sku = c.sku"""

PROJECTED_STOCK_SQL = f"""WITH {_ALL}, {_c.purchase_plan_cte()}, {_SOLD},
base AS (
  SELECT e.sku,
    e.on_hand + coalesce((SELECT qty FROM purchase p WHERE p.sku = e.sku AND p.month = DATE '2025-10-01'), 0.0)
              - coalesce((SELECT sold FROM sold s WHERE s.sku = e.sku AND s.month = DATE '2025-10-01'), 0.0) AS st,
    coalesce((SELECT sum(sold) FROM sold s WHERE s.sku = e.sku AND s.month BETWEEN DATE '2025-07-01' AND DATE '2025-09-01'), 0.0) / 3 AS av
  FROM invent_eom e WHERE e.month = DATE '2025-09-01'
),
k AS (SELECT i, CAST(DATE '2025-10-01' + INTERVAL (i - 1) MONTH AS DATE) AS month FROM range(1, 7) t(i))
SELECT b.sku, k.month,
  b.st + coalesce((SELECT sum(qty) FROM purchase_plan pp WHERE pp.sku = b.sku AND pp.month BETWEEN DATE '2025-10-01' AND k.month), 0.0) - b.av * k.i AS projected_on_hand
FROM base b, k"""

STOCK_VALUE_BY_WAREHOUSE_SQL = """WITH l AS (
  SELECT sku, warehouse_id, on_hand FROM stock_counts
  WHERE sku IS NOT NULL AND counted_on <= DATE '2025-10-28'
  QUALIFY row_number() OVER (PARTITION BY sku, warehouse_id ORDER BY counted_on DESC, counted_at DESC, count_id DESC) = 1
)
SELECT l.warehouse_id, CAST(count(*) AS BIGINT) AS n_skus, CAST(coalesce(sum(l.on_hand), 0) AS BIGINT) AS units,
  CAST(coalesce(sum(l.on_hand * k.unit_cost), 0) AS DOUBLE) AS value,
  CAST(count(*) FILTER (WHERE l.on_hand IS NOT NULL AND k.unit_cost IS NULL) AS BIGINT) AS n_uncosted
FROM l LEFT JOIN skus k ON k.sku = l.sku GROUP BY l.warehouse_id"""

OPEN_PO_AGING_SQL = f"""WITH {_c.CURRENT_PURCHASE_ORDERS}
SELECT po_line_id, sku, supplier_code, due_on, CAST(qty_ordered - coalesce(qty_received, 0) AS BIGINT) AS open_qty,
  CAST(DATE '2025-10-28' - due_on AS INTEGER) AS days_overdue,
  CASE WHEN DATE '2025-10-28' - due_on <= 30 THEN '1-30' WHEN DATE '2025-10-28' - due_on <= 60 THEN '31-60'
       WHEN DATE '2025-10-28' - due_on <= 90 THEN '61-90' ELSE '90+' END AS bucket
FROM cur_po WHERE status IN ('open', 'partial') AND due_on < DATE '2025-10-28'"""

SUPPLIER_LEAD_TIME_SQL = f"""WITH {_c.CURRENT_PURCHASE_ORDERS}
SELECT supplier_code, CAST(count(*) AS BIGINT) AS n_lines, avg(received_on - ordered_on) AS avg_lead_days,
  CAST(min(received_on - ordered_on) AS INTEGER) AS min_lead_days, CAST(max(received_on - ordered_on) AS INTEGER) AS max_lead_days,
  CAST(quantile_disc(received_on - ordered_on, 0.5) AS INTEGER) AS median_lead_days
FROM cur_po WHERE status IN ('received', 'partial') AND received_on IS NOT NULL GROUP BY supplier_code"""

SUPPLIER_ON_TIME_RATE_SQL = f"""WITH {_c.CURRENT_PURCHASE_ORDERS}
SELECT supplier_code, CAST(date_trunc('month', due_on) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_received,
  CAST(count(*) FILTER (WHERE received_on <= due_on) AS BIGINT) AS n_on_time,
  count(*) FILTER (WHERE received_on <= due_on) / count(*) AS on_time_rate
FROM cur_po WHERE due_on IS NOT NULL AND received_on IS NOT NULL GROUP BY ALL"""

TRANSFERS_IN_TRANSIT_SQL = """SELECT DISTINCT transfer_id, sku, from_warehouse, to_warehouse, shipped_at, qty,
  CAST(DATE '2025-10-28' - CAST(shipped_at AS DATE) AS INTEGER) AS days_in_transit
FROM transfers WHERE status <> 'cancelled' AND CAST(shipped_at AS DATE) <= DATE '2025-10-28'
  AND (received_at IS NULL OR CAST(received_at AS DATE) > DATE '2025-10-28')"""

REGION_NET_TRANSFER_SQL = f"""WITH {_c.transfer_cte()},
f AS (SELECT to_region AS region, month, qty AS i, 0.0 AS o FROM transfer
      UNION ALL SELECT from_region, month, 0.0, qty FROM transfer)
SELECT region, month, sum(i) AS in_qty, sum(o) AS out_qty, sum(i) - sum(o) AS net_qty FROM f GROUP BY ALL"""
