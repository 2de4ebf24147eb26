"""Sales analytics on top of the monthly datasets.

Every report starts from ``sales_monthly`` or ``revenue_monthly`` (or the
current order lines), which are already aggregated to SKU x channel x month,
so windows are keyed by SKU and hold at most one row per month: a best
seller holding a large share of raw lines is still a small window group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.functions.channels import channel_group
from stockframe.operators.ordering import global_running
from stockframe.plans import checks as _c
from stockframe.plans.calendar import add_months, last_complete_month, month_index
from stockframe.plans.datasets import (
    as_date,
    current_order_lines,
    revenue_monthly,
    sale_lines,
    sales_monthly,
)
from stockframe.sources.tables import read_table


def units_by_sku_month(sales: DataFrame) -> DataFrame:
    """Monthly units per SKU over all channels."""
    return sales.groupBy("sku", "month").agg(F.sum("qty").alias("qty"))


def _skus(spark, root, *columns):
    return read_table(spark, root, "skus").select("sku", *columns)


def sku_lifecycle(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """First and last selling month, active months and lifetime units per SKU."""
    per_sku = sales_monthly(spark, root, today).groupBy("sku").agg(
        F.min("month").alias("first_sale_month"),
        F.max("month").alias("last_sale_month"),
        F.count_distinct("month").cast("int").alias("active_months"),
        F.sum("qty").alias("total_qty"),
    )
    return per_sku.join(_skus(spark, root, "launch_date"), "sku", "left")


def new_sku_sales(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Share of monthly units sold by SKUs launched in the month or the two before."""
    sales = sales_monthly(spark, root, today).join(_skus(spark, root, "launch_date"), "sku", "left")
    age = month_index("month") - month_index("launch_date")
    is_new = F.coalesce((age >= 0) & (age <= 2), F.lit(False))
    per_month = sales.groupBy("month").agg(
        F.sum(F.when(is_new, F.col("qty")).otherwise(F.lit(0.0))).alias("new_qty"),
        F.sum("qty").alias("total_qty"),
    )
    return per_month.withColumn(
        "new_share", F.when(F.col("total_qty") != 0, F.col("new_qty") / F.col("total_qty"))
    )


def size_curve(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Share of each size in a style's monthly units."""
    sales = sales_monthly(spark, root, today).join(_skus(spark, root, "product_code", "size"), "sku")
    per_size = sales.groupBy("product_code", "size", "month").agg(F.sum("qty").alias("qty"))
    style_total = F.sum("qty").over(Window.partitionBy("product_code", "month"))
    return per_size.withColumn("share", F.when(style_total != 0, F.col("qty") / style_total))


def units_and_revenue(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units and net revenue per SKU and month over all channels, from one
    pass over the sale lines (both measures come from the same lines)."""
    return sale_lines(spark, root, today).groupBy("sku", "month").agg(
        F.sum("qty").cast("double").alias("qty"), F.sum("amount").cast("double").alias("revenue")
    )


def price_realization(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Net revenue as a share of the same units at list price, per SKU and month."""
    joined = units_and_revenue(spark, root, today).join(_skus(spark, root, "list_price"), "sku")
    list_value = F.col("qty") * F.col("list_price").cast("double")
    return joined.select(
        "sku",
        "month",
        "revenue",
        list_value.alias("list_value"),
        F.when(list_value > 0, F.col("revenue") / list_value).alias("realization"),
    )


def _current_lines(spark, root):
    return current_order_lines(read_table(spark, root, "order_lines"))


def order_basket_size(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Orders, lines per order and units per order, per channel group and order month."""
    lines = _current_lines(spark, root).where(
        (F.col("status").isNull() | (F.col("status") != "cancelled"))
        & (F.col("ordered_at").cast("date") <= F.lit(as_date(today)))
    )
    baskets = lines.groupBy("order_id", channel_group("channel").alias("channel_group")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("qty").alias("units"),
        F.min("ordered_at").alias("first_ordered_at"),
    )
    return (
        baskets.groupBy("channel_group", F.trunc(F.col("first_ordered_at").cast("date"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.avg("n_lines").alias("avg_lines"),
            F.avg("units").alias("avg_units"),
        )
    )


def top_skus_per_month(spark: SparkSession, root: str, today=DEFAULT_TODAY, top: int = 10) -> DataFrame:
    """The ``top`` best-selling SKUs by units in each month (ties by SKU code).

    The rank filter lets Spark keep only the top rows per month in each map
    task before the shuffle.
    """
    units = units_by_sku_month(sales_monthly(spark, root, today))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("qty"), F.asc("sku")))
    return (
        units.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("month", F.col("rank").cast("int").alias("rank"), "sku", "qty")
    )


def rolling_3m_sales(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Trailing three-calendar-month units per SKU and raw channel."""
    sales = sales_monthly(spark, root, today).withColumn("_m", month_index("month"))
    trailing = Window.partitionBy("sku", "channel").orderBy("_m").rangeBetween(-2, 0)
    return sales.select("sku", "channel", "month", "qty", F.sum("qty").over(trailing).alias("qty_3m"))


def ytd_sales(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Year-to-date units per SKU at each month with sales."""
    units = units_by_sku_month(sales_monthly(spark, root, today))
    year = Window.partitionBy("sku", F.year("month")).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return units.select("sku", "month", "qty", F.sum("qty").over(year).alias("ytd_qty"))


def sales_gap_fill(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Dense monthly series per SKU and raw channel, zero-filled.

    Each (sku, channel) runs from its first month with sales through the
    later of its last such month and the last complete month.
    """
    sales = sales_monthly(spark, root, today)
    last_complete = F.lit(last_complete_month(today))
    spans = sales.groupBy("sku", "channel").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    grid = spans.select(
        "sku",
        "channel",
        F.explode(
            F.sequence("_first", F.greatest("_last", last_complete), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )
    s = sales.alias("s")
    g = grid.alias("g")
    joined = g.join(
        s,
        (F.col("g.sku") == F.col("s.sku"))
        & F.col("g.channel").eqNullSafe(F.col("s.channel"))
        & (F.col("g.month") == F.col("s.month")),
        "left",
    )
    return joined.select(
        F.col("g.sku").alias("sku"),
        F.col("g.channel").alias("channel"),
        F.col("g.month").alias("month"),
        F.coalesce(F.col("s.qty"), F.lit(0.0)).alias("qty"),
    )


def sales_spike_flags(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, min_qty: float = 10.0, factor: float = 3.0
) -> DataFrame:
    """SKU months whose units are at least ``min_qty`` and above ``factor`` x baseline.

    The baseline is the median of the SKU's units in the six calendar months
    before, months without sales counting as zero. The six values are
    gathered by a bounded window frame (at most six rows).
    """
    units = units_by_sku_month(sales_monthly(spark, root, today)).withColumn("_m", month_index("month"))
    prior = Window.partitionBy("sku").orderBy("_m").rangeBetween(-6, -1)
    values = F.collect_list("qty").over(prior)
    padded = F.array_sort(
        F.concat(values, F.array_repeat(F.lit(0.0), F.lit(6) - F.size(values)))
    )
    with_base = units.withColumn("_six", padded).withColumn(
        "baseline", (F.element_at("_six", 3) + F.element_at("_six", 4)) / 2
    )
    return with_base.where(
        (F.col("qty") >= min_qty) & (F.col("qty") > F.lit(factor) * F.col("baseline"))
    ).select("sku", "month", "qty", "baseline")


def channel_mix_share(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Each channel group's share of monthly units."""
    per_group = sales_monthly(spark, root, today).groupBy(
        "month", channel_group("channel").alias("channel_group")
    ).agg(F.sum("qty").alias("qty"))
    month_total = F.sum("qty").over(Window.partitionBy("month"))
    return per_group.withColumn("share", F.when(month_total != 0, F.col("qty") / month_total))


def sales_yoy_growth(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units against the same month a year earlier, per SKU."""
    units = units_by_sku_month(sales_monthly(spark, root, today))
    prior = units.select(
        "sku", F.add_months("month", 12).alias("month"), F.col("qty").alias("prior_qty")
    )
    joined = units.join(prior, ["sku", "month"], "left").withColumn(
        "prior_qty", F.coalesce("prior_qty", F.lit(0.0))
    )
    return joined.withColumn(
        "growth", F.when(F.col("prior_qty") > 0, F.col("qty") / F.col("prior_qty") - 1)
    )


def gross_margin_monthly(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Revenue, standard cost (units x unit cost) and margin per SKU and month."""
    joined = units_and_revenue(spark, root, today).join(_skus(spark, root, "unit_cost"), "sku", "left")
    cost = F.col("qty") * F.col("unit_cost").cast("double")
    margin = F.col("revenue") - cost
    return joined.select(
        "sku",
        "month",
        "revenue",
        cost.alias("cost"),
        margin.alias("margin"),
        F.when((F.col("revenue") != 0) & margin.isNotNull(), margin / F.col("revenue")).alias("margin_rate"),
    )


def return_rate_monthly(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Share of shipped units later returned, per category and ship month."""
    lines = _current_lines(spark, root).where(
        F.col("status").isin("shipped", "returned")
        & F.col("shipped_at").isNotNull()
        & (F.col("shipped_at").cast("date") <= F.lit(as_date(today)))
    )
    # Summed per SKU first, so that the join meets each SKU once a month however much it sells.
    per_sku = lines.groupBy("sku", F.trunc(F.col("shipped_at").cast("date"), "month").alias("month")).agg(
        F.sum("qty").alias("shipped"),
        F.sum(F.when(F.col("status") == "returned", F.col("qty")).otherwise(F.lit(0))).alias("returned"),
    )
    per_cell = per_sku.join(_skus(spark, root, "category"), "sku", "left").groupBy("category", "month").agg(
        F.sum("shipped").cast("double").alias("shipped_qty"),
        F.sum("returned").cast("double").alias("returned_qty"),
    )
    return per_cell.withColumn(
        "return_rate",
        F.when(F.col("shipped_qty") > 0, F.col("returned_qty") / F.col("shipped_qty")),
    )


def cancellation_rate(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Share of order lines cancelled, per channel group and order month."""
    lines = _current_lines(spark, root).where(F.col("ordered_at").cast("date") <= F.lit(as_date(today)))
    per_cell = lines.groupBy(
        channel_group("channel").alias("channel_group"),
        F.trunc(F.col("ordered_at").cast("date"), "month").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("status") == "cancelled", True)).alias("n_cancelled"),
    )
    return per_cell.withColumn("cancel_rate", F.col("n_cancelled") / F.col("n_lines"))


def warehouse_sales_monthly(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units and net revenue per shipping location, its region and ship month."""
    per_cell = sale_lines(spark, root, today).groupBy("warehouse_id", "month").agg(
        F.sum("qty").cast("double").alias("qty"),
        F.sum("amount").cast("double").alias("amount"),
    )
    regions = read_table(spark, root, "warehouses").select("warehouse_id", "region")
    return per_cell.join(regions, "warehouse_id", "left").select("warehouse_id", "region", "month", "qty", "amount")


def abc_classification(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, a_share: float = 0.80, b_share: float = 0.95
) -> DataFrame:
    """Pareto class per SKU by net revenue over the last twelve complete months.

    The rank and cumulative share are global; they are computed with a
    range-partitioned sort and per-partition offsets, never in one task.
    """
    last = last_complete_month(today)
    first = add_months(last, -11)
    revenue = (
        revenue_monthly(spark, root, today)
        .where(F.col("month").between(F.lit(first), F.lit(last)))
        .groupBy("sku")
        .agg(F.sum("amount").alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    ranked = global_running(
        revenue,
        [F.desc("revenue"), F.asc("sku")],
        position="rank",
        running_sums={"_cum": "revenue"},
        first_position=1,
        grand_totals=True,
    )
    before = (F.col("_cum") - F.col("revenue")) / F.col("_cum_total")
    return ranked.select(
        "sku",
        "revenue",
        F.col("rank").cast("int").alias("rank"),
        (F.col("_cum") / F.col("_cum_total")).alias("cum_share"),
        F.when(before < a_share, "A").when(before < b_share, "B").otherwise("C").alias("abc"),
    )


def sku_abc_by_channel(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, a_share: float = 0.80, b_share: float = 0.95
) -> DataFrame:
    """Pareto class per SKU inside each channel group, over the last twelve complete months.

    One global sort by group and revenue numbers all rows; what lies before a
    group is then taken off, so a group with most SKUs is never one task.
    Revenue is summed as decimals and so exactly.
    """
    last = last_complete_month(today)
    revenue = (
        revenue_monthly(spark, root, today)
        .where(F.col("month").between(F.lit(add_months(last, -11)), F.lit(last)))
        .groupBy(channel_group("channel").alias("channel_group"), "sku")
        .agg(F.sum(F.col("amount").cast("decimal(20,2)")).alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    ranked = global_running(
        revenue,
        [F.asc("channel_group"), F.desc("revenue"), F.asc("sku")],
        position="_place",
        running_sums={"_cum": "revenue"},
        first_position=1,
    )
    groups = ranked.groupBy("channel_group").agg(
        (F.min("_place") - 1).alias("_rows_before"), F.sum("revenue").alias("_total"), F.max("_cum").alias("_end")
    )
    # One row per channel group, of which there are five.
    placed = ranked.join(F.broadcast(groups), "channel_group")
    upto = F.col("_cum") - (F.col("_end") - F.col("_total"))
    total = F.col("_total").cast("double")
    before = (upto - F.col("revenue")).cast("double") / total
    return placed.select(
        "channel_group",
        "sku",
        F.col("revenue").cast("double").alias("revenue"),
        (F.col("_place") - F.col("_rows_before")).cast("int").alias("rank"),
        (upto.cast("double") / total).alias("cum_share"),
        F.when(before < a_share, "A").when(before < b_share, "B").otherwise("C").alias("abc"),
    )


def purchase_vs_sales_balance(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units received against units sold per SKU over the last twelve complete months."""
    from stockframe.plans.datasets import purchase_monthly

    last = last_complete_month(today)
    window = F.col("month").between(F.lit(add_months(last, -11)), F.lit(last))
    received = purchase_monthly(spark, root, today).where(window).groupBy("sku").agg(F.sum("qty").alias("received"))
    sold = sales_monthly(spark, root, today).where(window).groupBy("sku").agg(F.sum("qty").alias("sold"))
    joined = received.join(sold, "sku", "full_outer").select(
        "sku",
        F.coalesce("received", F.lit(0.0)).alias("received"),
        F.coalesce("sold", F.lit(0.0)).alias("sold"),
    )
    return joined.withColumn("ratio", F.when(F.col("sold") > 0, F.col("received") / F.col("sold")))


def category_rollup(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Net revenue per category and month, category subtotals and a grand total."""
    revenue = revenue_monthly(spark, root, today).join(_skus(spark, root, "category"), "sku", "left")
    rolled = revenue.rollup("category", "month").agg(
        F.sum("amount").alias("amount"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "category").otherwise("total")
    return rolled.select(level.alias("level"), "category", "month", "amount")


def channel_category_cube(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units over the last twelve complete months for every channel group x category subtotal."""
    last = last_complete_month(today)
    sales = (
        sales_monthly(spark, root, today)
        .where(F.col("month").between(F.lit(add_months(last, -11)), F.lit(last)))
        .join(_skus(spark, root, "category"), "sku", "left")
        .withColumn("channel_group", channel_group("channel"))
    )
    cubed = sales.cube("channel_group", "category").agg(
        F.grouping("channel_group").cast("int").alias("all_channels"),
        F.grouping("category").cast("int").alias("all_categories"),
        F.sum("qty").alias("qty"),
    )
    return cubed.select("channel_group", "category", "all_channels", "all_categories", "qty")


# DuckDB statements computing the same reports from the raw tables, used by
# the tests as an independent check.
_SALES = _c.sales_cte()
_REV = f"{_c.sales_cte()}, {_c.revenue_cte()}"
_UNITS = "units AS (SELECT sku, month, sum(qty) AS qty FROM sales GROUP BY ALL)"
_CG = _c.channel_group("channel")
_MI = "(year(month) * 12 + month(month))"

SKU_LIFECYCLE_SQL = f"""WITH {_SALES}
SELECT s.sku, min(month) AS first_sale_month, max(month) AS last_sale_month,
       CAST(count(DISTINCT month) AS INTEGER) AS active_months, sum(qty) AS total_qty,
       any_value(k.launch_date) AS launch_date
FROM sales s LEFT JOIN skus k ON k.sku = s.sku GROUP BY s.sku"""

NEW_SKU_SALES_SQL = f"""WITH {_SALES}
SELECT month,
  sum(CASE WHEN k.launch_date IS NOT NULL
            AND {_MI} - (year(k.launch_date) * 12 + month(k.launch_date)) BETWEEN 0 AND 2
      THEN qty ELSE 0.0 END) AS new_qty,
  sum(qty) AS total_qty,
  CASE WHEN sum(qty) <> 0 THEN new_qty / total_qty END AS new_share
FROM sales s LEFT JOIN skus k ON k.sku = s.sku GROUP BY month"""

SIZE_CURVE_SQL = f"""WITH {_SALES},
z AS (SELECT k.product_code, k.size, s.month, sum(s.qty) AS qty FROM sales s JOIN skus k ON k.sku = s.sku GROUP BY ALL)
SELECT *, CASE WHEN sum(qty) OVER (PARTITION BY product_code, month) <> 0
  THEN qty / sum(qty) OVER (PARTITION BY product_code, month) END AS share FROM z"""

PRICE_REALIZATION_SQL = f"""WITH {_REV}, {_UNITS},
r AS (SELECT sku, month, sum(amount) AS revenue FROM revenue GROUP BY ALL)
SELECT r.sku, r.month, r.revenue, u.qty * CAST(k.list_price AS DOUBLE) AS list_value,
  CASE WHEN u.qty * CAST(k.list_price AS DOUBLE) > 0 THEN r.revenue / (u.qty * CAST(k.list_price AS DOUBLE)) END AS realization
FROM r JOIN units u USING (sku, month) JOIN skus k ON k.sku = r.sku"""

ORDER_BASKET_SIZE_SQL = f"""WITH {_c.CURRENT_ORDER_LINES},
b AS (
  SELECT order_id, {_CG} AS channel_group, count(*) AS n_lines, sum(qty) AS units, min(ordered_at) AS t0
  FROM cur_lines
  WHERE (status IS NULL OR status <> 'cancelled') AND CAST(ordered_at AS DATE) <= DATE '2025-10-28'
  GROUP BY ALL
)
SELECT channel_group, CAST(date_trunc('month', t0) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_orders,
       avg(n_lines) AS avg_lines, avg(units) AS avg_units
FROM b GROUP BY ALL"""

TOP_SKUS_PER_MONTH_SQL = f"""WITH {_SALES}, {_UNITS},
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY qty DESC, sku COLLATE "binary") AS INTEGER) AS rank, sku, qty FROM units)
SELECT * FROM r WHERE rank <= 10"""

ROLLING_3M_SALES_SQL = f"""WITH {_SALES}
SELECT a.sku, a.channel, a.month, a.qty,
  (SELECT sum(b.qty) FROM sales b WHERE b.sku = a.sku AND b.channel IS NOT DISTINCT FROM a.channel
     AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month) AS qty_3m
FROM sales a"""

YTD_SALES_SQL = f"""WITH {_SALES}, {_UNITS}
SELECT sku, month, qty, sum(qty) OVER (PARTITION BY sku, year(month) ORDER BY month) AS ytd_qty FROM units"""

SALES_GAP_FILL_SQL = f"""WITH {_SALES},
span AS (SELECT sku, channel, min(month) AS m0, max(month) AS m1 FROM sales GROUP BY ALL),
grid AS (
  SELECT sku, channel, CAST(unnest(generate_series(m0, greatest(m1, DATE '2025-09-01'), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM span
)
SELECT g.sku, g.channel, g.month, coalesce(s.qty, 0.0) AS qty
FROM grid g LEFT JOIN sales s ON s.sku = g.sku AND s.channel IS NOT DISTINCT FROM g.channel AND s.month = g.month"""

SALES_SPIKE_FLAGS_SQL = f"""WITH {_SALES}, {_UNITS},
six AS (
  SELECT a.sku, a.month, a.qty, k.i,
    coalesce((SELECT b.qty FROM units b WHERE b.sku = a.sku AND b.month = a.month - INTERVAL (k.i) MONTH), 0.0) AS v
  FROM units a, range(1, 7) k(i)
),
med AS (
  SELECT sku, month, any_value(qty) AS qty, list_sort(list(v)) AS vs FROM six GROUP BY sku, month
)
SELECT sku, month, qty, (vs[3] + vs[4]) / 2 AS baseline FROM med
WHERE qty >= 10 AND qty > 3 * ((vs[3] + vs[4]) / 2)"""

CHANNEL_MIX_SHARE_SQL = f"""WITH {_SALES},
g AS (SELECT month, {_CG} AS channel_group, sum(qty) AS qty FROM sales GROUP BY ALL)
SELECT *, CASE WHEN sum(qty) OVER (PARTITION BY month) <> 0 THEN qty / sum(qty) OVER (PARTITION BY month) END AS share FROM g"""

SALES_YOY_GROWTH_SQL = f"""WITH {_SALES}, {_UNITS}
SELECT a.sku, a.month, a.qty, coalesce(p.qty, 0.0) AS prior_qty,
  CASE WHEN p.qty > 0 THEN a.qty / p.qty - 1 END AS growth
FROM units a LEFT JOIN units p ON p.sku = a.sku AND p.month = a.month - INTERVAL 12 MONTH"""

GROSS_MARGIN_MONTHLY_SQL = f"""WITH {_REV}, {_UNITS},
r AS (SELECT sku, month, sum(amount) AS revenue FROM revenue GROUP BY ALL)
SELECT r.sku, r.month, r.revenue, u.qty * CAST(k.unit_cost AS DOUBLE) AS cost,
  r.revenue - u.qty * CAST(k.unit_cost AS DOUBLE) AS margin,
  CASE WHEN r.revenue <> 0 AND k.unit_cost IS NOT NULL THEN (r.revenue - u.qty * CAST(k.unit_cost AS DOUBLE)) / r.revenue END AS margin_rate
FROM r LEFT JOIN units u USING (sku, month) LEFT JOIN skus k ON k.sku = r.sku"""

RETURN_RATE_MONTHLY_SQL = f"""WITH {_c.CURRENT_ORDER_LINES}
SELECT k.category, CAST(date_trunc('month', l.shipped_at) AS DATE) AS month,
  CAST(sum(l.qty) AS DOUBLE) AS shipped_qty,
  CAST(sum(CASE WHEN l.status = 'returned' THEN l.qty ELSE 0 END) AS DOUBLE) AS returned_qty,
  CASE WHEN sum(l.qty) > 0 THEN CAST(sum(CASE WHEN l.status = 'returned' THEN l.qty ELSE 0 END) AS DOUBLE) / sum(l.qty) END AS return_rate
FROM cur_lines l LEFT JOIN skus k ON k.sku = l.sku
WHERE l.status IN ('shipped', 'returned') AND l.shipped_at IS NOT NULL AND CAST(l.shipped_at AS DATE) <= DATE '2025-10-28'
GROUP BY ALL"""

CANCELLATION_RATE_SQL = f"""WITH {_c.CURRENT_ORDER_LINES}
SELECT {_CG} AS channel_group, CAST(date_trunc('month', ordered_at) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS n_cancelled,
  count(*) FILTER (WHERE status = 'cancelled') / count(*) AS cancel_rate
FROM cur_lines WHERE CAST(ordered_at AS DATE) <= DATE '2025-10-28' GROUP BY ALL"""

WAREHOUSE_SALES_MONTHLY_SQL = f"""WITH {_c.CURRENT_ORDER_LINES}
SELECT l.warehouse_id, any_value(w.region) AS region, CAST(date_trunc('month', l.shipped_at) AS DATE) AS month,
  CAST(sum(l.qty) AS DOUBLE) AS qty, CAST(sum(l.qty * l.unit_price - coalesce(l.discount, 0)) AS DOUBLE) AS amount
FROM cur_lines l LEFT JOIN warehouses w ON w.warehouse_id = l.warehouse_id
WHERE l.status = 'shipped' AND l.sku IS NOT NULL AND l.shipped_at IS NOT NULL
  AND CAST(l.shipped_at AS DATE) <= DATE '2025-10-28'
GROUP BY l.warehouse_id, month"""

ABC_CLASSIFICATION_SQL = f"""WITH {_REV},
r AS (SELECT sku, sum(amount) AS revenue FROM revenue WHERE month BETWEEN DATE '2024-10-01' AND DATE '2025-09-01' GROUP BY sku HAVING sum(amount) > 0),
k AS (SELECT sku, revenue,
  row_number() OVER (ORDER BY revenue DESC, sku COLLATE "binary") AS rnk,
  sum(revenue) OVER (ORDER BY revenue DESC, sku COLLATE "binary" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
  sum(revenue) OVER () AS total FROM r)
SELECT sku, revenue, CAST(rnk AS INTEGER) AS rank, cum / total AS cum_share,
  CASE WHEN (cum - revenue) / total < 0.80 THEN 'A' WHEN (cum - revenue) / total < 0.95 THEN 'B' ELSE 'C' END AS abc
FROM k"""

SKU_ABC_BY_CHANNEL_SQL = f"""WITH {_REV},
r AS (SELECT {_CG} AS channel_group, sku, sum(CAST(amount AS DECIMAL(20, 2))) AS revenue FROM revenue
  WHERE month BETWEEN DATE '2024-10-01' AND DATE '2025-09-01' GROUP BY ALL HAVING sum(CAST(amount AS DECIMAL(20, 2))) > 0),
k AS (SELECT *, row_number() OVER w AS rnk, CAST(sum(revenue) OVER w AS DOUBLE) AS cum,
  CAST(sum(revenue) OVER w - revenue AS DOUBLE) AS before, CAST(sum(revenue) OVER (PARTITION BY channel_group) AS DOUBLE) AS total
  FROM r WINDOW w AS (PARTITION BY channel_group ORDER BY revenue DESC, sku COLLATE "binary" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT channel_group, sku, CAST(revenue AS DOUBLE) AS revenue, CAST(rnk AS INTEGER) AS rank, cum / total AS cum_share,
  CASE WHEN before / total < 0.80 THEN 'A' WHEN before / total < 0.95 THEN 'B' ELSE 'C' END AS abc
FROM k"""

PURCHASE_VS_SALES_BALANCE_SQL = f"""WITH {_SALES}, {_c.purchase_cte()},
p AS (SELECT sku, sum(qty) AS received FROM purchase WHERE month BETWEEN DATE '2024-10-01' AND DATE '2025-09-01' GROUP BY sku),
s AS (SELECT sku, sum(qty) AS sold FROM sales WHERE month BETWEEN DATE '2024-10-01' AND DATE '2025-09-01' GROUP BY sku)
SELECT coalesce(p.sku, s.sku) AS sku, coalesce(received, 0.0) AS received, coalesce(sold, 0.0) AS sold,
  CASE WHEN sold > 0 THEN coalesce(received, 0.0) / sold END AS ratio
FROM p FULL OUTER JOIN s ON p.sku = s.sku"""

CATEGORY_ROLLUP_SQL = f"""WITH {_REV},
c AS (SELECT k.category, r.month, r.amount FROM revenue r LEFT JOIN skus k ON k.sku = r.sku)
SELECT 'detail' AS level, category, month, sum(amount) AS amount FROM c GROUP BY category, month
UNION ALL SELECT 'category', category, CAST(NULL AS DATE), sum(amount) FROM c GROUP BY category
UNION ALL SELECT 'total', CAST(NULL AS VARCHAR), CAST(NULL AS DATE), sum(amount) FROM c"""

CHANNEL_CATEGORY_CUBE_SQL = f"""WITH {_SALES},
c AS (SELECT {_CG} AS channel_group, k.category, s.qty FROM sales s LEFT JOIN skus k ON k.sku = s.sku
      WHERE s.month BETWEEN DATE '2024-10-01' AND DATE '2025-09-01')
SELECT channel_group, category, 0 AS all_channels, 0 AS all_categories, sum(qty) AS qty FROM c GROUP BY channel_group, category
UNION ALL SELECT channel_group, NULL, 0, 1, sum(qty) FROM c GROUP BY channel_group
UNION ALL SELECT NULL, category, 1, 0, sum(qty) FROM c GROUP BY category
UNION ALL SELECT NULL, NULL, 1, 1, sum(qty) FROM c"""
