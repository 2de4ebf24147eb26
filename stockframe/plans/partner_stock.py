"""Stock building up at wholesale partners: units shipped to them against units they report as sold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.functions.dates import month_start
from stockframe.functions.numbers import to_measure
from stockframe.operators.channels import allow_channels, exclude_channels
from stockframe.operators.versions import latest_version
from stockframe.plans import checks as _c
from stockframe.plans.calendar import month_of
from stockframe.plans.datasets import sales_monthly
from stockframe.plans.uploads import PARTNER_REPORT_CLEANING_SQL
from stockframe.sources.tables import read_table

#: Month forms that partners use besides the ones starting with a year, such as 'Mar-2024'.
PARTNER_MONTH_FORMATS = ("MMM-yyyy",)


def reported_sales(reports: DataFrame, today=DEFAULT_TODAY, formats: Sequence[str] = PARTNER_MONTH_FORMATS) -> DataFrame:
    """Usable partner rows as (sku, month, qty), each ``row_id`` once in its latest load.

    Rows without a SKU, with an unreadable or future month, or without a finite
    quantity don't count; nor do rows of excluded channels.
    """
    once = exclude_channels(latest_version(reports, ["row_id"], ["loaded_at"]))
    typed = once.select("sku", month_start("month", formats=formats).alias("month"), to_measure("qty").alias("qty"))
    finite = F.abs(F.col("qty")) < float("inf")
    return typed.where(F.col("sku").isNotNull() & (F.col("month") <= F.lit(month_of(today))) & finite)


def partner_stock_balance(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, formats: Sequence[str] = PARTNER_MONTH_FORMATS
) -> DataFrame:
    """Wholesale units shipped, partner units sold and their running difference, per SKU and month.

    A month of either side has a row; the missing side is 0.0. ``formats`` are
    further month patterns to try on report months.
    """
    shipped = allow_channels(sales_monthly(spark, root, today), ["wholesale"])
    sold = reported_sales(read_table(spark, root, "partner_reports"), today, formats)
    rows = shipped.select("sku", "month", F.col("qty").alias("sell_in"), F.lit(0.0).alias("sell_out")).union(
        sold.select("sku", "month", F.lit(0.0), "qty")
    )
    monthly = rows.groupBy("sku", "month").agg(F.sum("sell_in").alias("sell_in"), F.sum("sell_out").alias("sell_out"))
    so_far = Window.partitionBy("sku").orderBy("month")
    return monthly.withColumn("partner_stock", F.sum(F.col("sell_in") - F.col("sell_out")).over(so_far))


# DuckDB statement computing the same balance, used by the tests as a check.
PARTNER_STOCK_BALANCE_SQL = f"""WITH {_c.sales_cte()},
clean AS ({PARTNER_REPORT_CLEANING_SQL}),
reports AS (
  SELECT c.sku, c.qty, coalesce(c.month, CAST(CASE
      WHEN regexp_full_match({_c.strip_ws('r.month')}, '[A-Za-z]{{3}}-[0-9]{{4}}')
      THEN try_strptime({_c.strip_ws('r.month')}, '%b-%Y') END AS DATE)) AS month
  FROM clean c JOIN (SELECT row_id, any_value(month) AS month FROM partner_reports GROUP BY row_id) r USING (row_id)
),
both_sides AS (
  SELECT sku, month, qty AS sell_in, 0.0 AS sell_out FROM sales WHERE {_c.norm_channel()} = 'wholesale'
  UNION ALL
  SELECT sku, month, 0.0, qty FROM reports
  WHERE sku IS NOT NULL AND month <= DATE '2025-10-01' AND qty IS NOT NULL AND isfinite(qty)
),
m AS (
  SELECT sku, month, CAST(sum(sell_in) AS DOUBLE) AS sell_in, CAST(sum(sell_out) AS DOUBLE) AS sell_out
  FROM both_sides GROUP BY ALL
)
SELECT *, sum(sell_in - sell_out) OVER (PARTITION BY sku ORDER BY month) AS partner_stock FROM m"""
