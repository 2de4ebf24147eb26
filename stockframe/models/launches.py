"""First demand of SKUs about to launch.

SKUs are often ordered before their official launch. How much of them ships in
the six months before it says more about the first three months than category,
price or season do. So the model learns from past launches by what factor first
demand exceeds these early units: the median factor for each band of early
units, as medians keep the absolute error small where few launches sell most.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.operators.tables import write_table
from stockframe.plans.calendar import month_of
from stockframe.plans.datasets import sales_monthly
from stockframe.sources.tables import read_table

EARLY_MONTHS, FIRST_MONTHS = 6, 3


def launches(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """One row per SKU with a launch date: sku, category, launch_month, early_qty, first_qty.

    ``early_qty`` counts the units shipped in the six months before the launch
    month, or before ``today``'s month if the launch is later. ``first_qty``
    counts the launch month and the two after it; it is NULL unless the three
    months are over and lie within the time that has sales.
    """
    this_month = F.lit(month_of(today))
    sales = sales_monthly(spark, root, today).groupBy("sku", "month").agg(F.sum("qty").alias("qty"))
    sales = write_table(sales, None, "launch_sales")
    opening = sales.agg(F.min("month")).first()[0]
    skus = read_table(spark, root, "skus").where("launch_date IS NOT NULL")
    skus = skus.select("sku", "category", F.trunc("launch_date", "month").alias("launch_month"))
    known = F.least("launch_month", this_month)
    early = (F.col("month") < known) & (F.col("month") >= F.add_months(known, -EARLY_MONTHS))
    first = (F.col("month") >= F.col("launch_month")) & (F.col("month") < F.add_months("launch_month", FIRST_MONTHS))
    over = (F.col("launch_month") >= F.lit(opening)) & (F.add_months("launch_month", FIRST_MONTHS) <= this_month)
    units = lambda when: F.coalesce(F.sum(F.when(when, F.col("qty"))), F.lit(0.0))
    sold = skus.join(sales, "sku", "left").groupBy("sku", "category", "launch_month").agg(units(early).alias("early_qty"), units(first).alias("first_qty"))
    return sold.withColumn("first_qty", F.when(over, F.col("first_qty")))


def _band(early_qty: Column) -> Column:
    """Bands of early units that double in width: 0, 1-2, 3-6, 7-14, ..."""
    return F.floor(F.log2(F.greatest(early_qty, F.lit(0.0)) + 1)).cast("int")


def fit_factors(past: DataFrame) -> dict[int, float]:
    """Median of (first units + 1) / (early units + 1) per band, from launches with a known first demand."""
    factor = (F.col("first_qty") + 1) / (F.greatest("early_qty", F.lit(0.0)) + 1)
    rows = past.where("first_qty IS NOT NULL").groupBy(_band(F.col("early_qty")).alias("band")).agg(F.percentile_approx(factor, 0.5).alias("factor"))
    return {row.band: row.factor for row in rows.collect()}  # under 64 bands


def predict_first_demand(rows: DataFrame, factors: dict[int, float]) -> DataFrame:
    """``rows`` with ``forecast_qty``; a band without past launches takes the factor of the next lower one.

    Without any past launch, early sales are taken to go on at the same rate.
    """
    bands = sorted(factors)
    filled = [factors[bands[max(0, bisect_right(bands, band) - 1)]] for band in range(64)] if bands else []
    early = F.greatest("early_qty", F.lit(0.0))
    if filled:
        expected = (early + 1) * F.array(*map(F.lit, filled))[_band(early)] - 1
    else:
        expected = early * FIRST_MONTHS / EARLY_MONTHS
    return rows.withColumn("forecast_qty", F.greatest(expected, F.lit(0.0)))


def new_sku_demand_forecast(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units that each SKU launched in ``today``'s month or later will sell in its first three months."""
    rows = write_table(launches(spark, root, today), None, "launches")
    ahead = rows.where(F.col("launch_month") >= F.lit(month_of(today)))
    return predict_first_demand(ahead, fit_factors(rows)).select("sku", "launch_month", "forecast_qty")
