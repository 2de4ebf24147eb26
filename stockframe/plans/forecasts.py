"""Next-month forecasts per SKU by exponential smoothing and Croston's method.

Both recursions unroll into weighted sums, so they run as ordinary
aggregations over the monthly sales rows instead of a per-SKU loop:

- Simple exponential smoothing with L1 = y1, Lt = a yt + (1 - a) L(t-1)
  ends at LT = (1 - a)^(T-1) y1 + sum over t >= 2 of a (1 - a)^(T-t) yt;
  months without sales have yt = 0 and add nothing.
- Croston's method updates size Z and interval P only at the n demand
  months: Zn = (1 - a)^(n-1) z1 + sum over k >= 2 of a (1 - a)^(n-k) zk,
  and P likewise with the first demand's position and the gaps between
  demands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.plans import checks as _c
from stockframe.plans.calendar import month_index, month_of, last_complete_month
from stockframe.plans.datasets import sales_monthly
from stockframe.plans.sales_reports import units_by_sku_month


def _series(spark, root, today):
    """Monthly units per SKU through the last complete month, with positions."""
    last = last_complete_month(today)
    units = units_by_sku_month(sales_monthly(spark, root, today)).where(F.col("month") <= F.lit(last))
    first = F.min("_m").over(Window.partitionBy("sku"))
    return units.withColumn("_m", month_index("month")).withColumns(
        {"pos": F.col("_m") - first + 1, "length": F.lit(last.year * 12 + last.month) - first + 1}
    )


def exp_smoothing_forecast(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, alpha: float = 0.3
) -> DataFrame:
    """Simple exponential smoothing level after the last complete month, per SKU."""
    series = _series(spark, root, today)
    weight = F.when(F.col("pos") == 1, F.pow(F.lit(1 - alpha), F.col("length") - 1)).otherwise(
        F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("length") - F.col("pos"))
    )
    return series.groupBy("sku").agg(
        F.max("length").cast("int").alias("n_months"), F.sum(weight * F.col("qty")).alias("forecast")
    ).select("sku", F.lit(month_of(today)).alias("forecast_month"), "n_months", "forecast")


def croston_forecast(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, alpha: float = 0.1
) -> DataFrame:
    """Croston demand rate (size / interval) per SKU with at least one demand month."""
    demand = _series(spark, root, today).where(F.col("qty") > 0)
    order = Window.partitionBy("sku").orderBy("pos")
    ranked = demand.withColumns(
        {
            "k": F.row_number().over(order),
            "n": F.count(F.lit(1)).over(Window.partitionBy("sku")),
            "gap": F.col("pos") - F.lag("pos").over(order),
        }
    )
    decay = F.pow(F.lit(1 - alpha), F.col("n") - F.col("k"))
    w = F.when(F.col("k") == 1, decay).otherwise(F.lit(alpha) * decay)
    interval_term = F.when(F.col("k") == 1, F.col("pos")).otherwise(F.col("gap"))
    state = ranked.groupBy("sku").agg(
        F.sum(w * F.col("qty")).alias("size"), F.sum(w * interval_term).alias("interval")
    )
    return state.select(
        "sku",
        F.lit(month_of(today)).alias("forecast_month"),
        "size",
        "interval",
        (F.col("size") / F.col("interval")).alias("forecast"),
    )


#: Methods of the back-test, in the order that decides ties.
METHODS = ("mean_3m", "smoothing", "croston")
BACKTEST_MONTHS = 6


def backtest_forecasts(units: DataFrame, today, smoothing_alpha: float = 0.3, croston_alpha: float = 0.1) -> DataFrame:
    """What each method forecasts, and what was sold, for ``today``'s month and the six before it.

    ``units`` has ``sku``, ``month`` and ``qty`` of months before ``today``'s. Each sales
    row adds its weight to every later target month, so all forecasts come from
    one pass over the series. Croston's size and interval share the factor
    (1 - a)^n, which their quotient cancels: a row's weight then depends only
    on its own place among the demand months. Targets before a SKU's first
    sale have no row.
    """
    now = month_of(today).year * 12 + month_of(today).month
    by_month = Window.partitionBy("sku").orderBy("m")
    series = units.select("sku", "qty", month_index("month").alias("m"), (F.col("qty") > 0).alias("demand"))
    series = series.withColumns(
        {
            "first": F.min("m").over(Window.partitionBy("sku")),
            "k": F.sum(F.col("demand").cast("int")).over(by_month),
            "previous": F.max(F.when(F.col("demand"), F.col("m"))).over(
                by_month.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    targets = F.sequence(F.greatest(F.col("m"), F.lit(now - BACKTEST_MONTHS)), F.lit(now))
    rows = series.withColumn("target", F.explode(targets))
    age = F.col("target") - F.col("m")
    past, starts = age > 0, F.col("m") == F.col("first")
    level = F.pow(F.lit(1 - smoothing_alpha), age - 1) * F.when(starts, 1.0).otherwise(smoothing_alpha)
    weight = F.pow(F.lit(1 - croston_alpha), -F.col("k")) * F.when(F.col("k") == 1, 1.0).otherwise(croston_alpha)
    interval = F.col("m") - F.coalesce("previous", F.col("first") - 1)
    in_demand = past & F.col("demand")
    sums = rows.groupBy("sku", "target").agg(
        F.sum(F.when(age == 0, F.col("qty")).otherwise(0.0)).alias("sold"),
        (F.sum(F.when(past & (age <= 3), F.col("qty")).otherwise(0.0)) / 3).alias("mean_3m"),
        F.sum(F.when(past, level * F.col("qty")).otherwise(0.0)).alias("smoothing"),
        F.sum(F.when(in_demand, weight * F.col("qty"))).alias("size"),
        F.sum(F.when(in_demand, weight * interval)).alias("interval"),
    )
    croston = F.coalesce(F.col("size") / F.col("interval"), F.lit(0.0)).alias("croston")
    return sums.select("sku", (F.col("target") == now).alias("next"), "sold", "mean_3m", "smoothing", croston)


def forecast_method_selection(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Each SKU's most accurate method over its last six months, and that method's next forecast.

    The error is the mean absolute difference to the units sold; errors equal
    to six decimals go to the method named first in ``METHODS``.
    """
    units = units_by_sku_month(sales_monthly(spark, root, today)).where(F.col("month") < F.lit(month_of(today)))
    past = ~F.col("next")
    errors = [
        # Months before the first sale have no row: nothing sold, nothing forecast, no error.
        (F.sum(F.when(past, F.abs(F.col(m) - F.col("sold"))).otherwise(0.0)) / BACKTEST_MONTHS).alias(f"mae_{m}")
        for m in METHODS
    ]
    forecasts = [F.max(F.when(F.col("next"), F.col(m))).alias(m) for m in METHODS]
    tested = backtest_forecasts(units, today).groupBy("sku").agg(*errors, *forecasts)
    ranked = [
        F.struct(F.round(f"mae_{m}", 6).alias("error"), F.lit(i).alias("place"), F.lit(m).alias("method"), F.col(m).alias("forecast"))
        for i, m in enumerate(METHODS)
    ]
    best = F.array_min(F.array(*ranked))
    return tested.select("sku", *[f"mae_{m}" for m in METHODS], best["method"].alias("method"), best["forecast"].alias("forecast"))


# DuckDB statements computing the same forecasts with recursive CTEs that
# follow the update rules month by month, used by the tests as a check.
_SERIES = f"""{_c.sales_cte()},
u AS (SELECT sku, month, sum(qty) AS qty FROM sales WHERE month <= DATE '2025-09-01' GROUP BY ALL),
f AS (SELECT sku, min(month) AS m0 FROM u GROUP BY sku),
y AS (
  SELECT f.sku, CAST(g.m AS DATE) AS month,
         row_number() OVER (PARTITION BY f.sku ORDER BY g.m) AS t, coalesce(u.qty, 0.0) AS qty
  FROM f, LATERAL unnest(generate_series(f.m0, DATE '2025-09-01', INTERVAL 1 MONTH)) AS g(m)
  LEFT JOIN u ON u.sku = f.sku AND u.month = CAST(g.m AS DATE)
)"""

EXP_SMOOTHING_FORECAST_SQL = f"""WITH RECURSIVE {_SERIES},
r AS (
  SELECT sku, t, qty AS level FROM y WHERE t = 1
  UNION ALL
  SELECT y.sku, y.t, 0.3 * y.qty + 0.7 * r.level FROM r JOIN y ON y.sku = r.sku AND y.t = r.t + 1
)
SELECT sku, DATE '2025-10-01' AS forecast_month, CAST(t AS INTEGER) AS n_months, level AS forecast
FROM r QUALIFY t = max(t) OVER (PARTITION BY sku)"""

CROSTON_FORECAST_SQL = f"""WITH RECURSIVE {_SERIES},
d AS (SELECT sku, t, qty, row_number() OVER (PARTITION BY sku ORDER BY t) AS k,
             t - lag(t) OVER (PARTITION BY sku ORDER BY t) AS gap FROM y WHERE qty > 0),
r AS (
  SELECT sku, k, qty AS z, CAST(t AS DOUBLE) AS p FROM d WHERE k = 1
  UNION ALL
  SELECT d.sku, d.k, r.z + 0.1 * (d.qty - r.z), r.p + 0.1 * (d.gap - r.p)
  FROM r JOIN d ON d.sku = r.sku AND d.k = r.k + 1
)
SELECT sku, DATE '2025-10-01' AS forecast_month, z AS size, p AS interval, z / p AS forecast
FROM r QUALIFY k = max(k) OVER (PARTITION BY sku)"""
