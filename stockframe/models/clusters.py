"""Seasonal demand-shape clusters of SKUs."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.plans.calendar import add_months, month_index, last_complete_month
from stockframe.plans.datasets import sales_monthly
from stockframe.plans.sales_reports import units_by_sku_month

SHARE_COLUMNS = [f"share_{i:02d}" for i in range(12)]


def seasonal_profiles(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Per SKU with units above 0 in the last twelve complete months, the
    twelve monthly shares of those units in calendar order."""
    last = last_complete_month(today)
    first = add_months(last, -11)
    units = (
        units_by_sku_month(sales_monthly(spark, root, today))
        .where(F.col("month").between(F.lit(first), F.lit(last)))
        .withColumn("_slot", month_index("month") - F.lit(first.year * 12 + first.month))
    )
    wide = units.groupBy("sku").pivot("_slot", list(range(12))).agg(F.sum("qty"))
    filled = wide.select("sku", *[F.coalesce(F.col(str(i)), F.lit(0.0)).alias(SHARE_COLUMNS[i]) for i in range(12)])
    total = sum((F.col(c) for c in SHARE_COLUMNS), F.lit(0.0))
    return filled.where(total > 0).select("sku", *[(F.col(c) / total).alias(c) for c in SHARE_COLUMNS])


def sku_demand_clusters(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, k: int = 8, runs: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster SKUs into ``k`` groups by seasonal profile (k-means, best of ``runs``)."""
    profiles = seasonal_profiles(spark, root, today)
    vectors = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(profiles).select("sku", "features")
    # The profiles are read by every k-means iteration of every run; they are
    # aggregated per SKU, so caching them costs one row per SKU.
    vectors = vectors.cache()
    best = None
    for run in range(runs):
        model = KMeans(k=k, seed=seed + run, maxIter=40, tol=1e-6, initMode="k-means||").fit(vectors)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    assigned = best[1].transform(vectors)
    return assigned.select("sku", F.col("prediction").cast("int").alias("cluster"))
