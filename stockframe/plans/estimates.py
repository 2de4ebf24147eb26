"""Approximate and sampled estimates for quick looks at large feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.functions.channels import channel_group
from stockframe.operators.tables import write_table
from stockframe.operators.sketches import seeded_uniform
from stockframe.plans.datasets import current_order_lines, sale_lines
from stockframe.sources.tables import read_table

SAMPLE_SEED = 20251028


def approx_distinct_skus(spark: SparkSession, root: str, lg_entries: int = 13) -> DataFrame:
    """Approximate distinct SKUs ordered per channel group and order month.

    One scan fills a theta sketch per cell. Sketches are exact up to
    ``2 ** lg_entries`` SKUs and about 1% off beyond.
    """
    rows = read_table(spark, root, "order_lines").select(
        channel_group("channel").alias("channel_group"),
        F.trunc(F.col("ordered_at").cast("date"), "month").alias("month"),
        "sku",
    )
    distinct = F.theta_sketch_estimate(F.theta_sketch_agg("sku", lg_entries))
    return rows.groupBy("channel_group", "month").agg(F.coalesce(distinct, F.lit(0)).cast("bigint").alias("approx_skus"))


def _shipped_values(spark, root):
    lines = current_order_lines(read_table(spark, root, "order_lines")).where(F.col("status") == "shipped")
    value = (F.col("qty") * F.col("unit_price") - F.coalesce(F.col("discount"), F.lit(0))).cast("double")
    return lines.withColumn("value", value)


def approx_line_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net line value per channel group."""
    lines = _shipped_values(spark, root).withColumn("channel_group", channel_group("channel"))
    q = lines.groupBy("channel_group").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "channel_group",
        "n_lines",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_heavy_skus(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """SKUs carrying at least ``share`` of all shipped units.

    One scan sums the units per SKU, combined before the shuffle; the sums are
    written, and their total is taken from there.
    """
    lines = _shipped_values(spark, root).where(F.col("sku").isNotNull())
    units = write_table(lines.groupBy("sku").agg(F.sum("qty").cast("double").alias("est_qty")), None, "sku-units")
    total = units.agg(F.sum("est_qty")).first()[0] or 0.0
    heavy = units.where((F.lit(total) != 0) & (F.col("est_qty") >= F.lit(share * total)))
    return heavy.withColumn("est_share", F.col("est_qty") / F.nullif(F.lit(total), F.lit(0.0)))


def sampled_revenue_estimate(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, fraction: float = 0.01, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Monthly net revenue per channel group estimated from a seeded line sample.

    Each sales line enters independently with probability ``fraction``; the
    draw depends only on line_id and ``seed``, so reruns repeat.
    """
    lines = sale_lines(spark, root, today).withColumn("value", F.col("amount").cast("double"))
    sample = lines.where(seeded_uniform(F.col("line_id"), seed) < F.lit(fraction))
    return sample.groupBy(
        channel_group("channel").alias("channel_group"),
        F.trunc(F.col("shipped_at").cast("date"), "month").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("n_sampled"),
        (F.sum("value") / F.lit(fraction)).alias("est_amount"),
    )
