"""Supplier lead-time model for open purchase order lines.

The model learns, per supplier, the median difference between the observed
lead time (received_on - ordered_on) and the planned one (due_on -
ordered_on); a line's prediction is its planned lead time plus that median.
Lines without a due date fall back to the supplier's median lead time, and
unknown suppliers to the overall median. Medians minimise absolute error,
and both are computed with bounded-memory quantile sketches per supplier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.plans.datasets import current_purchase_orders
from stockframe.sources.tables import read_table

ACCURACY = 10000


def training_lines(current: DataFrame) -> DataFrame:
    received = current.where(F.col("status").isin("received", "partial") & F.col("received_on").isNotNull())
    return received.select(
        "po_line_id",
        "supplier_code",
        "ordered_on",
        F.datediff("received_on", "ordered_on").cast("double").alias("lead_days"),
        F.datediff("due_on", "ordered_on").cast("double").alias("planned_days"),
    )


def fit_lead_times(train: DataFrame):
    """(per-supplier medians, overall medians) learned from training lines."""
    slip = F.col("lead_days") - F.col("planned_days")
    per_supplier = train.groupBy("supplier_code").agg(
        F.percentile_approx(slip, 0.5, ACCURACY).alias("_slip"),
        F.percentile_approx("lead_days", 0.5, ACCURACY).alias("_lead"),
    )
    overall = train.agg(
        F.percentile_approx(slip, 0.5, ACCURACY).alias("_all_slip"),
        F.percentile_approx("lead_days", 0.5, ACCURACY).alias("_all_lead"),
    ).first()
    return per_supplier, overall


def predict_lead_days(lines: DataFrame, per_supplier: DataFrame, overall) -> DataFrame:
    planned = F.datediff("due_on", "ordered_on").cast("double")
    joined = lines.join(per_supplier, lines["supplier_code"].eqNullSafe(per_supplier["supplier_code"]), "left").drop(
        per_supplier["supplier_code"]
    )
    slip = F.coalesce(F.col("_slip"), F.lit(overall["_all_slip"]))
    lead = F.coalesce(F.col("_lead"), F.lit(overall["_all_lead"]))
    predicted = F.when(planned.isNotNull(), planned + slip).otherwise(lead)
    return joined.withColumn("predicted_lead_days", F.greatest(predicted, F.lit(0.0)))


def po_lead_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted lead days and receipt date of every open purchase order line."""
    current = current_purchase_orders(read_table(spark, root, "purchase_orders"))
    per_supplier, overall = fit_lead_times(training_lines(current))
    open_lines = current.where(F.col("status") == "open")
    predicted = predict_lead_days(open_lines, per_supplier, overall)
    return predicted.select(
        "po_line_id",
        "predicted_lead_days",
        F.date_add("ordered_on", F.round("predicted_lead_days").cast("int")).alias("predicted_receipt"),
    )
