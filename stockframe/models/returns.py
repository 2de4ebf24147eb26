"""Return-probability model for shipped order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.functions.channels import channel_group
from stockframe.operators.tables import write_table
from stockframe.plans.datasets import as_date, current_order_lines
from stockframe.sources.tables import read_table

TRAIN_BEFORE = dt.date(2025, 1, 1)
CATEGORICAL = ["channel_group", "category", "size", "color", "ship_dow"]
NUMERIC = ["log_price", "discount_rate", "qty", "ship_lag_days", "ship_month", "has_discount", "log_list_price"]


def labelled_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current shipped or returned lines with features and the returned label.

    Features use the line's channel, price, discount, quantity and dates and
    the SKU's attributes; never its status or feed time.
    """
    lines = current_order_lines(read_table(spark, root, "order_lines")).where(
        F.col("status").isin("shipped", "returned") & F.col("shipped_at").isNotNull()
    )
    skus = read_table(spark, root, "skus").select("sku", "category", "size", "color", "list_price")
    joined = lines.join(skus, "sku", "left")
    gross = F.col("qty") * F.col("unit_price")
    return joined.select(
        "line_id",
        F.col("shipped_at").cast("date").alias("ship_date"),
        (F.col("status") == "returned").cast("double").alias("label"),
        channel_group("channel").alias("channel_group"),
        F.coalesce("category", F.lit("none")).alias("category"),
        F.coalesce("size", F.lit("none")).alias("size"),
        F.coalesce("color", F.lit("none")).alias("color"),
        F.dayofweek("shipped_at").cast("string").alias("ship_dow"),
        F.log1p(F.greatest(F.col("unit_price").cast("double"), F.lit(0.0))).alias("log_price"),
        F.when(gross > 0, F.coalesce(F.col("discount"), F.lit(0)) / gross).otherwise(F.lit(0)).cast("double").alias("discount_rate"),
        F.col("qty").cast("double").alias("qty"),
        F.datediff(F.col("shipped_at").cast("date"), F.col("ordered_at").cast("date")).cast("double").alias("ship_lag_days"),
        F.month("shipped_at").cast("double").alias("ship_month"),
        (F.coalesce(F.col("discount"), F.lit(0)) > 0).cast("double").alias("has_discount"),
        F.log1p(F.coalesce(F.col("list_price").cast("double"), F.lit(0.0))).alias("log_list_price"),
    )


def return_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=40, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def return_risk_model(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, train_before: dt.date = TRAIN_BEFORE
) -> DataFrame:
    """Return probability for lines shipped from ``train_before`` through ``today``,
    from a logistic regression trained on lines shipped before it."""
    lines = write_table(labelled_lines(spark, root), None, "return_features")
    train = lines.where(F.col("ship_date") < F.lit(train_before))
    score = lines.where(F.col("ship_date").between(F.lit(train_before), F.lit(as_date(today))))
    model = return_pipeline().fit(train)
    scored = model.transform(score)
    return scored.select("line_id", vector_to_array("probability")[1].alias("p_return"))
