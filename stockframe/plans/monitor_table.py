"""The six monthly datasets side by side in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.operators.channels import ensure_channel, exclude_channels
from stockframe.operators.ordering import DEFAULT_KEYS, key_sort
from stockframe.operators.tables import write_table
from stockframe.plans import checks as _c
from stockframe.plans.datasets import build_datasets

#: Column of the table that holds each dataset's measure.
MEASURE_COLUMNS = {
    "sales": "sales_qty",
    "revenue": "revenue",
    "purchase": "purchase_qty",
    "purchase_plan": "plan_qty",
    "invent_eom": "on_hand",
    "transfer": "transfer_qty",
}


def side_by_side(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per (sku, channel, month) of any dataset, 0.0 where a dataset lacks the key.

    The datasets are stacked, each with its measure in its own column, and
    summed once. Grouping treats NULL channels as equal, which a chain of outer
    joins would not, and needs one shuffle instead of five. Hardly any two rows
    of a dataset share a key, so the rows are dealt out by key before they are
    summed: summing them first would only hold a second copy of them in memory.
    """
    stacked = []
    for name, df in frames.items():
        measures = [
            (F.col(df.columns[-1]) if name == own else F.lit(0.0)).cast("double").alias(column)
            for own, column in MEASURE_COLUMNS.items()
        ]
        stacked.append(ensure_channel(df).select(*DEFAULT_KEYS, *measures))
    rows = reduce(DataFrame.unionByName, stacked)
    return rows.repartition(*DEFAULT_KEYS).groupBy(*DEFAULT_KEYS).agg(*[F.sum(column).alias(column) for column in MEASURE_COLUMNS.values()])


def inventory_monitor_table(
    spark: SparkSession, root: str, today=DEFAULT_TODAY, output: str | None = None
) -> DataFrame:
    """Write the monitoring table and return it sorted by SKU, channel and month.

    Sales and revenue of excluded channels are left out; datasets without a
    channel share the rows of sales whose channel is NULL. The stored files are
    sorted too, so that a reader of a few SKUs skips most of them.
    """
    frames = build_datasets(spark, root, today, materialize=True)
    kept = {name: exclude_channels(df) for name, df in frames.items()}
    return key_sort(write_table(key_sort(side_by_side(kept)), output, "monitor_table"))


# DuckDB statement computing the same table by outer joins, used by the tests as a check.
_SIDES = ",\n".join(
    f"""{column}_side AS (SELECT sku, {channel} AS channel, month, sum({measure}) AS {column} FROM {name}{where} GROUP BY ALL)"""
    for name, column, measure, channel, where in (
        ("sales", "sales_qty", "qty", "channel", f" WHERE coalesce({_c.norm_channel()} <> 'others', true)"),
        ("revenue", "revenue", "amount", "channel", f" WHERE coalesce({_c.norm_channel()} <> 'others', true)"),
        ("purchase", "purchase_qty", "qty", "CAST(NULL AS VARCHAR)", ""),
        ("purchase_plan", "plan_qty", "qty", "CAST(NULL AS VARCHAR)", ""),
        ("invent_eom", "on_hand", "on_hand", "CAST(NULL AS VARCHAR)", ""),
        ("transfer", "transfer_qty", "qty", "CAST(NULL AS VARCHAR)", ""),
    )
)
_KEYS = "\nUNION ".join(f"SELECT sku, channel, month FROM {column}_side" for column in MEASURE_COLUMNS.values())
_JOINS = "\n".join(
    f"LEFT JOIN {c}_side ON {c}_side.sku = k.sku AND {c}_side.channel IS NOT DISTINCT FROM k.channel AND {c}_side.month = k.month"
    for c in MEASURE_COLUMNS.values()
)
INVENTORY_MONITOR_TABLE_SQL = f"""WITH {_c.all_datasets_ctes()},
{_SIDES},
k AS ({_KEYS})
SELECT k.sku, k.channel, k.month, {", ".join(f"CAST(coalesce({c}_side.{c}, 0) AS DOUBLE) AS {c}" for c in MEASURE_COLUMNS.values())}
FROM k
{_JOINS}"""
