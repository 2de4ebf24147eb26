"""First-in, first-out consumption of received stock, without per-row loops.

Sales consume the oldest received units first; a sale that finds no units
received so far (by date, inclusive) leaves those units uncosted, and later
receipts do not cost it retroactively. With C the units consumed, L the
units received and Q the units sold, each sale day d gives

    C(d) = min(C(d-1) + Q_day(d), L(d))

which unrolls into the closed form

    C(d) = Q(d) + min(0, min over sale days j <= d of (L(j) - Q(j)))

with Q and L cumulative per SKU. All three are running window aggregates
over per-(SKU, day) totals, so the work is aggregated before any window and
a SKU's window holds at most one row per calendar day, however many lines
it sells. The cost of the first x consumed units is read off the receipt
layers (ordered by receipt date, then line id) by a sorted merge of the
points x with the layer boundaries, again a per-SKU window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_UPTO = (Window.unboundedPreceding, Window.currentRow)


def consumed_units(sales: DataFrame, layers: DataFrame) -> DataFrame:
    """Units consumed (C) after each sale day, per SKU.

    ``sales``: (sku, day, qty) with non-negative quantities; ``layers``:
    (sku, day, qty) of received units. Returns (sku, day, consumed).
    """
    events = (
        sales.select("sku", "day", F.col("qty").alias("_sold"), F.lit(0).alias("_received"), F.lit(True).alias("_sale"))
        .unionByName(
            layers.select("sku", "day", F.lit(0).alias("_sold"), F.col("qty").alias("_received"), F.lit(False).alias("_sale"))
        )
        .groupBy("sku", "day")
        .agg(
            F.sum("_sold").cast("bigint").alias("_sold"),
            F.sum("_received").cast("bigint").alias("_received"),
            F.max("_sale").alias("_sale"),
        )
    )
    by_day = Window.partitionBy("sku").orderBy("day").rowsBetween(*_UPTO)
    running = events.withColumns(
        {"_q": F.sum("_sold").over(by_day), "_l": F.sum("_received").over(by_day)}
    )
    slack = F.min(F.when(F.col("_sale"), F.col("_l") - F.col("_q"))).over(by_day)
    return running.withColumn("consumed", F.col("_q") + F.least(F.lit(0).cast("bigint"), slack)).where(
        F.col("_sale")
    ).select("sku", "day", "consumed")


def receipt_blocks(layers: DataFrame) -> DataFrame:
    """Per (sku, day) block of received units: its FIFO start and end position
    and the cost of all units before it.

    Layers of one day are consecutive in FIFO order (receipt date, then line
    id), so the per-SKU window runs over at most one row per receipt day.
    """
    days = layers.groupBy("sku", F.col("received_on").alias("day")).agg(
        F.sum("qty").cast("bigint").alias("_units"),
        F.sum(F.col("qty") * F.col("unit_cost")).cast("decimal(38,2)").alias("_cost"),
    )
    before = Window.partitionBy("sku").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "sku",
        "day",
        F.coalesce(F.sum("_units").over(before), F.lit(0)).cast("bigint").alias("block_start"),
        (F.coalesce(F.sum("_units").over(before), F.lit(0)) + F.col("_units")).cast("bigint").alias("block_end"),
        F.coalesce(F.sum("_cost").over(before), F.lit(0)).cast("decimal(38,2)").alias("cost_before"),
    )


def cost_of_first_units(points: DataFrame, layers: DataFrame) -> DataFrame:
    """Exact cost of the first ``units`` of each SKU's layer sequence.

    ``points``: (sku, units); ``layers``: (sku, received_on, po_line_id,
    qty, unit_cost). Returns (sku, units, cost) as DECIMAL. Each point is
    first placed in its receipt-day block (a per-SKU merge over days); only
    the lines of those blocks are then ordered, per (sku, day).
    """
    blocks = receipt_blocks(layers)
    targets = points.select("sku", F.col("units").cast("bigint").alias("units")).distinct().where(F.col("units") > 0)
    located = first_reaching(
        blocks.select("sku", F.col("block_end").alias("point_key"), F.struct("day", "block_start", "cost_before").alias("block")),
        targets.withColumn("target_key", F.col("units")),
        "block",
    ).select("sku", "units", F.col("reached.day").alias("day"), F.col("reached.block_start").alias("block_start"), F.col("reached.cost_before").alias("cost_before"))
    needed = located.select("sku", F.col("day").alias("received_on")).distinct()
    in_day = Window.partitionBy("sku", "received_on").orderBy("po_line_id")
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    # Only the lines of receipt days holding a point are ordered.
    day_lines = (
        layers.join(needed, ["sku", "received_on"], "left_semi")
        .withColumns(
            {
                "_before_in_day": F.coalesce(F.sum("qty").over(before), F.lit(0)).cast("bigint"),
                "_cost_in_day": F.coalesce(F.sum(F.col("qty") * F.col("unit_cost")).over(before), F.lit(0)).cast(
                    "decimal(38,2)"
                ),
            }
        )
        .select(
            "sku",
            F.col("received_on").alias("day"),
            (F.col("_before_in_day") + F.col("qty")).alias("point_key"),
            F.struct("_before_in_day", "_cost_in_day", "unit_cost").alias("line"),
        )
    )
    targets_in_day = located.withColumn("target_key", F.col("units") - F.col("block_start"))
    placed = first_reaching(day_lines, targets_in_day, "line", keys=("sku", "day"))
    offset = F.col("units") - F.col("block_start")
    costed = placed.select(
        "sku",
        "units",
        (
            F.col("cost_before")
            + F.col("reached._cost_in_day")
            + (offset - F.col("reached._before_in_day")) * F.col("reached.unit_cost")
        )
        .cast("decimal(38,2)")
        .alias("cost"),
    )
    zero = points.select("sku", F.col("units").cast("bigint").alias("units")).distinct().where(F.col("units") <= 0).withColumn(
        "cost", F.lit(0).cast("decimal(38,2)")
    )
    return costed.unionByName(zero)


def first_reaching(points: DataFrame, targets: DataFrame, value: str, keys=("sku",)) -> DataFrame:
    """For each target (keys, target_key, ...) the earliest ``value`` among
    points (keys, point_key, value) whose key reaches the target's key.

    Points must be ordered the same way by key and by ``value`` (for
    example consumption, which never decreases over months). Implemented as
    one sorted merge per ``keys`` group: no target is paired with more than
    the point it needs.
    """
    keys = list(keys)
    marks = targets.select(
        "*", F.col("target_key").alias("_key"), F.lit(0).alias("_kind"), F.lit(None).cast(points.schema[value].dataType).alias("_value")
    ).unionByName(
        points.select(*keys, F.col("point_key").alias("_key"), F.lit(1).alias("_kind"), F.col(value).alias("_value")),
        allowMissingColumns=True,
    )
    ahead = Window.partitionBy(*keys).orderBy("_key", "_kind", "_value").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    found = marks.withColumn("reached", F.first("_value", ignorenulls=True).over(ahead))
    return found.where(F.col("_kind") == 0).drop("_key", "_kind", "_value")
