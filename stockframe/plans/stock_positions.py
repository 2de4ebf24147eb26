"""Stock per SKU and location: physical counts rolled through recorded movements.

Every receipt, sale and transfer becomes one row of an event timeline keyed by
(sku, warehouse_id, day). The rows are summed per day first, so that a best
seller's lines shrink to at most one row per location and day before anything
is ordered. A count is one more event on the same timeline: what happened since
the last count, or between two counts, then follows from one window per key,
without a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockframe import DEFAULT_TODAY
from stockframe.plans.calendar import add_months, month_of
from stockframe.plans.costing import receipt_lines
from stockframe.plans.current import latest_stock_counts
from stockframe.plans.datasets import as_date, sale_lines
from stockframe.sources.tables import read_table

PLACE = ["sku", "warehouse_id"]
MOVEMENTS = ("received", "sold", "moved_in", "moved_out")
#: Units that a movement adds to the stock of its location.
NET_UNITS = "received + moved_in - moved_out - sold"


def _moves(rows: DataFrame, kind: str, warehouse: str, day: str, qty: str) -> DataFrame:
    amounts = [(F.col(qty) if name == kind else F.lit(0)).cast("long").alias(name) for name in MOVEMENTS]
    return rows.select("sku", F.col(warehouse).alias("warehouse_id"), F.col(day).cast("date").alias("day"), *amounts)


def daily_movements(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units received, sold, moved in and moved out per SKU, location and day up to ``today``.

    Receipts and sales are the lines of the purchase and sales datasets. Each
    transfer counts once unless cancelled: out of its source when shipped, into
    its destination when received. Rows without a SKU or location are left out.
    """
    transfers = read_table(spark, root, "transfers").where("status <> 'cancelled'").dropDuplicates(["transfer_id"])
    moves = _moves(receipt_lines(spark, root, today), "received", "warehouse_id", "received_on", "qty_received")
    moves = moves.union(_moves(sale_lines(spark, root, today), "sold", "warehouse_id", "shipped_at", "qty"))
    moves = moves.union(_moves(transfers, "moved_in", "to_warehouse", "received_at", "qty"))
    moves = moves.union(_moves(transfers, "moved_out", "from_warehouse", "shipped_at", "qty"))
    known = F.col("sku").isNotNull() & F.col("warehouse_id").isNotNull() & (F.col("day") <= F.lit(as_date(today)))
    return moves.where(known).groupBy(*PLACE, "day").agg(*[F.sum(name).alias(name) for name in MOVEMENTS])


def _usable_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_counts").where("on_hand IS NOT NULL")


def stock_position_by_location(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Stock of every SKU at every location on ``today``: its latest count plus all later movements.

    A location that was never counted starts from zero, with a NULL
    ``counted_on``, and takes in all its movements. Negative stock is kept.
    """
    nothing = [F.lit(0).cast("long").alias(name) for name in MOVEMENTS]
    base = latest_stock_counts(_usable_counts(spark, root), today).select(
        *PLACE, F.lit(None).cast("date").alias("day"), *nothing, "counted_on", F.col("on_hand").cast("long").alias("counted")
    )
    moves = daily_movements(spark, root, today).withColumns(
        {"counted_on": F.lit(None).cast("date"), "counted": F.lit(0).cast("long")}
    )
    # A key has one row with a count at most; its date reaches the key's other rows.
    dated = base.unionByName(moves).withColumn("counted_on", F.max("counted_on").over(Window.partitionBy(*PLACE)))
    later = F.col("counted_on").isNull() | (F.col("day") > F.col("counted_on"))
    sums = [F.sum(F.when(later, F.col(name)).otherwise(0)).alias(name) for name in MOVEMENTS]
    position = dated.groupBy(*PLACE).agg(F.max("counted_on").alias("counted_on"), F.sum("counted").alias("counted"), *sums)
    columns = [*PLACE, "counted_on", "counted", "received", "sold", "moved_in", "moved_out"]
    return position.select(*columns, F.expr(f"counted + {NET_UNITS}").alias("on_hand"))


def _timeline(spark: SparkSession, root: str, today) -> DataFrame:
    """Counts and movements per SKU, location and day: ``counted`` (the day's last recount, or NULL),
    ``sold``, and ``balance``, the net units of all movements up to and including the day."""
    eligible = F.col("sku").isNotNull() & (F.col("counted_on") <= F.lit(as_date(today)))
    recount = F.struct("counted_at", "count_id")
    counts = (
        _usable_counts(spark, root).where(eligible)
        .groupBy(*PLACE, F.col("counted_on").alias("day"))
        .agg(F.max_by(F.col("on_hand").cast("long"), recount).alias("counted"))
    )
    moves = daily_movements(spark, root, today).select(*PLACE, "day", F.expr(NET_UNITS).alias("net"), "sold")
    none = F.lit(None).cast("long")
    events = counts.withColumns({"net": F.lit(0).cast("long"), "sold": F.lit(0).cast("long")}).unionByName(
        moves.withColumn("counted", none)
    )
    days = events.groupBy(*PLACE, "day").agg(*[F.sum(name).alias(name) for name in ("counted", "net", "sold")])
    return days.withColumn("balance", F.sum("net").over(Window.partitionBy(*PLACE).orderBy("day")))


def stock_shrinkage(spark: SparkSession, root: str, today=DEFAULT_TODAY) -> DataFrame:
    """Units gained or lost between two counts that no movement explains, with their cost.

    The last recount of a day stands. Movements of a count's own day belong to
    the time before it. A key's first count has nothing to be compared with and
    gives no row; counts without a difference stay, with a variance of zero.
    """
    by_day = Window.partitionBy(*PLACE).orderBy("day")
    balance = _timeline(spark, root, today).where("counted IS NOT NULL")
    expected = F.lag(F.col("counted") - F.col("balance")).over(by_day) + F.col("balance")
    compared = balance.select(
        *PLACE,
        F.col("day").alias("counted_on"),
        F.lag("day").over(by_day).alias("previous_on"),
        expected.alias("expected"),
        "counted",
    ).where("previous_on IS NOT NULL").withColumn("variance", F.expr("counted - expected"))
    # Counts are few per SKU (one per location and day), so a best seller is no hot key here.
    costs = read_table(spark, root, "skus").select("sku", "unit_cost")
    value = (F.col("variance") * F.col("unit_cost")).cast("double").alias("variance_value")
    return compared.join(costs, "sku", "left").select(
        *PLACE, "counted_on", "previous_on", "expected", "counted", "variance", value
    )


def lost_sales_estimate(spark: SparkSession, root: str, today=DEFAULT_TODAY, months: int = 12) -> DataFrame:
    """Units that each location failed to sell in the last complete ``months`` because a SKU was out of stock.

    A day is out of stock when the estimated stock of the evening before is zero
    or below. Stock only changes on days with an event, so each event stands for
    all days up to the next one and no calendar is built. Days count from the
    day after a place's first count. ``lost_qty`` is what the rate of days in
    stock would have sold on the others, less what was sold on them; NULL if
    there was no day in stock.
    """
    end = month_of(today)
    start = add_months(end, -months)
    by_day = Window.partitionBy(*PLACE).orderBy("day")
    # The last count less the movements before it, carried forward, turns the balance into stock.
    gap = F.last(F.when(F.col("counted").isNotNull(), F.col("counted") - F.col("balance")), ignorenulls=True).over(by_day)
    stock = _timeline(spark, root, today).withColumn("stock", F.col("balance") + gap)
    # An event's stock holds from the day after it until the day of the next event.
    first = F.greatest(F.date_add("day", 1), F.lit(start))
    last = F.least(F.coalesce(F.lead("day").over(by_day), F.lit(end)), F.date_sub(F.lit(end), 1))
    days = F.greatest(F.datediff(last, first) + 1, F.lit(0))
    spans = stock.withColumns({"days": days, "before": F.lag("stock").over(by_day)})
    sold = F.when((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end)), F.col("sold")).otherwise(0)

    def total(value, condition, kind, name):
        return F.sum(F.when(condition, value).otherwise(0)).cast(kind).alias(name)

    sums = spans.groupBy(*PLACE).agg(
        total(F.col("days"), F.col("stock") > 0, "int", "in_days"),
        total(F.col("days"), F.col("stock") <= 0, "int", "out_days"),
        total(sold, F.col("before") > 0, "long", "in_sold"),
        total(sold, F.col("before") <= 0, "long", "out_sold"),
    )
    lost = F.expr("(CAST(in_sold AS DOUBLE) * out_days - CAST(out_sold AS DOUBLE) * in_days) / nullif(in_days, 0)")
    lost_qty = F.when(lost < 0, F.lit(0.0)).otherwise(lost).alias("lost_qty")
    return sums.where("out_days > 0").select(*PLACE, "in_days", "out_days", "in_sold", "out_sold", lost_qty)


# DuckDB statements computing the same results from the raw tables, used by
# the tests as an independent check. They look up each count's movements by range.
_MOVES_SQL = """
cur_lines AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1
),
cur_po AS (
  SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY po_line_id ORDER BY updated_at DESC) = 1
),
tr AS (SELECT DISTINCT * FROM transfers WHERE status <> 'cancelled'),
moves AS (
  SELECT * FROM (
    SELECT sku, warehouse_id AS wh, received_on AS day, 'received' AS kind, qty_received AS qty FROM cur_po
    WHERE status IN ('received', 'partial') AND qty_received IS NOT NULL
    UNION ALL SELECT sku, warehouse_id, CAST(shipped_at AS DATE), 'sold', qty FROM cur_lines WHERE status = 'shipped'
    UNION ALL SELECT sku, to_warehouse, CAST(received_at AS DATE), 'moved_in', qty FROM tr
    UNION ALL SELECT sku, from_warehouse, CAST(shipped_at AS DATE), 'moved_out', qty FROM tr
  ) WHERE sku IS NOT NULL AND wh IS NOT NULL AND day <= DATE '2025-10-28'
)"""
_KIND_SUMS = ", ".join(f"CAST(coalesce(sum(qty) FILTER (kind = '{k}'), 0) AS BIGINT) AS {k}" for k in MOVEMENTS)

STOCK_POSITION_BY_LOCATION_SQL = f"""WITH {_MOVES_SQL},
base AS (
  SELECT sku, warehouse_id AS wh, counted_on, on_hand FROM stock_counts
  WHERE sku IS NOT NULL AND on_hand IS NOT NULL AND counted_on <= DATE '2025-10-28'
  QUALIFY row_number() OVER (PARTITION BY sku, wh ORDER BY counted_on DESC, counted_at DESC, count_id DESC) = 1
),
places AS (SELECT sku, wh FROM base UNION SELECT sku, wh FROM moves),
p AS (
  SELECT k.sku, k.wh, any_value(b.counted_on) AS counted_on, coalesce(any_value(b.on_hand), 0) AS counted, {_KIND_SUMS}
  FROM places k LEFT JOIN base b USING (sku, wh)
  LEFT JOIN moves m ON m.sku = k.sku AND m.wh = k.wh AND (b.counted_on IS NULL OR m.day > b.counted_on)
  GROUP BY k.sku, k.wh
)
SELECT sku, wh AS warehouse_id, counted_on, counted, received, sold, moved_in, moved_out,
       counted + received + moved_in - moved_out - sold AS on_hand
FROM p"""

STOCK_SHRINKAGE_SQL = f"""WITH {_MOVES_SQL},
standing AS (
  SELECT sku, warehouse_id AS wh, counted_on, on_hand FROM stock_counts
  WHERE sku IS NOT NULL AND on_hand IS NOT NULL AND counted_on <= DATE '2025-10-28'
  QUALIFY row_number() OVER (PARTITION BY sku, wh, counted_on ORDER BY counted_at DESC, count_id DESC) = 1
),
pairs AS (
  SELECT *, lag(counted_on) OVER w AS previous_on, lag(on_hand) OVER w AS previous
  FROM standing WINDOW w AS (PARTITION BY sku, wh ORDER BY counted_on)
),
e AS (
  SELECT p.sku, p.wh, p.counted_on, p.previous_on, p.on_hand AS counted,
         p.previous + coalesce(sum(CASE WHEN m.kind IN ('received', 'moved_in') THEN m.qty ELSE -m.qty END), 0) AS expected
  FROM pairs p LEFT JOIN moves m
    ON m.sku = p.sku AND m.wh = p.wh AND m.day > p.previous_on AND m.day <= p.counted_on
  WHERE p.previous_on IS NOT NULL
  GROUP BY p.sku, p.wh, p.counted_on, p.previous_on, p.on_hand, p.previous
)
SELECT e.sku, wh AS warehouse_id, counted_on, previous_on, expected, counted, counted - expected AS variance,
       CAST((counted - expected) * s.unit_cost AS DOUBLE) AS variance_value
FROM e LEFT JOIN skus s ON s.sku = e.sku"""

# Day by day: the stock of every evening from that evening's latest count.
LOST_SALES_ESTIMATE_SQL = f"""WITH {_MOVES_SQL},
standing AS (
  SELECT sku, warehouse_id AS wh, counted_on, on_hand FROM stock_counts
  WHERE sku IS NOT NULL AND on_hand IS NOT NULL AND counted_on <= DATE '2025-10-28'
  QUALIFY row_number() OVER (PARTITION BY sku, wh, counted_on ORDER BY counted_at DESC, count_id DESC) = 1
),
days AS (
  SELECT f.sku, f.wh, CAST(g.d AS DATE) AS d
  FROM (SELECT sku, wh, min(counted_on) AS first_on FROM standing GROUP BY ALL) f,
       generate_series(DATE '2024-10-01', DATE '2025-09-30', INTERVAL 1 DAY) AS g(d)
  WHERE g.d > f.first_on
),
based AS (
  SELECT d.*, s.counted_on, s.on_hand FROM days d ASOF JOIN standing s ON s.sku = d.sku AND s.wh = d.wh AND s.counted_on < d.d
),
net AS (
  SELECT sku, wh, day, sum(CASE WHEN kind IN ('received', 'moved_in') THEN qty ELSE -qty END) AS net,
         coalesce(sum(qty) FILTER (kind = 'sold'), 0) AS sold
  FROM moves GROUP BY ALL
),
running AS (SELECT *, sum(net) OVER (PARTITION BY sku, wh ORDER BY day) AS total FROM net),
evening AS (
  SELECT b.*, b.on_hand + coalesce(n.total, 0) - coalesce(c.total, 0) AS stock
  FROM based b
  ASOF LEFT JOIN running n ON n.sku = b.sku AND n.wh = b.wh AND n.day < b.d
  ASOF LEFT JOIN running c ON c.sku = b.sku AND c.wh = b.wh AND c.day <= b.counted_on
),
t AS (
  SELECT e.sku, e.wh, CAST(count(*) FILTER (stock > 0) AS INTEGER) AS in_days, CAST(count(*) FILTER (stock <= 0) AS INTEGER) AS out_days,
         CAST(coalesce(sum(n.sold) FILTER (stock > 0), 0) AS BIGINT) AS in_sold,
         CAST(coalesce(sum(n.sold) FILTER (stock <= 0), 0) AS BIGINT) AS out_sold
  FROM evening e LEFT JOIN net n ON n.sku = e.sku AND n.wh = e.wh AND n.day = e.d
  GROUP BY ALL
)
SELECT sku, wh AS warehouse_id, in_days, out_days, in_sold, out_sold,
       CASE WHEN in_days > 0 THEN greatest((in_sold * out_days - out_sold * in_days) / in_days, 0) END AS lost_qty
FROM t WHERE out_days > 0"""
