"""Data quality jobs: rule validation with quarantine, orphans, key profiles.

Validation jobs never drop data silently: each failing row is written to a
quarantine table with the reasons it failed, passing rows to a clean table.
All lookups against the product master and the location list are joins,
which Spark broadcasts when the measured side is small and shuffles
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.functions.channels import channel_verdict, normalized_channel, strip_unicode
from stockframe.functions.dates import month_start
from stockframe.functions.numbers import to_measure
from stockframe.operators.quality import explode_reasons, known_values, reasons
from stockframe.operators.tables import write_table
from stockframe.plans import checks as _c
from stockframe.plans.uploads import PARTNER_MONTH_START_SQL, PARTNER_QTY_DOUBLE
from stockframe.sources.tables import NATURAL_KEYS, SCHEMAS, read_table

ORDER_LINE_COLUMNS = [f.split()[0] for f in SCHEMAS["order_lines"].split(", ")]


def order_feed_validation(
    spark: SparkSession,
    root: str,
    clean_output: str | None = None,
    quarantine_output: str | None = None,
) -> DataFrame:
    """Check raw order lines; write passing rows and quarantined reasons.

    A raw row is identified by (line_id, ingested_at); copies of it are
    counted once with ``n_copies``. Returns the quarantine table:
    (line_id, ingested_at, reason, n_copies).
    """
    lines = read_table(spark, root, "order_lines")
    skus = known_values(read_table(spark, root, "skus"), "sku", "_known_sku")
    places = known_values(read_table(spark, root, "warehouses"), "warehouse_id", "_known_place")
    # Copies are equal in every column, so grouping by all columns keeps one
    # row per (line_id, ingested_at) and counts its copies map-side first.
    distinct_rows = lines.groupBy(*ORDER_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    checked = (
        distinct_rows.join(skus, "sku", "left")
        .join(places, "warehouse_id", "left")
        .withColumn(
            "reasons",
            reasons(
                {
                    "null_sku": F.col("sku").isNull(),
                    "unknown_sku": F.col("sku").isNotNull() & F.col("_known_sku").isNull(),
                    "bad_qty": F.col("qty") <= 0,
                    "shipped_before_ordered": F.col("shipped_at") < F.col("ordered_at"),
                    "missing_status": F.col("status").isNull(),
                    "unknown_warehouse": F.col("warehouse_id").isNotNull() & F.col("_known_place").isNull(),
                    "exact_copy": F.col("n_copies") > 1,
                }
            ),
        )
        .drop("_known_sku", "_known_place")
    )
    checked = write_table(checked, None, "order_feed_checked")
    write_table(checked.where(F.size("reasons") == 0).select(*ORDER_LINE_COLUMNS), clean_output, "order_lines_clean")
    quarantine = explode_reasons(checked, ["line_id", "ingested_at"], ["n_copies"])
    return write_table(quarantine, quarantine_output, "order_lines_quarantine")


def partner_report_validation(
    spark: SparkSession, root: str, quarantine_output: str | None = None
) -> DataFrame:
    """Flag partner rows with unusable month, quantity or SKU, and reloaded rows.

    One output row per (row_id, reason) applying to any row of that row_id;
    ``n_loads`` is the number of distinct load times of the row_id.
    """
    reports = read_table(spark, root, "partner_reports")
    skus = known_values(read_table(spark, root, "skus"), "sku", "_known_sku")
    qty = to_measure("qty")
    flagged = reports.join(skus, "sku", "left").select(
        "row_id",
        "loaded_at",
        month_start(F.col("month")).isNull().alias("bad_month"),
        (qty.isNull() | (F.abs(qty) == F.lit(float("inf")))).alias("bad_qty"),
        F.coalesce(qty < 0, F.lit(False)).alias("negative_qty"),
        F.col("_known_sku").isNull().alias("unknown_sku"),
        F.col("amount").isNull().alias("missing_amount"),
    )
    per_row = flagged.groupBy("row_id").agg(
        F.count_distinct("loaded_at").alias("n_loads"),
        *[F.max(c).alias(c) for c in ("bad_month", "bad_qty", "negative_qty", "unknown_sku", "missing_amount")],
    )
    tagged = per_row.withColumn(
        "reasons",
        reasons(
            {
                "bad_month": F.col("bad_month"),
                "bad_qty": F.col("bad_qty"),
                "negative_qty": F.col("negative_qty"),
                "unknown_sku": F.col("unknown_sku"),
                "missing_amount": F.col("missing_amount"),
                "reloaded": F.col("n_loads") > 1,
            }
        ),
    )
    quarantine = explode_reasons(tagged, ["row_id"], [F.col("n_loads").cast("bigint").alias("n_loads")])
    return write_table(quarantine, quarantine_output, "partner_reports_quarantine")


def transfer_validation(
    spark: SparkSession, root: str, quarantine_output: str | None = None
) -> DataFrame:
    """Quarantine transfers breaking basic rules: (transfer_id, reason, n_rows)."""
    transfers = read_table(spark, root, "transfers")
    places = read_table(spark, root, "warehouses").select("warehouse_id")
    src = known_values(places, "warehouse_id", "_known_from").withColumnRenamed("warehouse_id", "from_warehouse")
    dst = known_values(places, "warehouse_id", "_known_to").withColumnRenamed("warehouse_id", "to_warehouse")
    # Rows sharing a transfer_id are copies, so any row represents the id.
    per_id = transfers.groupBy(*[f.split()[0] for f in SCHEMAS["transfers"].split(", ")]).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    checked = (
        per_id.join(src, "from_warehouse", "left")
        .join(dst, "to_warehouse", "left")
        .withColumn(
            "reasons",
            reasons(
                {
                    "null_sku": F.col("sku").isNull(),
                    "same_place": F.col("from_warehouse") == F.col("to_warehouse"),
                    "unknown_place": F.col("to_warehouse").isNull()
                    | F.col("_known_from").isNull()
                    | F.col("_known_to").isNull(),
                    "bad_qty": F.col("qty") <= 0,
                    "received_before_shipped": F.col("received_at") < F.col("shipped_at"),
                    "exact_copy": F.col("n_rows") > 1,
                }
            ),
        )
    )
    quarantine = explode_reasons(checked, ["transfer_id"], [F.col("n_rows").cast("bigint").alias("n_rows")])
    return write_table(quarantine, quarantine_output, "transfers_quarantine")


ACTIVITY_TABLES = ("order_lines", "purchase_orders", "transfers", "stock_counts", "partner_reports")


def sku_master_orphans(spark: SparkSession, root: str) -> DataFrame:
    """SKU codes used in activity tables but absent from the product master.

    ``near_match`` is the smallest master code equal to the orphan after both
    are stripped of whitespace and upper-cased (a likely intended code).
    Counts are aggregated per table before any join, so a hot SKU only ever
    contributes one row per map task.
    """
    skus = read_table(spark, root, "skus").select("sku")
    near = skus.groupBy(F.upper(strip_unicode("sku")).alias("_match_key")).agg(F.min("sku").alias("near_match"))
    used = None
    for name in ACTIVITY_TABLES:
        counts = (
            read_table(spark, root, name)
            .where(F.col("sku").isNotNull())
            .groupBy("sku")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("source"), "sku", "n_rows")
        )
        used = counts if used is None else used.unionByName(counts)
    orphans = used.join(skus, "sku", "left_anti")
    return (
        orphans.withColumn("_match_key", F.upper(strip_unicode("sku")))
        .join(near, "_match_key", "left")
        .select("source", "sku", F.col("n_rows").cast("bigint").alias("n_rows"), "near_match")
    )


def key_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct keys, repeated keys and exact copies of each feed's natural key.

    Whole rows are grouped first (exact copies collapse with a count), those
    groups are grouped by the key, and a final global aggregate sums up; a
    NULL in a key column is a key value of its own.
    """
    out = None
    for name in ("skus", "order_lines", "purchase_orders", "transfers", "stock_counts", "partner_reports"):
        df = read_table(spark, root, name)
        keys = list(NATURAL_KEYS[name])
        whole_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = whole_rows.groupBy(*keys).agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
        )
        stats = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("n_rows"),
            F.count(F.lit(1)).alias("n_keys"),
            F.count(F.when(F.col("_rows") > 1, True)).alias("n_repeated_keys"),
            F.coalesce(F.sum("_distinct_rows"), F.lit(0)).alias("_distinct_rows"),
        )
        row = stats.select(
            F.lit(name).alias("dataset"),
            F.lit(",".join(keys)).alias("key_columns"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.col("n_keys").cast("bigint").alias("n_keys"),
            F.col("n_repeated_keys").cast("bigint").alias("n_repeated_keys"),
            (F.col("n_rows") - F.col("_distinct_rows")).cast("bigint").alias("n_exact_copies"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def channel_spelling_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored channel spelling per source, its normalised form and verdict."""
    out = None
    for name in ("order_lines", "partner_reports"):
        counts = read_table(spark, root, name).groupBy("channel").agg(F.count(F.lit(1)).alias("n_rows"))
        part = counts.select(
            F.lit(name).alias("source"),
            "channel",
            normalized_channel("channel").alias("normalized"),
            channel_verdict("channel").alias("verdict"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# DuckDB statements computing the same results from the raw tables, used by
# the tests as an independent check.
ORDER_FEED_VALIDATION_SQL = """
WITH r AS (
  SELECT line_id, ingested_at, any_value(sku) AS sku, any_value(qty) AS qty,
         any_value(shipped_at) AS shipped_at, any_value(ordered_at) AS ordered_at,
         any_value(status) AS status, any_value(warehouse_id) AS warehouse_id,
         count(*) AS n_copies
  FROM order_lines GROUP BY line_id, ingested_at
),
f AS (
  SELECT line_id, ingested_at, n_copies, unnest([
    CASE WHEN sku IS NULL THEN 'null_sku' END,
    CASE WHEN sku IS NOT NULL AND sku NOT IN (SELECT sku FROM skus WHERE sku IS NOT NULL) THEN 'unknown_sku' END,
    CASE WHEN qty <= 0 THEN 'bad_qty' END,
    CASE WHEN shipped_at < ordered_at THEN 'shipped_before_ordered' END,
    CASE WHEN status IS NULL THEN 'missing_status' END,
    CASE WHEN warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses) THEN 'unknown_warehouse' END,
    CASE WHEN n_copies > 1 THEN 'exact_copy' END
  ]) AS reason
  FROM r
)
SELECT line_id, ingested_at, reason, CAST(n_copies AS BIGINT) AS n_copies FROM f WHERE reason IS NOT NULL
"""

PARTNER_REPORT_VALIDATION_SQL = f"""
WITH ms AS ({PARTNER_MONTH_START_SQL}),
q AS (SELECT row_id, loaded_at, sku, amount, {PARTNER_QTY_DOUBLE} AS qv FROM partner_reports),
flags AS (
  SELECT q.row_id,
    count(DISTINCT q.loaded_at) AS n_loads,
    bool_or(q.qv IS NULL OR isinf(q.qv)) AS bad_qty,
    bool_or(coalesce(q.qv < 0, false)) AS negative_qty,
    bool_or(q.sku IS NULL OR q.sku NOT IN (SELECT sku FROM skus WHERE sku IS NOT NULL)) AS unknown_sku,
    bool_or(q.amount IS NULL) AS missing_amount
  FROM q GROUP BY q.row_id
),
bm AS (SELECT row_id, bool_or(month_start IS NULL) AS bad_month FROM ms GROUP BY row_id),
u AS (
  SELECT f.row_id, f.n_loads, unnest([
    CASE WHEN bm.bad_month THEN 'bad_month' END,
    CASE WHEN f.bad_qty THEN 'bad_qty' END,
    CASE WHEN f.negative_qty THEN 'negative_qty' END,
    CASE WHEN f.unknown_sku THEN 'unknown_sku' END,
    CASE WHEN f.missing_amount THEN 'missing_amount' END,
    CASE WHEN f.n_loads > 1 THEN 'reloaded' END
  ]) AS reason
  FROM flags f JOIN bm ON bm.row_id = f.row_id
)
SELECT row_id, reason, CAST(n_loads AS BIGINT) AS n_loads FROM u WHERE reason IS NOT NULL
"""

TRANSFER_VALIDATION_SQL = """
WITH t AS (
  SELECT transfer_id, any_value(sku) AS sku, any_value(from_warehouse) AS fw, any_value(to_warehouse) AS tw,
         any_value(qty) AS qty, any_value(shipped_at) AS sa, any_value(received_at) AS ra, count(*) AS n_rows,
         count(*) > 1 AS copied
  FROM transfers GROUP BY transfer_id
),
u AS (
  SELECT transfer_id, n_rows, unnest([
    CASE WHEN sku IS NULL THEN 'null_sku' END,
    CASE WHEN fw = tw THEN 'same_place' END,
    CASE WHEN tw IS NULL OR fw NOT IN (SELECT warehouse_id FROM warehouses)
              OR tw NOT IN (SELECT warehouse_id FROM warehouses) THEN 'unknown_place' END,
    CASE WHEN qty <= 0 THEN 'bad_qty' END,
    CASE WHEN ra < sa THEN 'received_before_shipped' END,
    CASE WHEN copied THEN 'exact_copy' END
  ]) AS reason
  FROM t
)
SELECT transfer_id, reason, CAST(n_rows AS BIGINT) AS n_rows FROM u WHERE reason IS NOT NULL
"""

SKU_MASTER_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS source, a.sku, CAST(count(*) AS BIGINT) AS n_rows,
  (SELECT min(s.sku) FROM skus s WHERE upper({_c.strip_ws('s.sku')}) = upper({_c.strip_ws('a.sku')})) AS near_match
FROM {name} a
WHERE a.sku IS NOT NULL AND a.sku NOT IN (SELECT sku FROM skus WHERE sku IS NOT NULL)
GROUP BY a.sku"""
    for name in ACTIVITY_TABLES
)

KEY_DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS dataset, '{",".join(NATURAL_KEYS[name])}' AS key_columns,
  CAST((SELECT count(*) FROM {name}) AS BIGINT) AS n_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT {", ".join(NATURAL_KEYS[name])} FROM {name})) AS BIGINT) AS n_keys,
  CAST((SELECT count(*) FROM (SELECT 1 FROM {name} GROUP BY {", ".join(NATURAL_KEYS[name])} HAVING count(*) > 1)) AS BIGINT) AS n_repeated_keys,
  CAST((SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS n_exact_copies"""
    for name in ("skus", "order_lines", "purchase_orders", "transfers", "stock_counts", "partner_reports")
)

CHANNEL_SPELLING_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS source, channel, {_c.norm_channel()} AS normalized,
  CASE WHEN {_c.norm_channel()} IN ('online', 'retail', 'wholesale') THEN 'allowed'
       WHEN {_c.norm_channel()} = 'others' THEN 'excluded' ELSE 'unknown' END AS verdict,
  CAST(count(*) AS BIGINT) AS n_rows
FROM {name} GROUP BY channel"""
    for name in ("order_lines", "partner_reports")
)
