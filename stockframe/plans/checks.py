"""Pieces shared by the DuckDB check statements of the plans modules.

Each plans module carries, beside its Spark code, a DuckDB statement that
computes the same result directly from the raw tables (registered as views
under their own names). The tests run both and compare; the statements are
written from the definitions, not derived from the Spark code.
"""

# Character class of Unicode whitespace (Python's str.strip set) in RE2 syntax.
WS_CLASS = (
    r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def strip_ws(expr: str) -> str:
    """DuckDB expression: ``expr`` without leading/trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def norm_channel(expr: str = "channel") -> str:
    return f"lower({strip_ws(expr)})"


def channel_group(expr: str = "channel") -> str:
    n = norm_channel(expr)
    return (
        f"CASE WHEN {n} IN ('online', 'retail', 'wholesale', 'others') "
        f"THEN {n} ELSE 'unknown' END"
    )


CURRENT_ORDER_LINES = """
cur_lines AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1
)"""

CURRENT_PURCHASE_ORDERS = """
cur_po AS (
  SELECT * FROM purchase_orders
  QUALIFY row_number() OVER (PARTITION BY po_line_id ORDER BY updated_at DESC) = 1
)"""


def sales_cte(today: str = "2025-10-28") -> str:
    return f"""{CURRENT_ORDER_LINES},
sales AS (
  SELECT sku, channel, CAST(date_trunc('month', shipped_at) AS DATE) AS month,
         CAST(sum(qty) AS DOUBLE) AS qty
  FROM cur_lines
  WHERE status = 'shipped' AND sku IS NOT NULL AND shipped_at IS NOT NULL
    AND CAST(shipped_at AS DATE) <= DATE '{today}'
  GROUP BY ALL
)"""


def revenue_cte(today: str = "2025-10-28") -> str:
    return f"""revenue AS (
  SELECT sku, channel, CAST(date_trunc('month', shipped_at) AS DATE) AS month,
         CAST(sum(qty * unit_price - coalesce(discount, 0)) AS DOUBLE) AS amount
  FROM cur_lines
  WHERE status = 'shipped' AND sku IS NOT NULL AND shipped_at IS NOT NULL
    AND CAST(shipped_at AS DATE) <= DATE '{today}'
  GROUP BY ALL
)"""


def purchase_cte(today: str = "2025-10-28") -> str:
    return f"""{CURRENT_PURCHASE_ORDERS},
purchase AS (
  SELECT sku, CAST(date_trunc('month', received_on) AS DATE) AS month,
         CAST(sum(qty_received) AS DOUBLE) AS qty
  FROM cur_po
  WHERE status IN ('received', 'partial') AND sku IS NOT NULL
    AND received_on IS NOT NULL AND qty_received IS NOT NULL
    AND received_on <= DATE '{today}'
  GROUP BY ALL
)"""


def purchase_plan_cte(today: str = "2025-10-28") -> str:
    return f"""purchase_plan AS (
  SELECT sku, CAST(date_trunc('month', due_on) AS DATE) AS month,
         CAST(sum(qty_ordered) AS DOUBLE) AS qty
  FROM cur_po
  WHERE sku IS NOT NULL AND due_on IS NOT NULL AND due_on > DATE '{today}'
    AND (status IS NULL OR status <> 'cancelled')
    AND (received_on IS NULL OR received_on > DATE '{today}')
  GROUP BY ALL
)"""


def invent_eom_cte(today: str = "2025-10-28") -> str:
    """Needs the sales and purchase CTEs before it."""
    return f"""mv AS (
  SELECT sku, month, sum(d) AS d FROM (
    SELECT sku, month, qty AS d FROM purchase
    UNION ALL SELECT sku, month, -qty FROM sales
  ) GROUP BY ALL
),
span AS (
  SELECT sku, min(month) AS m0 FROM mv GROUP BY sku
  HAVING min(month) < date_trunc('month', DATE '{today}')
),
cal AS (
  SELECT sku, CAST(unnest(generate_series(m0, CAST(date_trunc('month', DATE '{today}') - INTERVAL 1 MONTH AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM span
),
invent_eom AS (
  SELECT cal.sku, cal.month,
         CAST((SELECT sum(d) FROM mv WHERE mv.sku = cal.sku AND mv.month <= cal.month) AS DOUBLE) AS on_hand
  FROM cal
)"""


def transfer_cte(today: str = "2025-10-28") -> str:
    return f"""tmoves AS (
  SELECT DISTINCT * FROM transfers
),
transfer AS (
  SELECT t.sku, CAST(date_trunc('month', t.shipped_at) AS DATE) AS month,
         a.region AS from_region, b.region AS to_region, CAST(sum(t.qty) AS DOUBLE) AS qty
  FROM tmoves t
  JOIN warehouses a ON a.warehouse_id = t.from_warehouse
  JOIN warehouses b ON b.warehouse_id = t.to_warehouse
  WHERE t.status <> 'cancelled' AND t.sku IS NOT NULL
    AND CAST(t.shipped_at AS DATE) <= DATE '{today}' AND a.region <> b.region
  GROUP BY ALL
)"""


def all_datasets_ctes(today: str = "2025-10-28") -> str:
    return ",\n".join(
        [
            sales_cte(today),
            revenue_cte(today),
            purchase_cte(today),
            purchase_plan_cte(today),
            invent_eom_cte(today),
            transfer_cte(today),
        ]
    )
