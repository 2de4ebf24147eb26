-- Order lines that count as sales up to :today, one row per line: the
-- current version of the line (order_lines_current) with status 'shipped',
-- a SKU and a ship time on or before :today. month is the first day of the
-- ship month; amount is the exact net line value qty * unit_price - discount
-- (a missing discount is zero). sku and channel stay exactly as delivered.
SELECT
  line_id,
  order_id,
  sku,
  channel,
  warehouse_id,
  ordered_at,
  shipped_at,
  qty,
  unit_price,
  discount,
  trunc(CAST(shipped_at AS DATE), 'MM') AS month,
  qty * unit_price - coalesce(discount, 0) AS amount
FROM order_lines_current
WHERE status = 'shipped'
  AND sku IS NOT NULL
  AND shipped_at IS NOT NULL
  AND CAST(shipped_at AS DATE) <= :today
