-- Units per SKU and raw channel of current order lines with a given status,
-- shipped between :since and :today, for SKU-channel pairs reaching :min_qty.
-- Parameters are typed from their values: dates bind as DATE, numbers as
-- DOUBLE and other text as STRING.
SELECT
  sku,
  channel,
  CAST(sum(qty) AS DOUBLE) AS qty,
  count(*) AS n_lines
FROM order_lines_current
WHERE status = :status
  AND sku IS NOT NULL
  AND CAST(shipped_at AS DATE) BETWEEN :since AND :today
GROUP BY sku, channel
HAVING sum(qty) >= :min_qty
