-- Units received from suppliers up to :today per SKU and receipt month.
-- Reads purchase_orders_current (latest export of each purchase order line).
SELECT
  sku,
  trunc(received_on, 'MM') AS month,
  CAST(sum(qty_received) AS DOUBLE) AS qty
FROM purchase_orders_current
WHERE status IN ('received', 'partial')
  AND sku IS NOT NULL
  AND received_on IS NOT NULL
  AND qty_received IS NOT NULL
  AND received_on <= :today
GROUP BY sku, trunc(received_on, 'MM')
