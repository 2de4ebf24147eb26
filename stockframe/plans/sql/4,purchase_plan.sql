-- Units on order and due after :today per SKU and due month.
-- A line received on or before :today is a purchase (3.purchase.sql), never
-- a planned one, so the two datasets never count the same line.
SELECT
  sku,
  trunc(due_on, 'MM') AS month,
  CAST(sum(qty_ordered) AS DOUBLE) AS qty
FROM purchase_orders_current
WHERE sku IS NOT NULL
  AND due_on IS NOT NULL
  AND due_on > :today
  AND (status IS NULL OR status <> 'cancelled')
  AND (received_on IS NULL OR received_on > :today)
GROUP BY sku, trunc(due_on, 'MM')
