-- Units moved between regions up to :today per SKU, ship month and region pair.
-- Copies of a transfer are identical, so each transfer_id counts once after
-- DISTINCT. warehouses is a short list of stock locations; Spark broadcasts
-- it when its measured size is under the broadcast threshold and falls back
-- to a shuffled join otherwise. Moves within one region or to unknown places
-- are left out.
WITH moves AS (
  SELECT DISTINCT transfer_id, sku, from_warehouse, to_warehouse, shipped_at, qty
  FROM transfers
  WHERE status <> 'cancelled'
    AND sku IS NOT NULL
    AND CAST(shipped_at AS DATE) <= :today
)
SELECT
  m.sku,
  trunc(CAST(m.shipped_at AS DATE), 'MM') AS month,
  src.region AS from_region,
  dst.region AS to_region,
  CAST(sum(m.qty) AS DOUBLE) AS qty
FROM moves m
JOIN warehouses src ON m.from_warehouse = src.warehouse_id
JOIN warehouses dst ON m.to_warehouse = dst.warehouse_id
WHERE src.region <> dst.region
GROUP BY m.sku, trunc(CAST(m.shipped_at AS DATE), 'MM'), src.region, dst.region
