-- Units ordered from suppliers up to :today per SKU, every exported row counted.
SELECT sku, sum(qty_ordered) AS qty
FROM purchase_orders
WHERE ordered_on <= :today
GROUP BY sku
