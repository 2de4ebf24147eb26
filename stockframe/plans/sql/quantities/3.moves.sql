-- Units sent between locations up to :today per SKU, every delivered row counted.
SELECT sku, sum(qty) AS qty
FROM transfers
WHERE CAST(shipped_at AS DATE) <= :today
GROUP BY sku
