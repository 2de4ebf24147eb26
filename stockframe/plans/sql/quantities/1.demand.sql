-- Units ordered up to :today per SKU, every delivered row of the order feed counted.
SELECT sku, sum(qty) AS qty
FROM order_lines
WHERE CAST(ordered_at AS DATE) <= :today
GROUP BY sku
