-- Book stock at each month end per SKU: cumulative units received less units
-- sold, for every month from the SKU's first movement through the month
-- before :today's month, months without movement carrying the balance.
-- Reads the views sales and purchase (the statements of 1.sales.sql and
-- 3.purchase.sql for the same :today). Negative stock is kept.
--
-- Each month with movement holds the running balance and spans the months
-- up to the next movement (or the last complete month), so the movements
-- are aggregated once and expanded without a self-join.
WITH movement AS (
  SELECT sku, month, qty AS delta FROM purchase
  UNION ALL
  SELECT sku, month, -qty AS delta FROM sales
),
monthly AS (
  SELECT sku, month, sum(delta) AS delta
  FROM movement
  WHERE month < trunc(:today, 'MM')
  GROUP BY sku, month
),
balances AS (
  SELECT
    sku,
    month AS first_month,
    coalesce(
      add_months(lead(month) OVER (PARTITION BY sku ORDER BY month), -1),
      add_months(trunc(:today, 'MM'), -1)
    ) AS last_month,
    sum(delta) OVER (
      PARTITION BY sku ORDER BY month
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ) AS on_hand
  FROM monthly
)
SELECT
  sku,
  explode(sequence(first_month, last_month, INTERVAL 1 MONTH)) AS month,
  CAST(on_hand AS DOUBLE) AS on_hand
FROM balances
