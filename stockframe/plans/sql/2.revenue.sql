-- Net sales amount up to :today per SKU, raw sales channel and ship month.
-- Same lines as 1.sales.sql (the view sale_lines); the line amounts are
-- summed exactly in DECIMAL and only the total is turned into DOUBLE.
SELECT
  sku,
  channel,
  month,
  CAST(sum(amount) AS DOUBLE) AS amount
FROM sale_lines
GROUP BY sku, channel, month
