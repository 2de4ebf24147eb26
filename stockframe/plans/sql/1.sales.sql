-- Units sold up to :today per SKU, raw sales channel and ship month.
-- Reads sale_lines (sale_lines.sql for the same :today): current versions of
-- shipped lines with a SKU, shipped on or before :today.
SELECT
  sku,
  channel,
  month,
  CAST(sum(qty) AS DOUBLE) AS qty
FROM sale_lines
GROUP BY sku, channel, month
