, dc AS (SELECT country AS country_name, CAST(row_number() OVER (ORDER BY min(src_order)) AS BIGINT) AS country_key
         FROM clean GROUP BY country),
dcu AS (SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key FROM clean GROUP BY customer_id),
dp AS (SELECT stock_code, CAST(row_number() OVER (ORDER BY stock_code) AS BIGINT) AS product_key FROM clean GROUP BY stock_code),
keyed AS (
  SELECT r.*, dcu.customer_key, dp.product_key, dc.country_key,
    CAST(year(r.invoice_ts) * 10000 + month(r.invoice_ts) * 100 + day(r.invoice_ts) AS INTEGER) AS date_key,
    CAST(hour(r.invoice_ts) AS INTEGER) AS time_key
  FROM routed r JOIN dcu ON r.customer_id = dcu.customer_id JOIN dp ON r.stock_code = dp.stock_code
  JOIN dc ON r.country = dc.country_name)
SELECT CAST(row_number() OVER (ORDER BY src_order) AS BIGINT) AS adj_key, invoice_no, product_key, date_key, time_key,
  quantity, CAST(unit_price AS DECIMAL(10,2)) AS unit_price, CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
  CASE WHEN stock_code = 'B' THEN 'Bad Debt Write-off' WHEN contains(description, 'DAMAGE') THEN 'Damaged'
       WHEN contains(description, 'LOST') THEN 'Lost' WHEN contains(description, 'FOUND') THEN 'Found'
       WHEN contains(description, 'DESTROYED') THEN 'Destroyed' WHEN contains(description, 'CHECK') THEN 'Stock Check'
       ELSE 'Warehouse Adjustment' END AS adjustment_type
FROM keyed WHERE in_adjustments
