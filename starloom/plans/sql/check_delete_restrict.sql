, refs AS (
  SELECT 'customer' AS dimension, customer_id AS business_key FROM routed WHERE in_sales
  UNION ALL SELECT 'customer', customer_id FROM routed WHERE in_fees
  UNION ALL SELECT 'product', stock_code FROM routed WHERE in_sales
  UNION ALL SELECT 'product', stock_code FROM routed WHERE in_fees
  UNION ALL SELECT 'product', stock_code FROM routed WHERE in_adjustments
  UNION ALL SELECT 'country', country FROM routed WHERE in_sales
  UNION ALL SELECT 'country', country FROM routed WHERE in_fees),
counted AS (SELECT dimension, business_key, count(*) AS n FROM refs GROUP BY 1, 2),
owners AS (
  SELECT 'dw_customer' AS table_name, 'customer' AS dimension, customer_id AS business_key, min(customer_key) AS owner
    FROM dw_customer WHERE customer_id IS NOT NULL GROUP BY customer_id
  UNION ALL SELECT 'dw_product', 'product', stock_code, min(product_key) FROM dw_product WHERE stock_code IS NOT NULL GROUP BY stock_code
  UNION ALL SELECT 'dw_country', 'country', country_name, min(country_key) FROM dw_country WHERE country_name IS NOT NULL GROUP BY country_name),
hits AS (SELECT o.table_name, o.owner, c.n FROM owners o JOIN counted c USING (dimension, business_key)),
rows_ AS (
  SELECT 'dw_customer' AS table_name, customer_key AS surrogate_key FROM dw_customer
  UNION ALL SELECT 'dw_product', product_key FROM dw_product
  UNION ALL SELECT 'dw_country', country_key FROM dw_country)
SELECT r.table_name, r.surrogate_key, coalesce(h.n, 0) > 0 AS referenced, CAST(coalesce(h.n, 0) AS BIGINT) AS fact_rows
FROM rows_ r LEFT JOIN hits h ON r.table_name = h.table_name AND r.surrogate_key = h.owner
