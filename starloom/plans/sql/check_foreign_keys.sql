, refs AS (
  SELECT 'fact_sales' AS fact_table, 'customer' AS dimension, customer_id AS business_key FROM routed WHERE in_sales
  UNION ALL SELECT 'fact_sales', 'product', stock_code FROM routed WHERE in_sales
  UNION ALL SELECT 'fact_sales', 'country', country FROM routed WHERE in_sales
  UNION ALL SELECT 'fact_sales', 'date', strftime(invoice_ts, '%Y%m%d') FROM routed WHERE in_sales
  UNION ALL SELECT 'fact_invoice_fees', 'customer', customer_id FROM routed WHERE in_fees
  UNION ALL SELECT 'fact_invoice_fees', 'product', stock_code FROM routed WHERE in_fees
  UNION ALL SELECT 'fact_invoice_fees', 'country', country FROM routed WHERE in_fees
  UNION ALL SELECT 'fact_invoice_fees', 'date', strftime(invoice_ts, '%Y%m%d') FROM routed WHERE in_fees
  UNION ALL SELECT 'fact_inventory_adjustments', 'product', stock_code FROM routed WHERE in_adjustments
  UNION ALL SELECT 'fact_inventory_adjustments', 'date', strftime(invoice_ts, '%Y%m%d') FROM routed WHERE in_adjustments),
stored AS (
  SELECT 'customer' AS dimension, customer_id AS business_key FROM dw_customer
  UNION SELECT 'product', stock_code FROM dw_product
  UNION SELECT 'country', country_name FROM dw_country
  UNION SELECT 'date', CAST(date_key AS VARCHAR) FROM dw_date)
SELECT fact_table, dimension, business_key, count(*) AS fact_rows
FROM refs WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.dimension = refs.dimension AND s.business_key = refs.business_key)
GROUP BY fact_table, dimension, business_key
