SELECT * FROM (
  SELECT 'dw_customer' AS table_name, 'customer_key' AS key_column, CAST(customer_key AS VARCHAR) AS key_value, count(*) AS copies
    FROM dw_customer WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
  UNION ALL SELECT 'dw_customer', 'customer_id', customer_id, count(*) FROM dw_customer
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'dw_product', 'product_key', CAST(product_key AS VARCHAR), count(*) FROM dw_product
    WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
  UNION ALL SELECT 'dw_product', 'stock_code', stock_code, count(*) FROM dw_product
    WHERE stock_code IS NOT NULL GROUP BY stock_code HAVING count(*) > 1
  UNION ALL SELECT 'dw_country', 'country_key', CAST(country_key AS VARCHAR), count(*) FROM dw_country
    WHERE country_key IS NOT NULL GROUP BY country_key HAVING count(*) > 1
  UNION ALL SELECT 'dw_country', 'country_name', country_name, count(*) FROM dw_country
    WHERE country_name IS NOT NULL GROUP BY country_name HAVING count(*) > 1
  UNION ALL SELECT 'dw_date', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM dw_date
    WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1)
