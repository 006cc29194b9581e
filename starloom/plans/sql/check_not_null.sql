SELECT * FROM (
  SELECT 'dw_customer' AS table_name, 'customer_key' AS column_name, count(*) FILTER (WHERE customer_key IS NULL) AS null_rows FROM dw_customer
  UNION ALL SELECT 'dw_customer', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM dw_customer
  UNION ALL SELECT 'dw_product', 'product_key', count(*) FILTER (WHERE product_key IS NULL) FROM dw_product
  UNION ALL SELECT 'dw_product', 'stock_code', count(*) FILTER (WHERE stock_code IS NULL) FROM dw_product
  UNION ALL SELECT 'dw_product', 'description', count(*) FILTER (WHERE description IS NULL) FROM dw_product
  UNION ALL SELECT 'dw_product', 'is_physical', count(*) FILTER (WHERE is_physical IS NULL) FROM dw_product
  UNION ALL SELECT 'dw_country', 'country_key', count(*) FILTER (WHERE country_key IS NULL) FROM dw_country
  UNION ALL SELECT 'dw_country', 'country_name', count(*) FILTER (WHERE country_name IS NULL) FROM dw_country
  UNION ALL SELECT 'dw_date', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM dw_date
  UNION ALL SELECT 'dw_date', 'date', count(*) FILTER (WHERE date IS NULL) FROM dw_date
  UNION ALL SELECT 'dw_date', 'day', count(*) FILTER (WHERE day IS NULL) FROM dw_date
  UNION ALL SELECT 'dw_date', 'month', count(*) FILTER (WHERE month IS NULL) FROM dw_date
  UNION ALL SELECT 'dw_date', 'quarter', count(*) FILTER (WHERE quarter IS NULL) FROM dw_date
  UNION ALL SELECT 'dw_date', 'year', count(*) FILTER (WHERE year IS NULL) FROM dw_date
  UNION ALL SELECT 'dw_date', 'day_of_week', count(*) FILTER (WHERE day_of_week IS NULL) FROM dw_date
  UNION ALL SELECT 'dw_date', 'is_weekend', count(*) FILTER (WHERE is_weekend IS NULL) FROM dw_date)
