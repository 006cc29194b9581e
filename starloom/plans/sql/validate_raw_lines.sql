, f AS (
  SELECT t.src_order,
    c.invoice_ts IS NULL AS bad_date,
    c.quantity IS NULL AS bad_quantity,
    t.UnitPrice IS NOT NULL AND TRY_CAST(t.UnitPrice AS DECIMAL(38,6)) IS NULL AS bad_price,
    t.CustomerID IS NOT NULL AND TRY_CAST(t.CustomerID AS DECIMAL(38,10)) IS NULL AS bad_customer,
    t.InvoiceNo IS NULL AS missing_invoice_no,
    (c.stock_code IN ('POST','DOT','C2','D','M','m','BANK CHARGES','AMAZONFEE','CRUK','S') OR c.stock_code = 'B')
      AND t.UnitPrice IS NULL AS fee_or_writeoff_without_price,
    coalesce(abs(round(TRY_CAST(t.UnitPrice AS DECIMAL(38,6)), 2)) >= 100000000, false) AS price_out_of_range,
    coalesce(length(t.InvoiceNo) > 50 OR length(c.stock_code) > 50 OR length(c.country) > 100, false) AS text_too_long
  FROM tokens t JOIN clean c USING (src_order))
SELECT * FROM (
  SELECT 'bad_date' AS rule, count(*) FILTER (WHERE bad_date) AS violations, min(src_order) FILTER (WHERE bad_date) AS first_src_order FROM f
  UNION ALL SELECT 'bad_quantity', count(*) FILTER (WHERE bad_quantity), min(src_order) FILTER (WHERE bad_quantity) FROM f
  UNION ALL SELECT 'bad_price', count(*) FILTER (WHERE bad_price), min(src_order) FILTER (WHERE bad_price) FROM f
  UNION ALL SELECT 'bad_customer', count(*) FILTER (WHERE bad_customer), min(src_order) FILTER (WHERE bad_customer) FROM f
  UNION ALL SELECT 'missing_invoice_no', count(*) FILTER (WHERE missing_invoice_no), min(src_order) FILTER (WHERE missing_invoice_no) FROM f
  UNION ALL SELECT 'fee_or_writeoff_without_price', count(*) FILTER (WHERE fee_or_writeoff_without_price),
    min(src_order) FILTER (WHERE fee_or_writeoff_without_price) FROM f
  UNION ALL SELECT 'price_out_of_range', count(*) FILTER (WHERE price_out_of_range), min(src_order) FILTER (WHERE price_out_of_range) FROM f
  UNION ALL SELECT 'text_too_long', count(*) FILTER (WHERE text_too_long), min(src_order) FILTER (WHERE text_too_long) FROM f)
