, u AS (
  SELECT invoice_no, CAST(year * 10000 + month * 100 + day(invoice_ts) AS INTEGER) AS date_key, total_amount AS goods,
    0 AS fee, 0 AS shipping, 0 AS discount FROM sales
  UNION ALL
  SELECT invoice_no, CAST(year * 10000 + month * 100 + day(invoice_ts) AS INTEGER), 0, total_amount,
    CASE WHEN fee_type = 'Shipping' THEN total_amount ELSE 0 END, CASE WHEN fee_type = 'Discount' THEN total_amount ELSE 0 END
  FROM fees)
SELECT invoice_no, min(date_key) AS date_key, CAST(sum(goods) AS DECIMAL(22,2)) AS goods_amount,
  CAST(sum(fee) AS DECIMAL(22,2)) AS fee_amount, CAST(sum(shipping) AS DECIMAL(22,2)) AS shipping_amount,
  CAST(sum(discount) AS DECIMAL(22,2)) AS discount_amount, CAST(sum(goods) + sum(fee) AS DECIMAL(22,2)) AS net_amount,
  count(*) AS lines
FROM u GROUP BY invoice_no
