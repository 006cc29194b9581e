, u AS (
  SELECT country_name, total_amount AS goods, CAST(0 AS DECIMAL(12,2)) AS shipping FROM sales
  UNION ALL
  SELECT country_name, 0, CASE WHEN fee_type = 'Shipping' THEN total_amount ELSE 0 END FROM fees)
SELECT country_name, CAST(sum(goods) AS DECIMAL(22,2)) AS goods_amount, CAST(sum(shipping) AS DECIMAL(22,2)) AS shipping_amount,
  CASE WHEN sum(goods) <> 0 THEN CAST(sum(shipping) AS DOUBLE) / CAST(sum(goods) AS DOUBLE) END AS ratio
FROM u GROUP BY country_name
