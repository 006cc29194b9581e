SELECT CASE WHEN unit_price IS NULL THEN 'null price' ELSE 'negative price' END AS reason, count(*) AS lines,
  CAST(sum(quantity) AS BIGINT) AS quantity, min(src_order) AS first_src_order
FROM routed WHERE NOT (in_sales OR in_fees OR in_adjustments) GROUP BY 1
