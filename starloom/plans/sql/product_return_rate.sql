SELECT stock_code,
  CAST(coalesce(sum(quantity) FILTER (WHERE NOT is_cancelled AND quantity > 0), 0) AS BIGINT) AS sold_units,
  CAST(-coalesce(sum(quantity) FILTER (WHERE is_cancelled AND quantity < 0), 0) AS BIGINT) AS returned_units,
  CASE WHEN coalesce(sum(quantity) FILTER (WHERE NOT is_cancelled AND quantity > 0), 0) <> 0 THEN
    CAST(-coalesce(sum(quantity) FILTER (WHERE is_cancelled AND quantity < 0), 0) AS DOUBLE)
    / CAST(sum(quantity) FILTER (WHERE NOT is_cancelled AND quantity > 0) AS DOUBLE) END AS return_rate
FROM sales GROUP BY stock_code
