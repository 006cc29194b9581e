SELECT year, month, adjustment_type, count(*) AS adj_lines, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS amount
FROM adjustments GROUP BY year, month, adjustment_type
