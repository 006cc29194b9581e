SELECT year, month, fee_type, count(*) AS fee_lines, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS amount
FROM fees GROUP BY year, month, fee_type
