SELECT country_name, count(*) AS sales_lines, count(*) FILTER (WHERE is_cancelled) AS cancelled_lines,
  CAST(count(*) FILTER (WHERE is_cancelled) AS DOUBLE) / count(*) AS cancelled_share,
  CAST(coalesce(sum(total_amount) FILTER (WHERE is_cancelled), 0) AS DECIMAL(22,2)) AS cancelled_amount
FROM sales GROUP BY country_name
