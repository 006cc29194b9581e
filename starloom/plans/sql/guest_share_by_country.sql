SELECT country_name, count(*) AS sales_lines, count(*) FILTER (WHERE customer_id = '-1') AS guest_lines,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS net_revenue,
  CAST(coalesce(sum(total_amount) FILTER (WHERE customer_id = '-1'), 0) AS DECIMAL(22,2)) AS guest_revenue,
  CASE WHEN sum(total_amount) <> 0 THEN CAST(coalesce(sum(total_amount) FILTER (WHERE customer_id = '-1'), 0) AS DOUBLE)
       / CAST(sum(total_amount) AS DOUBLE) END AS guest_revenue_share
FROM sales GROUP BY country_name
