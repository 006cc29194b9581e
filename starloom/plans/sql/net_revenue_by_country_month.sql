SELECT country_name, year, month, count(*) AS sales_lines, CAST(sum(total_amount) AS DECIMAL(22,2)) AS net_revenue
FROM sales GROUP BY country_name, year, month
