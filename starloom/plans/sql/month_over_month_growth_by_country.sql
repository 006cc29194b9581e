, nr AS (SELECT country_name, year, month, year * 12 + month - 1 AS ym, CAST(sum(total_amount) AS DECIMAL(22,2)) AS net_revenue
         FROM sales GROUP BY country_name, year, month)
SELECT a.country_name, a.year, a.month, a.net_revenue, b.net_revenue AS prev_net_revenue,
  CASE WHEN b.net_revenue <> 0 THEN CAST(a.net_revenue - b.net_revenue AS DOUBLE) / abs(CAST(b.net_revenue AS DOUBLE)) END AS growth
FROM nr a LEFT JOIN nr b ON a.country_name = b.country_name AND b.ym = a.ym - 1
