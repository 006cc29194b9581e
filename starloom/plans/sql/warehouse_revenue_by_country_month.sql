SELECT c.country_name, d.year::INTEGER AS year, d.month::INTEGER AS month,
       count(*) AS sales_lines, sum(f.total_amount)::DECIMAL(22, 2) AS net_revenue
FROM dw_fact_sales f
LEFT JOIN dw_date d ON d.date_key = f.date_key
LEFT JOIN dw_country c ON c.country_key = f.country_key
GROUP BY ALL
