, home AS (SELECT customer_id, arg_min(country, src_order) AS home_country FROM clean GROUP BY customer_id)
SELECT s.customer_id, min(date) AS first_purchase, max(date) AS last_purchase, count(DISTINCT invoice_no) AS invoices,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS net_revenue, count(DISTINCT country_name) AS countries,
  any_value(h.home_country) AS home_country
FROM sales s LEFT JOIN home h ON s.customer_id = h.customer_id
GROUP BY s.customer_id
