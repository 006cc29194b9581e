SELECT invoice_no, count(DISTINCT invoice_ts) AS dates, count(DISTINCT customer_id) AS customers,
  count(DISTINCT country) AS countries, count(*) AS lines
FROM clean GROUP BY invoice_no
HAVING count(DISTINCT invoice_ts) > 1 OR count(DISTINCT customer_id) > 1 OR count(DISTINCT country) > 1
