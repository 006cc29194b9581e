SELECT customer_id, max(date) FILTER (WHERE NOT is_cancelled) AS last_purchase,
  CAST(date_diff('day', max(date) FILTER (WHERE NOT is_cancelled), (SELECT max(date) FROM sales)) AS INTEGER) AS recency_days,
  count(DISTINCT invoice_no) FILTER (WHERE NOT is_cancelled) AS frequency,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS monetary
FROM sales WHERE customer_id <> '-1' GROUP BY customer_id
HAVING max(date) FILTER (WHERE NOT is_cancelled) IS NOT NULL
