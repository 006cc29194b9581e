, act AS (SELECT DISTINCT customer_id, year * 12 + month - 1 AS ym FROM sales WHERE NOT is_cancelled AND customer_id <> '-1'),
coh AS (SELECT customer_id, ym, min(ym) OVER (PARTITION BY customer_id) AS cohort FROM act)
SELECT CAST(ym // 12 AS INTEGER) AS year, CAST(ym % 12 + 1 AS INTEGER) AS month, count(*) AS active_customers,
  count(*) FILTER (WHERE ym > cohort) AS returning_customers, count(*) FILTER (WHERE ym = cohort) AS new_customers,
  CAST(count(*) FILTER (WHERE ym > cohort) AS DOUBLE) / count(*) AS returning_share
FROM coh GROUP BY ym
