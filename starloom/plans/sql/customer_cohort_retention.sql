, act AS (SELECT DISTINCT customer_id, year * 12 + month - 1 AS ym FROM sales WHERE NOT is_cancelled AND customer_id <> '-1'),
coh AS (SELECT customer_id, ym, min(ym) OVER (PARTITION BY customer_id) AS cohort FROM act),
grid AS (SELECT cohort, CAST(ym - cohort AS INTEGER) AS months_since, count(*) AS active_customers FROM coh GROUP BY 1, 2)
SELECT CAST(cohort // 12 AS INTEGER) AS cohort_year, CAST(cohort % 12 + 1 AS INTEGER) AS cohort_month, g.months_since,
  s.active_customers AS cohort_size, g.active_customers,
  CAST(g.active_customers AS DOUBLE) / s.active_customers AS retention
FROM grid g JOIN grid s USING (cohort) WHERE s.months_since = 0
