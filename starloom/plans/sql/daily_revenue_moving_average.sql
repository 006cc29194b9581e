, b AS (SELECT CAST(min(invoice_ts) AS DATE) AS lo, CAST(max(invoice_ts) AS DATE) AS hi FROM clean),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
daily AS (SELECT date, sum(total_amount) AS rev FROM sales GROUP BY date),
cal AS (SELECT d.date, CAST(coalesce(daily.rev, 0) AS DECIMAL(22,2)) AS net_revenue FROM d LEFT JOIN daily USING (date))
SELECT date, net_revenue,
  CAST(sum(net_revenue) OVER w AS DOUBLE) / count(*) OVER w AS avg_7d
FROM cal WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
