, b AS (SELECT CAST(min(invoice_ts) AS DATE) AS lo, CAST(max(invoice_ts) AS DATE) AS hi FROM clean),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, date,
  CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(year(date) AS INTEGER) AS year, CAST(isodow(date) AS INTEGER) AS day_of_week, isodow(date) IN (6, 7) AS is_weekend
FROM d
