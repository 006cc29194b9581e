, t AS (SELECT src_file, invoice_ts, date_trunc('month', invoice_ts) AS invoiced,
          CAST(strptime(regexp_extract(src_file, '(\d{4})_(\d{2})', 0), '%Y_%m') AS TIMESTAMP) AS delivered
        FROM clean)
SELECT src_file, count(*) AS lines, count(*) FILTER (WHERE invoiced < delivered) AS late_lines,
  count(*) FILTER (WHERE invoiced > delivered) AS early_lines, min(invoice_ts) AS oldest_invoice_ts,
  CAST(coalesce(max(CASE WHEN invoiced < delivered THEN ceil(epoch(delivered - invoice_ts) / 86400) END), 0) AS INTEGER)
    AS max_lateness_days
FROM t GROUP BY src_file
