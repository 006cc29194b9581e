SELECT year, month, count(*) AS sales_lines, count(DISTINCT invoice_no) AS invoices,
  count(DISTINCT CASE WHEN customer_id <> '-1' THEN customer_id END) AS customers,
  CAST(coalesce(sum(CASE WHEN NOT is_cancelled THEN total_amount END), 0) AS DECIMAL(22,2)) AS gross_revenue,
  CAST(coalesce(sum(CASE WHEN is_cancelled THEN total_amount END), 0) AS DECIMAL(22,2)) AS cancelled_amount,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS net_revenue
FROM sales GROUP BY year, month
