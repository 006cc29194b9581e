, lines AS (SELECT * FROM sales WHERE customer_id <> '-1'),
returned AS (SELECT * FROM lines WHERE is_cancelled AND quantity < 0),
ranked AS (
  SELECT r.src_order, s.src_order AS sale, s.invoice_no AS sale_invoice, s.invoice_ts AS sale_ts,
    row_number() OVER (PARTITION BY r.src_order ORDER BY s.invoice_ts DESC, s.src_order DESC) AS place
  FROM returned r JOIN lines s ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code
    AND NOT s.is_cancelled AND s.invoice_ts <= r.invoice_ts AND s.quantity >= -r.quantity
)
SELECT r.src_order, r.invoice_no, -CAST(r.quantity AS BIGINT) AS units, k.sale AS sale_src_order,
  k.sale_invoice AS sale_invoice_no, CAST(CAST(r.invoice_ts AS DATE) - CAST(k.sale_ts AS DATE) AS INTEGER) AS days_to_return
FROM returned r LEFT JOIN ranked k ON k.src_order = r.src_order AND k.place = 1
