, l AS (SELECT stock_code, invoice_ts, src_order, unit_price,
          lag(unit_price) OVER (PARTITION BY stock_code ORDER BY invoice_ts, src_order) AS prev_price
        FROM sales WHERE NOT is_cancelled),
g AS (SELECT *, sum(CASE WHEN prev_price IS NULL OR prev_price <> unit_price THEN 1 ELSE 0 END)
          OVER (PARTITION BY stock_code ORDER BY invoice_ts, src_order ROWS UNBOUNDED PRECEDING) AS period_no FROM l),
p AS (SELECT stock_code, period_no, min(invoice_ts) AS valid_from, any_value(unit_price) AS unit_price,
        count(*) AS lines FROM g GROUP BY stock_code, period_no)
SELECT stock_code, valid_from, lead(valid_from) OVER (PARTITION BY stock_code ORDER BY period_no) AS valid_to,
  unit_price, lines, CAST(period_no AS INTEGER) AS period_no
FROM p
