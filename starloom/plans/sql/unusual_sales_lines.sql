, placed AS (
  SELECT src_order, invoice_no, stock_code, quantity, unit_price, abs(CAST(quantity AS BIGINT)) AS units,
    count(*) OVER (PARTITION BY stock_code) AS lines,
    count(quantity) OVER (PARTITION BY stock_code) AS known_units,
    count(quantity) OVER (PARTITION BY stock_code ORDER BY abs(CAST(quantity AS BIGINT)) NULLS LAST) AS units_up_to,
    count(unit_price) OVER (PARTITION BY stock_code ORDER BY unit_price NULLS LAST) AS prices_up_to
  FROM routed WHERE in_sales
),
usual AS (
  SELECT stock_code,
    min(units) FILTER (units_up_to * 100 >= 95 * known_units) AS high_units,
    min(unit_price) FILTER (prices_up_to * 100 >= 5 * lines) AS low_price,
    min(unit_price) FILTER (prices_up_to * 100 >= 95 * lines) AS high_price
  FROM placed WHERE lines >= 20 GROUP BY stock_code
),
judged AS (
  SELECT src_order, invoice_no, stock_code, quantity, unit_price,
    coalesce(units > 10 * high_units, false) AS unusual_quantity,
    unit_price > 10 * high_price OR unit_price * 10 < low_price AS unusual_price
  FROM placed JOIN usual USING (stock_code)
)
SELECT * FROM judged WHERE unusual_quantity OR unusual_price
