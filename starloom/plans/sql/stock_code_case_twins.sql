, per AS (SELECT stock_code, count(*) AS lines FROM clean GROUP BY stock_code)
SELECT lower(stock_code) AS folded_code, list_sort(list(stock_code)) AS codes, CAST(sum(lines) AS BIGINT) AS lines
FROM per GROUP BY lower(stock_code) HAVING count(*) >= 2
