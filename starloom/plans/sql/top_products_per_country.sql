, per AS (SELECT country_name, stock_code, CAST(sum(total_amount) AS DECIMAL(22,2)) AS net_revenue
          FROM sales GROUP BY country_name, stock_code),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY country_name ORDER BY net_revenue DESC, stock_code) AS INTEGER) AS rank
           FROM per)
SELECT country_name, rank, stock_code, net_revenue FROM ranked WHERE rank <= 5
