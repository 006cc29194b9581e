, rev AS (SELECT stock_code, CAST(sum(total_amount) AS DECIMAL(22,2)) AS net_revenue FROM sales GROUP BY stock_code),
pos AS (SELECT *, row_number() OVER (ORDER BY net_revenue DESC, stock_code) AS rank,
          coalesce(sum(net_revenue) OVER (ORDER BY net_revenue DESC, stock_code ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior,
          sum(net_revenue) OVER () AS total
        FROM rev WHERE net_revenue > 0)
SELECT stock_code, CAST(rank AS BIGINT) AS rank, net_revenue,
  CAST(prior + net_revenue AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
  CASE WHEN CAST(prior AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
       WHEN CAST(prior AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM pos
