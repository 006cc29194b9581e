, b AS (SELECT invoice_no, count(*) AS basket_lines FROM sales WHERE NOT is_cancelled GROUP BY invoice_no),
s AS (SELECT basket_lines, count(*) AS invoices FROM b GROUP BY basket_lines)
SELECT basket_lines, invoices, CAST(invoices AS DOUBLE) / (SELECT sum(invoices) FROM s) AS share FROM s
