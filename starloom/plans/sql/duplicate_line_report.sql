SELECT min(src_order) AS first_src_order, count(*) AS copies, count(DISTINCT src_file) AS files,
  InvoiceNo, StockCode, Quantity
FROM invoice_lines
GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
HAVING count(*) >= 2
